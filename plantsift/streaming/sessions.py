"""The assessment conversation as a keyed stateful stream.

Turns arrive in any order and may be delivered twice.  Each session keeps one
state: its place in the replay of operators.sessions, the next expected seq and
the early turns that wait for it.  Each (session_id, seq) is applied exactly once
and in seq order; turns after a gap wait.

The states live in the sessions table.  Every micro-batch matches its distinct
names once, joins its turns to the states that earlier batches left, and writes
the new states under its batch id.  A batch that runs again after a stop starts
from the same earlier states and gives the same rows, so a stopped query resumes
where it was.  ``latest_sessions`` reads the newest state of every session.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantsift.functions.sizing import bounded_broadcast, computed_once
from plantsift.operators.sessions import STATE_COLUMNS, name_facts
from plantsift.operators.trees import TreeStates
from plantsift.sources.tables import SCHEMAS

_TURN = ["seq", "kind", "text", "group_name", "name_gate", "name_error"]
_TURNS = "array<struct<seq:bigint,kind:string,text:string,group_name:string,name_gate:boolean,name_error:string>>"
_STATE = "struct<state:int,next_seq:bigint,equipment_name:string,group_name:string,last_answer:string,gate:boolean>"


def _after(states: TreeStates, lenient: bool, st: Column, turn: Column) -> Column:
    """The session state after ``turn``, by the transitions of the batch replay; ``st`` itself if the turn is not the next one."""
    pick = lambda values: F.element_at(F.lit(values), st["state"] + 1)
    text = turn["text"]
    opened = (
        F.when(text.isNull() | turn["name_error"].isNotNull(), F.lit(0))
        .when(turn["name_gate"], F.lit(states.first_asking))
        .otherwise(F.lit(1))
    )
    answered = F.when(text == "yes", pick(states.on_yes)).when(F.lit(lenient) | (text == "no"), pick(states.on_no)).otherwise(pick(states.on_other))
    target = (
        F.when(turn["kind"] == "reset", F.lit(0))
        .when(turn["kind"] == "message", F.when(st["state"] == 0, opened).otherwise(answered))
        .otherwise(st["state"])
    )
    names = (st["state"] == 0) & (turn["kind"] == "message")
    answers = (pick(states.status) == "asking") & (turn["kind"] == "message")
    answer = F.when(text == "yes", "yes").otherwise("no") if lenient else text

    def moved(to: Column) -> Column:
        # An idle session has no name, group, answer or gate.
        keep = lambda value: F.when(to != 0, value)
        return F.struct(
            to.alias("state"),
            (st["next_seq"] + 1).alias("next_seq"),
            keep(F.when(names, text).otherwise(st["equipment_name"])).alias("equipment_name"),
            keep(F.when(names, turn["group_name"]).otherwise(st["group_name"])).alias("group_name"),
            keep(F.when(answers, answer).otherwise(st["last_answer"])).alias("last_answer"),
            keep(F.when(names, turn["name_gate"]).otherwise(st["gate"])).alias("gate"),
        ).cast(_STATE)

    # As the element of an array, the target is computed once, not for every field.
    return F.when(turn["seq"] == st["next_seq"], F.transform(F.array(target), moved)[0]).otherwise(st)


def apply_turns(matched: DataFrame, earlier: DataFrame | None, states: TreeStates, lenient: bool = False) -> DataFrame:
    """The new state of every session that has a turn in ``matched`` (see match_turns), given the ``earlier`` states."""
    arrived = matched.groupBy("session_id").agg(F.collect_set(F.struct(*_TURN)).cast(_TURNS).alias("_turns"))
    if earlier is None:
        known = arrived.select("*", F.lit(None).cast(_STATE).alias("_st"), F.lit(None).cast(_TURNS).alias("waiting"))
    else:
        fields = ["state", "next_seq", "equipment_name", "group_name", "last_answer", "gate"]
        known = arrived.join(earlier.select("session_id", F.struct(*fields).cast(_STATE).alias("_st"), "waiting"), "session_id", "left")
    start = F.coalesce("_st", F.struct(F.lit(0), F.lit(0), *[F.lit(None)] * 4).cast(_STATE))
    turns = F.array_sort(F.array_union("_turns", F.coalesce("waiting", F.array().cast(_TURNS))))
    moved = known.select("session_id", start.alias("_st"), turns.alias("_turns")).select(
        "session_id", "_turns", F.aggregate("_turns", F.col("_st"), lambda st, turn: _after(states, lenient, st, turn)).alias("_st")
    )
    of = lambda values, kind: F.element_at(F.lit(values).cast(f"array<{kind}>"), F.col("state") + 1)
    verdict = of(states.ended, "boolean") & F.coalesce(F.col("last_answer") == "yes", F.lit(False))
    return moved.select(
        "session_id", "_st.*", F.filter("_turns", lambda turn: turn["seq"] >= F.col("_st.next_seq")).alias("waiting")
    ).withColumns(
        {
            "status": of(states.status, "string"),
            "question_id": of(states.question, "string"),
            "verdict": F.when(of(states.status, "string") == "done", verdict),
            "stage": of(states.stage, "int"),
        }
    )


def read_turn_stream(spark: SparkSession, turns_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Chat turns arriving as Parquet files in ``turns_dir``, in file order, up to ``files_per_batch`` in a micro-batch."""
    return (
        spark.readStream.schema(SCHEMAS["chat_turns"])
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(turns_dir)
    )


def match_turns(turns: DataFrame, catalog: DataFrame, aliases: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every turn with what its text would mean as a name; each distinct text is matched once."""
    facts = computed_once(name_facts(turns, catalog, aliases, profiles))
    return turns.join(bounded_broadcast(facts), "text", "left").select("session_id", *_TURN)


def start_session_stream(
    turns: DataFrame, catalog: DataFrame, aliases: DataFrame, profiles: DataFrame, states: TreeStates,
    sessions_dir: str, checkpoint_dir: str, lenient: bool = False, compact_every: int = 50,
):
    """Start the stateful stream; it processes what is available and stops.

    Every batch adds its changed sessions to ``updates`` under ``sessions_dir``.  After every
    ``compact_every`` batches, the state of all sessions goes to ``snapshots``, so that readers and later
    batches merge one snapshot with fewer batches than that, however long the stream has run.
    """
    run = f"run-{uuid.uuid4().hex}"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, root, part = batch.sparkSession, sessions_dir.rstrip("/"), f"batch_id={batch_id}/run={run}"
        earlier = _merged(spark, root, batch_id) if batch_id else None
        matched = match_turns(batch, catalog, aliases, profiles)
        apply_turns(matched, earlier, states, lenient).write.parquet(f"{root}/updates/{part}")
        if (batch_id + 1) % compact_every == 0:
            _merged(spark, root, batch_id + 1).drop("batch_id").write.parquet(f"{root}/snapshots/{part}")
            # Readers use a snapshot only once it is listed here, complete.
            spark.range(1).select(F.lit(part).alias("part")).write.parquet(f"{root}/complete/{part}")

    return (
        turns.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def _merged(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """The newest row of every session: the last snapshot and the batches after it, up to the batch ``before``."""
    until = F.lit(True) if before is None else F.col("batch_id") < before
    updates = spark.read.parquet(f"{root}/updates").drop("run").where(until)
    try:
        last = spark.read.parquet(f"{root}/complete").where(until).agg(F.max(F.struct("batch_id", "part"))).first()[0]
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None
    if last:
        snapshot = spark.read.parquet(f"{root}/snapshots/{last['part']}").withColumn("batch_id", F.lit(last["batch_id"]))
        updates = updates.where(F.col("batch_id") > last["batch_id"]).unionByName(snapshot)
    fields = [c for c in updates.columns if c != "session_id"]
    newest = updates.groupBy("session_id").agg(F.max_by(F.struct(*fields), F.struct("batch_id", "next_seq")).alias("s"))
    return newest.select("session_id", "s.*")


def latest_sessions(spark: SparkSession, sessions_dir: str) -> DataFrame:
    """The newest state of every session in the sessions folder that has begun."""
    return _merged(spark, sessions_dir.rstrip("/")).where("next_seq > 0").select("session_id", *STATE_COLUMNS)
