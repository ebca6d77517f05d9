"""Replay of assessment conversations over a table of chat turns.

A session is a sequence of turns (session_id, seq).  Its first message, and the
first after a reset or an error, names the equipment; later messages answer the
questions of a tree.  The state machine is:

* reset: back to idle, all fields cleared; read: no change;
* a message while idle is a name: no group or no profile is an error, else the
  gate (criteria_8a share > 0.5) decides between done (stage 3) and asking
  question_1 (stage 3);
* a message while asking must be exactly 'yes' or 'no' (else an error); it follows
  the tree to the next question (stage 3 + k) or to the end (done, stage 5 + k),
  k counting the answers consumed;
* messages while done change nothing; an error returns to idle.

Whether a message is a name or an answer depends on every earlier turn, so the
replay is a scan.  The control part of the state is finite (see
``trees.TreeStates``), so every turn is turned into a transition array and the
arrays are composed by ``segmented_scan``, which stays parallel however long a
session is.  The data fields (name, group, gate, last answer) are then read off
with running maxima of (seq, value) structs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantsift.constants import (
    CRITERIA,
    GATE_THRESHOLD,
    INVALID_ANSWER,
    NO_PROFILE,
    OUTPUT_NOT_DONE,
    QUESTIONS_DONE_TEXT,
    REPLY_PREFIX,
    REQUEST_DONE_TEMPLATE,
    RESTART_TEXT,
    UNKNOWN_EQUIPMENT,
)
from plantsift.functions.scan import ScanSpec, moved_once, segmented_scan
from plantsift.functions.sizing import bounded_broadcast, computed_once
from plantsift.operators.matching import classify_distinct
from plantsift.operators.trees import TreeStates

STATE_COLUMNS = [
    "status", "equipment_name", "group_name", "question_id", "last_answer", "gate", "verdict", "stage",
]


def distinct_turns(turns: DataFrame) -> DataFrame:
    """One row per (session_id, seq); repeated deliveries are identical copies."""
    return turns.dropDuplicates(["session_id", "seq"])


def name_facts(
    turns: DataFrame, catalog: DataFrame, aliases: DataFrame, profiles: DataFrame,
    threshold: float = GATE_THRESHOLD,
) -> DataFrame:
    """For every distinct message text: matched group, gate and the error a name
    with that text would cause (null when it opens an assessment)."""
    texts = (
        turns.where((F.col("kind") == "message") & F.col("text").isNotNull())
        .select(F.col("text").alias("equipment_name"))
        .distinct()
    )
    matched = classify_distinct(texts, catalog, aliases)
    prof = bounded_broadcast(profiles.select("group_name", "criteria_8a"))
    facts = matched.join(prof, "group_name", "left").select(
        F.col("equipment_name").alias("text"),
        "group_name",
        (F.col("criteria_8a") > F.lit(threshold)).alias("name_gate"),
        F.when(F.col("group_name").isNull(), F.lit(UNKNOWN_EQUIPMENT))
        .when(F.col("criteria_8a").isNull(), F.lit(NO_PROFILE))
        .alias("name_error"),
    )
    # One task per core: the texts are few, and the result is kept and read again.
    return facts.coalesce(turns.sparkSession.sparkContext.defaultParallelism)


def _pick(values: list, index: Column, dtype: str) -> Column:
    return F.element_at(F.lit(values).cast(f"array<{dtype}>"), index + 1)


def replay_history(
    turns: DataFrame,
    facts: DataFrame,
    states: TreeStates,
    max_seq: int,
    lenient: bool = False,
    chunk: int = 64,
) -> DataFrame:
    """The state after every distinct turn.

    Columns: session_id, seq, kind, text, the state columns, error, epoch, and the
    helper columns prev_state, state, consumed (an answer the tree consumed),
    accepted (a name that opened an assessment).
    """
    # One row per distinct message text, used for a size check and the join.
    facts = computed_once(facts)
    t = turns.select("session_id", "seq", "kind", "text", F.floor(F.col("seq") / F.lit(chunk)).alias("_chunk"))
    t = t.join(bounded_broadcast(facts), "text", "left")
    # The turns move once, as they are; both scans and the distinct step work within these partitions.
    part = ["session_id"] if max_seq < chunk else ["session_id", "_chunk"]
    t = moved_once(t, *part).dropDuplicates(["session_id", "_chunk", "seq"])
    is_msg = F.col("kind") == "message"
    idle_target = (
        F.when(F.col("text").isNull() | F.col("name_error").isNotNull(), F.lit(0))
        .when(F.col("name_gate"), F.lit(states.first_asking))
        .otherwise(F.lit(1))
    )
    if lenient:
        answer_class = F.when(F.col("text") == "yes", "yes").otherwise("no")
    else:
        answer_class = F.when(F.col("text") == "yes", "yes").when(F.col("text") == "no", "no").otherwise("other")
    rest = (
        F.when(answer_class == "yes", F.lit(states.on_yes[1:]))
        .when(answer_class == "no", F.lit(states.on_no[1:]))
        .otherwise(F.lit(states.on_other[1:]))
    )
    n = states.size
    trans = (
        F.when(F.col("kind") == "reset", F.lit([0] * n))
        .when(is_msg, F.concat(F.array(idle_target), rest))
        .otherwise(F.lit(list(range(n))))
    )
    t = t.withColumn("trans", trans)
    scanned = segmented_scan(
        t, ["session_id"], "seq", [ScanSpec("prev_state", "trans", "state", start=0, states=n)], max_seq, chunk, "_chunk"
    )

    prev = F.col("prev_state")
    cur = F.element_at(F.col("trans"), prev + 1)
    prev_status = _pick(states.status, prev, "string")
    name_turn = is_msg & (prev == 0)
    answer_turn = is_msg & (prev_status == "asking")
    error = (
        F.when(name_turn & F.col("text").isNull(), F.lit(UNKNOWN_EQUIPMENT))
        .when(name_turn, F.col("name_error"))
        .when(answer_turn & (cur == 0), F.lit(INVALID_ANSWER))
    )
    answer = F.when(F.col("text") == "yes", "yes").otherwise("no") if lenient else F.col("text")
    flagged = scanned.select(
        "session_id", "_chunk", "seq", "kind", "text", "group_name", "name_gate", "prev_state",
        cur.alias("state"),
        error.alias("error"),
        (name_turn & error.isNull()).alias("accepted"),
        (answer_turn & (cur != 0)).alias("consumed"),
        F.when(answer_turn & (cur != 0), answer).alias("answer"),
    )
    flagged = flagged.select(
        "*",
        F.when(F.col("accepted"), F.struct(F.col("seq"), F.col("text"), F.col("group_name"), F.col("name_gate"))).alias(
            "_name"
        ),
        F.when(F.col("consumed"), F.struct(F.col("seq"), F.col("answer"))).alias("_ans"),
        F.when((F.col("kind") == "reset") | F.col("error").isNotNull(), F.col("seq")).alias("_clear"),
        (F.col("kind") == "reset").cast("int").alias("_reset"),
        F.col("error").isNotNull().cast("int").alias("_err"),
    )
    specs = [
        ScanSpec("name_info", "_name", "max"),
        ScanSpec("ans_info", "_ans", "max"),
        ScanSpec("clear_seq", "_clear", "max"),
        ScanSpec("resets", "_reset", "sum"),
        ScanSpec("errors", "_err", "sum"),
    ]
    run = segmented_scan(flagged, ["session_id"], "seq", specs, max_seq, chunk, "_chunk")

    status = _pick(states.status, F.col("state"), "string")
    live = status != "idle"
    cleared = F.coalesce(F.col("clear_seq"), F.lit(-1))
    name_ok = live & (F.col("name_info.seq") > cleared)
    ans_ok = live & (F.col("ans_info.seq") > cleared)
    ended = _pick(states.ended, F.col("state"), "boolean")
    last_answer = F.when(ans_ok, F.col("ans_info.answer"))
    verdict = (
        F.when(status != "done", F.lit(None).cast("boolean"))
        .when(ended, F.coalesce(last_answer == "yes", F.lit(False)))
        .otherwise(F.lit(False))
    )
    return run.select(
        "session_id", "seq", "kind", "text",
        status.alias("status"),
        F.when(name_ok, F.col("name_info.text")).alias("equipment_name"),
        F.when(name_ok, F.col("name_info.group_name")).alias("group_name"),
        _pick(states.question, F.col("state"), "string").alias("question_id"),
        last_answer.alias("last_answer"),
        F.when(name_ok, F.col("name_info.name_gate")).alias("gate"),
        verdict.alias("verdict"),
        _pick(states.stage, F.col("state"), "int").alias("stage"),
        "error",
        (F.col("resets") + F.col("errors") - F.col("_err")).cast("int").alias("epoch"),
        "prev_state", "state", "consumed", "accepted",
    )


def final_states(history: DataFrame) -> DataFrame:
    """One row per session: the state after its last turn."""
    last = history.groupBy("session_id").agg(
        F.max_by(F.struct(*STATE_COLUMNS), F.col("seq")).alias("s")
    )
    return last.select("session_id", *[F.col(f"s.{c}").alias(c) for c in STATE_COLUMNS])


def state_history(history: DataFrame) -> DataFrame:
    return history.select("session_id", "seq", "kind", *STATE_COLUMNS, "error")


def recover_sessions(history: DataFrame) -> DataFrame:
    """Turns that failed and restarted their session, with the reason."""
    return history.where(F.col("error").isNotNull()).select("session_id", "seq", "text", "error")


def questionnaire_done(final: DataFrame) -> DataFrame:
    return final.select("session_id", F.coalesce(F.col("question_id") == "question_end", F.lit(False)).alias("done"))


def verdicts(final: DataFrame) -> DataFrame:
    """Finished sessions: gate, last answer and verdict."""
    return final.where(F.col("status") == "done").select("session_id", "gate", "last_answer", "verdict")


def final_report(final: DataFrame, profiles: DataFrame) -> DataFrame:
    """Finished sessions with the group's shares for criteria 1..7 and booleans for
    8a (the gate) and 8b (the verdict)."""
    prof = bounded_broadcast(profiles.select("group_name", *CRITERIA[:7]))
    done = final.where(F.col("status") == "done")
    return done.join(prof, "group_name", "left").select(
        "session_id", "group_name", *CRITERIA[:7],
        F.col("gate").alias("criteria_8a"), F.col("verdict").alias("criteria_8b"), "equipment_name",
    )


def reset_sessions(history: DataFrame) -> DataFrame:
    """Assessments (epochs) of every session with their span and final status."""
    return history.groupBy("session_id", "epoch").agg(
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.count(F.lit(1)).alias("turns"),
        F.max_by("status", "seq").alias("final_status"),
    )


def last_answer(history: DataFrame) -> DataFrame:
    """Per assessment: the last answer consumed by the tree and how many were."""
    return (
        history.where(F.col("consumed"))
        .groupBy("session_id", "epoch")
        .agg(F.max_by("last_answer", "seq").alias("answer"), F.count(F.lit(1)).alias("answers"))
    )


def assessments(history: DataFrame, profiles: DataFrame) -> DataFrame:
    """One report per assessment that reached done."""
    ends = history.groupBy("session_id", "epoch").agg(
        F.max_by(F.struct(*STATE_COLUMNS), F.col("seq")).alias("s")
    )
    done = ends.where(F.col("s.status") == "done").select(
        "session_id", "epoch", *[F.col(f"s.{c}").alias(c) for c in STATE_COLUMNS]
    )
    prof = bounded_broadcast(profiles.select("group_name", *CRITERIA[:7]))
    return done.join(prof, "group_name", "left").select(
        "session_id", "epoch", "equipment_name", "group_name", *CRITERIA[:7],
        F.col("gate").alias("criteria_8a"), F.col("verdict").alias("criteria_8b"),
    )


def replies(history: DataFrame, states: TreeStates, texts: dict[str, str]) -> DataFrame:
    """The system's reply to every message turn."""
    q_text = F.create_map(*[x for k, v in sorted(texts.items()) for x in (F.lit(k), F.lit(v))]) if texts else None
    cur_q = F.col("question_id")
    prev_status = _pick(states.status, F.col("prev_state"), "string")
    prev_ended = _pick(states.ended, F.col("prev_state"), "boolean")
    done_text = F.format_string(REQUEST_DONE_TEMPLATE, F.col("equipment_name"))
    ask_text = F.element_at(q_text, cur_q) if q_text is not None else F.lit(None).cast("string")
    reply = (
        F.when(F.col("error").isNotNull(), F.lit(RESTART_TEXT))
        .when(prev_status == "done", F.when(prev_ended, F.lit(QUESTIONS_DONE_TEXT)).otherwise(done_text))
        .when(F.col("status") == "asking", ask_text)
        .when(F.col("accepted"), done_text)
        .when(F.col("consumed"), F.lit(QUESTIONS_DONE_TEXT))
    )
    return history.where(F.col("kind") == "message").select(
        "session_id", "seq", "epoch", "text", reply.alias("reply"),
    ).withColumn("prefixed", F.concat(F.lit(REPLY_PREFIX), F.col("reply")))


def session_transcript(reply_rows: DataFrame) -> DataFrame:
    """Per assessment: the user texts alternating with the system replies."""
    return reply_rows.groupBy("session_id", "epoch").agg(
        F.flatten(
            F.transform(
                F.array_sort(F.collect_list(F.struct("seq", "text", "reply"))),
                lambda x: F.array(F.coalesce(x["text"], F.lit("")), x["reply"]),
            )
        ).alias("messages")
    )


def turn_counter(history: DataFrame, max_seq: int, chunk: int = 64) -> DataFrame:
    """The service's turn counter after every turn: messages and reads add one, a
    reset sets it to 0 and an error message sets it to 1."""
    counting = F.col("kind").isin("message", "read").cast("long")
    base = history.select("session_id", "seq", "kind", "error", counting.alias("_count"))
    counted = segmented_scan(base, ["session_id"], "seq", [ScanSpec("_total", "_count", "sum")], max_seq, chunk)
    clear = (F.col("kind") == "reset") | F.col("error").isNotNull()
    marked = counted.withColumn(
        "_base", F.when(clear, F.struct(F.col("seq"), (F.col("_total") - F.col("_count")).alias("before")))
    )
    last = segmented_scan(marked, ["session_id"], "seq", [ScanSpec("_last", "_base", "max")], max_seq, chunk)
    return last.select(
        "session_id", "seq", "kind",
        (F.col("_total") - F.coalesce(F.col("_last.before"), F.lit(0))).alias("counter"),
    )


def report_snapshot(history: DataFrame, profiles: DataFrame) -> DataFrame:
    """The report as it stands at every read turn."""
    prof = bounded_broadcast(profiles.select("group_name", *CRITERIA))
    reads = history.where(F.col("kind") == "read")
    joined = reads.join(prof, "group_name", "left")
    live = F.col("status") != "idle"
    return joined.select(
        "session_id", "seq", "status",
        F.when(live, F.col("group_name")).alias("group_name"),
        *[F.when(live, F.col(c)).alias(c) for c in CRITERIA],
        F.when(live, F.col("gate")).alias("gate"),
        F.when(F.col("status") == "done", F.col("verdict")).alias("verdict"),
        F.when(~live, F.lit(OUTPUT_NOT_DONE)).alias("placeholder"),
    )


def direct_verdict(
    turns: DataFrame, catalog: DataFrame, aliases: DataFrame, profiles: DataFrame,
    threshold: float = GATE_THRESHOLD,
) -> DataFrame:
    """8b settled from one yes/no flag sent after the name, without the tree.

    Per session the first message is the name and the next message the flag.
    """
    msgs = distinct_turns(turns).where(F.col("kind") == "message")
    firsts = msgs.groupBy("session_id").agg(
        F.min_by(F.struct("seq", "text"), F.col("seq")).alias("name_turn")
    )
    later = msgs.alias("m").join(firsts.alias("f"), "session_id").where(F.col("m.seq") > F.col("f.name_turn.seq"))
    flags = later.groupBy("session_id").agg(
        F.min_by(F.struct(F.col("m.text").alias("text")), F.col("m.seq")).alias("flag_turn")
    )
    named = firsts.select("session_id", F.col("name_turn.text").alias("equipment_name"))
    texts = named.select("equipment_name").where(F.col("equipment_name").isNotNull()).distinct()
    matched = classify_distinct(texts, catalog, aliases)
    prof = bounded_broadcast(profiles.select("group_name", "criteria_8a"))
    facts = matched.join(prof, "group_name", "left").select(
        "equipment_name", "group_name", (F.col("criteria_8a") > F.lit(threshold)).alias("gate")
    )
    out = named.join(facts, "equipment_name", "left").join(flags, "session_id", "left")
    flag = F.when(F.col("flag_turn").isNotNull(), F.coalesce(F.col("flag_turn.text") == "yes", F.lit(False)))
    verdict = (
        F.when(F.col("gate").isNull(), F.lit(None).cast("boolean"))
        .when(~F.col("gate"), F.lit(False))
        .otherwise(flag)
    )
    return out.select("session_id", "group_name", "gate", flag.alias("flag"), verdict.alias("verdict"))
