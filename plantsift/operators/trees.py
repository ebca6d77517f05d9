"""Question trees: next-question lookup, soundness checks and the finite states
that a session can be in while it walks a tree."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantsift.constants import END_NODE, FIRST_QUESTION, QUESTION_END, QUESTIONS_DONE_TEXT
from plantsift.functions.sizing import collect_bounded, shared_dir

# Trees are configuration; a tree with more edges than this is refused.
MAX_TREE_EDGES = 10_000


def next_question(edges: DataFrame, questions: DataFrame) -> DataFrame:
    """Per tree: the start row (question_1) and one row per edge, with the next
    question id ('END' shown as 'question_end') and its text."""
    starts = edges.select("tree_id").unionByName(questions.select("tree_id")).distinct().select(
        "tree_id",
        F.lit(None).cast("string").alias("question_id"),
        F.lit(None).cast("string").alias("answer"),
        F.lit(FIRST_QUESTION).alias("next_id"),
    )
    steps = edges.select(
        "tree_id", "question_id", "answer",
        F.when(F.col("next_id") == END_NODE, F.lit(QUESTION_END)).otherwise(F.col("next_id")).alias("next_id"),
    )
    texts = questions.select("tree_id", F.col("question_id").alias("next_id"), F.col("text").alias("_text"))
    return (
        starts.unionByName(steps)
        .join(texts, ["tree_id", "next_id"], "left")
        .select(
            "tree_id", "question_id", "answer", "next_id",
            F.when(F.col("next_id") == QUESTION_END, F.lit(QUESTIONS_DONE_TEXT)).otherwise(F.col("_text")).alias(
                "next_text"
            ),
        )
    )


def _closure(links: DataFrame) -> DataFrame:
    """All (tree_id, src, dst) connected by a path of one or more links.

    Each round joins the paths found so far end to end, which doubles their reach, and
    checkpoints them; the rounds end when no path is new.
    """
    shared_dir(links.sparkSession)
    paths = links.select("tree_id", "src", "dst").distinct().checkpoint()
    known, found = 0, paths.count()
    while found > known:
        onward = paths.select("tree_id", F.col("src").alias("dst"), F.col("dst").alias("_end"))
        longer = paths.join(onward, ["tree_id", "dst"]).select("tree_id", "src", F.col("_end").alias("dst"))
        paths = paths.union(longer).distinct().checkpoint()
        known, found = found, paths.count()
    return paths


def tree_check(edges: DataFrame, questions: DataFrame) -> DataFrame:
    """One row per problem of every tree: dangling, missing_answer, missing_text,
    unreachable or cycle.  Sound trees give no rows."""
    e = edges.select("tree_id", "question_id", "answer", "next_id").distinct()
    q = questions.select("tree_id", "question_id").distinct()
    with_edges = e.select("tree_id", "question_id").distinct()
    targets = e.where(F.col("next_id") != END_NODE).select("tree_id", F.col("next_id").alias("question_id")).distinct()

    dangling = targets.join(with_edges, ["tree_id", "question_id"], "left_anti").withColumn("problem", F.lit("dangling"))

    answers = e.groupBy("tree_id", "question_id").agg(
        F.max(F.when(F.col("answer") == "yes", 1)).alias("y"), F.max(F.when(F.col("answer") == "no", 1)).alias("n")
    )
    missing_answer = answers.where(F.col("y").isNull() | F.col("n").isNull()).select(
        "tree_id", "question_id", F.lit("missing_answer").alias("problem")
    )

    missing_text = (
        with_edges.unionByName(targets).distinct()
        .join(q, ["tree_id", "question_id"], "left_anti")
        .withColumn("problem", F.lit("missing_text"))
    )

    links = e.where(F.col("next_id") != END_NODE).select(
        "tree_id", F.col("question_id").alias("src"), F.col("next_id").alias("dst")
    )
    paths = _closure(links)
    reached = (
        paths.where(F.col("src") == FIRST_QUESTION).select("tree_id", F.col("dst").alias("question_id"))
        .unionByName(with_edges.unionByName(q).select("tree_id").distinct().withColumn("question_id", F.lit(FIRST_QUESTION)))
        .distinct()
    )
    unreachable = (
        with_edges.unionByName(q).distinct()
        .join(reached, ["tree_id", "question_id"], "left_anti")
        .withColumn("problem", F.lit("unreachable"))
    )
    cycle = paths.where(F.col("src") == F.col("dst")).select(
        "tree_id", F.col("src").alias("question_id"), F.lit("cycle").alias("problem")
    )
    return (
        dangling.unionByName(missing_answer)
        .unionByName(missing_text)
        .unionByName(unreachable)
        .unionByName(cycle)
        .distinct()
    )


def assert_sound(edges: DataFrame, questions: DataFrame, tree_id: str) -> None:
    """Refuse a tree that tree_check reports problems for."""
    one_e = edges.where(F.col("tree_id") == tree_id)
    if one_e.isEmpty():
        raise ValueError(f"there is no question tree {tree_id!r}")
    one_q = questions.where(F.col("tree_id") == tree_id)
    problems = tree_check(one_e, one_q).limit(20).collect()
    if problems:
        listed = ", ".join(f"{r['question_id']}: {r['problem']}" for r in problems)
        raise ValueError(f"question tree {tree_id!r} is not sound ({listed})")


# ---------------------------------------------------------------------------
# Finite states of a session walking one tree
# ---------------------------------------------------------------------------


@dataclass(frozen=True)
class TreeStates:
    """The states a session can reach on one tree, numbered 0..n-1.

    0 is idle; 1 is done without questions (gate false); then done after k
    answers ('question_end'); then asking question q after k answers.  Message
    transitions from asking states are fixed per answer class (yes, no, other),
    so a session's whole walk is a composition of small integer arrays.
    """

    status: list[str | None]
    question: list[str | None]
    stage: list[int | None]
    ended: list[bool]
    first_asking: int
    on_yes: list[int]
    on_no: list[int]
    on_other: list[int]

    @property
    def size(self) -> int:
        return len(self.status)


def tree_states(edges: DataFrame, tree_id: str) -> TreeStates:
    """Enumerate the states reachable on ``tree_id`` from question_1.

    The tree is a small lookup table, collected after a size check.  A cycle
    makes the number of answers unbounded and is refused.
    """
    rows = collect_bounded(
        edges.where(F.col("tree_id") == tree_id).select("question_id", "answer", "next_id").distinct(),
        MAX_TREE_EDGES,
        f"question tree {tree_id!r}",
    )
    nxt: dict[tuple[str, str], str] = {}
    for r in rows:
        key = (r["question_id"], r["answer"])
        if key in nxt and nxt[key] != r["next_id"]:
            raise ValueError(f"question tree {tree_id!r} has two edges for {key}")
        nxt[key] = r["next_id"]
    depth_limit = len({r["question_id"] for r in rows}) + 1

    asking: list[tuple[str, int]] = []
    seen = {(FIRST_QUESTION, 0)}
    todo = [(FIRST_QUESTION, 0)]
    max_done = 0
    while todo:
        qk = todo.pop(0)
        asking.append(qk)
        q, k = qk
        for a in ("yes", "no"):
            target = nxt.get((q, a))
            if target is None:
                continue
            if target == END_NODE:
                max_done = max(max_done, k + 1)
                continue
            nk = (target, k + 1)
            if k + 1 > depth_limit:
                raise ValueError(f"question tree {tree_id!r} has a cycle")
            if nk not in seen:
                seen.add(nk)
                todo.append(nk)

    status: list[str | None] = ["idle", "done"]
    question: list[str | None] = [None, None]
    stage: list[int | None] = [None, 3]
    ended = [False, False]
    done_index = {}
    for k in range(1, max_done + 1):
        done_index[k] = len(status)
        status.append("done")
        question.append(QUESTION_END)
        stage.append(5 + k)
        ended.append(True)
    ask_index = {}
    for q, k in asking:
        ask_index[(q, k)] = len(status)
        status.append("asking")
        question.append(q)
        stage.append(3 + k)
        ended.append(False)

    def table(answer: str | None) -> list[int]:
        out = list(range(len(status)))
        out[0] = 0
        for (q, k), idx in ask_index.items():
            target = nxt.get((q, answer)) if answer else None
            if target is None:
                out[idx] = 0
            elif target == END_NODE:
                out[idx] = done_index[k + 1]
            else:
                out[idx] = ask_index[(target, k + 1)]
        return out

    return TreeStates(
        status=status,
        question=question,
        stage=stage,
        ended=ended,
        first_asking=ask_index[(FIRST_QUESTION, 0)],
        on_yes=table("yes"),
        on_no=table("no"),
        on_other=table(None),
    )


def question_texts(questions: DataFrame, tree_id: str) -> dict[str, str]:
    """Question id -> text of one tree (a small lookup table)."""
    rows = collect_bounded(
        questions.where(F.col("tree_id") == tree_id).select("question_id", "text").distinct(),
        MAX_TREE_EDGES,
        f"question texts of {tree_id!r}",
    )
    return {r["question_id"]: r["text"] for r in rows}


NEXT_QUESTION_SQL = """
WITH starts AS (
  SELECT DISTINCT tree_id, NULL::VARCHAR AS question_id, NULL::VARCHAR AS answer, 'question_1' AS next_id
  FROM (SELECT tree_id FROM tree_edges UNION SELECT tree_id FROM tree_questions)),
steps AS (
  SELECT tree_id, question_id, answer,
         CASE WHEN next_id = 'END' THEN 'question_end' ELSE next_id END AS next_id
  FROM tree_edges),
allr AS (SELECT * FROM starts UNION ALL SELECT * FROM steps)
SELECT a.tree_id, a.question_id, a.answer, a.next_id,
       CASE WHEN a.next_id = 'question_end' THEN 'Questionary is done' ELSE q.text END AS next_text
FROM allr a LEFT JOIN tree_questions q ON q.tree_id = a.tree_id AND q.question_id = a.next_id
"""

TREE_CHECK_SQL = """
WITH RECURSIVE
e AS (SELECT DISTINCT tree_id, question_id, answer, next_id FROM tree_edges),
q AS (SELECT DISTINCT tree_id, question_id FROM tree_questions),
has_edges AS (SELECT DISTINCT tree_id, question_id FROM e),
targets AS (SELECT DISTINCT tree_id, next_id AS question_id FROM e WHERE next_id <> 'END'),
links AS (SELECT DISTINCT tree_id, question_id AS src, next_id AS dst FROM e WHERE next_id <> 'END'),
paths(tree_id, src, dst) AS (
  SELECT tree_id, src, dst FROM links
  UNION
  SELECT p.tree_id, p.src, l.dst FROM paths p JOIN links l ON l.tree_id = p.tree_id AND l.src = p.dst),
nodes AS (SELECT * FROM has_edges UNION SELECT * FROM q),
reached AS (
  SELECT tree_id, dst AS question_id FROM paths WHERE src = 'question_1'
  UNION SELECT DISTINCT tree_id, 'question_1' FROM nodes)
SELECT tree_id, question_id, 'dangling' AS problem FROM (SELECT * FROM targets EXCEPT SELECT * FROM has_edges)
UNION
SELECT tree_id, question_id, 'missing_answer' FROM e GROUP BY tree_id, question_id
  HAVING count(*) FILTER (WHERE answer = 'yes') = 0 OR count(*) FILTER (WHERE answer = 'no') = 0
UNION
SELECT tree_id, question_id, 'missing_text' FROM ((SELECT * FROM has_edges UNION SELECT * FROM targets) EXCEPT SELECT * FROM q)
UNION
SELECT tree_id, question_id, 'unreachable' FROM (SELECT * FROM nodes EXCEPT SELECT * FROM reached)
UNION
SELECT tree_id, src, 'cycle' FROM paths WHERE src = dst
"""
