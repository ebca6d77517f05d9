"""Rebuild conversations from messages that quote what they answer.

A message's lines have a quote level, the number of ``>`` before them. What a reply quotes is
the text of the message it answers, together with what that one quoted. Normalised and
hashed, both sides are the same key, which links replies to originals. Replies that quote only parts,
or answer between them, are linked by single lines instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantsift.functions.scan import ScanSpec, segmented_scan
from plantsift.llm.expressions import let

QUOTE = r"\A(?:[ \t]*+>)*+"


def _read_line(line: Column) -> Column:
    """Quote level of a line and its text without the marks."""
    level = F.length(F.regexp_replace(F.regexp_extract(line, QUOTE, 0), "[^>]", ""))
    return let(level, lambda k: F.struct(k.alias("level"), F.when(k == 0, line).otherwise(F.regexp_replace(line, QUOTE + "[ ]?", "")).alias("text")))


def _passage(lines: Column, level: int) -> Column:
    """Text of the lines at one quote level."""
    return F.array_join(F.transform(F.filter(lines, lambda line: line["level"] == level), lambda line: line["text"]), "\n")


def _plain(text: str | Column) -> Column:
    """Text without regard to case, white space or punctuation."""
    return F.trim(F.regexp_replace(F.lower(text), r"[\s\p{Punct}]+", " "))


def _key(*passages: str) -> Column:
    """Hash of passages in plain form; null if the first is blank."""
    plain = [_plain(p) for p in passages]
    return F.when(plain[0] != "", F.sha2(F.concat_ws("\n", *plain), 256))


def parse_quotes(messages: DataFrame) -> DataFrame:
    """Replace ``text`` by the message's own text, and add ``key`` and ``quoted_key`` (what it answers).

    Null texts are empty. A message without text of its own, or without a quote, has a null key there.
    """
    lines = F.transform(F.split(F.coalesce("text", F.lit("")), r"\r?\n"), _read_line)
    cut = messages.withColumn("_lines", lines).select(
        *(c for c in messages.columns if c != "text"), *(_passage(F.col("_lines"), k).alias(name) for k, name in enumerate(("text", "_one", "_two"))),
    )
    return cut.withColumns({"text": F.trim(F.col("text"), F.lit(" \n")), "key": _key("text", "_one"), "quoted_key": _key("_one", "_two")}).drop("_one", "_two")


def link_replies(messages: DataFrame) -> DataFrame:
    """Add ``copy_of``, ``parent_id`` and ``unmatched`` (has a quote, but no parent) to parsed messages.

    Messages with the same text and quotes are copies of the one with the smallest ``message_id``. A
    reply's parent is the first message with all that it quotes, if that came before.
    """
    firsts = messages.filter("key IS NOT NULL").groupBy("key").agg(F.min("message_id").alias("first_id"))
    copies = messages.join(firsts, "key", "left").withColumn("copy_of", F.coalesce("first_id", "message_id")).drop("first_id")
    parents = firsts.select(F.col("key").alias("quoted_key"), F.col("first_id").alias("parent_id"))
    earlier = F.when(F.col("parent_id") < F.col("copy_of"), F.col("parent_id"))
    return copies.join(parents, "quoted_key", "left").withColumn("parent_id", earlier).withColumn("unmatched", F.expr("quoted_key IS NOT NULL AND parent_id IS NULL")).drop("key", "quoted_key")


def match_lines(replies: DataFrame, originals: DataFrame) -> DataFrame:
    """``copy_of`` and ``line_parent``, the earlier message that has most of the lines that a reply quotes.

    ``replies`` have their whole ``text``, ``originals`` their own. Each quoted line, and each two in a row,
    propose the latest message before the reply that has them; of equal ones the latest is the parent.
    """
    plain = lambda lines: F.filter(F.transform(lines, _plain), lambda line: line != "")
    runs = lambda lines: F.array_union(lines, F.transform(F.slice(lines, 2, F.size(lines)), lambda line, k: F.concat_ws("\n", lines[k], line)))
    read = F.filter(F.transform(F.split("text", r"\r?\n"), _read_line), lambda line: line["level"] == 1)
    quoted = replies.select(F.col("message_id").alias("copy_of"), plain(F.transform(read, lambda line: line["text"])).alias("quoted")).checkpoint()
    own = originals.select("message_id", plain(F.split("text", "\n")).alias("own"))
    asked = quoted.select(F.explode(runs(F.col("quoted"))).alias("line"), F.col("copy_of").alias("message_id"), F.lit(True).alias("asks"), F.lit(None).cast("long").alias("owner"))
    owners = own.select(F.explode(runs(F.col("own"))).alias("line"), "message_id", F.lit(False).alias("asks"), F.col("message_id").alias("owner"))
    uses = asked.union(owners.join(asked.select("line").distinct(), "line", "left_semi")).groupBy("line", "message_id").agg(F.max("asks").alias("asks"), F.max("owner").alias("owner")).checkpoint()
    last = uses.agg(F.max("message_id")).first()[0] or 0
    latest = segmented_scan(uses, ["line"], "message_id", [ScanSpec("latest", "owner", "max", inclusive=False)], last, chunk=1 << 14)
    proposed = latest.filter("asks AND latest IS NOT NULL").select(F.col("message_id").alias("copy_of"), F.col("latest").alias("message_id")).distinct()
    matched = F.size(F.array_intersect("quoted", "own"))
    best = proposed.join(quoted, "copy_of").join(own, "message_id").groupBy("copy_of").agg(F.max(F.struct(matched.alias("n"), "message_id")).alias("best"))
    return best.select("copy_of", F.col("best.message_id").alias("line_parent"))


def build_conversations(messages: DataFrame) -> DataFrame:
    """``conversation_id``, ``depth``, ``copy_of``, ``parent_id`` and own ``text`` of every message.

    ``messages`` has a unique ``message_id`` that grows with time from 0, ``text``, and any other columns, which
    stay unless they have the name of a result.
    A conversation is named by its first message; in the order of depth and id every message
    follows the one it answers. Pointers to ancestors double their reach each round, and only
    messages that haven't reached their first one take part.
    """
    results = {"message_id", "text", "conversation_id", "depth", "copy_of", "parent_id"}
    others = {c: f"_other_{c}" for c in messages.columns if c not in results}
    messages = messages.select("message_id", "text", *(F.col(f"`{c}`").alias(name) for c, name in others.items()))
    linked = link_replies(parse_quotes(messages).checkpoint()).checkpoint()
    unmatched = linked.filter("unmatched AND message_id = copy_of").select("message_id")
    if not unmatched.isEmpty():
        parents = match_lines(messages.select("message_id", "text").join(unmatched, "message_id", "left_semi"), linked.filter("message_id = copy_of")).checkpoint()
        linked = linked.join(parents, "copy_of", "left").withColumn("parent_id", F.coalesce("parent_id", "line_parent")).drop("line_parent")
    linked = linked.drop("unmatched")
    first = F.col("parent_id").isNull()
    chain = linked.filter("message_id = copy_of").select(
        F.col("message_id").alias("node"), F.coalesce("parent_id", "message_id").alias("up"), (~first).cast("long").alias("depth"), first.alias("done"),
    ).checkpoint()
    while not chain.filter("NOT done").isEmpty():
        above = chain.select(F.col("node").alias("up"), F.col("up").alias("further"), F.col("depth").alias("more"), F.col("done").alias("reached"))
        moved = chain.filter("NOT done").join(above, "up").select("node", F.col("further").alias("up"), (F.col("depth") + F.col("more")).alias("depth"), F.col("reached").alias("done"))
        chain = chain.filter("done").union(moved).checkpoint()
    roots = chain.select(F.col("node").alias("copy_of"), F.col("up").alias("conversation_id"), "depth")
    return linked.join(roots, "copy_of").withColumnsRenamed({name: c for c, name in others.items()})
