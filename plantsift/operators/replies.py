"""Validation of recorded language-model replies, and what is built from them.

A reply is valid only if, after dropping one optional enclosing Markdown code
fence and outer white space, it is a single JSON object of the expected shape.
Parsing uses Spark's variant type, so JSON types are checked exactly (a score
given as a float or a boolean is not an integer) and a bad reply becomes an error
row instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantsift.functions.sizing import bounded_broadcast

NO_REPLY = "no_reply"
INVALID_REPLY = "invalid_reply"
NO_VALID_REPLY = "no_valid_reply"
UNKNOWN_GROUP = "unknown_group"

_FENCE = r"(?s)^```[^\n`]*\n(.*?)\n?```$"


def unwrap(reply: Column) -> Column:
    """The reply text without outer white space and one enclosing code fence."""
    stripped = F.regexp_replace(reply, r"(?U)^\s+|\s+$", "")
    inner = F.regexp_extract(stripped, _FENCE, 1)
    fenced = stripped.rlike(_FENCE)
    return F.when(fenced, F.regexp_replace(inner, r"(?U)^\s+|\s+$", "")).otherwise(stripped)


def _parse(reply: Column) -> Column:
    """The reply as a variant, or null unless it is one whole JSON value.

    The parser ends at the first complete value and ignores what follows. Inside a list
    that closes with a marker, anything after the value breaks the list or moves the marker.
    """
    marker = "end of the reply"
    listed = F.try_parse_json(F.concat(F.lit("["), unwrap(reply), F.lit(f',"{marker}"]')))
    closed = F.coalesce(F.try_variant_get(listed, "$[1]", "string") == marker, F.lit(False))
    return F.when(closed, F.try_variant_get(listed, "$[0]", "variant"))


def _type(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_object(v: Column) -> Column:
    return F.coalesce(_type(v).startswith("OBJECT"), F.lit(False))


def _is_string(v: Column) -> Column:
    return F.coalesce(_type(v) == "STRING", F.lit(False))


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def match_reply_columns(reply: Column) -> list[Column]:
    """group_name, new_equipment, score and error columns for a matching reply.

    Valid: string equipment_group_name and new_equipment, and classification_score
    absent (0), an integer, or a string of decimal digits, within 0..100.
    """
    v = _parse(reply)
    name = _field(v, "equipment_group_name")
    echo = _field(v, "new_equipment")
    score_v = _field(v, "classification_score")
    score_t = _type(score_v)
    score_text = F.try_variant_get(score_v, "$", "string")
    digits = F.when((score_t == "STRING") & score_text.rlike(r"\A[0-9]+\z"), score_text)
    score = F.coalesce(
        F.when(score_v.isNull(), F.lit(0).cast("decimal(38,0)")),
        F.when(score_t.isin("TINYINT", "SMALLINT", "INT", "BIGINT"),
               F.try_variant_get(score_v, "$", "decimal(38,0)")),
        F.when(digits.isNotNull(), digits.try_cast("decimal(38,0)")),
    )
    valid = (
        _is_object(v) & _is_string(name) & _is_string(echo)
        & score.isNotNull() & (score >= 0) & (score <= 100)
    )
    valid = F.coalesce(valid, F.lit(False))
    error = F.when(reply.isNull(), F.lit(NO_REPLY)).when(~valid, F.lit(INVALID_REPLY))
    return [
        F.when(valid, F.try_variant_get(name, "$", "string")).alias("group_name"),
        F.when(valid, F.try_variant_get(echo, "$", "string")).alias("new_equipment"),
        F.when(valid, score.cast("int")).alias("score"),
        error.alias("error"),
    ]


def parse_match_replies(replies: DataFrame) -> DataFrame:
    """reply_id, request_id, attempt, group_name, new_equipment, score, error."""
    return replies.select("reply_id", "request_id", "attempt", *match_reply_columns(F.col("reply")))


def parse_group_replies(replies: DataFrame) -> DataFrame:
    """One row per proposed group of every valid grouping reply; invalid replies
    give one error row.

    Valid: an object whose equipment_groups is a list of objects, each with a
    string equipment_group_name and a list of strings equipments.
    """
    v = _parse(F.col("reply"))
    groups = F.try_variant_get(v, "$.equipment_groups", "array<variant>")

    def entry_ok(e: Column) -> Column:
        members = F.try_variant_get(e, "$.equipments", "array<variant>")
        return (
            _is_object(e)
            & _is_string(_field(e, "equipment_group_name"))
            & members.isNotNull()
            & F.forall(members, lambda m: F.coalesce(_type(m) == "STRING", F.lit(False)))
        )

    valid = _is_object(v) & groups.isNotNull() & F.forall(groups, entry_ok)
    valid = F.coalesce(valid, F.lit(False))
    entries = F.when(valid, F.transform(groups, lambda e: F.struct(
        F.try_variant_get(e, "$.equipment_group_name", "string").alias("group_name"),
        F.transform(F.try_variant_get(e, "$.equipments", "array<variant>"),
                    lambda m: F.try_variant_get(m, "$", "string")).alias("members"),
    )))
    error = F.when(F.col("reply").isNull(), F.lit(NO_REPLY)).when(~valid, F.lit(INVALID_REPLY))
    parsed = replies.select("reply_id", "block_id", "attempt", entries.alias("_entries"), error.alias("error"))
    exploded = parsed.select(
        "reply_id", "block_id", "attempt", "error",
        F.posexplode_outer("_entries").alias("entry", "_e"),
    )
    return exploded.select(
        "reply_id", "block_id", "attempt",
        F.col("entry").cast("int").alias("entry"),
        F.col("_e.group_name").alias("group_name"),
        F.col("_e.members").alias("members"),
        "error",
    )


def model_matches(parsed: DataFrame, requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each request's group from its last valid matching reply (highest attempt,
    then highest reply_id); groups outside the catalogue are flagged."""
    best = (
        parsed.where(F.col("error").isNull())
        .groupBy("request_id")
        .agg(F.max_by(F.struct("group_name", "new_equipment", "score"), F.struct("attempt", "reply_id")).alias("b"))
    )
    groups = bounded_broadcast(
        catalog.select("group_name").where(F.col("group_name").isNotNull()).distinct().withColumn("_known", F.lit(True))
    )
    joined = (
        requests.select("request_id")
        .join(best, "request_id", "left")
        .select("request_id", F.col("b.group_name").alias("group_name"),
                F.col("b.new_equipment").alias("new_equipment"), F.col("b.score").alias("score"),
                F.col("b").isNotNull().alias("_has"))
        .join(groups, "group_name", "left")
    )
    return joined.select(
        "request_id", "group_name", "new_equipment", "score",
        F.when(~F.col("_has"), F.lit(NO_VALID_REPLY)).when(F.col("_known").isNull(), F.lit(UNKNOWN_GROUP)).alias(
            "error"
        ),
    )


def catalog_from_replies(parsed: DataFrame) -> DataFrame:
    """A catalogue from the last valid grouping reply of every name block, entries
    merged by exact group name: group_name, members (sorted distinct), blocks."""
    valid = parsed.where(F.col("error").isNull())
    last = valid.groupBy("block_id").agg(F.max(F.struct("attempt", "reply_id")).alias("k")).select(
        "block_id", F.col("k.reply_id").alias("reply_id")
    )
    entries = valid.join(last, ["block_id", "reply_id"]).where(F.col("entry").isNotNull())
    return (
        entries.select("group_name", "block_id", F.explode_outer("members").alias("member"))
        .groupBy("group_name")
        .agg(F.array_sort(F.collect_set("member")).alias("members"), F.countDistinct("block_id").alias("blocks"))
    )


def catalog_problems(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Names that a proposed catalogue leaves out, invents or lists under several groups:
    equipment_name, problem, groups (sorted) and records.  Names are compared exactly."""
    listed = catalog.select("group_name", F.explode("members").alias("equipment_name")).groupBy("equipment_name").agg(
        F.array_sort(F.collect_set("group_name")).alias("groups")
    )
    recorded = records.where(F.col("equipment_name").isNotNull()).groupBy("equipment_name").agg(
        F.count(F.lit(1)).alias("records")
    )
    problems = F.array_compact(F.array(
        F.when(F.col("groups").isNull(), "left_out"),
        F.when(F.col("records").isNull(), "invented"),
        F.when(F.size("groups") > 1, "several_groups"),
    ))
    return listed.join(recorded, "equipment_name", "full").select(
        "equipment_name", F.explode(problems).alias("problem"),
        F.coalesce("groups", F.array().cast("array<string>")).alias("groups"),
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
    )


PARSE_MATCH_REPLIES_SQL = r"""
WITH s AS (
  SELECT reply_id, request_id, attempt, reply,
         regexp_replace(reply, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') AS stripped
  FROM match_replies),
u AS (
  SELECT *, CASE WHEN regexp_matches(stripped, '(?s)^```[^\n`]*\n(.*?)\n?```$')
                 THEN regexp_replace(regexp_extract(stripped, '(?s)^```[^\n`]*\n(.*?)\n?```$', 1),
                                     '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g')
                 ELSE stripped END AS body
  FROM s),
j AS (
  SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM u),
t AS (
  SELECT *, json_type(doc) AS t_doc,
         json_type(doc, '$.equipment_group_name') AS t_name,
         json_type(doc, '$.new_equipment') AS t_echo,
         json_type(doc, '$.classification_score') AS t_score,
         json_extract_string(doc, '$.classification_score') AS s_text
  FROM j),
v AS (
  SELECT *, CASE WHEN t_score IS NULL THEN 0
                 WHEN t_score IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(s_text AS HUGEINT)
                 WHEN t_score = 'VARCHAR' AND regexp_full_match(s_text, '[0-9]+') THEN TRY_CAST(s_text AS HUGEINT)
            END AS score_v
  FROM t),
w AS (
  SELECT *, coalesce(t_doc = 'OBJECT' AND t_name = 'VARCHAR' AND t_echo = 'VARCHAR'
                     AND score_v BETWEEN 0 AND 100, false) AS ok
  FROM v)
SELECT reply_id, request_id, attempt,
       CASE WHEN ok THEN json_extract_string(doc, '$.equipment_group_name') END AS group_name,
       CASE WHEN ok THEN json_extract_string(doc, '$.new_equipment') END AS new_equipment,
       CASE WHEN ok THEN score_v::INT END AS score,
       CASE WHEN reply IS NULL THEN 'no_reply' WHEN NOT ok THEN 'invalid_reply' END AS error
FROM w
"""

MODEL_MATCHES_SQL = (
    "WITH p AS (" + PARSE_MATCH_REPLIES_SQL + "), "
    "best AS (SELECT request_id, arg_max({'g': group_name, 'e': new_equipment, 's': score}, "
    "{'a': attempt, 'r': reply_id}) AS b FROM p WHERE error IS NULL GROUP BY request_id) "
    "SELECT q.request_id, b.g AS group_name, b.e AS new_equipment, b.s AS score, "
    "CASE WHEN b IS NULL THEN 'no_valid_reply' "
    "WHEN b.g NOT IN (SELECT group_name FROM group_catalog WHERE group_name IS NOT NULL) THEN 'unknown_group' END "
    "AS error FROM assessment_requests q LEFT JOIN best ON best.request_id = q.request_id"
)


PARSE_GROUP_REPLIES_SQL = r"""
WITH s AS (
  SELECT reply_id, block_id, attempt, reply,
         regexp_replace(reply, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') AS stripped
  FROM group_replies),
u AS (
  SELECT *, CASE WHEN regexp_matches(stripped, '(?s)^```[^\n`]*\n(.*?)\n?```$')
                 THEN regexp_replace(regexp_extract(stripped, '(?s)^```[^\n`]*\n(.*?)\n?```$', 1), '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g')
                 ELSE stripped END AS body
  FROM s),
j AS (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM u),
g AS (
  SELECT *, CASE WHEN json_type(doc) = 'OBJECT' AND json_type(doc, '$.equipment_groups') = 'ARRAY'
                 THEN json_extract(doc, '$.equipment_groups[*]') END AS arr
  FROM j),
v AS (
  SELECT *, coalesce(arr IS NOT NULL AND coalesce(list_bool_and(list_transform(arr, lambda e:
              json_type(e) = 'OBJECT' AND coalesce(json_type(e, '$.equipment_group_name') = 'VARCHAR', false)
              AND coalesce(json_type(e, '$.equipments') = 'ARRAY', false)
              AND coalesce(list_bool_and(list_transform(json_extract(e, '$.equipments[*]'),
                                                        lambda m: json_type(m) = 'VARCHAR')), true))), true), false) AS ok
  FROM g),
entries AS (
  SELECT reply_id, block_id, attempt, i::INT AS entry,
         json_extract_string(arr[i + 1], '$.equipment_group_name') AS group_name,
         list_transform(json_extract(arr[i + 1], '$.equipments[*]'), lambda m: json_extract_string(m, '$')) AS members,
         NULL::VARCHAR AS error
  FROM (SELECT *, unnest(range(len(arr))) AS i FROM v WHERE ok AND len(arr) > 0))
SELECT * FROM entries
UNION ALL
SELECT reply_id, block_id, attempt, NULL::INT, NULL::VARCHAR, NULL::VARCHAR[],
       CASE WHEN ok THEN NULL WHEN reply IS NULL THEN 'no_reply' ELSE 'invalid_reply' END
FROM v WHERE NOT ok OR len(arr) = 0
"""

CATALOG_FROM_REPLIES_SQL = (
    "WITH p AS (" + PARSE_GROUP_REPLIES_SQL + "), v AS (SELECT * FROM p WHERE error IS NULL), "
    "last AS (SELECT block_id, arg_max(reply_id, {'a': attempt, 'r': reply_id}) AS reply_id FROM v GROUP BY block_id), "
    "e AS (SELECT v.* FROM v JOIN last USING (block_id, reply_id) WHERE v.entry IS NOT NULL) "
    "SELECT group_name, list_sort(list_distinct(flatten(list(members)))) AS members, "
    "count(DISTINCT block_id) AS blocks FROM e GROUP BY group_name"
)
