"""Per-group and per-name shares of Yes, and the majority gate on criterion 8a."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantsift.constants import CRITERIA, GATE_THRESHOLD
from plantsift.functions.answers import encode_answer
from plantsift.functions.scan import forward_fill_ordered
from plantsift.functions.sizing import bounded_broadcast
from plantsift.operators.catalog import member_lookup
from plantsift.operators.records import RECORD_KEYS, forward_fill, join_members, with_codes


def _shares(coded: DataFrame, key: str, with_count: bool = True) -> DataFrame:
    aggs = [F.avg(c).cast("double").alias(c) for c in CRITERIA]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("records"))
    return coded.groupBy(key).agg(*aggs)


def group_profiles(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Share of Yes per criterion per group over records whose name is a member.

    No filling: unmatched records are left out, and so is any record with an
    invalid criterion.  Repeated records and multiplied rows all count.
    """
    joined = join_members(records, catalog).where(F.col("group_name").isNotNull())
    return _shares(with_codes(joined).where("valid"), "group_name")


def profile_sums(records: DataFrame, catalog: DataFrame, key: str) -> DataFrame:
    """Per ``key`` and group: sums of the coded criteria and the rows behind them, by the rules
    of group_profiles.  Sums of parts add up, and can be taken back when a part is replaced."""
    coded = with_codes(join_members(records, catalog).where(F.col("group_name").isNotNull())).where("valid")
    return coded.groupBy(key, "group_name").agg(*[F.sum(c).alias(c) for c in CRITERIA], F.count(F.lit(1)).alias("records"))


def shares_of_sums() -> list[Column]:
    """The shares of Yes from columns as in profile_sums."""
    return [(F.col(c) / F.col("records")).cast("double").alias(c) for c in CRITERIA]


def name_profiles(records: DataFrame) -> DataFrame:
    """Share of Yes per criterion per raw equipment name (exact text)."""
    named = records.where(F.col("equipment_name").isNotNull())
    return _shares(with_codes(named).where("valid"), "equipment_name")


def unmatched_names(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Raw names equal to no catalogue member, with their record counts."""
    counts = (
        records.where(F.col("equipment_name").isNotNull())
        .groupBy("equipment_name")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    members = bounded_broadcast(member_lookup(catalog).select("member").distinct())
    return counts.join(members, counts["equipment_name"] == members["member"], "left_anti")


def enriched_records(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Records joined to members and forward filled (the original carry-forward
    behaviour: an unmatched record inherits the group of the row above), with the
    criteria coded and a ``valid`` flag; ``raw_answers`` are the texts of records that aren't valid."""
    filled = forward_fill(join_members(records, catalog))
    coded = with_codes(filled.withColumn("raw_answers", F.struct(*CRITERIA)))
    return coded.withColumn("raw_answers", F.when(~F.col("valid"), F.col("raw_answers")))


def profiles_from_enriched(enriched: DataFrame) -> DataFrame:
    """Shares per non-null group over valid enriched rows (no record count)."""
    kept = enriched.where(F.col("valid") & F.col("group_name").isNotNull())
    return _shares(kept, "group_name", with_count=False)


def build_profiles(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per-group shares after the member join and the forward fill.

    Equal to profiles_from_enriched(enriched_records(...)), but the fill moves only what the shares read: the
    last name that is a member, and the coded answers, packed into one number.  Answers are summed per name before names are joined to
    their groups, so a name that many groups list doesn't multiply the records.
    """
    entries = member_lookup(catalog).where(F.col("group_name").isNotNull())
    known = bounded_broadcast(entries.select("member").distinct())
    # An invalid answer stays a value, 2: it isn't filled, and its record doesn't count.  A missing one is 3.
    packed = F.lit(0)
    for c in CRITERIA:
        packed = packed * 4 + F.when(F.col(c).isNull(), F.lit(3)).otherwise(F.coalesce(encode_answer(F.col(c)), F.lit(2)))
    code = lambda k: F.shiftright("answers", 2 * (len(CRITERIA) - 1 - k)).bitwiseAND(3)
    answers = records.select(*RECORD_KEYS, "equipment_name", packed.alias("answers")).join(known, F.col("equipment_name") == F.col("member"), "left")
    filled = forward_fill_ordered(
        answers.select(*RECORD_KEYS, "member", "answers"), *RECORD_KEYS, ["member"], ["member", *CRITERIA],
        unpacked={"own": F.col("member").isNotNull()} | {c: F.when(code(k) < 3, code(k)).cast("byte") for k, c in enumerate(CRITERIA)},
    )
    valid = F.col("member").isNotNull()
    for c in CRITERIA:
        valid = valid & (F.col(c) < 2)
    sums = filled.where(valid).groupBy("member", "own").agg(*[F.sum(c).alias(c) for c in CRITERIA], F.count("*").alias("records"))
    # A member's record counts in each of its groups; one that inherits takes the last of them.
    groups = entries.withColumn("own", F.lit(True)).unionByName(
        entries.groupBy("member").agg(F.max("group_name").alias("group_name")).withColumn("own", F.lit(False))
    )
    totals = sums.join(groups, ["member", "own"]).groupBy("group_name").agg(*[F.sum(c).alias(c) for c in [*CRITERIA, "records"]])
    return totals.select("group_name", *shares_of_sums())


def majority_gate(profiles: DataFrame, threshold: float = GATE_THRESHOLD) -> DataFrame:
    """group_name, criteria_8a and gate = criteria_8a > threshold (strict)."""
    return profiles.select("group_name", "criteria_8a", (F.col("criteria_8a") > F.lit(threshold)).alias("gate"))


def profile_lookup(profiles: DataFrame, group: str) -> DataFrame:
    """The profile rows whose group_name equals ``group`` exactly."""
    return profiles.where(F.col("group_name") == F.lit(group))


_CODED = ", ".join(
    f"CASE WHEN {c} IN ('Yes', '1') THEN 1 WHEN {c} IN ('No', '0') THEN 0 END AS {c}" for c in CRITERIA
)
_VALID = " AND ".join(f"{c} IS NOT NULL" for c in CRITERIA)
_MEANS = ", ".join(f"avg({c})::DOUBLE AS {c}" for c in CRITERIA)

GROUP_PROFILES_SQL = f"""
WITH j AS (
  SELECT m.group_name, {_CODED}
  FROM site_records r
  JOIN (SELECT group_name, unnest(members) AS member FROM group_catalog) m ON r.equipment_name = m.member)
SELECT group_name, {_MEANS}, count(*) AS records FROM j WHERE {_VALID} GROUP BY group_name
"""

NAME_PROFILES_SQL = f"""
WITH j AS (SELECT equipment_name, {_CODED} FROM site_records WHERE equipment_name IS NOT NULL)
SELECT equipment_name, {_MEANS}, count(*) AS records FROM j WHERE {_VALID} GROUP BY equipment_name
"""

UNMATCHED_NAMES_SQL = """
SELECT equipment_name, count(*) AS records FROM site_records
WHERE equipment_name IS NOT NULL
  AND equipment_name NOT IN (SELECT m FROM (SELECT unnest(members) AS m FROM group_catalog) WHERE m IS NOT NULL)
GROUP BY equipment_name
"""

_FILL_COLS = ["record_id", "equipment_name", *CRITERIA, "site_name", "inspector_note", "group_name", "member"]

BUILD_PROFILES_SQL = (
    "WITH j AS (SELECT r.*, m.group_name, m.member FROM site_records r "
    "LEFT JOIN (SELECT group_name, unnest(members) AS member FROM group_catalog) m "
    "ON r.equipment_name = m.member), f AS (SELECT "
    + ", ".join(f"last_value({c} IGNORE NULLS) OVER w AS {c}" for c in _FILL_COLS)
    + " FROM j WINDOW w AS (ORDER BY source_file ASC NULLS FIRST, source_row ASC NULLS FIRST, "
    "group_name ASC NULLS FIRST, member ASC NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)), "
    f"c AS (SELECT group_name, {_CODED} FROM f) "
    f"SELECT group_name, {_MEANS} FROM c WHERE group_name IS NOT NULL AND {_VALID} GROUP BY group_name"
)

MAJORITY_GATE_SQL = (
    f"SELECT group_name, criteria_8a, criteria_8a > 0.5 AS gate FROM ({BUILD_PROFILES_SQL})"
)

PROFILE_LOOKUP_SQL = f"SELECT * FROM ({BUILD_PROFILES_SQL}) WHERE group_name = 'Fluid Transfer'"


def profiles_by_matching(records: DataFrame, catalog: DataFrame, aliases: DataFrame) -> dict[str, DataFrame]:
    """Shares per group where names equal to no member take the group that fuzzy
    name matching gives them (instead of the row above); no filling.

    Returns {"profiles": group_name, shares, records; "rejects": rows left out for
    an invalid answer}.
    """
    from plantsift.operators.matching import classify_distinct

    joined = join_members(records, catalog)
    names = (
        records.select("equipment_name").where(F.col("equipment_name").isNotNull()).distinct()
        .join(bounded_broadcast(member_lookup(catalog).select(F.col("member").alias("equipment_name"))),
              "equipment_name", "left_anti")
    )
    matched = classify_distinct(names, catalog, aliases).where(F.col("group_name").isNotNull()).select(
        F.col("equipment_name").alias("_name"), F.col("group_name").alias("_fuzzy")
    )
    fuzzy = bounded_broadcast(matched)
    assigned = joined.join(
        fuzzy, F.col("group_name").isNull() & (F.col("equipment_name") == F.col("_name")), "left"
    ).withColumn("group_name", F.coalesce(F.col("group_name"), F.col("_fuzzy")))
    kept = assigned.where(F.col("group_name").isNotNull()).drop("_name", "_fuzzy", "member")
    coded = with_codes(kept)
    return {
        "profiles": _shares(coded.where("valid"), "group_name"),
        "rejects": coded.where(~F.col("valid")).drop("valid"),
    }

RECORDS_CSV_SINK_SQL = (
    "WITH j AS (SELECT r.*, m.group_name, m.member FROM site_records r "
    "LEFT JOIN (SELECT group_name, unnest(members) AS member FROM group_catalog) m "
    "ON r.equipment_name = m.member), f AS (SELECT source_file, source_row, "
    + ", ".join(f"last_value({c} IGNORE NULLS) OVER w AS {c}" for c in _FILL_COLS)
    + " FROM j WINDOW w AS (ORDER BY source_file ASC NULLS FIRST, source_row ASC NULLS FIRST, "
    "group_name ASC NULLS FIRST, member ASC NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)), "
    f"c AS (SELECT source_file, source_row, record_id, equipment_name, {_CODED}, site_name, group_name, member FROM f) "
    "SELECT nullif(source_file, '') AS source_file, source_row, record_id, nullif(equipment_name, '') AS equipment_name, "
    + ", ".join(CRITERIA)
    + ", nullif(site_name, '') AS site_name, nullif(group_name, '') AS group_name, nullif(member, '') AS member "
    f"FROM c WHERE {_VALID}"
)
