"""Site records: names, answer coding, rejects, the member join and the fill."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantsift.constants import CRITERIA
from plantsift.functions.answers import encode_answer
from plantsift.functions.scan import forward_fill_ordered
from plantsift.functions.sizing import bounded_broadcast
from plantsift.operators.catalog import member_lookup

RECORD_KEYS = ["source_file", "source_row"]
_ANSWERS = ["Yes", "No", "1", "0"]
_CHANGING = ["source_row", "record_id", "equipment_name", "group_name", "inspector_note"]


def equipment_names(records: DataFrame) -> DataFrame:
    """The equipment_name column as stored, nulls and repeats kept."""
    return records.select("equipment_name")


def preview_records(records: DataFrame, n: int = 2) -> DataFrame:
    """The first ``n`` records in (source_file, source_row) order."""
    return records.orderBy("source_file", "source_row").limit(n)


def encode_answers(records: DataFrame) -> DataFrame:
    """Criteria coded 1 (exactly 'Yes' or '1'), 0 ('No' or '0') or null otherwise."""
    return records.select(*RECORD_KEYS, *[encode_answer(F.col(c)).alias(c) for c in CRITERIA])


def with_codes(df: DataFrame) -> DataFrame:
    """Replace the nine criteria by their codes and add ``valid`` (no null code)."""
    coded = df.withColumns({c: encode_answer(F.col(c)) for c in CRITERIA})
    valid = F.lit(True)
    for c in CRITERIA:
        valid = valid & F.col(c).isNotNull()
    return coded.withColumn("valid", valid)


def validate_answers(records: DataFrame) -> DataFrame:
    """One reject row per invalid criterion value: source_file, source_row,
    criterion (column name) and value (the stored text)."""
    long = records.select(*RECORD_KEYS, *CRITERIA).unpivot(RECORD_KEYS, CRITERIA, "criterion", "value")
    return long.where(encode_answer(F.col("value")).isNull())


def assert_no_rejects(rejects: DataFrame) -> None:
    """Fail the run when any reject exists (for strict builds)."""
    first = rejects.limit(1).collect()
    if first:
        r = first[0]
        raise ValueError(
            f"invalid answer {r['value']!r} in {r['criterion']} at {r['source_file']} row {r['source_row']}"
        )


def write_rejects(records: DataFrame, path: str, strict: bool = False) -> DataFrame:
    """Write the rejects table to the new folder ``path`` and return it; with ``strict``, fail when it has a row."""
    validate_answers(records).write.parquet(path)
    rejects = records.sparkSession.read.parquet(path)
    if strict:
        assert_no_rejects(rejects)
    return rejects


def join_members(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left join of records to catalogue members on the exact name.

    A record matching k member entries gives k rows; unmatched records keep one row
    with null group_name and member.  The member list is a lookup table and is
    broadcast after a size check, so hot names never meet in one shuffle task.
    """
    members = bounded_broadcast(member_lookup(catalog))
    return records.join(members, records["equipment_name"] == members["member"], "left")


def attach_groups(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Records with their catalogue group: source_file, source_row, equipment_name,
    group_name, member."""
    return join_members(records.select(*RECORD_KEYS, "equipment_name"), catalog).select(
        *RECORD_KEYS, "equipment_name", "group_name", "member"
    )


def forward_fill(joined: DataFrame, bucket_rows: int = 4096) -> DataFrame:
    """Fill every null cell from the nearest earlier non-null cell of its column.

    The order is source_file, source_row, group_name, member (ascending, nulls
    first) over the whole table, across files and sites.
    """
    fill_cols = [c for c in joined.columns if c not in RECORD_KEYS]
    # The answers move as one number with a digit each; only records with another text keep their texts beside it.
    packed, other = F.lit(0), F.lit(False)
    for c in CRITERIA:
        digit = F.when(F.col(c).isNull(), F.lit(0))
        for k, text in enumerate(_ANSWERS, 1):
            digit = digit.when(F.col(c) == text, F.lit(k))
        packed = packed * 8 + digit.otherwise(F.lit(7))
        other = other | (F.col(c).isNotNull() & ~F.col(c).isin(*_ANSWERS))
    # A member is nearly always the name itself.  Columns that change from row to row stand together, which compresses best.
    own = F.col("member").eqNullSafe(F.col("equipment_name"))
    narrow = joined.select(
        *[c for c in joined.columns if c not in (*CRITERIA, *_CHANGING, "member")],
        own.alias("_own"), F.when(~own, F.col("member")).alias("_member"), F.when(other, F.array(*CRITERIA)).alias("_texts"),
        packed.alias("_answers"), *[c for c in _CHANGING if c in joined.columns],
    )

    def answer(k: int) -> Column:
        digit = F.shiftright("_answers", 3 * (len(CRITERIA) - 1 - k)).bitwiseAND(7)
        return F.when(digit == 7, F.col("_texts")[k]).when(digit > 0, F.element_at(F.lit(_ANSWERS), digit))

    return forward_fill_ordered(
        narrow, "source_file", "source_row", ["group_name", "member"], fill_cols, bucket_rows,
        unpacked={"member": F.when(F.col("_own"), F.col("equipment_name")).otherwise(F.col("_member"))}
        | {c: answer(k) for k, c in enumerate(CRITERIA)},
    ).select(*joined.columns)


def union_sites(scanned: DataFrame, decoded: DataFrame) -> DataFrame:
    """Stack two record tables by column name, keeping every row of both."""
    return scanned.unionByName(decoded, allowMissingColumns=True)


ENCODE_ANSWERS_SQL = (
    "SELECT source_file, source_row, "
    + ", ".join(
        f"CASE WHEN {c} IN ('Yes', '1') THEN 1 WHEN {c} IN ('No', '0') THEN 0 END AS {c}" for c in CRITERIA
    )
    + " FROM site_records"
)

VALIDATE_ANSWERS_SQL = " UNION ALL ".join(
    f"SELECT source_file, source_row, '{c}' AS criterion, {c} AS value FROM site_records "
    f"WHERE {c} IS NULL OR {c} NOT IN ('Yes', 'No', '1', '0')"
    for c in CRITERIA
)

ATTACH_GROUPS_SQL = """
SELECT r.source_file, r.source_row, r.equipment_name, m.group_name, m.member
FROM site_records r
LEFT JOIN (SELECT group_name, unnest(members) AS member FROM group_catalog) m
  ON r.equipment_name = m.member
"""

EQUIPMENT_NAMES_SQL = "SELECT equipment_name FROM site_records"

FORWARD_FILL_SQL = (
    "WITH j AS (SELECT r.*, m.group_name, m.member FROM site_records r "
    "LEFT JOIN (SELECT group_name, unnest(members) AS member FROM group_catalog) m "
    "ON r.equipment_name = m.member) SELECT source_file, source_row, "
    + ", ".join(
        f"last_value({c} IGNORE NULLS) OVER w AS {c}"
        for c in ["record_id", "equipment_name", *CRITERIA, "site_name", "inspector_note", "group_name", "member"]
    )
    + " FROM j WINDOW w AS (ORDER BY source_file ASC NULLS FIRST, source_row ASC NULLS FIRST, "
    "group_name ASC NULLS FIRST, member ASC NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
)

PREVIEW_RECORDS_SQL = "SELECT * FROM site_records ORDER BY source_file, source_row LIMIT 2"
