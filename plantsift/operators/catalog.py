"""The group catalogue: members, duplicates and the prompt context text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_members(catalog: DataFrame) -> DataFrame:
    """One row per list element of every catalogue row: group_name, member.

    Repeats are kept; an empty or null list gives one row with a null member.
    """
    return catalog.select("group_name", F.explode_outer("members").alias("member"))


def member_lookup(catalog: DataFrame) -> DataFrame:
    """Catalogue entries usable for an exact name join (null members dropped)."""
    return explode_members(catalog).where(F.col("member").isNotNull())


def duplicate_members(catalog: DataFrame) -> DataFrame:
    """Members listed under two or more distinct group names.

    Columns: member, groups (sorted distinct group names), entries (list elements
    equal to the member across all rows).
    """
    return (
        member_lookup(catalog)
        .groupBy("member")
        .agg(
            F.array_sort(F.collect_set("group_name")).alias("groups"),
            F.count(F.lit(1)).alias("entries"),
        )
        .where(F.size("groups") >= 2)
    )


def catalog_context(catalog: DataFrame) -> DataFrame:
    """The catalogue as one prompt text block plus the list of group names.

    context: one line 'group: m1, m2' per catalogue row, ordered by group then line
    text, joined by newlines.  categories: distinct group names sorted, joined by
    ', '.  The catalogue is a small lookup table, so one row holds it whole.
    """
    lines = catalog.select(
        "group_name",
        F.concat(F.col("group_name"), F.lit(": "), F.array_join(F.coalesce("members", F.array()), ", ")).alias("line"),
    )
    return lines.agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("group_name", "line"))), lambda x: x["line"]),
            "\n",
        ).alias("context"),
        F.array_join(F.array_sort(F.collect_set("group_name")), ", ").alias("categories"),
    )


CATALOG_CONTEXT_SQL = """
SELECT string_agg(line, chr(10) ORDER BY group_name, line) AS context,
       (SELECT string_agg(DISTINCT group_name, ', ' ORDER BY group_name) FROM group_catalog) AS categories
FROM (SELECT group_name, group_name || ': ' || coalesce(array_to_string(members, ', '), '') AS line
      FROM group_catalog)
"""

EXPLODE_MEMBERS_SQL = """
SELECT group_name, m.member
FROM group_catalog
LEFT JOIN LATERAL (SELECT unnest(CASE WHEN len(members) > 0 THEN members ELSE [NULL] END) AS member) m ON true
"""

DUPLICATE_MEMBERS_SQL = """
SELECT member, list_sort(list(DISTINCT group_name)) AS groups, count(*) AS entries
FROM (SELECT group_name, unnest(members) AS member FROM group_catalog)
WHERE member IS NOT NULL
GROUP BY member
HAVING count(DISTINCT group_name) >= 2
"""
