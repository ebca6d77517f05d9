"""CSV exports of the profile build and the loaders that read them back.

Writers keep leading and trailing spaces and quote with doubled quotes, so every
non-empty text reads back unchanged; readers always declare their schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantsift.constants import (
    CRITERIA,
    CRITERIA_LABELS,
    GROUP_LABEL,
    MEMBERS_LABEL,
    REPORT_GROUP_LABEL,
    REPORT_NAME_LABEL,
)

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

RECORDS_CSV_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("source_row", T.LongType()),
        T.StructField("record_id", T.LongType()),
        T.StructField("equipment_name", T.StringType()),
        *[T.StructField(c, T.IntegerType()) for c in CRITERIA],
        T.StructField("site_name", T.StringType()),
        T.StructField("group_name", T.StringType()),
        T.StructField("member", T.StringType()),
    ]
)

CATALOG_CSV_SCHEMA = T.StructType(
    [T.StructField(GROUP_LABEL, T.StringType()), T.StructField(MEMBERS_LABEL, T.StringType())]
)

PROFILE_CSV_SCHEMA = T.StructType(
    [T.StructField(GROUP_LABEL, T.StringType())] + [T.StructField(lbl, T.DoubleType()) for lbl in CRITERIA_LABELS]
)


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write ``df`` as CSV with a header into the new folder ``path``; an existing one is an error.

    Tables as long as the site records are written with ``gzip``, which readers of CSV files recognise by the name.
    """
    df.write.options(**_CSV_OPTIONS, compression=compression).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.options(**_CSV_OPTIONS, multiLine="true").schema(schema).csv(path)


# -- assessment reports --------------------------------------------------------


def display_report(reports: DataFrame) -> DataFrame:
    """Final reports with the exported display labels: the group, the nine
    criteria and the equipment name, in that order (11 columns)."""
    return reports.select(
        F.col("group_name").alias(REPORT_GROUP_LABEL),
        *[F.col(c).alias(lbl) for c, lbl in zip(CRITERIA, CRITERIA_LABELS)],
        F.col("equipment_name").alias(REPORT_NAME_LABEL),
    )


def report_csv_sink(reports: DataFrame, path: str) -> None:
    """Write final reports as CSV with the display labels."""
    write_csv(display_report(reports), path)


# -- enriched records ----------------------------------------------------------


def records_csv_sink(enriched: DataFrame, path: str) -> DataFrame:
    """Write the coded, valid enriched records as gzipped CSV and return them read back."""
    rows = enriched.where("valid").select(*RECORDS_CSV_SCHEMA.fieldNames())
    write_csv(rows, path, "gzip")
    return read_csv(enriched.sparkSession, path, RECORDS_CSV_SCHEMA)


# -- catalogue -----------------------------------------------------------------


def members_text(members: F.Column) -> F.Column:
    """A member list as a list literal: ['a', 'b'], or [] when empty."""
    quoted = F.transform(members, lambda m: F.concat(F.lit("'"), m, F.lit("'")))
    return F.when(members.isNotNull(), F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]")))


def parse_members(text: F.Column) -> F.Column:
    """Inverse of members_text: '[]' gives an empty list, quotes are removed."""
    inner = F.regexp_extract(text, r"(?s)^\['(.*)'\]$", 1)
    return (
        F.when(text.isNull(), F.lit(None).cast("array<string>"))
        .when(text == "[]", F.array().cast("array<string>"))
        .otherwise(F.split(inner, "', '"))
    )


def catalog_csv_sink(catalog: DataFrame, path: str) -> DataFrame:
    """Write the catalogue with one list-literal cell per row; return it read back
    as group_name, members_text."""
    out = catalog.select(F.col("group_name").alias(GROUP_LABEL), members_text(F.col("members")).alias(MEMBERS_LABEL))
    write_csv(out, path)
    back = read_csv(catalog.sparkSession, path, CATALOG_CSV_SCHEMA)
    return back.select(F.col(GROUP_LABEL).alias("group_name"), F.col(MEMBERS_LABEL).alias("members_text"))


def catalog_csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """Load a catalogue CSV and parse its list literals: group_name, members."""
    back = read_csv(spark, path, CATALOG_CSV_SCHEMA)
    return back.select(F.col(GROUP_LABEL).alias("group_name"), parse_members(F.col(MEMBERS_LABEL)).alias("members"))


# -- profiles ------------------------------------------------------------------


def profile_csv_sink(profiles: DataFrame, path: str) -> DataFrame:
    """Write the profiles as one CSV file in ascending group order with the display
    header; return them read back in file order."""
    out = profiles.select(
        F.col("group_name").alias(GROUP_LABEL), *[F.col(c).alias(lbl) for c, lbl in zip(CRITERIA, CRITERIA_LABELS)]
    )
    # Profiles hold one row per group, so a single ordered file is small.
    write_csv(out.repartition(1).sortWithinPartitions(GROUP_LABEL), path)
    return profile_csv_scan(profiles.sparkSession, path)


def profile_csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """Load a profiles CSV with its explicit schema."""
    back = read_csv(spark, path, PROFILE_CSV_SCHEMA)
    return back.select(
        F.col(GROUP_LABEL).alias("group_name"), *[F.col(lbl).alias(c) for c, lbl in zip(CRITERIA, CRITERIA_LABELS)]
    )


CATALOG_CSV_SINK_SQL = """
SELECT group_name,
       CASE WHEN members IS NULL THEN NULL
            ELSE '[' || array_to_string(list_transform(members, lambda m: '''' || m || ''''), ', ') || ']' END
         AS members_text
FROM group_catalog
"""

CATALOG_CSV_SCAN_SQL = "SELECT group_name, members FROM group_catalog"
