"""The profile build: site records and catalogue in, three CSV exports out.

Outputs under ``out_dir``, a new folder: ``records`` (enriched, filled, coded records),
``catalog`` and ``profiles`` as CSV; ``rejects`` (records with an invalid answer
after the fill), ``unmatched_names`` and, for workbook input, ``quarantine``
(undecodable files) as Parquet and ``stacked`` (all rows) as CSV.  ``records`` and
``stacked``, as long as the input, are gzipped.  The enriched table is written once and every
output is derived from that written copy, so the forward fill runs once and a
lost executor never forces it to be recomputed.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantsift.operators.profiles import enriched_records, profiles_from_enriched, unmatched_names
from plantsift.sources import csv_io
from plantsift.sources.tables import read_table
from plantsift.sources.workbooks import ingest_latest


def run_profile_build(records: DataFrame, catalog: DataFrame, out_dir: str) -> DataFrame:
    """Write every output of the profile build and return the profiles."""
    spark = records.sparkSession
    out = out_dir.rstrip("/")
    enriched_path = f"{out}/enriched"
    enriched_records(records, catalog).write.parquet(enriched_path)
    enriched = spark.read.parquet(enriched_path)

    rejects = enriched.where(~F.col("valid")).select(
        "source_file", "source_row", "equipment_name", "group_name", "raw_answers.*"
    )
    rejects.write.parquet(f"{out}/rejects")
    unmatched_names(records, catalog).write.parquet(f"{out}/unmatched_names")
    csv_io.records_csv_sink(enriched, f"{out}/records")
    csv_io.catalog_csv_sink(catalog, f"{out}/catalog")
    return csv_io.profile_csv_sink(profiles_from_enriched(enriched), f"{out}/profiles")


def run_profile_build_from_workbooks(files: DataFrame, catalog: DataFrame, out_dir: str) -> DataFrame:
    """The profile build over the latest readable version of every workbook."""
    out = out_dir.rstrip("/")
    stacked = ingest_latest(files, out)
    csv_io.write_csv(stacked, f"{out}/stacked", "gzip")
    return run_profile_build(stacked.drop("source_path"), catalog, out)


def main(argv: list[str] | None = None) -> None:
    """Command line: python -m plantsift.plans.profile_build IN_DIR OUT_DIR."""
    parser = argparse.ArgumentParser(description="Rebuild group profiles from site records.")
    parser.add_argument("input_dir", help="folder with site_records.parquet and group_catalog.parquet")
    parser.add_argument("output_dir", help="folder for the CSV exports")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("profile-build").getOrCreate()
    run_profile_build(
        read_table(spark, args.input_dir, "site_records"), read_table(spark, args.input_dir, "group_catalog"),
        args.output_dir,
    ).show(truncate=False)


if __name__ == "__main__":
    main()
