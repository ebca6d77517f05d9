"""The refresh of everything from the delivery folder: workbooks in, a catalogue and profiles out.

No catalogue is given: recorded names are grouped by spelling and aliases.  New workbooks are loaded into
the records table under ``state_dir``, which later runs go on with, so every workbook is read once; what a
run returns depends only on what the folder holds.  Exports go to a new folder for every run.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantsift.constants import CRITERIA
from plantsift.operators.clustering import cluster_names, label_groups, merged_groups
from plantsift.operators.profiles import profiles_from_enriched
from plantsift.plans.profile_build import run_profile_build
from plantsift.sources.tables import SCHEMAS
from plantsift.streaming.workbooks import ingest_folder, ingested_records


def run_delivery_refresh(spark: SparkSession, folder: str, aliases: DataFrame, state_dir: str, out_dir: str) -> DataFrame:
    """Load new workbooks of ``folder`` and write enriched records, catalogue, profiles, rejects and unmatched names.

    Returns one row per group: group_name, members and its shares, null when none of its rows is valid.
    """
    state, out = state_dir.rstrip("/"), out_dir.rstrip("/")
    no_catalog = spark.createDataFrame([], SCHEMAS["group_catalog"])
    ingest_folder(spark, folder, no_catalog, f"{state}/ingest", f"{state}/checkpoint")
    records = ingested_records(spark, f"{state}/ingest").drop("source_path")
    merged_groups(label_groups(records, aliases, cluster_names(records, aliases))).write.parquet(f"{out}/groups")
    groups = spark.read.parquet(f"{out}/groups")
    run_profile_build(records, groups, out)
    # From the enriched table rather than the exported text, which may alter unusual names.
    profiles = profiles_from_enriched(spark.read.parquet(f"{out}/enriched"))
    return groups.join(profiles, "group_name", "left").select("group_name", "members", *CRITERIA)


def main(argv: list[str] | None = None) -> None:
    """Command line: python -m plantsift.plans.delivery_refresh FOLDER STATE_DIR OUT_DIR [--aliases PARQUET]."""
    parser = argparse.ArgumentParser(description="Refresh catalogue and profiles from a delivery folder.")
    parser.add_argument("folder", help="delivery folder with raw/<day>/<workbook>.xlsx")
    parser.add_argument("state_dir", help="what earlier runs loaded; empty or missing at first")
    parser.add_argument("output_dir", help="new folder for the exports")
    parser.add_argument("--aliases", help="Parquet table of alias and group_name")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("delivery-refresh").getOrCreate()
    schema = SCHEMAS["name_aliases"]
    aliases = spark.read.schema(schema).parquet(args.aliases) if args.aliases else spark.createDataFrame([], schema)
    run_delivery_refresh(spark, args.folder, aliases, args.state_dir, args.output_dir).select("group_name", F.size("members"), *CRITERIA).show()


if __name__ == "__main__":
    main()
