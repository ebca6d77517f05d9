"""Assessment runs: reports for a table of requests and for recorded chat turns.

Both read their inputs with explicit schemas, keep failed items as error rows,
and write their reports as Parquet and as CSV with the display labels under a new
output folder.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantsift.functions.sizing import computed_once
from plantsift.operators import matching, sessions, trees
from plantsift.operators.profiles import build_profiles
from plantsift.sources import csv_io
from plantsift.sources.tables import read_table


def run_request_reports(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """One report row per request (done, asking or error), written as Parquet and as a
    CSV with the display labels."""
    profiles = computed_once(build_profiles(read_table(spark, data_dir, "site_records"), read_table(spark, data_dir, "group_catalog")))
    scored = matching.score_requests(
        read_table(spark, data_dir, "assessment_requests"), read_table(spark, data_dir, "group_catalog"),
        read_table(spark, data_dir, "name_aliases"), profiles,
    )
    reports = matching.assess_requests(scored)
    path = f"{out_dir.rstrip('/')}/request_reports"
    reports.write.parquet(path)
    written = spark.read.parquet(path)
    csv_io.report_csv_sink(written, f"{path}_csv")
    return written


def run_session_reports(spark: SparkSession, data_dir: str, out_dir: str, tree_id: str = "default") -> DataFrame:
    """One report per completed assessment of every session on ``tree_id``,
    written as Parquet and as a CSV with the display labels."""
    edges = read_table(spark, data_dir, "tree_edges")
    trees.assert_sound(edges, read_table(spark, data_dir, "tree_questions"), tree_id)
    turns = read_table(spark, data_dir, "chat_turns")
    catalog = read_table(spark, data_dir, "group_catalog")
    profiles = computed_once(build_profiles(read_table(spark, data_dir, "site_records"), catalog))
    facts = sessions.name_facts(turns, catalog, read_table(spark, data_dir, "name_aliases"), profiles)
    max_seq = int(turns.agg(F.max("seq")).first()[0] or 0)
    history = sessions.replay_history(turns, facts, trees.tree_states(edges, tree_id), max_seq)
    out = out_dir.rstrip("/")
    sessions.assessments(history, profiles).write.parquet(f"{out}/session_reports")
    reports = spark.read.parquet(f"{out}/session_reports")
    csv_io.report_csv_sink(reports, f"{out}/session_reports_csv")
    return reports


def main(argv: list[str] | None = None) -> None:
    """Command line: python -m plantsift.plans.assessments IN_DIR OUT_DIR [--tree ID]."""
    parser = argparse.ArgumentParser(description="Assess requests and chat sessions.")
    parser.add_argument("input_dir")
    parser.add_argument("output_dir")
    parser.add_argument("--tree", default="default")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("assessments").getOrCreate()
    run_request_reports(spark, args.input_dir, args.output_dir)
    run_session_reports(spark, args.input_dir, args.output_dir, args.tree).show(truncate=False)


if __name__ == "__main__":
    main()
