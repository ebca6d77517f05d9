from pathlib import Path

import pytest
from pyspark.sql import functions as F

from conftest import duckdb_rows, rows_of
from fixtures import CARRY_FORWARD_SHARE, catalog, site_records
from plantsift import jobs
from plantsift.operators import catalog as cat
from plantsift.operators import profiles, records
from plantsift.sources import csv_io


def test_carry_forward_profiles_match_the_original_shares(spark):
    got = {r["group_name"]: r["criteria_1"] for r in profiles.build_profiles(site_records(spark), catalog(spark)).collect()}
    assert got == pytest.approx(CARRY_FORWARD_SHARE)


def test_gate_is_strict(spark):
    prof = profiles.build_profiles(site_records(spark), catalog(spark))
    gates = {r["group_name"]: r["gate"] for r in profiles.majority_gate(prof).collect()}
    assert gates["Air Handling"] is False and gates["Material Handling"] is False
    assert gates["Heating"] is True and gates["Cooling"] is True


def test_exact_member_profiles_leave_unmatched_rows_out(spark):
    got = {r["group_name"]: (r["criteria_1"], r["records"])
           for r in profiles.group_profiles(site_records(spark), catalog(spark)).collect()}
    assert got["Heating"] == (1.0, 3)
    assert got["Power Generation"] == (0.0, 2)


def test_fill_uses_every_level_of_the_chunked_scan(spark, data_root):
    data = f"{data_root}/odd"
    joined = records.join_members(jobs._records(spark, data), jobs._catalog(spark, data))
    small_chunks = records.forward_fill(joined, bucket_rows=3)
    assert rows_of(small_chunks) == duckdb_rows(data, records.FORWARD_FILL_SQL)


def test_fill_keeps_no_copy_of_the_rows(spark):
    kept = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    before = set(kept.iterdir())
    records.forward_fill(records.join_members(site_records(spark), catalog(spark))).collect()
    assert set(kept.iterdir()) == before


def test_fill_and_shares_read_one_shuffle_of_the_rows(spark):
    """Made-up answers: other texts and a missing one come through the fill as they are."""
    odd = site_records(spark).withColumn("criteria_1", F.expr("CASE record_id WHEN 2 THEN ' yes' WHEN 3 THEN NULL WHEN 5 THEN '' WHEN 6 THEN '0' ELSE 'Yes' END"))
    filled = records.forward_fill(records.join_members(odd, catalog(spark)))
    found = {r.source_row: r.criteria_1 for r in filled.collect() if r.source_file == "ABC.xlsx"}
    assert [found[k] for k in range(2, 8)] == ["Yes", " yes", " yes", "Yes", "", "0"]
    shares = profiles.build_profiles(odd, catalog(spark))
    shares.collect()
    for used in (filled, shares):
        assert "ReusedExchange" in used._jdf.queryExecution().executedPlan().toString()


def test_exported_records_are_compressed_and_read_back(spark, tmp_path):
    enriched = profiles.enriched_records(site_records(spark), catalog(spark))
    back = csv_io.records_csv_sink(enriched, str(tmp_path / "records"))
    assert rows_of(back) == rows_of(enriched.where("valid").select(*back.columns))
    parts = [p.name for p in (tmp_path / "records").glob("part-*")]
    assert parts and all(name.endswith(".csv.gz") for name in parts)


def test_raw_answers_are_kept_for_rejects_only(spark):
    """One answer is made up to be invalid."""
    odd = site_records(spark).withColumn("criteria_1", F.when(F.col("record_id") == 2, "maybe").otherwise("Yes"))
    enriched = profiles.enriched_records(odd, catalog(spark)).collect()
    assert any(r.raw_answers for r in enriched)
    assert all((r.raw_answers is None) == r.valid for r in enriched)
    assert {r.raw_answers.criteria_1 for r in enriched if not r.valid} == {"maybe"}


def test_names_of_several_groups_count_in_each_without_multiplying_records(spark):
    several = catalog(spark).unionByName(catalog(spark).withColumn("group_name", F.concat(F.lit("Other "), "group_name")))
    expected = profiles.profiles_from_enriched(profiles.enriched_records(site_records(spark), several))
    got = profiles.build_profiles(site_records(spark), several)
    assert rows_of(got) == rows_of(expected)


@pytest.mark.parametrize("name,sql", [
    ("group_profiles", profiles.GROUP_PROFILES_SQL),
    ("name_profiles", profiles.NAME_PROFILES_SQL),
    ("unmatched_names", profiles.UNMATCHED_NAMES_SQL),
    ("build_profiles_run", profiles.BUILD_PROFILES_SQL),
    ("majority_gate", profiles.MAJORITY_GATE_SQL),
    ("profile_lookup", profiles.PROFILE_LOOKUP_SQL),
    ("encode_answers", records.ENCODE_ANSWERS_SQL),
    ("validate_answers", records.VALIDATE_ANSWERS_SQL),
    ("attach_groups", records.ATTACH_GROUPS_SQL),
    ("forward_fill", records.FORWARD_FILL_SQL),
    ("explode_members", cat.EXPLODE_MEMBERS_SQL),
    ("duplicate_members", cat.DUPLICATE_MEMBERS_SQL),
    ("catalog_context", cat.CATALOG_CONTEXT_SQL),
])
def test_jobs_agree_with_sql(spark, data_root, name, sql):
    for folder in ("sf0.001", "odd"):
        data = f"{data_root}/{folder}"
        assert rows_of(getattr(jobs, name)(spark, data)) == duckdb_rows(data, sql), folder


def test_validate_answers_can_fail_the_run(spark):
    # Made-up record with an invalid answer.
    recs = site_records(spark).limit(1).withColumn("criteria_2", __import__("pyspark.sql.functions", fromlist=["lit"]).lit("N/A"))
    with pytest.raises(ValueError):
        records.assert_no_rejects(records.validate_answers(recs))
