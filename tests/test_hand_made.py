"""Jobs over a small folder of tables made up here, each against a result written down by hand."""

import csv
import glob

import pytest
from fixtures import A, CATALOG, QUESTIONS, catalog, delivered, questions, site_records, tree, workbook

from plantsift import jobs
from plantsift.constants import CRITERIA
from plantsift.operators import profiles
from plantsift.sources import csv_io
from plantsift.sources.tables import SCHEMAS

NAMES = ["Boiler", "Conveyor", "Furnace", "Compressor", "Mixer", "Pump", "Generator", "Chiller", "Valve", "Fan", "Blower", "Heater", "Dryer",
         "Cooler", "Turbine", "Coolers", "Turbines"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    requests = [(1, None, "ABC", "Pump"), (2, None, "ABC", "Pump"), (3, None, "ABC", None), (4, None, "ABC", "Frobnicator")]
    # A tree that asks one question only, beside the default one.
    short = [("short", "question_1", "yes", "END"), ("short", "question_1", "no", "END")]
    turn = lambda session, seq, text: (session, seq, None, "message", text)
    turns = [turn(1, 0, "Cooler"), turn(1, 1, "yes"), turn(2, 0, "Dryer"), turn(3, 0, "Heater"), turn(3, 1, "no"), turn(3, 2, "late")]
    tables = {
        "site_records": site_records(spark).repartition(3), "group_catalog": catalog(spark),
        "workbook_files": delivered(spark, [("raw/d/X.xlsx", 1, workbook([["Fan", *A], [None, *A]])), ("raw/d/Y.xlsx", 1, workbook([]))]),
        "tree_edges": tree(spark).union(spark.createDataFrame(short, SCHEMAS["tree_edges"])),
        "tree_questions": questions(spark).union(spark.createDataFrame([("short", "question_1", "Only this?")], SCHEMAS["tree_questions"])),
        "assessment_requests": spark.createDataFrame(requests, SCHEMAS["assessment_requests"]),
        "name_aliases": spark.createDataFrame([("Freezer", "Cooling")], SCHEMAS["name_aliases"]),
        "chat_turns": spark.createDataFrame(turns, SCHEMAS["chat_turns"]),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return path


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_names_and_previews(spark, folder):
    assert sorted(r[0] for r in jobs.equipment_names(spark, folder).collect()) == sorted(NAMES)
    assert [r["equipment_name"] for r in jobs.preview_records(spark, folder, 3).collect()] == NAMES[:3]
    assert rows(jobs.name_list(spark, folder, size=15)) == [(0, ", ".join(NAMES[:15]), 15), (1, "Coolers, Turbines", 2)]


def test_catalogue_text(spark, folder):
    row = jobs.catalog_context(spark, folder).first()
    assert row["categories"] == "Air Handling, Cooling, Drying, Heating, Material Handling, Power Generation"
    assert row["context"].split("\n")[:2] == ["Air Handling: Fan, Blower", "Cooling: Chiller, Cooler"] and len(row["context"].split("\n")) == len(CATALOG)


def test_one_profile(spark, folder):
    # Cooling holds Chiller, Cooler and, filled from the row above it, Coolers; all three answered alike.
    assert [tuple(r) for r in jobs.profile_lookup(spark, folder, "Cooling").collect()] == [("Cooling", *[float(a == "Yes") for a in A])]
    assert jobs.profile_lookup(spark, folder, "cooling").count() == 0


def test_next_questions(spark, folder):
    found = {tuple(r) for r in jobs.next_question(spark, folder).collect()}
    texts = {q: t for _, q, t in QUESTIONS}
    assert ("default", None, None, "question_1", texts["question_1"]) in found
    assert ("default", "question_2", "yes", "question_3", texts["question_3"]) in found
    assert ("default", "question_4", "no", "question_end", "Questionary is done") in found
    assert ("short", "question_1", "yes", "question_end", "Questionary is done") in found and len(found) == 12


def test_stacked_tables(spark, folder):
    stacked = jobs.union_sites(spark, folder).collect()
    assert len(stacked) == len(NAMES) + 2
    assert sorted((r["source_path"], r["source_row"], r["equipment_name"]) for r in stacked if r["source_path"])[0] == ("raw/d/X.xlsx", 2, "Fan")
    assert sum(r["site_name"] is None for r in stacked) == 2


def test_prompts(spark, folder):
    found = {(r["kind"], r["input_key"]): r["prompt"] for r in jobs.build_prompts(spark, folder).collect()}
    assert set(found) == {("grouping", "0"), ("matching", "Pump"), ("matching", "Frobnicator")}
    assert f"Names: {', '.join(NAMES)}\n" in found["grouping", "0"]
    assert "Equipment: Pump\n" in found["matching", "Pump"] and "Cooling: Chiller, Cooler" in found["matching", "Pump"]


def test_exports(spark, folder, tmp_path):
    records = {r["source_row"]: r for r in jobs.records_csv_sink(spark, folder).where("source_file = 'ABC.xlsx'").collect()}
    assert len(records) == 15
    boiler, compressor = records[2], records[5]
    assert (boiler["equipment_name"], boiler["group_name"], [boiler[c] for c in CRITERIA]) == ("Boiler", "Heating", [int(a == "Yes") for a in A])
    assert (compressor["equipment_name"], compressor["group_name"], compressor["member"]) == ("Compressor", "Heating", "Furnace"), "filled from the row above"

    shares = profiles.build_profiles(site_records(spark), catalog(spark)).repartition(4)
    back = csv_io.profile_csv_sink(shares, str(tmp_path / "profiles")).collect()
    assert {r["group_name"]: r["criteria_1"] for r in back}["Heating"] == 0.75
    (file,) = glob.glob(str(tmp_path / "profiles" / "*.csv"))
    with open(file, newline="") as lines:
        header, *body = csv.reader(lines)
    assert header == ["equipment_group_name", *(f"Criteria {c}" for c in ["1", "2", "3", "4", "5", "6", "7", "8a", "8b"])]
    assert [line[0] for line in body] == sorted(g for g, _ in CATALOG), "one file in ascending order"


def test_other_trees(spark, folder):
    done = {r["session_id"]: (r["status"], r["group_name"], r["last_answer"], r["verdict"]) for r in jobs.custom_tree(spark, folder, "short").collect()}
    assert done[1] == ("done", "Cooling", "yes", True) and done[2][:2] == ("done", "Drying")
    asking = {r["session_id"]: r["status"] for r in jobs.replay_sessions(spark, folder).collect()}
    assert asking[1] == "asking" and asking[2] == "done"
    with pytest.raises(ValueError, match="no question tree"):
        jobs.custom_tree(spark, folder, "missing")


def test_profiles_of_matched_names(spark, folder):
    """Coolers and Turbines match Cooling and Power Generation by spelling; Compressor matches nothing and isn't filled."""
    found = {r["group_name"]: (r["criteria_1"], r["records"]) for r in jobs.build_profiles_classify(spark, folder).collect()}
    assert found["Cooling"] == (1.0, 3) and found["Power Generation"] == (0.0, 3) and found["Heating"] == (1.0, 3)


def test_profiles_of_workbooks(spark, folder):
    found = [tuple(r) for r in jobs.build_profiles_from_workbooks(spark, folder).collect()]
    assert found == [("Air Handling", *[float(a == "Yes") for a in A])]


def test_rejects_are_written_and_can_fail_the_run(spark, folder):
    assert jobs.validate_answers(spark, folder, strict=True).count() == 0
    from plantsift.operators import records
    broken = site_records(spark).limit(1).selectExpr("* except (criteria_2)", "'N/A' as criteria_2")
    path = jobs.fresh_dir(spark, "rejects")
    with pytest.raises(ValueError, match="criteria_2"):
        records.write_rejects(broken, path, strict=True)
    assert [r["value"] for r in spark.read.parquet(path).collect()] == ["N/A"]
