"""Requests and conversations from a small made-up folder of tables to routes, reports and verdicts."""

from datetime import datetime, timedelta

import fixtures
import pytest
from conftest import rows_of

from plantsift import jobs
from plantsift.plans import assessments
from plantsift.sources.tables import SCHEMAS

# Shares on 8a: Cooling 1.0, Heating 0.75, Air Handling exactly 0.5, Drying 0.0; Storage has no records.
REQUESTS = [(1, "Chiller"), (2, "Fan"), (3, " DRYER "), (4, "Water Tank"), (5, None), (6, "Silo"), (7, "water tank")]
READ, RESET = object(), object()
CHATS = {
    1: [READ, "Chiller", READ, "yes", "no", "yes", READ],
    2: ["Fan", READ],
    3: ["Boiler", "maybe", "Dryer"],
    4: ["Cooler", "no", "no", RESET, "Heater", "no", "yes", "yes", "no"],
    5: ["Cooler", "yes"],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    start = datetime(2024, 1, 1)
    turns = [
        (session, seq, start + timedelta(minutes=seq), "read" if turn is READ else "reset" if turn is RESET else "message",
         None if turn is READ or turn is RESET else turn)
        for session, chat in CHATS.items() for seq, turn in enumerate(chat)
    ]
    tables = {
        "site_records": fixtures.site_records(spark),
        "group_catalog": fixtures.catalog(spark, [("Storage", ["Silo"])]),
        "name_aliases": fixtures.aliases(spark),
        "tree_edges": fixtures.tree(spark),
        "tree_questions": fixtures.questions(spark),
        "assessment_requests": spark.createDataFrame([(k, start, "ABC", name) for k, name in REQUESTS], SCHEMAS["assessment_requests"]),
        "chat_turns": spark.createDataFrame(turns, SCHEMAS["chat_turns"]),
    }
    for name, table in tables.items():
        table.write.parquet(f"{path}/{name}.parquet")
    return path


def picked(df, *columns):
    return rows_of(df.select(*columns))


def test_requests_are_routed_by_a_strict_majority(spark, folder):
    assert rows_of(jobs.gate_routing(spark, folder)) == [
        (1, "Cooling", True, "questions"), (2, "Air Handling", False, "verdict"), (3, "Drying", False, "verdict"),
        (4, None, None, "error"), (5, None, None, "error"), (6, "Storage", None, "error"), (7, None, None, "error"),
    ]
    columns = ("request_id", "equipment_name", "status", "question_id", "criteria_1", "criteria_8a", "criteria_8b", "error")
    assert picked(jobs.assess_requests(spark, folder), *columns) == [
        (1, "Chiller", "asking", "question_1", 1.0, True, None, None),
        (2, "Fan", "done", None, 0.5, False, False, None),
        (3, " DRYER ", "done", None, 0.0, False, False, None),
        (4, "Water Tank", "error", None, None, None, None, "unknown_equipment"),
        (5, None, "error", None, None, None, None, "unknown_equipment"),
        (6, "Silo", "error", None, None, None, None, "no_profile"),
        (7, "water tank", "error", None, None, None, None, "unknown_equipment"),
    ]
    assert picked(jobs.unknown_request_names(spark, folder), "equipment_name", "requests") == [("Water Tank", 1), ("water tank", 1)]


def test_conversations_end_in_reports(spark, folder):
    assert rows_of(jobs.questionnaire_done(spark, folder)) == [(1, True), (2, False), (3, False), (4, True), (5, False)]
    assert picked(jobs.final_report(spark, folder), "session_id", "equipment_name", "criteria_1", "criteria_8a", "criteria_8b") == [
        (1, "Chiller", 1.0, True, True), (2, "Fan", 0.5, False, False), (3, "Dryer", 0.0, False, False), (4, "Heater", 0.75, True, False),
    ]
    assert picked(jobs.assess_sessions(spark, folder), "session_id", "epoch", "equipment_name", "criteria_8a", "criteria_8b") == [
        (1, 0, "Chiller", True, True), (2, 0, "Fan", False, False), (3, 1, "Dryer", False, False),
        (4, 0, "Cooler", True, False), (4, 1, "Heater", True, False),
    ]
    assert rows_of(jobs.last_answer(spark, folder)) == [(1, 0, "yes", 3), (4, 0, "no", 2), (4, 1, "no", 4), (5, 0, "yes", 1)]


def test_report_reads_show_the_state_before_them(spark, folder):
    columns = ("session_id", "seq", "status", "criteria_8a", "gate", "verdict", "placeholder")
    assert picked(jobs.report_snapshot(spark, folder), *columns) == [
        (1, 0, "idle", None, None, None, "output is not done"), (1, 2, "asking", 1.0, True, None, None),
        (1, 6, "done", 1.0, True, True, None), (2, 1, "done", 0.5, False, False, None),
    ]


def test_other_ways_to_take_answers(spark, folder):
    columns = ("session_id", "status", "equipment_name", "last_answer", "verdict")
    assert picked(jobs.lenient_answers(spark, folder), *columns) == [
        (1, "done", "Chiller", "yes", True), (2, "done", "Fan", None, False), (3, "done", "Boiler", "no", False),
        (4, "done", "Heater", "no", False), (5, "asking", "Cooler", "yes", None),
    ]
    assert picked(jobs.direct_verdict(spark, folder), "session_id", "gate", "flag", "verdict") == [
        (1, True, True, True), (2, False, None, False), (3, True, False, False), (4, True, False, False), (5, True, True, True),
    ]


def test_report_runs_write_the_display_labels(spark, folder, tmp_path):
    assessments.run_request_reports(spark, folder, str(tmp_path))
    assessments.run_session_reports(spark, folder, str(tmp_path))
    for name, n in (("request_reports_csv", len(REQUESTS)), ("session_reports_csv", 5)):
        written = spark.read.option("header", "true").csv(str(tmp_path / name))
        assert (len(written.columns), written.columns[0], written.columns[-1], written.count()) == (11, "equipment group name", "equipment name", n)
