"""Model runs that stop, and jobs that read recorded model replies.  Replies and names are made up."""

import os

import pytest
from fixtures import aliases, catalog, site_records
from pyspark.errors import PySparkException

from plantsift.constants import CRITERIA
from plantsift.operators import clustering, matching
from plantsift.plans.model_run import settle_prompts
from plantsift.sources.tables import SCHEMAS


def test_a_stopped_run_sends_no_prompt_twice(spark, tmp_path):
    calls = str(tmp_path / "calls")

    class Stopped(BaseException):
        pass

    def model(stops):
        def reply(prompt, number):
            if stops and prompt.endswith("7"):
                raise Stopped
            with open(calls, "a") as log:
                log.write(f"{prompt} {number}\n")
            if "bad" in prompt or (number == 1 and len(prompt) % 2):
                raise ConnectionError("no answer")
            return f"re: {prompt}"
        return reply

    names = [f"pump {k}" for k in range(30)] + ["bad", "", None, "pump 1"]
    prompts = spark.createDataFrame([(n,) for n in names], "prompt string").repartition(3)
    store = str(tmp_path / "store")
    with pytest.raises(PySparkException):
        settle_prompts(prompts, model(True), store, at_once=2).collect()
    sent = len(open(calls).readlines()) if os.path.exists(calls) else 0
    for _ in range(2):
        found = {r["prompt"]: tuple(r)[1:] for r in settle_prompts(prompts, model(False), store).collect()}
        once = {n: (f"re: {n}", 1 + len(n) % 2, None) for n in set(names) - {None, "bad"}}
        assert found == once | {"bad": (None, 3, "no_reply")}
    log = open(calls).read().splitlines()
    assert len(log) == len(set(log)) == sum(r[1] for r in found.values()) > sent


def test_assessments_from_replies(spark):
    requests = spark.createDataFrame([(k, None, None, f"name {k}") for k in range(5)], SCHEMAS["assessment_requests"])
    matches = spark.createDataFrame(
        [(0, "High", 90, None), (1, "Half", 80, None), (2, "None", 70, None), (3, "Odd", 60, "unknown_group"), (4, None, None, "no_valid_reply")],
        "request_id long, group_name string, score int, error string",
    )
    profiles = spark.createDataFrame([("High", *[0.75] * 9), ("Half", *[0.5] * 9)], "group_name string, " + ", ".join(f"{c} double" for c in CRITERIA))
    found = {r["request_id"]: (r["status"], r["criteria_1"], r["criteria_8a"], r["criteria_8b"], r["error"]) for r in
             matching.assess_matches(requests, matches, profiles).collect()}
    assert found == {
        0: ("asking", 0.75, True, None, None), 1: ("done", 0.5, False, False, None), 2: ("error", None, None, None, "no_profile"),
        3: ("error", None, None, None, "unknown_group"), 4: ("error", None, None, None, "no_valid_reply"),
    }


def test_matchers_compared(spark):
    names = ["same", "same", "other", "route", "lost", None, "unanswered"]
    requests = spark.createDataFrame([(k, None, None, n) for k, n in enumerate(names)], SCHEMAS["assessment_requests"])
    model = spark.createDataFrame(
        [(0, "A", None), (1, "A", None), (2, "B", None), (3, "C", None), (4, "Z", "unknown_group"), (5, "A", None), (6, None, "no_valid_reply")],
        "request_id long, group_name string, error string",
    )
    rule = spark.createDataFrame([("same", "A"), ("other", "A"), ("route", "A"), ("lost", None), ("unanswered", "A")], "equipment_name string, group_name string")
    gates = spark.createDataFrame([("A", True), ("B", True), ("C", False)], "group_name string, gate boolean")
    assert {tuple(r) for r in matching.compare_matchers(requests, model, rule, gates).collect()} == {
        ("same", "A", "A", 2, "questions", "questions", "same_group"), ("other", "B", "A", 1, "questions", "questions", "same_route"),
        ("route", "C", "A", 1, "verdict", "questions", "different_route"), ("lost", None, None, 1, "error", "error", "same_group"),
    }


def test_updated_catalogue(spark):
    extra = [("x", k, k, n, *["Yes"] * 9, None, None) for k, n in enumerate(["Frobnicator", "Frobnicators", "Frobnicator", "COLD STORE", " ", None])]
    records = site_records(spark).union(spark.createDataFrame(extra, SCHEMAS["site_records"]))
    known, names = catalog(spark, [("Empty", [])]), aliases(spark, [("Cold Store", "Cooling")])
    updated = clustering.update_catalog(records, known, names)
    found = {r["group_name"]: (r["members"], r["added"], r["is_new"]) for r in updated.collect()}
    assert found["Cooling"] == (["COLD STORE", "Chiller", "Cooler", "Coolers"], ["COLD STORE", "Coolers"], False)
    assert found["Frobnicator"] == (["Frobnicator", "Frobnicators"], ["Frobnicator", "Frobnicators"], True)
    assert found["Empty"] == ([], [], False) and found["Drying"] == (["Dryer"], [], False)
    assert all(not r["added"] for r in clustering.update_catalog(records, updated.select("group_name", "members"), names).collect())
