"""Delivery checks, changes and profiles over time, on workbooks made up for the tests."""

import os
from collections import Counter
from datetime import datetime

import fixtures

from plantsift.constants import CRITERIA
from plantsift.functions.sizing import fresh_dir
from plantsift.operators import deliveries, profiles
from plantsift.plans import delivery_refresh
from plantsift.sources import workbooks
from plantsift.sources.tables import SCHEMAS
from plantsift.streaming import workbooks as ingest

YES, NO = ["Yes"] * 9, ["No"] * 9


def listing(spark):
    """Four delivery days. A is delivered again twice, once out of order; B loses its rows; C can't be read at first."""
    book = fixtures.workbook
    return fixtures.delivered(spark, [
        ("raw/2024-01-02/A.xlsx", 10, book([["Pump", *YES], ["Pump", *NO], ["Cooler", *YES], [None, *YES]])),
        ("raw/2024-01-02/B.xlsx", 11, book([["Pump", *YES]])),
        ("raw/2024-01-03/A.xlsx", 20, book([["Pump", *NO], ["Pump", *NO], ["Valve ", *YES[:8], "maybe"]])),
        ("raw/2024-01-03/C.xlsx", 21, b"cut off"),
        ("raw/2024-01-05/A.xlsx", 5, book([["Heater", *YES]])),
        ("raw/2024-01-05/B.xlsx", 30, book([])),
        ("raw/2024-01-05/C.xlsx", 30, book([["Cooler", 1, 0, 1, 0, 1, 0, 1, 0, 1]])),
        ("raw/2024-01-09/A.xlsx", 40, book([["Pump", *YES], ["Cooler", *NO], ["Cooler", *NO]])),
        ("raw/2024-01-09/C.xlsx", 40, b"cut off again"),
        ("raw/2024-01-09/~$A.xlsx", 41, b""),
    ])


def test_check_of_every_file(spark):
    odd = fixtures.workbook([["Pump", "Yes"], [None, "x"]], ["Equipment Group", "Criteria 1", "criteria 2", "Criteria 10"])
    files = listing(spark).unionByName(fixtures.delivered(spark, [("raw/2024-01-09/D.xlsx", 1, odd), ("raw/x.pdf", 1, b"")]))
    found = {r["path"]: tuple(r)[1:] for r in deliveries.check_deliveries(files, fixtures.catalog(spark), fresh_dir(spark, "check")).collect()}
    always = ["Equipment Group ID", "Site Name"]
    assert len(found) == 12
    assert found["raw/2024-01-02/A.xlsx"] == ("valid", 4, always, 1, 0, 0)
    assert found["raw/2024-01-03/A.xlsx"] == ("valid", 3, always, 0, 1, 1)
    assert found["raw/2024-01-05/B.xlsx"] == ("valid", 0, always, 0, 0, 0)
    assert found["raw/2024-01-03/C.xlsx"] == ("unreadable", None, None, None, None, None)
    assert found["raw/2024-01-09/~$A.xlsx"][0] == found["raw/x.pdf"][0] == "skipped"
    missing = sorted([*(f"Criteria {c}" for c in ["2", "3", "4", "5", "6", "7", "8a", "8b"]), *always])
    assert found["raw/2024-01-09/D.xlsx"] == ("valid", 2, missing, 1, 0, 17)


def test_history_equals_building_every_day_anew(spark):
    files, catalog = listing(spark), fixtures.catalog(spark)
    got = {(r["delivery_day"], r["group_name"]): r.asDict() for r in deliveries.profile_history(files, catalog, fresh_dir(spark, "history")).collect()}
    expected, before, gates = {}, {}, {}
    for day in ["2024-01-02", "2024-01-03", "2024-01-05", "2024-01-09"]:
        until = files.where(f"split(path, '/')[1] <= '{day}'")
        records = workbooks.ingest_latest(until, fresh_dir(spark, "day"))
        before, gates = gates, {}
        for r in profiles.group_profiles(records, catalog).collect():
            row = r.asDict()
            gates[row["group_name"]] = gate = row["criteria_8a"] > 0.5
            old = before.get(row["group_name"])
            change = "new" if old is None else "same" if old == gate else "flipped"
            expected[day, row["group_name"]] = row | {"delivery_day": day, "gate": gate, "change": change}
    assert got == expected
    assert Counter(r["change"] for r in got.values()) == {"new": 3, "flipped": 2, "same": 2}


def test_changed_records(spark):
    changed = deliveries.record_changes(listing(spark), fresh_dir(spark, "changes")).collect()
    got = {(r["source_path"][4:], r["previous_path"][4:], r["equipment_name"], r["criteria_8b"]): (r["old_count"], r["new_count"]) for r in changed}
    # By modification time, A's versions are those of January 5, 2, 3 and 9.
    old, first, second, last = (f"2024-01-0{d}/A.xlsx" for d in (5, 2, 3, 9))
    assert got == {
        (first, old, "Heater", "Yes"): (1, 0), (first, old, "Pump", "Yes"): (0, 1), (first, old, "Pump", "No"): (0, 1),
        (first, old, "Cooler", "Yes"): (0, 1), (first, old, None, "Yes"): (0, 1),
        (second, first, "Pump", "Yes"): (1, 0), (second, first, "Pump", "No"): (1, 2), (second, first, "Cooler", "Yes"): (1, 0),
        (second, first, None, "Yes"): (1, 0), (second, first, "Valve ", "maybe"): (0, 1),
        (last, second, "Pump", "No"): (2, 0), (last, second, "Valve ", "maybe"): (1, 0), (last, second, "Pump", "Yes"): (0, 1),
        (last, second, "Cooler", "No"): (0, 2), ("2024-01-05/B.xlsx", "2024-01-02/B.xlsx", "Pump", "Yes"): (1, 0),
    }


def test_rechecked_requests(spark):
    share = lambda day, group, x: (day, group, *[x] * 9, 4, x > 0.5, "same")
    history = spark.createDataFrame(
        [share("2024-01-02", "Cooling", 0.75), share("2024-01-05", "Cooling", 0.5), share("2024-01-05", "Drying", 0.25), share("2024-01-02", "Heating", 0.25)],
        "delivery_day string, group_name string, " + ", ".join(f"{c} double" for c in CRITERIA) + ", records long, gate boolean, change string",
    )
    matches = spark.createDataFrame([("c", "Cooling"), ("d", "Drying"), ("h", "Heating"), ("n", "None"), ("?", None)], "equipment_name string, group_name string")
    asked = [("c", 1), ("c", 2), ("c", 4), ("c", 5), ("d", 4), ("h", 4), ("h", 9), ("n", 3), ("?", 3), (None, 3)]
    requests = spark.createDataFrame([(k, datetime(2024, 1, day, 23, 59), "s", name) for k, (name, day) in enumerate(asked)], SCHEMAS["assessment_requests"])
    got = {r["request_id"]: tuple(r)[3:] for r in deliveries.recheck_requests(requests, matches, history).collect()}
    assert got == {
        0: (None, None, None, 0.5, False, "gained"), 1: ("2024-01-02", 0.75, True, 0.5, False, "flipped"), 2: ("2024-01-02", 0.75, True, 0.5, False, "flipped"),
        3: ("2024-01-05", 0.5, False, 0.5, False, "same"), 4: ("2024-01-02", None, None, 0.25, False, "gained"), 5: ("2024-01-02", 0.25, False, None, None, "lost"),
        6: ("2024-01-05", None, None, None, None, "same"), 7: ("2024-01-02", None, None, None, None, "same"),
    }


def deliver(folder, files):
    for path, hour, content in files:
        at = folder / path
        at.parent.mkdir(parents=True, exist_ok=True)
        at.write_bytes(content)
        os.utime(at, (1_700_000_000 + 3600 * hour,) * 2)


def test_live_profiles_after_every_batch_and_restart(spark, tmp_path):
    """Every delivery is a batch of a newly started stream."""
    files = [(r["path"], (r["modification_time"] - datetime(2024, 1, 1)).seconds // 3600 + 24 * (r["modification_time"] - datetime(2024, 1, 1)).days, bytes(r["content"]))
             for r in listing(spark).collect()]
    catalog, out = fixtures.catalog(spark), str(tmp_path / "out")
    for batch in ([files[3]], files[:2], [files[4]], [files[2], files[7]], files[5:7], files[8:]):
        deliver(tmp_path / "in", batch)
        ingest.ingest_folder(spark, str(tmp_path / "in"), catalog, out, str(tmp_path / "checkpoint"))
        if batch == [files[3]]:
            continue  # nothing readable yet
        expected = profiles.group_profiles(ingest.ingested_records(spark, out), catalog)
        assert sorted(map(tuple, ingest.current_profiles(spark, out).collect())) == sorted(map(tuple, expected.collect()))
    assert len(list((tmp_path / "out" / "profiles").glob("batch_id=*"))) == 6


def test_refresh_depends_only_on_the_folder(spark, tmp_path):
    book = fixtures.workbook
    first = [("raw/a/A.xlsx", 1, book([["Pump", *YES], ["Pumps", *NO], ["Freezer", *YES]])), ("raw/a/B.xlsx", 1, b"broken")]
    second = [("raw/b/A.xlsx", 2, book([["Pump", *YES], ["pumps", *YES], ["Cold Store", *NO], ["Freezer", *YES], ["Odd", *["?"] * 9], [None, *NO]]))]
    aliases = fixtures.aliases(spark, [("freezer", "Cooling"), ("cold store", "Cooling")])

    def refresh(state, out):
        run = delivery_refresh.run_delivery_refresh(spark, str(tmp_path / "in"), aliases, str(tmp_path / state), str(tmp_path / out))
        return {r["group_name"]: (r["members"], r["criteria_1"]) for r in run.collect()}

    deliver(tmp_path / "in", first)
    assert refresh("state", "one") == {"Pump": (["Pump", "Pumps"], 0.5), "Cooling": (["Freezer"], 1.0)}
    deliver(tmp_path / "in", second)
    # The row without a name takes the group above it, that of the odd answers.
    expected = {"Pump": (["Pump", "pumps"], 1.0), "Cooling": (["Cold Store", "Freezer"], 0.5), "Odd": (["Odd"], 0.0)}
    assert refresh("state", "two") == expected and refresh("new", "three") == expected
    assert spark.read.parquet(str(tmp_path / "two" / "rejects")).count() == 1
    assert {"records", "catalog", "profiles"} <= {p.name for p in (tmp_path / "two").iterdir()}
