import random

import brute
import pytest

from fixtures import aliases, catalog
from plantsift.functions.similar import similar_texts
from plantsift.operators import matching
from plantsift.sources.tables import SCHEMAS

PROBES = {
    "Cooler": ("Cooling", 100), "Generator": ("Power Generation", 100), "Chiller": ("Cooling", 100),
    "Conveyor": ("Material Handling", 100), "Coler": ("Cooling", 83), "Bolier": ("Heating", 66),
    "Boliers": ("Heating", 57), "Main Cooler": ("Cooling", 100), "Coolers": ("Cooling", 85),
    "Turbines": ("Power Generation", 87), "Turbaie": ("Power Generation", 71),
    "Turvine": ("Power Generation", 85), "Compressor": (None, 50), "Water Tank": (None, None),
    "Gas Can": (None, None), "Power Supply": (None, None), "  COOLER ": ("Cooling", 100),
    "Freezer": ("Cooling", 100),
}


def _requests(spark, names):
    rows = [(i, None, None, n) for i, n in enumerate(names)] + [(999, None, None, None)]
    return spark.createDataFrame(rows, SCHEMAS["assessment_requests"])


def test_name_probes(spark):
    req = _requests(spark, list(PROBES))
    got = {r["equipment_name"]: (r["group_name"], r["score"]) for r in
           matching.classify_names(req, catalog(spark), aliases(spark, [("Freezer", "Cooling")])).collect()}
    for name, (group, score) in PROBES.items():
        assert got[name][0] == group, name
        if score is not None:
            assert got[name][1] == score, name
        else:
            assert got[name][1] < 55, name
    assert None not in got


def test_alias_of_unknown_group_is_ignored(spark):
    req = _requests(spark, ["Freezer"])
    got = matching.classify_names(req, catalog(spark), aliases(spark, [("Freezer", "Nowhere")])).collect()
    assert got[0]["group_name"] is None


def made_up_names(rng, n):
    """Names of one to five words out of few letters, so that many are alike."""
    word = lambda: "".join(rng.choices("abcé", k=rng.randrange(1, 9)))
    return sorted({" ".join(word() for _ in range(rng.randrange(1, 6))) for _ in range(n)})


@pytest.mark.parametrize("threshold", [30, 55, 71, 80, 100])
def test_similarity_join_finds_every_pair(spark, threshold):
    rng = random.Random(threshold)
    left, right = made_up_names(rng, 120), made_up_names(rng, 120)
    frame = lambda texts: spark.createDataFrame([(t,) for t in texts], "text string")
    got = {tuple(r) for r in similar_texts(frame(left), frame(right), threshold).collect()}
    assert got == {(a, b, brute.sim(a, b)) for a in left for b in right if brute.sim(a, b) >= threshold}


def test_large_catalogues_match_as_brute_force(spark, monkeypatch):
    """Both ways of searching a catalogue in blocks; small blocks stand for a large catalogue."""
    rng = random.Random(7)
    members = made_up_names(rng, 150)
    names = [*made_up_names(rng, 150), *PROBES, "", " ", *(f"x {m.upper()} y" for m in members[:20])]
    groups = [("One", members[::2]), ("Two", members[1::2]), ("Two", members[:9]), ("None", None)]
    cat = spark.createDataFrame(groups, SCHEMAS["group_catalog"])
    cands = [(g, m) for g, ms in groups for m in ms or []]
    expected = {n: brute.classify(n, cands) for n in set(names)}
    monkeypatch.setattr(matching, "MAX_INLINE_CANDIDATES", 40)
    got = {r[0]: tuple(r)[1:] for r in matching.classify_names(_requests(spark, names), cat, aliases(spark)).collect()}
    assert got == expected
    blocked = {r[0]: tuple(r)[1:] for r in matching.classify_names_blocked(_requests(spark, names), cat, aliases(spark)).collect()}
    assert {n: r[:2] for n, r in blocked.items()} == {n: r[:2] for n, r in expected.items()}
    assert all(blocked[n] == expected[n] for n in expected if expected[n][0])


def test_very_long_names(spark):
    """A pasted page takes seconds, and is still searched for the catalogue's names."""
    words = " ".join(f"w{k}" for k in range(10_000))
    names = [words, words + " Main  COOLER", "q" * 300_000]
    got = {r["equipment_name"]: (r["group_name"], r["score"]) for r in
           matching.classify_names(_requests(spark, names), catalog(spark), aliases(spark)).collect()}
    assert got == {names[0]: (None, 0), names[1]: ("Cooling", 100), names[2]: (None, 0)}


@pytest.mark.parametrize("text,key", [("  Centrifugal\tPump ", "centrifugal pump"), ("A B", "a b"), (None, None)])
def test_request_intake_key(spark, text, key):
    req = spark.createDataFrame([(1, None, None, text)], SCHEMAS["assessment_requests"])
    row = matching.request_intake(req).collect()[0]
    assert row["match_key"] == key and row["equipment_name"] == text and row["stage"] == 1
