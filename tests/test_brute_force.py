"""classify_names and replay_sessions against plain-Python statements on the smallest tables."""

import duckdb

from brute import classify, replay
from plantsift import jobs
from plantsift.operators.profiles import BUILD_PROFILES_SQL


def _tables(data):
    con = duckdb.connect()
    for t in ["site_records", "group_catalog", "name_aliases", "tree_edges", "chat_turns", "assessment_requests"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data}/{t}.parquet'")
    cat = con.execute("SELECT group_name, members FROM group_catalog").fetchall()
    al = con.execute("SELECT alias, group_name FROM name_aliases").fetchall()
    groups = {g for g, _ in cat if g is not None}
    cands = [(g, m) for g, ms in cat for m in (ms or []) if m is not None]
    cands += [(g, a) for a, g in al if a is not None and g in groups]
    return con, cands


def test_classify_names_equals_brute_force(spark, small_dir):
    con, cands = _tables(small_dir)
    names = [r[0] for r in con.execute(
        "SELECT DISTINCT equipment_name FROM assessment_requests WHERE equipment_name IS NOT NULL").fetchall()]
    expected = {(n, *classify(n, cands)) for n in names}
    got = {tuple(r) for r in jobs.classify_names(spark, small_dir).collect()}
    assert got == expected


def test_replay_sessions_equals_brute_force(spark, small_dir):
    con, cands = _tables(small_dir)
    gate_of = {r[0]: r[8] > 0.5 for r in con.execute(BUILD_PROFILES_SQL).fetchall()}
    edges = {(q, a): n for t, q, a, n in con.execute("SELECT * FROM tree_edges").fetchall() if t == "default"}
    turns = con.execute(
        "SELECT DISTINCT ON (session_id, seq) session_id, seq, kind, text FROM chat_turns ORDER BY session_id, seq"
    ).fetchall()
    cache = {}

    def match(text):
        if text not in cache:
            cache[text] = classify(text, cands)[0]
        return cache[text]

    expected = set(replay(turns, match, gate_of, edges).values())
    got = {tuple(r) for r in jobs.replay_sessions(spark, small_dir).collect()}
    assert got == expected
