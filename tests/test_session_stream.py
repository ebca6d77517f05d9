"""The session stream against the replay of the same turns, made up here, with snapshots and restarts."""

from datetime import datetime

from conftest import rows_of
from fixtures import aliases, catalog, site_records, tree

from plantsift.operators import profiles, sessions, trees
from plantsift.sources.tables import SCHEMAS
from plantsift.streaming import sessions as stream


def test_reading_merges_one_snapshot_with_later_batches(spark, tmp_path):
    texts = {1: ["Cooler", "yes", "no", "no"], 2: ["Dryer", "late"], 3: ["nothing known", "Heater", "maybe", "Heater", "no"], 4: ["Boiler"]}
    turns = [(s, k, datetime(2024, 1, 1), "message", t) for s, said in texts.items() for k, t in enumerate(said)]
    waves = [[t for t in turns if t[1] == k] for k in range(5)]
    shares = profiles.build_profiles(site_records(spark), catalog(spark)).checkpoint()
    states = trees.tree_states(tree(spark), "default")
    inbox, out, checkpoint = (str(tmp_path / p) for p in ("inbox", "out", "checkpoint"))
    seen = []
    for k, wave in enumerate(waves):
        spark.createDataFrame(wave, SCHEMAS["chat_turns"]).coalesce(1).write.parquet(f"{inbox}/{k}")
        seen += wave
        stream.start_session_stream(
            stream.read_turn_stream(spark, inbox), catalog(spark), aliases(spark), shares, states, out, checkpoint, compact_every=2
        ).awaitTermination()
        so_far = spark.createDataFrame(seen, SCHEMAS["chat_turns"])
        facts = sessions.name_facts(so_far, catalog(spark), aliases(spark), shares)
        expected = sessions.final_states(sessions.replay_history(so_far, facts, states, 5))
        assert rows_of(stream.latest_sessions(spark, out)) == rows_of(expected.select("session_id", *stream.STATE_COLUMNS))
    assert len(list((tmp_path / "out" / "complete").glob("batch_id=*"))) == 2


def test_early_turns_wait_across_batches_and_distinct_names_are_matched_once(spark, tmp_path, monkeypatch):
    """Made-up turns: late, repeated and one that never gets its turn, in three deliveries."""
    said = {1: ["Cooler", "yes", "no", "no"], 2: ["Cooler", "late"], 3: ["nothing known", "Heater", "no"]}
    row = lambda s, k: (s, k, datetime(2024, 1, 1), "message", said[s][k])
    waves = [[row(1, 3), row(1, 1), row(2, 0), row(2, 0), row(3, 2)], [row(1, 0), row(2, 0), row(3, 0)], [row(3, 1), row(1, 2), row(2, 1)]]
    never = (4, 1, datetime(2024, 1, 1), "message", "Cooler")
    shares = profiles.build_profiles(site_records(spark), catalog(spark)).checkpoint()
    states = trees.tree_states(tree(spark), "default")
    inbox, out, checkpoint = (str(tmp_path / p) for p in ("inbox", "out", "checkpoint"))
    scored = []
    match = sessions.classify_distinct

    def counted(names, *lists):
        scored.append(sorted(r.equipment_name for r in names.collect()))
        return match(names, *lists)

    monkeypatch.setattr(sessions, "classify_distinct", counted)
    for k, wave in enumerate(waves):
        spark.createDataFrame([*wave, never], SCHEMAS["chat_turns"]).coalesce(1).write.parquet(f"{inbox}/{k}")
        stream.start_session_stream(
            stream.read_turn_stream(spark, inbox), catalog(spark), aliases(spark), shares, states, out, checkpoint
        ).awaitTermination()
    assert scored == [["Cooler", "no", "yes"], ["Cooler", "nothing known"], ["Cooler", "Heater", "late", "no"]]
    turns = spark.createDataFrame([row(s, k) for s in said for k in range(len(said[s]))], SCHEMAS["chat_turns"])
    facts = sessions.name_facts(turns, catalog(spark), aliases(spark), shares)
    expected = sessions.final_states(sessions.replay_history(turns, facts, states, 5))
    assert rows_of(stream.latest_sessions(spark, out)) == rows_of(expected)
