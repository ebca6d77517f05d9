import pytest

from fixtures import aliases, catalog, questions, site_records, tree
from plantsift.operators import profiles, sessions, trees
from plantsift.sources.tables import SCHEMAS

# Made-up conversations: (messages, status, gate, verdict, stage); "RESET" is a reset turn.
SCENARIOS = [
    (["Cooler", "no", "no"], "done", True, False, 7),
    (["Cooler", "yes", "no", "yes"], "done", True, True, 8),
    (["Cooler", "yes", "yes", "no"], "done", True, False, 8),
    (["Cooler", "no", "yes", "no", "yes"], "done", True, True, 9),
    (["Cooler", "no", "yes", "yes", "no"], "done", True, False, 9),
    (["Cooler"], "asking", True, None, 3),
    (["Generator"], "done", False, False, 3),
    (["Fan"], "done", False, False, 3),
    (["Dryer"], "done", False, False, 3),
    (["Generator", "yes"], "done", False, False, 3),
    (["Cooler", "Yes"], "idle", None, None, None),
    (["Cooler", "no", "no", "RESET", "Generator"], "done", False, False, 3),
]


def _turns(spark):
    rows = []
    for sid, (msgs, *_rest) in enumerate(SCENARIOS):
        for seq, m in enumerate(msgs):
            kind, text = ("reset", None) if m == "RESET" else ("message", m)
            rows.append((sid, seq, None, kind, text))
            if seq == 1:
                rows.append((sid, seq, None, kind, text))  # a repeated delivery
    return spark.createDataFrame(rows, SCHEMAS["chat_turns"])


@pytest.fixture(scope="module")
def replay(spark):
    prof = profiles.build_profiles(site_records(spark), catalog(spark)).cache()
    turns = _turns(spark)
    facts = sessions.name_facts(turns, catalog(spark), aliases(spark), prof)
    states = trees.tree_states(tree(spark), "default")

    def run(chunk):
        return sessions.replay_history(turns, facts, states, max_seq=8, chunk=chunk)

    return run, prof, states


@pytest.mark.parametrize("chunk", [64, 2])
def test_scenarios(replay, chunk):
    run, _, _ = replay
    final = {r["session_id"]: r for r in sessions.final_states(run(chunk)).collect()}
    for sid, (msgs, status, gate, verdict, stage) in enumerate(SCENARIOS):
        r = final[sid]
        assert (r["status"], r["gate"], r["verdict"], r["stage"]) == (status, gate, verdict, stage), msgs


def test_errors_epochs_and_counter(replay):
    run, _, _ = replay
    history = run(64).cache()
    errors = {(r["session_id"], r["seq"]): r["error"] for r in sessions.recover_sessions(history).collect()}
    assert errors == {(10, 1): "invalid_answer"}
    epochs = {(r["session_id"], r["epoch"]): r["final_status"] for r in sessions.reset_sessions(history).collect()}
    assert epochs[(11, 0)] == "done" and epochs[(11, 1)] == "done"
    counter = {(r["session_id"], r["seq"]): r["counter"] for r in sessions.turn_counter(history, 8).collect()}
    assert counter[(10, 1)] == 1 and counter[(11, 3)] == 0 and counter[(11, 4)] == 1 and counter[(0, 2)] == 3


def test_replies_and_transcript(replay, spark):
    run, _, states = replay
    history = run(64)
    texts = trees.question_texts(questions(spark), "default")
    reply = {(r["session_id"], r["seq"]): r["reply"] for r in sessions.replies(history, states, texts).collect()}
    assert reply[(0, 0)] == "Question 1?" and reply[(0, 2)] == "Questionary is done"
    assert reply[(6, 0)] == "Your request for Generator is done" and reply[(9, 1)] == reply[(6, 0)]
    assert reply[(10, 1)].startswith("The agent has  been restarted")
    transcript = {(r["session_id"], r["epoch"]): r["messages"]
                  for r in sessions.session_transcript(sessions.replies(history, states, texts)).collect()}
    assert transcript[(0, 0)] == ["Cooler", "Question 1?", "no", "Question 2?", "no", "Questionary is done"]


def test_tree_check_and_cycles(spark):
    edges = spark.createDataFrame(
        [("t", "question_1", "yes", "question_2"), ("t", "question_2", "yes", "question_1"),
         ("t", "question_2", "no", "question_9"), ("t", "question_7", "yes", "END")],
        SCHEMAS["tree_edges"],
    )
    texts = spark.createDataFrame([("t", "question_1", "Q1?")], SCHEMAS["tree_questions"])
    problems = {(r["question_id"], r["problem"]) for r in trees.tree_check(edges, texts).collect()}
    assert ("question_9", "dangling") in problems and ("question_1", "cycle") in problems
    assert ("question_7", "unreachable") in problems and ("question_1", "missing_answer") in problems
    assert ("question_2", "missing_text") in problems
    assert not trees.tree_check(tree(spark), questions(spark)).collect()
    with pytest.raises(ValueError):
        trees.assert_sound(edges, texts, "t")


def test_replay_moves_the_turns_once(replay):
    run, _, _ = replay
    final = sessions.final_states(run(64))
    plan = final._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_facts_of_few_texts_take_one_task_per_core(spark):
    prof = profiles.build_profiles(site_records(spark), catalog(spark))
    facts = sessions.name_facts(_turns(spark), catalog(spark), aliases(spark), prof)
    assert facts.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
