"""Inputs far longer or larger than usual: deep trees, long chains, large catalogues, strict replies."""

import os

import pytest
from conftest import rows_of
from pyspark.sql import functions as F

from plantsift.functions.components import connected_components
from plantsift.operators import clustering, matching, prompts, replies, trees


def chain(spark, n, drop=None, back=None):
    """A tree of ``n`` questions in a row; ``drop`` is never led to, ``back`` leads to the one before it."""
    def after(k):
        return "END" if k == n else f"question_{k + 2 if k + 1 == drop else k - 1 if k == back else k + 1}"
    edges = [("t", f"question_{k}", a, after(k)) for k in range(1, n + 1) for a in ("yes", "no")]
    return (
        spark.createDataFrame(edges, "tree_id string, question_id string, answer string, next_id string"),
        spark.createDataFrame([("t", f"question_{k}", "?") for k in range(1, n + 1)], "tree_id string, question_id string, text string"),
    )


@pytest.mark.parametrize("n", [1, 12, 100])
def test_sound_trees_of_any_length(spark, n):
    assert trees.tree_check(*chain(spark, n)).count() == 0


def test_faults_deep_in_a_tree(spark):
    assert rows_of(trees.tree_check(*chain(spark, 80, drop=70))) == [("t", "question_70", "unreachable")]
    found = rows_of(trees.tree_check(*chain(spark, 80, back=75)))
    assert ("t", "question_74", "cycle") in found and ("t", "question_75", "cycle") in found and ("t", "question_80", "unreachable") in found
    with pytest.raises(ValueError, match="question_70: unreachable"):
        trees.assert_sound(*chain(spark, 80, drop=70), "t")


def test_components_of_a_long_chain(spark):
    edges = spark.range(3000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.createDataFrame([(9001, 9000), (9001, 9002)], "a long, b long"))
    found = connected_components(edges).groupBy("component").count()
    assert rows_of(found) == [(0, 3001), (9000, 3)]


def test_aliases_of_a_group_are_one_cluster(spark):
    names = ["Freezer", "freezer ", "Cold Store", "Ice Box", "Boiler", "Boilers", None]
    records = spark.createDataFrame([(n,) for n in names], "equipment_name string")
    aliases = spark.createDataFrame([("freezer", "Cooling"), ("COLD  store", "Cooling"), ("ice box", "Cooling")], "alias string, group_name string")
    found = {r.equipment_name: r.cluster for r in clustering.cluster_names(records, aliases).collect()}
    assert found == {"Freezer": "cold store", "freezer ": "cold store", "Cold Store": "cold store", "Ice Box": "cold store", "Boiler": "boiler", "Boilers": "boiler"}


def test_catalogues_in_blocks_match_alike(spark, small_dir, monkeypatch):
    tables = [spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("assessment_requests", "group_catalog", "name_aliases")]
    whole = rows_of(matching.classify_names(*tables))
    monkeypatch.setattr(matching, "MAX_INLINE_CANDIDATES", 7)
    assert rows_of(matching.classify_names(*tables)) == whole


def test_replies_are_one_json_object(spark):
    """Invented model replies."""
    good = '{"equipment_group_name": "Pumps", "new_equipment": "pump", "classification_score": %s}'
    texts = [good % 75, f"```json\n{good % 75}\n```", good % '"75"', good % 75 + " Hope this helps", good % 75 * 2, good % 75 + "," + good % 75, good % 75 + "] x", good % '"75\\n"', good % 101]
    rows = spark.createDataFrame([(k, k, 1, t) for k, t in enumerate(texts)], "reply_id long, request_id long, attempt int, reply string")
    found = replies.parse_match_replies(rows).orderBy("reply_id").collect()
    assert [r.score for r in found] == [75, 75, 75, *[None] * 6]
    groups = '{"equipment_groups": [{"equipment_group_name": "Pumps", "equipments": ["pump"]}]}'
    rows = spark.createDataFrame([(k, k, 1, t) for k, t in enumerate([groups, groups + " and more", groups * 2])], "reply_id long, block_id long, attempt int, reply string")
    assert [r.error for r in replies.parse_group_replies(rows).orderBy("reply_id").collect()] == [None, "invalid_reply", "invalid_reply"]


def test_each_prompt_is_sent_once(spark, tmp_path):
    records = spark.createDataFrame([("f", k, f"pump {k}") for k in range(40)], "source_file string, source_row long, equipment_name string")

    def model(prompt):
        with open(os.path.join(str(tmp_path), "calls"), "a") as calls:
            calls.write("x")
        return '{"equipment_groups": [{"equipment_group_name": "Pumps", "equipments": ["pump 1"]}]}'

    assert [r.group_name for r in prompts.group_with_model(records, model, size=10).collect()] == ["Pumps"]
    assert len((tmp_path / "calls").read_text()) == 4
