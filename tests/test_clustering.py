"""Similar names against all pairs, and the catalogue that clusters make."""

import random

from conftest import rows_of

from plantsift.operators import clustering


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_pairs_equal_all_pairs(spark):
    rng = random.Random(3)
    names = {"".join(rng.choices("abc", k=rng.randint(1, 14))) for _ in range(150)}
    for name in sorted(names):
        changed = list(name)
        for _ in range(rng.randint(1, 4)):
            changed.insert(rng.randrange(len(changed) + 1), rng.choice("abcde"))
            del changed[rng.randrange(len(changed)) : rng.randrange(len(changed)) + 1]
        names.add("".join(changed))
    keys = spark.createDataFrame([(n,) for n in names], "name_key string")
    for threshold in (67, 71, 90):
        score = lambda a, b: 100 * (max(len(a), len(b)) - edits(a, b)) // max(len(a), len(b))
        expected = [(a, b, score(a, b)) for a in names for b in names if a < b and score(a, b) >= threshold]
        assert rows_of(clustering.similar_pairs(keys, threshold)) == sorted(expected, key=repr)


def test_clusters_are_named_by_alias_or_most_frequent_name(spark):
    names = ["Boiler", "Boiler", "boilers", "Freezer", "Cold Store", None]
    records = spark.createDataFrame([(n,) for n in names], "equipment_name string")
    aliases = spark.createDataFrame([("freezer", "Cooling"), ("cold store", "Cooling")], "alias string, group_name string")
    found = clustering.label_groups(records, aliases, clustering.cluster_names(records, aliases))
    assert rows_of(found) == [("boiler", "Boiler", ("Boiler", "boilers"), 3), ("cold store", "Cooling", ("Cold Store", "Freezer"), 2)]
