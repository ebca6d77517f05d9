"""Grouping recorded equipment names without a catalogue.

Spelling variants are found by an exact similarity join: two distinct keys
(normalised names) with sim >= threshold differ by at most
tau = floor((100 - threshold) * m / 100) edits (m the longer length).  One edit
changes at most two bigrams, an insertion only one of the shorter key, so such keys
share a bigram once the threshold is 67 or more, and at most 2 * tau + 1 bigrams of
either key are missing from the other, tau taken at its own length.  In one common
order, the first shared bigram is therefore among the first 2 * tau + 2 of both.
Ordered from rare to frequent, this keeps the frequent ones out of the join.
Clusters are the connected components of these links plus alias links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantsift.constants import PAIR_THRESHOLD
from plantsift.functions.components import connected_components
from plantsift.functions.similar import similar_texts
from plantsift.functions.sizing import bounded_broadcast, computed_once, shared_dir
from plantsift.operators.catalog import explode_members
from plantsift.operators.matching import classify_distinct, norm_name
from plantsift.operators.profiles import unmatched_names


def name_keys(records: DataFrame) -> DataFrame:
    """Distinct raw names with their non-empty key: equipment_name, name_key."""
    names = records.select("equipment_name").where(F.col("equipment_name").isNotNull()).distinct()
    return names.withColumn("name_key", norm_name(F.col("equipment_name"))).where(F.length("name_key") > 0)


def _bigrams(c: F.Column) -> F.Column:
    n = F.length(c)
    return F.array_distinct(
        F.transform(F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))), lambda i: F.substring(c, i, 2))
    )


def _rare_bigrams(keys: DataFrame, threshold: int) -> DataFrame:
    """The rarest 2 * tau + 2 bigrams of every key, tau being the edits allowed at its length."""
    grams = keys.select("key", "len", F.explode(_bigrams(F.col("key"))).alias("gram"))
    counts = bounded_broadcast(grams.groupBy("gram").agg(F.count(F.lit(1)).alias("n")))
    ranked = grams.join(counts, "gram").groupBy("key", "len").agg(F.sort_array(F.collect_list(F.struct("n", "gram"))).alias("grams"))
    tau = F.floor((100 - threshold) * F.col("len") / 100).cast("int")
    return ranked.select("key", "len", F.explode(F.slice("grams", F.lit(1), 2 * tau + 2)["gram"]).alias("gram"))


def similar_pairs(keys: DataFrame, threshold: int = PAIR_THRESHOLD) -> DataFrame:
    """All unordered pairs of distinct keys with sim >= threshold: name_a < name_b,
    score.  Below a threshold of 67, where similar keys may share no bigram, they meet by shared pieces."""
    shared_dir(keys.sparkSession)
    # Read several times below; the records behind it are read once.
    k = keys.select(F.col("name_key").alias("key")).distinct().withColumn("len", F.length("key")).checkpoint()
    if threshold < 67:
        return similar_texts(k.select("key"), k.select("key"), threshold).where("a < b").toDF("name_a", "name_b", "score")
    grams = _rare_bigrams(k, threshold)
    a = grams.select(F.col("key").alias("name_a"), F.col("len").alias("len_a"), "gram")
    b = grams.select(F.col("key").alias("name_b"), F.col("len").alias("len_b"), "gram")
    m = F.greatest(F.col("len_a"), F.col("len_b"))
    slack = F.floor((100 - threshold) * m / 100)
    cand = (
        a.join(b, "gram")
        .where((F.col("name_a") < F.col("name_b")) & (F.abs(F.col("len_a") - F.col("len_b")) <= slack))
        .select("name_a", "name_b", "len_a", "len_b")
        .distinct()
    )
    scored = cand.withColumn(
        "score", F.floor(100 * (m - F.levenshtein("name_a", "name_b")) / m).cast("int")
    )
    return scored.where(F.col("score") >= threshold).select("name_a", "name_b", "score")


def alias_links(keys: DataFrame, aliases: DataFrame) -> DataFrame:
    """Links from the smallest key to the others among normalised aliases of the same group."""
    al = aliases.where(F.col("alias").isNotNull()).select(
        "group_name", norm_name(F.col("alias")).alias("key")
    ).distinct()
    present = al.join(keys.select(F.col("name_key").alias("key")).distinct(), "key")
    firsts = present.groupBy("group_name").agg(F.min("key").alias("name_a"))
    return present.join(firsts, "group_name").where("name_a < key").select("name_a", F.col("key").alias("name_b")).distinct()


def cluster_names(records: DataFrame, aliases: DataFrame, threshold: int = PAIR_THRESHOLD) -> DataFrame:
    """equipment_name, name_key and cluster (smallest key of its component)."""
    keys = computed_once(name_keys(records))
    links = similar_pairs(keys, threshold).select("name_a", "name_b").unionByName(alias_links(keys, aliases))
    comps = connected_components(links.select(F.col("name_a").alias("a"), F.col("name_b").alias("b")))
    return keys.join(comps, keys["name_key"] == comps["node"], "left").select(
        "equipment_name", "name_key", F.coalesce("component", "name_key").alias("cluster")
    )


def label_groups(records: DataFrame, aliases: DataFrame, clusters: DataFrame) -> DataFrame:
    """One catalogue row per cluster: cluster, group_name, members, records."""
    counts = (
        records.where(F.col("equipment_name").isNotNull())
        .groupBy("equipment_name").agg(F.count(F.lit(1)).alias("n"))
    )
    named = clusters.join(counts, "equipment_name")
    al = aliases.where(F.col("alias").isNotNull()).select(
        norm_name(F.col("alias")).alias("name_key"), "group_name"
    ).where(F.col("group_name").isNotNull())
    alias_label = named.select("cluster", "name_key").distinct().join(al, "name_key").groupBy("cluster").agg(
        F.min("group_name").alias("alias_group")
    )
    per_cluster = named.groupBy("cluster").agg(
        F.array_sort(F.collect_set("equipment_name")).alias("members"),
        F.sum("n").alias("records"),
        F.min(F.struct(-F.col("n"), F.col("equipment_name"))).alias("_top"),
    )
    return per_cluster.join(alias_label, "cluster", "left").select(
        "cluster",
        F.coalesce(F.col("alias_group"), F.col("_top.equipment_name")).alias("group_name"),
        "members",
        F.col("records").cast("long").alias("records"),
    )


def merged_groups(groups: DataFrame) -> DataFrame:
    """Rows of equal group_name as one group: group_name and members, distinct and sorted."""
    return groups.groupBy("group_name").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("members")))).alias("members"))


def update_catalog(records: DataFrame, catalog: DataFrame, aliases: DataFrame) -> DataFrame:
    """The catalogue with every recorded name placed: group_name, members, added (the new ones) and is_new.

    Names that equal no member join the group that matches them best; names that match none form groups
    among themselves, as in label_groups.  No group or member is lost or moved, and a second run adds nothing.
    """
    shared_dir(records.sparkSession)
    missing = unmatched_names(records, catalog).where(F.length(norm_name(F.col("equipment_name"))) > 0).select("equipment_name")
    placed = classify_distinct(missing, catalog, aliases).select("equipment_name", "group_name").checkpoint()
    left = placed.where(F.col("group_name").isNull()).select("equipment_name")
    left_records = records.join(bounded_broadcast(left), "equipment_name", "left_semi")
    formed = label_groups(left_records, aliases, cluster_names(left_records, aliases))
    added = placed.where(F.col("group_name").isNotNull()).unionByName(formed.select(F.explode("members").alias("equipment_name"), "group_name"))

    old = explode_members(catalog).select("group_name", "member", F.lit(False).alias("is_added"))
    rows = old.unionByName(added.select("group_name", F.col("equipment_name").alias("member"), F.lit(True).alias("is_added")))
    return rows.groupBy("group_name").agg(
        F.array_sort(F.collect_set("member")).alias("members"),
        F.array_sort(F.collect_set(F.when(F.col("is_added"), F.col("member")))).alias("added"),
        F.every("is_added").alias("is_new"),
    )
