import random

from pyspark.sql import functions as F

from plantsift.functions.scan import ScanSpec, global_rank, moved_once, segmented_scan


def test_segmented_scan_matches_a_plain_loop(spark):
    rng = random.Random(7)
    rows = [(k, p, rng.randint(0, 5), rng.choice([0, 1])) for k in range(4) for p in range(rng.randint(1, 40))]
    df = spark.createDataFrame(rows, "k long, p long, v long, a int")
    # Transition: state 0 <-> 1 toggles when a = 1.
    df = df.withColumn("f", F.when(F.col("a") == 1, F.array(F.lit(1), F.lit(0))).otherwise(F.array(F.lit(0), F.lit(1))))
    specs = [ScanSpec("s", "v", "sum"), ScanSpec("m", "v", "max", inclusive=False), ScanSpec("st", "f", "state", states=2)]
    for chunk in (64, 3, 2):
        got = {(r["k"], r["p"]): (r["s"], r["m"], r["st"]) for r in segmented_scan(df, ["k"], "p", specs, 40, chunk).collect()}
        for k in range(4):
            total, best, state = 0, None, 0
            for (kk, p, v, a) in sorted(x for x in rows if x[0] == k):
                total += v
                assert got[(k, p)] == (total, best, state), (chunk, k, p)
                best = v if best is None else max(best, v)
                state = 1 - state if a == 1 else state


def test_global_rank_is_dense_and_ordered(spark):
    df = spark.createDataFrame([(f"f{i % 7}", i) for i in range(200)], "f string, r long")
    ranked = sorted((r["rank"], r["f"], r["r"]) for r in global_rank(df, ["f", "r"], ranges=5).collect())
    assert [x[0] for x in ranked] == list(range(200))
    assert [(x[1], x[2]) for x in ranked] == sorted((x[1], x[2]) for x in ranked)


def test_uses_of_other_columns_read_one_shuffle(spark):
    rows = moved_once(spark.range(1000).select((F.col("id") % 7).alias("k"), "id", (-F.col("id")).alias("less")), "k")
    both = rows.groupBy("k").agg(F.max("id").alias("top")).join(rows.groupBy("k").agg(F.min("less").alias("low")), "k")
    assert all(r.top == -r.low for r in both.collect())
    assert "ReusedExchange" in both._jdf.queryExecution().executedPlan().toString()
