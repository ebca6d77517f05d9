"""Quality rules whose cutoffs are certified on labelled documents.

Every document gets a severity: how far it goes beyond the usual share of symbols,
capitals, repeated lines and repeated words, or beyond the usual word length. In each
stratum the cutoff is lowered step by step as long as labelled good documents prove, by an
exact binomial bound, that at most a given share of good documents is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantsift.llm.expressions import CAPITALS, count_chars, let, words

SYMBOLS = "#*$%&|<>"

# Values of each measure at severity 1.
USUAL = {"symbols": 0.05, "capitals": 0.25, "duplicate_lines": 0.3, "repeated_words": 0.3, "word_length": 10.0}
CUTOFFS = (8.0, 6.0, 5.0, 4.0, 3.0, 2.5, 2.0, 1.7, 1.4, 1.2, 1.0, 0.9, 0.8, 0.7, 0.6)


def repeated_words(found: Column, size: int = 3) -> Column:
    """Words covered by runs of ``size`` words that occur twice or more in the array ``found``.

    Runs are compared by 64-bit hash.
    """
    def covered(runs: Column) -> Column:
        same = lambda run, other: F.coalesce(run["hash"] == F.get(runs, other)["hash"], F.lit(False))
        twice = F.filter(runs, lambda run, k: same(run, k - 1) | same(run, k + 1))
        step = lambda state, at: F.struct((state["n"] + F.least(at - state["last"], F.lit(size))).alias("n"), at.alias("last"))
        start = F.struct(F.lit(0).alias("n"), F.lit(-size).alias("last"))
        return F.aggregate(F.sort_array(F.transform(twice, lambda run: run["at"])), start, step)["n"]

    hashed = let(found, lambda w: F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - (size - 1), F.lit(0))),
        lambda word, k: F.struct(F.xxhash64(word, *(F.get(w, k + j) for j in range(1, size))).alias("hash"), k.alias("at")),
    ))
    return let(F.sort_array(hashed), covered)


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, counts and severity of every whole text. Null texts count as empty."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    counted = docs.select("doc_id", "lang", text.alias("text"), words(text).alias("words"), lines.alias("lines")).select(
        "doc_id", "lang",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        count_chars(F.col("text"), SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.size("lines").alias("n_lines"), count_chars(F.col("text"), CAPITALS).alias("n_capitals"),
    )
    share = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    severity = F.greatest(
        share("n_symbols", "word_chars") / USUAL["symbols"], share("n_capitals", "word_chars") / USUAL["capitals"],
        share("n_dup_lines", "n_lines") / USUAL["duplicate_lines"], share("n_repeat_words", "n_words") / USUAL["repeated_words"],
        share("word_chars", "n_words") / USUAL["word_length"],
    )
    return counted.withColumn("severity", severity).drop("n_lines", "n_capitals")


def binomial_tail(n: Column, k: Column, p: float) -> Column:
    """Probability of at most ``k`` successes in ``n`` trials of chance ``p``, summed in logarithms."""
    odds = F.log(F.lit(p / (1 - p)))
    step = lambda state, i: F.struct(
        (state["term"] + F.log((n - i + 1) / i) + odds).alias("term"),
        (state["sum"] + F.log1p(F.exp(F.least(state["term"] + F.log((n - i + 1) / i) + odds - state["sum"], F.lit(700.0))))).alias("sum"),
    )
    first = n * F.log1p(F.lit(-p))
    counts = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.exp(F.aggregate(counts, F.struct(first.alias("term"), first.alias("sum")), step)["sum"])


def certified_cutoffs(measured: DataFrame, labels: DataFrame, most_lost: float = 0.01, error: float = 0.05) -> DataFrame:
    """The lowest safe cutoff per stratum (``lang``), in strata that have one.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; others are ignored). Half of the labelled
    documents, by the hash of their id, are the holdout. A cutoff is safe if, were ``most_lost`` of
    the good documents beyond it, a holdout with as few there would have a chance of at most ``error``
    divided by the number of strata. Cutoffs are tested downwards until one fails, which needs no
    further correction. The other half tells when to stop: where a step takes more good than bad.
    """
    known = measured.select("doc_id", "lang", "severity").join(labels.select("doc_id", "quality"), "doc_id").filter("quality IN (0, 1)")
    held, good = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0, F.col("quality") == 1
    beyond = [
        F.struct(
            F.lit(cutoff).alias("cutoff"), F.count_if(held & good & (F.col("severity") > cutoff)).alias("lost"),
            F.count_if(~held & good & (F.col("severity") > cutoff)).alias("good"), F.count_if(~held & ~good & (F.col("severity") > cutoff)).alias("bad"),
        ) for cutoff in CUTOFFS
    ]
    strata = known.groupBy("lang").agg(F.count_if(held & good).alias("n"), F.array(*beyond).alias("steps"))
    n_strata = strata.agg(F.greatest(F.count("*"), F.lit(1)).alias("strata"))

    def safe(step: Column, k: Column) -> Column:
        before = F.get(F.col("steps"), k - 1)
        worth = step["bad"] - F.coalesce(before["bad"], F.lit(0)) >= step["good"] - F.coalesce(before["good"], F.lit(0))
        tail = F.when(step["lost"] < most_lost * F.col("n"), binomial_tail(F.col("n"), step["lost"], most_lost)).otherwise(1.0)
        return worth & (tail <= error / F.col("strata"))

    # One row per stratum, beside the single row that counts them.
    judged = strata.join(F.broadcast(n_strata)).withColumn("ok", F.transform("steps", safe))
    passed = F.when(F.array_position("ok", False) == 0, F.size("ok")).otherwise(F.array_position("ok", False) - 1)
    return judged.select("lang", F.get(F.col("steps"), (passed - 1).cast("int"))["cutoff"].alias("cutoff")).filter("cutoff IS NOT NULL")


def apply_rules(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``base_failed`` (under 50 words, or over half of them repeated) and ``kept``.

    A null ``lang`` is a stratum of its own. Strata without a cutoff lose only what fails the base.
    """
    # A stratum needs hundreds of labelled documents to have a cutoff, so the table stays small.
    limits = F.broadcast(cutoffs.withColumnRenamed("lang", "_lang"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        measured.join(limits, F.col("lang").eqNullSafe(F.col("_lang")), "left").withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("cutoff").isNull() | (F.col("severity") <= F.col("cutoff")))).drop("_lang")
    )
