"""Matching free-text equipment names to catalogue groups.

A name is compared with every candidate (catalogue members, and aliases of
catalogue groups) by an edit-distance similarity on normalised text:
norm(s) lower-cases, collapses white-space runs to one space and trims;
sim(a, b) = floor(100 * (m - d) / m) with d the code-point edit distance and m
the longer length.  A run of consecutive words of the name also counts, but only
at RUN_THRESHOLD or above, so that 'Main Cooler' finds 'Cooler' while 'Water
Tank' does not drift to 'Heater'.  The best candidate wins by score, then longer
candidate, then smaller group name, then smaller candidate text; below
MATCH_THRESHOLD the name is unknown.

Matching is row-local: the candidate list is a bounded lookup table, embedded as
an array so each distinct name is scored inside one expression without a join.
Larger catalogues are first searched by a similarity join on shared pieces; only
names without a close candidate are compared with the rest, block by block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantsift.constants import (
    CRITERIA,
    FIRST_QUESTION,
    GATE_THRESHOLD,
    MATCH_THRESHOLD,
    NO_PROFILE,
    RUN_THRESHOLD,
    UNKNOWN_EQUIPMENT,
)
from plantsift.functions.similar import sim_int, similar_texts
from plantsift.functions.sizing import bounded_broadcast, collect_bounded, computed_once, shared_dir
from plantsift.operators.catalog import member_lookup
from plantsift.operators.replies import UNKNOWN_GROUP

# Candidates that one array may hold; larger catalogues are compared block by block.
MAX_INLINE_CANDIDATES = 20_000


def norm_name(c: Column) -> Column:
    """Lower-case, white-space runs to one space, trimmed."""
    return F.trim(F.regexp_replace(F.lower(c), r"(?U)\s+", " "))


def word_runs(normed: Column, min_len: int, max_len: int) -> Column:
    """Runs of consecutive words of a normalised name, shorter than the whole name.

    Only distinct runs whose length lies in [min_len, max_len] are kept: a run can
    reach RUN_THRESHOLD against a candidate only if their lengths differ by at most
    20%, so callers pass bounds derived from the candidate lengths.  A run of k
    words has at least 2k - 1 characters, so none is built from more words than fit.
    """
    most = F.lit((max_len + 1) // 2)

    def runs(words: Column) -> Column:
        n = F.size(words)
        from_word = lambda i: F.transform(
            F.sequence(F.lit(1), F.least(most, n - i + 1, n - 1)), lambda k: F.array_join(F.slice(words, i, k), " ")
        )
        short = F.filter(F.flatten(F.transform(F.sequence(F.lit(1), n), from_word)), lambda r: F.length(r).between(min_len, max_len))
        return F.when((n > 1) & (most > 0), F.array_distinct(short)).otherwise(F.array().cast("array<string>"))

    # As the element of an array, the split name is computed once, not for every run.
    return F.transform(F.array(F.split(normed, " ")), runs)[0]


def _run_bounds(min_cand: int, max_cand: int) -> tuple[int, int]:
    """Run lengths that can score RUN_THRESHOLD against some candidate length in
    [min_cand, max_cand]: |lr - lc| <= (1 - RUN_THRESHOLD/100) * max(lr, lc)."""
    keep = RUN_THRESHOLD
    lo = -(-keep * min_cand // 100)
    hi = (100 * max_cand) // keep
    return lo, hi


def candidates(catalog: DataFrame, aliases: DataFrame) -> DataFrame:
    """Members and aliases of catalogue groups, with normalised text.

    Columns: group_name, cand (raw text), cand_norm, cand_len.
    """
    members = member_lookup(catalog).select("group_name", F.col("member").alias("cand"))
    groups = catalog.select("group_name").where(F.col("group_name").isNotNull()).distinct()
    alias_rows = (
        aliases.where(F.col("alias").isNotNull())
        .join(groups, "group_name", "left_semi")
        .select("group_name", F.col("alias").alias("cand"))
    )
    both = members.unionByName(alias_rows)
    normed = norm_name(F.col("cand"))
    return both.select("group_name", "cand", normed.alias("cand_norm"), F.length(normed).alias("cand_len"))


_CAND_TYPE = "array<struct<group_name:string,cand:string,cand_norm:string,cand_len:int>>"


def _candidate_array(cands: DataFrame) -> tuple[Column, int, int]:
    """The candidates as an array literal, with their shortest and longest
    normalised lengths.  The list is size-checked before it is collected."""
    rows = collect_bounded(cands, MAX_INLINE_CANDIDATES, "candidate list")
    rows = sorted(rows, key=lambda r: (r["group_name"], r["cand"]))
    if not rows:
        return F.array().cast(_CAND_TYPE), 0, 0
    lengths = [r["cand_len"] for r in rows]
    zipped = F.arrays_zip(
        F.lit([r["group_name"] for r in rows]),
        F.lit([r["cand"] for r in rows]),
        F.lit([r["cand_norm"] for r in rows]),
        F.lit(lengths),
    )
    return zipped.cast(_CAND_TYPE), min(lengths), max(lengths)


def _candidate_score(name_norm: Column, runs: Column, c: Column) -> Column:
    """Score of one candidate struct for a name: whole-name sim, or a word run's
    sim where that reaches RUN_THRESHOLD."""
    whole = sim_int(name_norm, c["cand_norm"])
    # A run can reach RUN_THRESHOLD only if its length is within 20% of the candidate's.
    close = F.filter(
        runs,
        lambda r: F.abs(F.length(r) - c["cand_len"]) * 100
        <= (100 - RUN_THRESHOLD) * F.greatest(F.length(r), c["cand_len"]),
    )
    run_best = F.array_max(F.transform(close, lambda r: sim_int(r, c["cand_norm"])))
    run_ok = F.when(run_best >= RUN_THRESHOLD, run_best)
    return F.greatest(whole, run_ok)


def _rank_key(score: Column, cand_len: Column, group_name: Column, cand: Column) -> Column:
    """A struct whose minimum is the best candidate: highest score, then longer
    candidate, then smaller group name, then smaller candidate text."""
    return F.struct(
        (-score).alias("neg_score"),
        (-cand_len).alias("neg_len"),
        group_name.alias("group_name"),
        cand.alias("cand"),
    )


def best_match(name_norm: Column, runs: Column, cand_array: Column) -> Column:
    """Rank key (see _rank_key) of the best candidate, or null without candidates.

    ``name_norm`` and ``runs`` should be plain column references (computed once per
    row beforehand), since the lambda reads them once per candidate.
    """
    return F.array_min(
        F.transform(
            cand_array,
            lambda c: _rank_key(_candidate_score(name_norm, runs, c), c["cand_len"], c["group_name"], c["cand"]),
        )
    )


def _settle(names: DataFrame, best: Column) -> DataFrame:
    """Turn a best-candidate struct into group_name, member, score columns."""
    # Scoring is the expensive step and must run once per distinct name.  Tying
    # it to the (always non-negative) partition id makes it nondeterministic, so
    # the optimizer never pushes a later filter on the match result below the
    # distinct step, where it would score every raw row.
    with_best = names.withColumn("_best", F.when(F.spark_partition_id() >= 0, best))
    score = -F.col("_best.neg_score")
    ok = (score >= MATCH_THRESHOLD) & (F.length(norm_name(F.col("equipment_name"))) > 0)
    keep = [c for c in names.columns if c not in ("_n", "_runs", "_top", "group_name", "member", "score")]
    return with_best.select(
        *keep,
        F.when(ok, F.col("_best.group_name")).alias("group_name"),
        F.when(ok, F.col("_best.cand")).alias("member"),
        F.coalesce(score, F.lit(0)).cast("int").alias("score"),
    )


def _spread(texts: DataFrame) -> DataFrame:
    """The rows over every core, whatever size a distinct step leaves them at: scoring is CPU-bound per text."""
    spark = texts.sparkSession
    return texts.repartition(max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism))


def _best_by_block(names: DataFrame, cands: DataFrame, least: int) -> DataFrame:
    """Each name's best candidate by the whole name alone, as ``_top``, in a catalogue of any size.

    Candidates are cut into blocks of at most about MAX_INLINE_CANDIDATES of similar length.  A name
    meets the blocks whose lengths allow a score of ``least``, and the best of its blocks wins; the
    rank key makes that the same match as over one array.
    """
    fields = ("group_name", "cand", "cand_norm", "cand_len")
    width = F.lit(-(-2 * cands.count() // MAX_INLINE_CANDIDATES))
    # Blocks are lengths, split further where one length alone would fill more than a block.
    arrays = cands.groupBy("cand_len", F.pmod(F.xxhash64("cand", "group_name"), width).alias("part")).agg(
        F.collect_list(F.struct(*fields)).alias("_cands")
    )
    sized = names.withColumn("_n", norm_name(F.col("equipment_name"))).withColumn("_len", F.length("_n"))
    lengths = sized.select("_len").distinct().join(
        bounded_broadcast(cands.select("cand_len").distinct()),
        F.least("_len", "cand_len") * 100 >= F.greatest("_len", "cand_len") * least,
    )
    met = sized.join(bounded_broadcast(lengths), "_len").join(arrays, "cand_len")
    no_runs = F.array().cast("array<string>")
    return met.groupBy("equipment_name").agg(F.min(best_match(F.col("_n"), no_runs, F.col("_cands"))).alias("_top"))


def _classify_many(names: DataFrame, cands: DataFrame, least: int = 0) -> DataFrame:
    """Match names to a catalogue of any size, exactly.

    Candidates that reach RUN_THRESHOLD against the whole name or one of its word runs are found by a
    similarity join, which compares only texts that share a piece.  They settle every name that has one,
    since no other candidate scores higher.  The other names are compared as a whole, block by block;
    with ``least`` above 0, scores below it may be missed there.
    """
    shared_dir(names.sparkSession)
    cands = cands.where("cand_len > 0").checkpoint()
    lo, hi = _run_bounds(*(n or 0 for n in cands.agg(F.min("cand_len"), F.max("cand_len")).first()))
    whole = norm_name(F.col("equipment_name"))
    texts = names.select("equipment_name", F.explode(F.array_union(F.array(whole), word_runs(whole, lo, hi))).alias("a")).where(F.length("a").between(max(lo, 1), hi)).checkpoint()
    near = similar_texts(_spread(texts.select("a").distinct()), cands.select("cand_norm").distinct(), RUN_THRESHOLD)
    found = texts.join(near, "a").join(cands, F.col("b") == F.col("cand_norm"))
    close = found.groupBy("equipment_name").agg(
        F.min(_rank_key(F.col("score"), F.col("cand_len"), F.col("group_name"), F.col("cand"))).alias("_top")
    ).checkpoint()
    rest = _best_by_block(names.join(close, "equipment_name", "left_anti"), cands, least)
    return _settle(names.join(close.unionByName(rest), "equipment_name", "left"), F.col("_top"))


def classify_distinct(names: DataFrame, catalog: DataFrame, aliases: DataFrame) -> DataFrame:
    """Match each row of ``names`` (column equipment_name, distinct, non-null)."""
    cands = candidates(catalog, aliases)
    if cands.count() > MAX_INLINE_CANDIDATES:
        return _classify_many(names, cands)
    arr, lo, hi = _candidate_array(cands)
    lo, hi = _run_bounds(lo, hi)
    prepared = (
        _spread(names)
        .withColumn("_n", norm_name(F.col("equipment_name")))
        .withColumn("_runs", word_runs(F.col("_n"), lo, hi))
    )
    return _settle(prepared, best_match(F.col("_n"), F.col("_runs"), arr))


def classify_names(requests: DataFrame, catalog: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per distinct non-null requested name: equipment_name, group_name,
    member, score."""
    names = requests.select("equipment_name").where(F.col("equipment_name").isNotNull()).distinct()
    return classify_distinct(names, catalog, aliases)


def classify_names_blocked(requests: DataFrame, catalog: DataFrame, aliases: DataFrame) -> DataFrame:
    """classify_names for catalogues too large to compare with every name, whatever their size.

    Groups and members equal those of classify_names.  Names without a group report the best score
    among the candidates compared, those whose length allows a match."""
    names = requests.select("equipment_name").where(F.col("equipment_name").isNotNull()).distinct()
    return _classify_many(names, candidates(catalog, aliases), MATCH_THRESHOLD)


# ---------------------------------------------------------------------------
# Requests
# ---------------------------------------------------------------------------


def request_intake(requests: DataFrame) -> DataFrame:
    """Open an assessment per request: raw name, normalised match key, stage 1,
    verdict false, no question yet."""
    return requests.select(
        "request_id",
        "equipment_name",
        norm_name(F.col("equipment_name")).alias("match_key"),
        F.lit(1).alias("stage"),
        F.lit(False).alias("verdict"),
        F.lit(None).cast("string").alias("question_id"),
    )


def request_errors(matched: DataFrame, profiles: DataFrame) -> DataFrame:
    """Attach the group's shares to matched requests and set error
    'unknown_equipment' (null name or no group) or 'no_profile'."""
    prof = bounded_broadcast(
        profiles.select(F.col("group_name").alias("_g"), *[F.col(c) for c in CRITERIA]).withColumn("_has", F.lit(True))
    )
    joined = matched.join(prof, matched["group_name"] == prof["_g"], "left")
    error = (
        F.when(F.col("group_name").isNull(), F.lit(UNKNOWN_EQUIPMENT))
        .when(F.col("_has").isNull(), F.lit(NO_PROFILE))
    )
    return joined.select(
        "request_id",
        "equipment_name",
        "group_name",
        "member",
        F.when(F.col("equipment_name").isNotNull(), F.col("score")).alias("score"),
        *[F.when(error.isNull(), F.col(c)).alias(c) for c in CRITERIA],
        error.alias("error"),
    )


def score_requests(
    requests: DataFrame, catalog: DataFrame, aliases: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Per request: matched group, member, score, the group's shares, and error
    'unknown_equipment' (null name or no group) or 'no_profile'.  Equal names get
    equal matches: each distinct name is scored once."""
    # One row per distinct name, used for a size check and the join.
    matches = computed_once(classify_names(requests, catalog, aliases))
    joined = requests.select("request_id", "equipment_name").join(bounded_broadcast(matches), "equipment_name", "left")
    return request_errors(joined, profiles)


def gate_routing(scored: DataFrame, threshold: float = GATE_THRESHOLD) -> DataFrame:
    """Route each scored request: 'questions' (gate true), 'verdict' (gate false)
    or 'error'."""
    gate = F.when(F.col("error").isNull(), F.col("criteria_8a") > F.lit(threshold))
    return scored.select(
        "request_id",
        "group_name",
        gate.alias("gate"),
        F.when(F.col("error").isNotNull(), "error").when(gate, "questions").otherwise("verdict").alias("route"),
    )


def assess_requests(scored: DataFrame, threshold: float = GATE_THRESHOLD) -> DataFrame:
    """One report row per request: status done, asking or error, with 8a and 8b
    as booleans where settled."""
    err = F.col("error").isNotNull()
    asking = F.col("criteria_8a") > F.lit(threshold)
    status = F.when(err, "error").when(asking, "asking").otherwise("done")
    return scored.select(
        "request_id",
        "equipment_name",
        "group_name",
        "score",
        status.alias("status"),
        F.when(~err & asking, F.lit(FIRST_QUESTION)).alias("question_id"),
        *[F.col(c) for c in CRITERIA[:7]],
        F.when(~err, asking).alias("criteria_8a"),
        F.when(~err & ~asking, F.lit(False)).alias("criteria_8b"),
        "error",
    )


def assess_matches(requests: DataFrame, matches: DataFrame, profiles: DataFrame, threshold: float = GATE_THRESHOLD) -> DataFrame:
    """One report row per request whose group was chosen elsewhere: ``matches`` has request_id, group_name,
    score and error.  A group without a profile is an error; failed requests stay as error rows."""
    shares = bounded_broadcast(profiles.select("group_name", *CRITERIA))
    chosen = requests.select("request_id", "equipment_name").join(matches.select("request_id", "group_name", "score", "error"), "request_id")
    joined = chosen.join(shares, "group_name", "left").withColumn(
        "error", F.coalesce("error", F.when(F.col("criteria_8a").isNull(), F.lit(NO_PROFILE)))
    )
    asking = F.when(F.col("error").isNull(), F.col("criteria_8a") > threshold)
    return joined.select(
        "request_id", "equipment_name", "group_name", "score",
        F.when(asking.isNull(), "error").when(asking, "asking").otherwise("done").alias("status"),
        *[F.when(asking.isNotNull(), F.col(c)).alias(c) for c in CRITERIA[:7]],
        asking.alias("criteria_8a"), F.when(~asking, F.lit(False)).alias("criteria_8b"), "error",
    )


def compare_matchers(requests: DataFrame, model: DataFrame, rule: DataFrame, gates: DataFrame) -> DataFrame:
    """How often the model and the spelling rule chose which groups for a name, and whether that matters.

    ``model`` is model_matches, ``rule`` classify_names, ``gates`` majority_gate.  Only requests with a name
    and a valid reply count.  equipment_name, model_group, rule_group, requests, the routes that both groups
    take ('questions', 'verdict' or 'error') and agreement: 'same_group', 'same_route' or 'different_route'.
    """
    replied = model.where(F.col("error").isNull() | (F.col("error") == UNKNOWN_GROUP)).select(
        "request_id", F.when(F.col("error").isNull(), F.col("group_name")).alias("model_group")
    )
    named = requests.where(F.col("equipment_name").isNotNull()).select("request_id", "equipment_name")
    counted = named.join(replied, "request_id").groupBy("equipment_name", "model_group").agg(F.count("*").alias("requests"))
    both = counted.join(rule.select("equipment_name", F.col("group_name").alias("rule_group")), "equipment_name")

    def route(side: str) -> DataFrame:
        goes = F.when(F.col("gate"), "questions").otherwise("verdict").alias(f"{side}_route")
        return bounded_broadcast(gates.select(F.col("group_name").alias(f"{side}_group"), goes))

    routed = both.join(route("model"), "model_group", "left").join(route("rule"), "rule_group", "left").fillna("error", ["model_route", "rule_route"])
    same = F.col("model_group").eqNullSafe(F.col("rule_group"))
    agreement = F.when(same, "same_group").when(F.col("model_route") == F.col("rule_route"), "same_route").otherwise("different_route")
    return routed.select("equipment_name", "model_group", "rule_group", "requests", "model_route", "rule_route", agreement.alias("agreement"))


def unknown_request_names(requests: DataFrame, catalog: DataFrame, aliases: DataFrame) -> DataFrame:
    """Requested names that matched no group, with request counts and best score."""
    counts = (
        requests.where(F.col("equipment_name").isNotNull())
        .groupBy("equipment_name")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    matches = classify_distinct(counts.select("equipment_name"), catalog, aliases)
    return (
        counts.join(matches, "equipment_name")
        .where(F.col("group_name").isNull())
        .select("equipment_name", "requests", F.col("score").alias("best_score"))
    )


REQUEST_INTAKE_SQL = """
SELECT request_id, equipment_name,
       trim(regexp_replace(lower(equipment_name), '[\\s\\x{0B}\\x{85}\\pZ]+', ' ', 'g')) AS match_key,
       1 AS stage, false AS verdict, NULL::VARCHAR AS question_id
FROM assessment_requests
"""
