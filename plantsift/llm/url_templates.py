"""Judge URLs by explicit rules, and the rest by path templates learned from the judged ones.

The paths of a host form a tree. Level by level, segments that most pages don't share become
wildcards, and branches whose labelled pages are as good as those of their siblings are merged into
the wildcard too; a branch without labels isn't, as nothing shows that it is alike. What is left is a template per URL; a template is rejected when the
smoothed share of bad among its labelled pages is high.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantsift.llm.expressions import CAPITALS, SMALL

DEPTH = 4


def url_host(url: Column) -> Column:
    """Host in lower case: from the first ``://`` to the next ``/``, ``?`` or ``#``. Empty where there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")), CAPITALS, SMALL)


def url_path(url: Column) -> Column:
    """Path after the host, up to ``?`` or ``#``. Empty where there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def match_rules(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest fitting rule of a short list, or null. ``host/path`` fits the host and its subdomains
    where the path starts with the rule's."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def learn_templates(urls: DataFrame, least_share: float = 0.02, least_pages: int = 20, surprise: float = 3.0) -> DataFrame:
    """Add ``template`` to ``urls`` (``host``, ``path``, ``bad``: true, false or null where unlabelled).

    A segment is variable if fewer than ``least_pages`` pages or the share ``least_share`` of its parent's
    pages have it. Any other stays literal, unless it and its siblings both have labelled pages, whose
    shares of bad ones are at most ``surprise`` standard errors apart. Segments below DEPTH count as one wildcard. The tables are checkpointed
    at each level, which has joins on the one before.
    """
    segments = F.array_remove(F.split("path", "/"), "")
    now = urls.withColumn("_segments", segments).withColumn("template", F.lit("")).checkpoint()
    for level in range(DEPTH):
        now = now.withColumn("_segment", F.get("_segments", F.lit(level)))
        counted = now.filter("_segment IS NOT NULL").groupBy("host", "template", "_segment").agg(
            F.count("*").alias("n"), F.count("bad").alias("labelled"), F.count_if("bad").alias("bad"),
        )
        parents = counted.groupBy("host", "template").agg(F.sum("n").alias("all_n"), F.sum("labelled").alias("all_labelled"), F.sum("bad").alias("all_bad"))
        rate, others = F.col("all_bad") / F.col("all_labelled"), F.col("all_labelled") - F.col("labelled")
        error = F.sqrt(rate * (1 - rate) * (1 / F.col("labelled") + 1 / others))
        apart = F.abs(F.col("bad") / F.col("labelled") - (F.col("all_bad") - F.col("bad")) / others)
        alone = (F.col("labelled") == 0) | (others == 0)
        literal = counted.join(parents, ["host", "template"]).filter(
            (F.col("n") >= least_pages) & (F.col("n") >= least_share * F.col("all_n")) & F.when(alone, True).otherwise(apart > surprise * error)
        ).select("host", "template", "_segment", F.lit(True).alias("_literal"))
        last = F.when(F.col("_segment").isNull(), "").when(F.col("_literal"), F.concat(F.lit("/"), "_segment")).otherwise("/*")
        now = now.join(literal, ["host", "template", "_segment"], "left").withColumn("template", F.concat("template", last)).drop("_literal", "_segment").checkpoint()
    deeper = F.when(F.size("_segments") > DEPTH, "/**").otherwise("")
    return now.withColumn("template", F.concat("template", deeper)).drop("_segments")


def judge_urls(pages: DataFrame, rules: dict[str, str], most_bad: float = 0.8, weight: float = 10.0) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``bad_share`` for every url.

    ``rules`` give ``allow`` or ``block``. URLs that a rule decides are the labelled pages. A template's
    share of bad among them is smoothed towards that of all by ``weight`` pages, so a template
    needs evidence of its own to be blocked. Null urls have an empty host and path.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    ruled = parts.withColumn("rule", match_rules(F.col("host"), F.col("path"), rules))
    blocked = F.col("rule").isin([rule for rule, verdict in rules.items() if verdict == "block"])
    learned = learn_templates(ruled.withColumn("bad", blocked))

    templates = learned.groupBy("host", "template").agg(F.count("bad").alias("labelled"), F.count_if("bad").alias("bad"))
    # A single row.
    overall = F.broadcast(templates.agg(F.coalesce(F.try_divide(F.sum("bad"), F.sum("labelled")), F.lit(0.0)).alias("rate")))
    purity = templates.join(overall).select("host", "template", ((F.col("bad") + weight * F.col("rate")) / (F.col("labelled") + weight)).alias("bad_share"))
    ruling = F.when(blocked, "block").when(F.col("rule").isNotNull(), "allow")
    learned_verdict = F.when(F.col("bad_share") > most_bad, "block").otherwise("allow")
    return learned.join(purity, ["host", "template"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce(ruling, learned_verdict).alias("verdict"), "template", "bad_share",
    )
