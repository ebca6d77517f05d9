"""The package's jobs over a folder of Parquet tables, as functions of ``(spark, data_dir)``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantsift.functions.sizing import bounded_broadcast, shared_dir
from plantsift.llm import (
    benchmark_leaks, exact_duplicates, near_duplicates, personal_data, quality_rules, repeated_passages, source_divergence, source_mixing,
    token_files, url_templates, warc,
)

SITE_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document, cutoffs certified on ``labels``."""
    shared_dir(spark)
    measured = quality_rules.measure(table(spark, data_dir, "documents")).checkpoint()
    return quality_rules.apply_rules(measured, quality_rules.certified_cutoffs(measured, table(spark, data_dir, "labels")))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, places and a digest of the personal data in every document."""
    found = personal_data.find_personal_data(table(spark, data_dir, "documents").select("doc_id", "text"))
    base = ("email", "ip", "card", "phone")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, base),
        F.sha2(personal_data.spell(F.filter("spans", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
        personal_data.spell(F.col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's url by the site rules, and by learned path templates where none fits."""
    shared_dir(spark)
    return url_templates.judge_urls(table(spark, data_dir, "pages"), SITE_RULES)


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their five-word shingles; the first of each is kept."""
    groups = near_duplicates.near_duplicates(table(spark, data_dir, "documents"), least_percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 35 words or more that occur twice in the corpus, as a digest."""
    kept = repeated_passages.remove_repeats(table(spark, data_dir, "documents"), window=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and how much of it."""
    return benchmark_leaks.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of 1.5 times the corpus takes from every document, sources weighing 5, 2 and 1 in turn."""
    shared_dir(spark)
    docs = source_mixing.sized(table(spark, data_dir, "documents")).checkpoint()
    sizes = docs.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    weights = source_mixing.cycled_weights(sizes, (5.0, 2.0, 1.0))
    targets = source_mixing.source_targets(sizes.join(weights, "source_key"), 1.5, 2.0)
    taken = source_mixing.mix_sources(docs, weights, 1.5, 2.0).groupBy("doc_id").agg(F.sum("words").alias("taken"))
    return (
        docs.join(bounded_broadcast(targets), "source_key").join(taken, "doc_id", "left")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
    )


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives, read them back, and list each page's record."""
    path = new_folder(spark, "warc")
    pages = table(spark, data_dir, "pages").select(F.col("page_id").alias("record_id"), "url", F.encode("html", "UTF-8").alias("payload"))
    warc.write_warc(pages, path, date="2024-01-01T00:00:00Z")
    number = lambda c: F.substring_index(c, ":", -1).cast("long")
    return warc.read_warc(spark, path).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"), "problem",
    )


def write_and_list_tokens(spark: SparkSession, docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Write the documents' token ids to files, read them back, and list each document's place and checksum."""
    path = new_folder(spark, "tokens")
    token_files.write_token_files(docs, path, os.path.join(tokenizer_dir, "word_bpe_49k.json"), end_id=2, by_word=True)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"),
    )


def token_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token files of all documents, with the tokenizer in the folder that TOKENIZER_DIR names."""
    return write_and_list_tokens(spark, table(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"])


def exact_duplicates_of_new_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates among all documents, added to an index that is made for them."""
    path = new_folder(spark, "digests")
    exact_duplicates.create_index(spark, path)
    return exact_duplicates.add_documents(table(spark, data_dir, "documents"), path).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"),
    )


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of each language differ in their words, over all documents."""
    return source_divergence.compare_sources(table(spark, data_dir, "documents"))
