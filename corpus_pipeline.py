"""From raw documents to token files: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes the documents that the one before it kept and gives documents with the same
columns; the last gives the place of every document in the token files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantsift.functions.sizing import shared_dir
from plantsift.llm import benchmark_leaks, jobs, near_duplicates, quality_rules, source_mixing

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    shared_dir(spark)
    measured = quality_rules.measure(docs).checkpoint()
    judged = quality_rules.apply_rules(measured, quality_rules.certified_cutoffs(measured, jobs.table(spark, sf_dir, "labels")))
    return docs.join(judged.filter("kept").select("doc_id"), "doc_id", "left_semi").select(*COLUMNS)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, which share 80 percent of their shingles."""
    groups = near_duplicates.near_duplicates(docs, least_percent=80)
    return docs.join(groups.filter("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(*COLUMNS)


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    leaks = benchmark_leaks.find_leaks(docs, jobs.table(spark, sf_dir, "benchmark"))
    return docs.join(leaks, "doc_id", "left_anti").select(*COLUMNS)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents as they are, and half as many words again in pieces, from sources by weight."""
    return source_mixing.mix_texts(docs, (5.0, 2.0, 1.0), share=1.5, most=2.0, passes=1).select(*COLUMNS)


def tokenized_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place, token count and checksum of every piece in the token files."""
    return jobs.write_and_list_tokens(spark, docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("source mixing", mixed_documents),
    ("token files", tokenized_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over ``documents``; each result is written to the shared folder and read again."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = jobs.new_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
