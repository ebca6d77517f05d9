"""Exact duplicates, found against a persistent index of text digests.

The index is a folder of Parquet files, bucketed and sorted by digest. A delivery of documents is
anti-joined with it bucket by bucket, and only texts that it lacks are appended, so later deliveries
never read earlier texts again. One writer at a time may add to an index.

Null texts count as empty. Of equal texts within a delivery, the row with the largest id stays; a text
that the index already holds keeps the row of the earlier delivery. Rows that repeat both id and text
stay or go together. A null id loses to any other. Adding a delivery again changes nothing.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantsift.functions.sizing import shared_dir

# Rows of one text are dealt over this many keys, so that a very common text is spread over tasks.
DEALS = 1024


def create_index(spark: SparkSession, path: str, buckets: int | None = None) -> None:
    """Make an empty index in the new folder ``path``.

    With as many buckets as a session has shuffle partitions (the default), or more, joins leave the
    index where it is. The number is kept with the index.
    """
    count = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.range(1).select(F.lit(count).alias("buckets")).write.parquet(f"{path}/settings")


def open_index(spark: SparkSession, path: str) -> DataFrame:
    """The index in ``path``: ``digest`` (binary SHA-256) and ``keep_id``, bucketed by digest."""
    return spark.table(_register(spark, path))


def _register(spark: SparkSession, path: str) -> str:
    """The session's table name for the index in ``path``; files and their layout outlive the session."""
    name = f"digests_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
    try:
        buckets = spark.read.parquet(f"{path}/settings").first().buckets
    except AnalysisException as missing:
        raise FileNotFoundError(f"no digest index in {path}; make one with create_index") from missing
    place = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT) USING PARQUET "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{place}/digests'"
    )
    return name


def add_documents(docs: DataFrame, path: str) -> DataFrame:
    """Add the texts of ``docs`` (``doc_id``, ``text``) to the index in ``path`` and judge every row.

    Returns ``doc_id``, ``digest``, ``keep_id`` (the row that stays for its text), ``group_size`` (rows
    of this delivery with the text) and ``kept``.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    name = _register(spark, path)
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    rows = docs.select(F.col("doc_id").cast("long"), digest.alias("digest"), F.pmod(F.xxhash64("doc_id"), F.lit(DEALS)).alias("deal")).checkpoint()

    # At most DEALS rows a text from here on, however common it is.
    dealt = rows.groupBy("digest", "deal").agg(F.max("doc_id").alias("last_id"), F.count("*").alias("n"))
    texts = dealt.groupBy("digest").agg(F.max("last_id").alias("keep_id"))
    texts.join(spark.table(name).hint("merge"), "digest", "left_anti").write.insertInto(name)

    same = Window.partitionBy("digest")
    sized = dealt.select("digest", "deal", F.sum("n").over(same).alias("group_size"))
    settled = sized.join(spark.table(name).hint("merge"), "digest")
    return rows.join(settled, ["digest", "deal"]).select(
        "doc_id", "digest", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
    )
