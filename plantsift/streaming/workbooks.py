"""Workbook ingest and live group profiles as a file stream.

Every micro-batch decodes its workbooks once, on the executors, and adds their rows,
per-file sums of the coded criteria and versions under a folder of its batch and run.
Versions come last and name the run, so what a stopped run left of a batch never counts.  Readers take the rows of each file name's latest
readable version; a re-delivery therefore replaces all earlier rows and sums, even
when it has none of its own.  Replaced versions stay in storage.

Every batch also writes the profiles as they stand after it: the totals of the batch
before, plus the sums of files that came into force, less those of the versions they
replace.  Its cost follows what changed, not what was ever delivered.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from plantsift.constants import CRITERIA
from plantsift.operators.profiles import profile_sums, shares_of_sums
from plantsift.sources.tables import SCHEMAS
from plantsift.sources.workbooks import (
    SCAN_COLUMNS,
    decode_workbooks,
    quarantine_files,
    relative_listing,
    scanned_rows,
    workbook_discovery,
)


def read_delivery_stream(spark: SparkSession, listing_dir: str) -> DataFrame:
    """Listing rows arriving as Parquet files in ``listing_dir``."""
    return (
        spark.readStream.schema(SCHEMAS["workbook_files"])
        .option("maxFilesPerTrigger", 1)
        .option("recursiveFileLookup", "true")
        .parquet(listing_dir)
    )


def read_folder_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Listing rows of the files that arrive in a delivery folder, paths relative to it."""
    files = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    return relative_listing(files, folder)


_SUMS = [*CRITERIA, "records"]
_VERSION = "source_file string, path string, modification_time timestamp, batch_id int, run string"


def _versions(spark: SparkSession, out: str) -> DataFrame:
    """All readable versions so far, none before the first batch has ended."""
    try:
        return spark.read.schema(_VERSION).parquet(f"{out}/versions")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _VERSION)


def _latest(versions: DataFrame) -> DataFrame:
    """The version in force of every file name: source_path, batch_id and run."""
    return versions.groupBy("source_file").agg(F.max(F.struct("modification_time", "path", "batch_id", "run")).alias("v")).select(
        "source_file", F.col("v.path").alias("source_path"), "v.batch_id", "v.run"
    )


def _current(spark: SparkSession, out: str, name: str) -> DataFrame:
    """Rows of the table ``name`` that belong to the latest version of every file name."""
    keys = ["source_path", "batch_id", "run"]
    return spark.read.parquet(f"{out}/{name}").join(_latest(_versions(spark, out)).select(keys), keys, "left_semi")


def _totals(spark: SparkSession, out: str, offered: DataFrame, batch_id: int, run: str) -> DataFrame:
    """Group totals after a batch that ``offered`` new versions, from those of the batch before it."""
    earlier = _versions(spark, out).where(F.col("batch_id") < batch_id)
    known = earlier.join(offered.select("source_file").distinct(), "source_file", "left_semi")
    new = offered.select("source_file", "path", "modification_time", F.lit(batch_id).alias("batch_id"), F.lit(run).alias("run"))
    now, before = (_latest(v).withColumn("sign", F.lit(sign)) for v, sign in ((known.unionByName(new), 1), (known, -1)))
    # A version that stays in force is added and taken back.
    changed = now.unionByName(before).join(spark.read.parquet(f"{out}/partials"), ["source_path", "batch_id", "run"])
    parts = changed.select("group_name", *[(F.col("sign") * F.col(c)).alias(c) for c in _SUMS])
    last = earlier.agg(F.max(F.struct("batch_id", "run"))).first()[0]
    if last:
        parts = parts.unionByName(_written(spark, out, "totals", last))
    return parts.groupBy("group_name").agg(*[F.sum(c).alias(c) for c in _SUMS]).where("records > 0")


def _written(spark: SparkSession, out: str, name: str, batch: Row) -> DataFrame:
    return spark.read.parquet(f"{out}/{name}/batch_id={batch['batch_id']}/run={batch['run']}")


def start_ingest(
    listing: DataFrame, catalog: DataFrame, out_dir: str, checkpoint_dir: str
):
    """Start the ingest stream; it processes what is available and stops.

    Folders under ``out_dir``: records, partials, versions, quarantine, totals and profiles, one part per batch.
    """
    out = out_dir.rstrip("/")
    run = f"run-{uuid.uuid4().hex}"

    def ingest(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def add(rows: DataFrame, name: str) -> DataFrame:
            path = f"{out}/{name}/batch_id={batch_id}/run={run}"
            rows.write.parquet(path)
            return spark.read.parquet(path)

        found = workbook_discovery(batch)
        decoded = decode_workbooks(batch.join(found.select("path"), "path", "left_semi")).persist()
        unreadable = add(quarantine_files(decoded), "quarantine")
        records = add(scanned_rows(decoded), "records")
        decoded.unpersist()
        add(profile_sums(records, catalog, "source_path"), "partials")
        readable = found.join(unreadable, "path", "left_anti")
        offered = readable.select(F.col("file_name").alias("source_file"), "path", "modification_time")
        totals = add(_totals(spark, out, offered, batch_id, run), "totals")
        add(totals.select("group_name", *shares_of_sums(), "records"), "profiles")
        add(offered, "versions")

    return (
        listing.writeStream.foreachBatch(ingest)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def ingest_folder(spark: SparkSession, folder: str, catalog: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Ingest the workbooks that are new in ``folder`` since the last run with this checkpoint."""
    start_ingest(read_folder_stream(spark, folder), catalog, out_dir, checkpoint_dir).awaitTermination()


def ingested_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """The records table as the ingest holds it now."""
    return _current(spark, out_dir.rstrip("/"), "records").select(*SCAN_COLUMNS)


def current_profiles(spark: SparkSession, out_dir: str) -> DataFrame:
    """Group shares over the workbooks ingested so far, as the last batch wrote them."""
    out = out_dir.rstrip("/")
    last = _versions(spark, out).agg(F.max(F.struct("batch_id", "run"))).first()[0]
    if last is None:
        raise ValueError(f"no batch has been ingested into {out}")
    return _written(spark, out, "profiles", last)
