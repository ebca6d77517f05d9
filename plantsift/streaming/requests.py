"""Scoring equipment requests as they arrive.

Every micro-batch is scored like a table of requests: each distinct name in it is
matched once, whatever number of requests carry it, and every request gets one row,
late ones included.  A batch counts once it is listed as complete; one that ran
again after a stop is read once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantsift.constants import CRITERIA
from plantsift.operators.matching import score_requests
from plantsift.sources.tables import SCHEMAS


def read_request_stream(spark: SparkSession, requests_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Requests arriving as Parquet files in ``requests_dir``, up to ``files_per_batch`` in a micro-batch."""
    return (
        spark.readStream.schema(SCHEMAS["assessment_requests"])
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(requests_dir)
    )


def start_request_stream(
    requests: DataFrame, catalog: DataFrame, aliases: DataFrame, profiles: DataFrame, out_dir: str, checkpoint_dir: str
):
    """Score what is available, append it to ``out_dir`` (see scored_requests) and stop."""
    cols = ["request_id", "equipment_name", "group_name", "member", "score", *CRITERIA, "error"]
    root, run = out_dir.rstrip("/"), f"run-{uuid.uuid4().hex}"

    def write(batch: DataFrame, batch_id: int) -> None:
        part = f"batch_id={batch_id}/run={run}"
        score_requests(batch, catalog, aliases, profiles).select(*cols).write.parquet(f"{root}/scored/{part}")
        batch.sparkSession.createDataFrame([(part,)], "part string").write.parquet(f"{root}/complete/{part}")

    return (
        requests.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def scored_requests(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rows of all complete batches, one per request."""
    root = out_dir.rstrip("/")
    runs = spark.read.parquet(f"{root}/complete").groupBy("batch_id").agg(F.min("run").alias("run"))
    return spark.read.parquet(f"{root}/scored").join(F.broadcast(runs), ["batch_id", "run"], "left_semi").drop("batch_id", "run")
