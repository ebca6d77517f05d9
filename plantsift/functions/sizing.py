"""Size checks before broadcasting and the shared folder for intermediate tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Lookup tables (catalogue members, aliases, profiles, question trees) are
# broadcast only when their rows take at most this many bytes as text.
BROADCAST_BYTES = 64 << 20


def bounded_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Return ``df`` marked for broadcast when its rows take at most ``max_bytes`` as JSON text.

    Larger inputs are returned unmarked, so the planner uses a shuffled join (with
    adaptive skew handling) instead of shipping an unbounded table to every task.
    """
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


def collect_bounded(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a small configuration table, refusing one above ``max_rows`` rows."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; it is meant to be a small lookup table")
    return rows


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Read from the session (``spark.checkpoint.dir`` or the context's checkpoint
    folder).  Only a local session without either gets a fresh temporary folder; a
    cluster without a shared folder is refused, since a machine-local folder would
    not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if sc.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="plantsift-")
        sc.setCheckpointDir(local)
        return sc.getCheckpointDir() or local
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")


def computed_once(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed now and kept in the shared folder: for small tables that are read more than
    once.  Unlike a cache, it survives lost executors and never answers for files that have changed since."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder, for one run's outputs."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
