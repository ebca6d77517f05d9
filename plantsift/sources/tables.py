"""Explicit schemas for the input tables and a reader that applies them.

Reading with a declared schema keeps column types stable whatever the files hold
and lets the Parquet scan prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from plantsift.constants import CRITERIA

_S, _L, _I = T.StringType(), T.LongType(), T.IntegerType()
_TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RECORD_FIELDS = (
    [("source_file", _S), ("source_row", _L), ("record_id", _L), ("equipment_name", _S)]
    + [(c, _S) for c in CRITERIA]
    + [("site_name", _S), ("inspector_note", _S)]
)

SCHEMAS: dict[str, T.StructType] = {
    "site_records": _struct(*RECORD_FIELDS),
    "workbook_files": _struct(
        ("path", _S), ("modification_time", _TS), ("length", _L), ("content", T.BinaryType())
    ),
    "group_catalog": _struct(("group_name", _S), ("members", T.ArrayType(_S, True))),
    "name_aliases": _struct(("alias", _S), ("group_name", _S)),
    "tree_edges": _struct(("tree_id", _S), ("question_id", _S), ("answer", _S), ("next_id", _S)),
    "tree_questions": _struct(("tree_id", _S), ("question_id", _S), ("text", _S)),
    "assessment_requests": _struct(
        ("request_id", _L), ("requested_at", _TS), ("site_name", _S), ("equipment_name", _S)
    ),
    "match_replies": _struct(
        ("reply_id", _L), ("request_id", _L), ("attempt", _I), ("replied_at", _TS),
        ("reply", _S), ("error", _S),
    ),
    "group_replies": _struct(
        ("reply_id", _L), ("block_id", _L), ("attempt", _I), ("replied_at", _TS),
        ("reply", _S), ("error", _S),
    ),
    "chat_turns": _struct(
        ("session_id", _L), ("seq", _L), ("ts", _TS), ("kind", _S), ("text", _S)
    ),
}

PROFILE_SCHEMA = _struct(("group_name", _S), *[(c, T.DoubleType()) for c in CRITERIA])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
