"""Site workbooks: discovery in the delivery folder and decoding on executors.

The delivery folder is read as a binary file listing (path, modification_time,
length, content), for example with ``spark.read.format("binaryFile")``.  Each
workbook is an .xlsx archive; its first sheet (first in the workbook's sheet list,
whatever part it is stored in) holds a header row of labels and one row per
record.  Decoding runs inside ``mapInPandas`` so that files are spread over the
executors and each task streams its rows out in bounded batches.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantsift.constants import WORKBOOK_LABELS

# File names the loader never reads.
MERGED_TABLE_NAME = "merged_sites_table.xlsx"
LOCK_MARK = "~$"
WORKBOOK_SUFFIX = ".xlsx"

SCAN_COLUMNS = [
    "source_path", "source_file", "source_row", "record_id", "equipment_name",
    "criteria_1", "criteria_2", "criteria_3", "criteria_4", "criteria_5", "criteria_6", "criteria_7",
    "criteria_8a", "criteria_8b", "site_name", "inspector_note",
]
SCAN_SCHEMA = T.StructType(
    [
        T.StructField(c, T.LongType() if c in ("source_row", "record_id") else T.StringType(), True)
        for c in SCAN_COLUMNS
    ]
    + [T.StructField("scan_error", T.StringType(), True), T.StructField("missing_labels", T.ArrayType(T.StringType()), True)]
)

# Labels that a complete header row has.
REQUIRED_LABELS = set(WORKBOOK_LABELS) - {"Inspector Note"}

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "p": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_M = "{%s}" % _NS["m"]
_BATCH_ROWS = 5000

# The decoder runs in Python workers; ship this module's code with the task so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def relative_listing(files: DataFrame, folder: str) -> DataFrame:
    """Binary files as (path, modification_time, length, content), with paths relative to ``folder``."""
    root = folder.rstrip("/") + "/"
    return files.select(
        F.regexp_replace(F.col("path"), "^.*?" + re.escape(root.split("://")[-1]), "").alias("path"),
        F.col("modificationTime").alias("modification_time"),
        "length",
        "content",
    )


def read_delivery_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List a delivery folder recursively, with paths relative to ``folder``."""
    return relative_listing(spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder), folder)


def is_workbook(path: Column) -> Column:
    """Whether the loader reads a file: 'raw/<folder>/<name>' (nothing deeper), a name
    ending exactly in '.xlsx', no lock file ('~$'), not the merged table."""
    parts = F.split(path, "/")
    name = F.element_at(parts, -1)
    return (
        (F.size(parts) == 3)
        & (F.element_at(parts, 1) == "raw")
        & name.endswith(WORKBOOK_SUFFIX)
        & ~name.contains(LOCK_MARK)
        & (name != MERGED_TABLE_NAME)
    )


def workbook_discovery(files: DataFrame) -> DataFrame:
    """The workbooks that the loader reads; see is_workbook."""
    parts = F.split(F.col("path"), "/")
    name = F.element_at(parts, -1)
    return files.where(is_workbook(F.col("path"))).select(
        "path", name.alias("file_name"), F.element_at(parts, 2).alias("folder"), "modification_time", "length"
    )


# ---------------------------------------------------------------------------
# Decoding
# ---------------------------------------------------------------------------


def _col_index(ref: str) -> int:
    letters = "".join(ch for ch in ref if ch.isalpha())
    n = 0
    for ch in letters.upper():
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(node: ElementTree.Element) -> str:
    """Text of a string item: its <t>, or the <t> of each rich-text run; phonetic
    hints (<rPh>) are not part of the value."""
    parts = []
    for child in node:
        if child.tag == _M + "t":
            parts.append(child.text or "")
        elif child.tag == _M + "r":
            t = child.find("m:t", _NS)
            parts.append((t.text or "") if t is not None else "")
    return "".join(parts)


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    try:
        raw = zf.read("xl/sharedStrings.xml")
    except KeyError:
        return []
    root = ElementTree.fromstring(raw)
    return [_text_of(si) for si in root.findall("m:si", _NS)]


def _first_sheet_part(zf: zipfile.ZipFile) -> str:
    book = ElementTree.fromstring(zf.read("xl/workbook.xml"))
    sheets = book.find("m:sheets", _NS)
    first = sheets.findall("m:sheet", _NS)[0]
    rid = first.get("{%s}id" % _NS["r"])
    rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("p:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            if target.startswith("/"):
                return target.lstrip("/")
            return posixpath.normpath(posixpath.join("xl", target))
    raise KeyError(f"no part for sheet relationship {rid}")


def _number_text(v: str) -> str:
    """Numeric cells as their integer digits when integral ('1.0' -> '1')."""
    try:
        f = float(v)
    except ValueError:
        return v
    if f.is_integer():
        return str(int(f))
    return v


def _cell_value(c: ElementTree.Element, shared: list[str]) -> str | None:
    kind = c.get("t", "n")
    if kind == "inlineStr":
        node = c.find("m:is", _NS)
        return None if node is None else _text_of(node)
    v = c.find("m:v", _NS)
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind == "n":
        return _number_text(v.text)
    return v.text


def _decode_rows(path: str, content: bytes) -> Iterator[dict]:
    """Yield one dict per data row of the first sheet of one workbook, and a last one
    that only names the labels its header row lacks."""
    file_name = path.rsplit("/", 1)[-1]
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared = _shared_strings(zf)
        part = _first_sheet_part(zf)
        header: dict[int, str] = {}
        missing = sorted(REQUIRED_LABELS)
        row_no = 0
        with zf.open(part) as sheet:
            for _, row in ElementTree.iterparse(sheet, events=("end",)):
                if row.tag != _M + "row":
                    continue
                cells = row.findall("m:c", _NS)
                # The row number is optional; without one, the row follows the last.
                row_no = int(row.get("r") or row_no + 1)
                values: dict[int, str | None] = {}
                for pos, c in enumerate(cells):
                    ref = c.get("r")
                    values[_col_index(ref) if ref else pos] = _cell_value(c, shared)
                row.clear()
                if row_no == 1:
                    header = {i: WORKBOOK_LABELS[v] for i, v in values.items() if v in WORKBOOK_LABELS}
                    missing = sorted(REQUIRED_LABELS - set(values.values()))
                    continue
                if not cells:
                    continue
                rec = dict.fromkeys(SCAN_SCHEMA.names)
                rec.update(source_path=path, source_file=file_name, source_row=row_no)
                for i, col in header.items():
                    rec[col] = values.get(i)
                if rec["record_id"] is not None:
                    try:
                        rec["record_id"] = int(float(rec["record_id"]))
                    except ValueError:
                        rec["record_id"] = None
                yield rec
    yield dict.fromkeys(SCAN_SCHEMA.names) | {"source_path": path, "source_file": file_name, "missing_labels": missing}


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            buf: list[dict] = []
            try:
                for rec in _decode_rows(path, bytes(content)):
                    buf.append(rec)
                    if len(buf) >= _BATCH_ROWS:
                        yield _frame(buf)
                        buf = []
            except Exception as exc:  # any undecodable upload is quarantined, not fatal
                buf = []
                err = dict.fromkeys(SCAN_SCHEMA.names)
                err.update(source_path=path, source_file=path.rsplit("/", 1)[-1])
                err["scan_error"] = f"{type(exc).__name__}: {exc}"[:500]
                yield _frame([err])
                continue
            if buf:
                yield _frame(buf)


def _frame(rows: list[dict]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=SCAN_SCHEMA.names, dtype=object)


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Decode every given workbook into rows (columns SCAN_COLUMNS, scan_error and
    missing_labels).  A file that cannot be decoded gives one row with scan_error
    set, from which quarantine_files() lists it; partial rows of such a file
    are dropped with it.  Every other file gives one row with missing_labels set."""
    return files.select("path", "content").mapInPandas(_decode_batches, SCAN_SCHEMA)


def record_rows(decoded: DataFrame) -> DataFrame:
    """Rows that hold a record, those of half-read files included."""
    return decoded.where(F.col("scan_error").isNull() & F.col("missing_labels").isNull()).select(*SCAN_COLUMNS)


def read_files(decoded: DataFrame) -> DataFrame:
    """path and missing_labels of every file that could be decoded to its end."""
    return decoded.where(F.col("missing_labels").isNotNull()).select(F.col("source_path").alias("path"), "missing_labels")


def scanned_rows(decoded: DataFrame) -> DataFrame:
    """Rows of the files that decoded cleanly."""
    bad = decoded.where(F.col("scan_error").isNotNull()).select("source_path").distinct()
    return record_rows(decoded).join(bad, "source_path", "left_anti")


def quarantine_files(decoded: DataFrame) -> DataFrame:
    """path and reason of every file that could not be decoded."""
    return decoded.where(F.col("scan_error").isNotNull()).select(
        F.col("source_path").alias("path"), F.col("scan_error").alias("reason")
    )


def decode_once(files: DataFrame, out_dir: str) -> DataFrame:
    """Decode every discovered workbook once, into the new folder ``out_dir``: rows in
    ``decoded``, which is returned, and undecodable files with their reason in ``quarantine``."""
    spark = files.sparkSession
    kept = files.join(workbook_discovery(files).select("path"), "path", "left_semi")
    decode_workbooks(kept).write.parquet(f"{out_dir}/decoded")
    decoded = spark.read.parquet(f"{out_dir}/decoded")
    quarantine_files(decoded).write.parquet(f"{out_dir}/quarantine")
    return decoded


def excel_scan(files: DataFrame, out_dir: str) -> DataFrame:
    """The rows of every discovered workbook, every delivered version included; see decode_once."""
    return scanned_rows(decode_once(files, out_dir))


def ingest_latest(files: DataFrame, out_dir: str) -> DataFrame:
    """The records table: rows of the latest readable version of every file name; see decode_once.

    A delivery that cannot be decoded does not replace an earlier readable one.
    """
    decoded = decode_once(files, out_dir)
    readable = workbook_discovery(files).join(quarantine_files(decoded), "path", "left_anti")
    latest = readable.groupBy("file_name").agg(F.max(F.struct("modification_time", "path")).alias("v"))
    return record_rows(decoded).join(latest.select(F.col("v.path").alias("source_path")), "source_path", "left_semi")
