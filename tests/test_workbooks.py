import io
import os
import zipfile
from datetime import datetime

from plantsift.sources import csv_io, workbooks
from plantsift.sources.tables import SCHEMAS
from plantsift.streaming import workbooks as ingest

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _xlsx(rows: bool = True, name: str = " Mixer ") -> bytes:
    """A made-up two-sheet workbook whose first listed sheet is stored as sheet2.xml."""
    shared = ["Equipment Group", "Criteria 1", "Site Name", name, "Yes", "Notes"]
    sst = f'<sst {NS}>' + "".join(f"<si><t xml:space=\"preserve\">{s}</t></si>" for s in shared) + "</sst>"
    records = (
        f'<worksheet {NS}><sheetData>'
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c>'
        '<c r="D1" t="inlineStr"><is><t>Equipment Group ID</t></is></c></row>'
        + ('<row r="2"><c r="A2" t="s"><v>3</v></c><c r="B2" t="s"><v>4</v></c><c r="D2"><v>7</v></c></row>'
           '<row r="4"><c r="B4"><v>1</v></c></row>' if rows else "")
        + '</sheetData></worksheet>'
    )
    notes = f'<worksheet {NS}><sheetData><row r="1"><c r="A1" t="s"><v>5</v></c></row></sheetData></worksheet>'
    book = (f'<workbook {NS} {RNS}><sheets><sheet name="Records" sheetId="1" r:id="rId2"/>'
            '<sheet name="Notes" sheetId="2" r:id="rId1"/></sheets></workbook>')
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
            '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml", book)
        zf.writestr("xl/_rels/workbook.xml.rels", rels)
        zf.writestr("xl/sharedStrings.xml", sst)
        zf.writestr("xl/worksheets/sheet1.xml", notes)
        zf.writestr("xl/worksheets/sheet2.xml", records)
    return buf.getvalue()


def _files(spark):
    t = datetime(2024, 1, 1)
    good = _xlsx()
    rows = [(p, t, len(c), c) for p, c in [
        ("raw/2024-01-01/S1.xlsx", good), ("raw/2024-01-01/~$S1.xlsx", good), ("raw/2024-01-01/a~$S1.xlsx", good),
        ("raw/2024-01-01/merged_sites_table.xlsx", good), ("raw/2024-01-01/S2.XLSX", good),
        ("raw/2024-01-01/archive/S3.xlsx", good), ("raw/2024-01-01/S4.xlsx", b"not a zip"),
    ]]
    return spark.createDataFrame(rows, SCHEMAS["workbook_files"])


def test_discovery_skips_decoys(spark):
    kept = {r["path"] for r in workbooks.workbook_discovery(_files(spark)).collect()}
    assert kept == {"raw/2024-01-01/S1.xlsx", "raw/2024-01-01/S4.xlsx"}


def test_decode_first_sheet_and_quarantine(spark, tmp_path):
    files = _files(spark)
    rows = workbooks.excel_scan(files, str(tmp_path / "scan")).collect()
    assert [(r["source_row"], r["equipment_name"], r["criteria_1"], r["record_id"], r["site_name"]) for r in
            sorted(rows, key=lambda r: r["source_row"])] == [(2, " Mixer ", "Yes", 7, None), (4, None, "1", None, None)]
    bad = spark.read.parquet(str(tmp_path / "scan" / "quarantine")).collect()
    assert [r["path"] for r in bad] == ["raw/2024-01-01/S4.xlsx"]


def test_folder_ingest_replaces_all_rows_of_a_redelivered_workbook(spark, tmp_path):
    catalog = spark.createDataFrame([("Mixing", ["Mixer"])], SCHEMAS["group_catalog"])
    out = str(tmp_path / "out")

    def deliver(day: int, content: bytes) -> list[tuple[str, int]]:
        path = tmp_path / "in" / "raw" / f"2024-01-0{day}" / "S1.xlsx"
        path.parent.mkdir(parents=True)
        path.write_bytes(content)
        os.utime(path, (1_700_000_000 + day, 1_700_000_000 + day))
        ingest.ingest_folder(spark, str(tmp_path / "in"), catalog, out, str(tmp_path / "checkpoint"))
        return sorted((r["source_path"], r["source_row"]) for r in ingest.ingested_records(spark, out).collect())

    assert deliver(2, _xlsx()) == [("raw/2024-01-02/S1.xlsx", 2), ("raw/2024-01-02/S1.xlsx", 4)]
    # An older version that arrives late and an unreadable one replace nothing.
    assert len(deliver(1, _xlsx(rows=False))) == 2
    assert len(deliver(3, b"not a zip")) == 2
    assert deliver(4, _xlsx(rows=False)) == []
    assert ingest.current_profiles(spark, out).count() == 0


def test_catalog_csv_round_trip(spark, tmp_path):
    rows = [("G", ["a", " b ", "it's"]), ("E", []), ("N", None), ("G", ["a"])]
    catalog = spark.createDataFrame(rows, SCHEMAS["group_catalog"])
    path = str(tmp_path / "catalog")
    csv_io.catalog_csv_sink(catalog, path)
    back = csv_io.catalog_csv_scan(spark, path).collect()
    assert sorted((r["group_name"], r["members"]) for r in back) == sorted(
        (g, m) for g, m in rows), back


def test_report_export_has_the_eleven_display_columns(spark, tmp_path):
    from pyspark.sql import functions as F

    # A made-up finished assessment.
    row = spark.createDataFrame([("Cooling", "Cooler")], "group_name string, equipment_name string")
    for c in ["criteria_1", "criteria_2", "criteria_3", "criteria_4", "criteria_5", "criteria_6", "criteria_7"]:
        row = row.withColumn(c, F.lit(0.5))
    row = row.withColumn("criteria_8a", F.lit(True)).withColumn("criteria_8b", F.lit(False))
    out = csv_io.display_report(row)
    assert out.columns == ["equipment group name"] + [f"Criteria {i}" for i in
                                                      ["1", "2", "3", "4", "5", "6", "7", "8a", "8b"]] + ["equipment name"]
    csv_io.report_csv_sink(row, str(tmp_path / "reports"))
    assert spark.read.option("header", "true").csv(str(tmp_path / "reports")).columns == out.columns
