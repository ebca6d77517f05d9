"""Small inputs built by the tests.  All names, sites and answers are made up."""

import io
import zipfile
from datetime import datetime, timedelta

from plantsift.constants import CRITERIA
from plantsift.sources.tables import SCHEMAS

A = ["Yes", "No", "Yes", "No", "Yes", "No", "Yes", "Yes", "No"]
B = ["No", "Yes", "No", "Yes", "No", "Yes", "No", "No", "Yes"]

SITE_ROWS = [
    ("ABC", 1, "Boiler", A), ("ABC", 2, "Conveyor", B), ("ABC", 3, "Furnace", A), ("ABC", 4, "Compressor", B),
    ("ABC", 5, "Mixer", A), ("ABC", 6, "Pump", A), ("ABC", 7, "Generator", B), ("ABC", 8, "Chiller", A),
    ("ABC", 9, "Valve", B), ("ABC", 10, "Fan", A), ("ABC", 11, "Blower", B), ("ABC", 12, "Heater", A),
    ("ABC", 13, "Dryer", B), ("ABC", 14, "Cooler", A), ("ABC", 15, "Turbine", B),
    ("BBB", 1, "Coolers", A), ("BBB", 2, "Turbines", B),
]

CATALOG = [
    ("Heating", ["Boiler", "Furnace", "Heater"]),
    ("Cooling", ["Chiller", "Cooler"]),
    ("Power Generation", ["Generator", "Turbine"]),
    ("Material Handling", ["Conveyor", "Mixer", "Pump", "Valve"]),
    ("Air Handling", ["Fan", "Blower"]),
    ("Drying", ["Dryer"]),
]

# Expected shares (criterion 1) per group with the carry-forward fill.
CARRY_FORWARD_SHARE = {
    "Air Handling": 0.5, "Cooling": 1.0, "Drying": 0.0, "Heating": 0.75,
    "Material Handling": 0.5, "Power Generation": 0.25,
}

DEFAULT_TREE = [
    ("default", "question_1", "yes", "question_3"), ("default", "question_1", "no", "question_2"),
    ("default", "question_2", "yes", "question_3"), ("default", "question_2", "no", "END"),
    ("default", "question_3", "yes", "question_4"), ("default", "question_3", "no", "question_4"),
    ("default", "question_4", "yes", "END"), ("default", "question_4", "no", "END"),
]
QUESTIONS = [("default", f"question_{i}", f"Question {i}?") for i in range(1, 5)]


def site_records(spark):
    rows = []
    for site, rid, name, answers in SITE_ROWS:
        rows.append((f"{site}.xlsx", rid + 1, rid, name, *answers, site, None))
    return spark.createDataFrame(rows, SCHEMAS["site_records"])


def catalog(spark, extra=()):
    return spark.createDataFrame(list(CATALOG) + list(extra), SCHEMAS["group_catalog"])


def aliases(spark, rows=()):
    return spark.createDataFrame(list(rows), SCHEMAS["name_aliases"])


def tree(spark):
    return spark.createDataFrame(DEFAULT_TREE, SCHEMAS["tree_edges"])


def questions(spark):
    return spark.createDataFrame(QUESTIONS, SCHEMAS["tree_questions"])


LABELS = ["Equipment Group", *(f"Criteria {c}" for c in ["1", "2", "3", "4", "5", "6", "7", "8a", "8b"])]
_MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(rows, labels=tuple(LABELS)) -> bytes:
    """An .xlsx file with one sheet: a header of ``labels`` and ``rows`` of texts, numbers or None."""
    def cell(v):
        if v is None:
            return "<c/>"
        return f"<c><v>{v}</v></c>" if isinstance(v, int) else f'<c t="inlineStr"><is><t xml:space="preserve">{v}</t></is></c>'

    lines = "".join("<row>" + "".join(map(cell, row)) + "</row>" for row in [labels, *rows])
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("xl/workbook.xml", f'<workbook {_MAIN} xmlns:r="{_REL}"><sheets><sheet name="R" sheetId="1" r:id="a"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                    '<Relationship Id="a" Target="worksheets/sheet1.xml"/></Relationships>')
        zf.writestr("xl/worksheets/sheet1.xml", f"<worksheet {_MAIN}><sheetData>{lines}</sheetData></worksheet>")
    return buf.getvalue()


def delivered(spark, files):
    """A listing of ``files``: (path, hour of modification, content)."""
    rows = [(path, datetime(2024, 1, 1) + timedelta(hours=hour), len(content), content) for path, hour, content in files]
    return spark.createDataFrame(rows, SCHEMAS["workbook_files"])


__all__ = ["CRITERIA"]
