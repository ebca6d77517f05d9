from conftest import rows_of

from plantsift.operators import replies
from plantsift.sources.tables import SCHEMAS

# Made-up model replies covering valid and broken shapes.
MATCH = {
    1: ('{"equipment_group_name": "Mixing", "new_equipment": "Mixer", "classification_score": 90}', ("Mixing", "Mixer", 90, None)),
    2: ('```json\n{"equipment_group_name": "Mixing", "new_equipment": "Mixer"}\n```', ("Mixing", "Mixer", 0, None)),
    3: ('{"equipment_group_name": "Mixing", "new_equipment": "Mixer", "classification_score": "75"}', ("Mixing", "Mixer", 75, None)),
    4: ('{"equipment_group_name": "Mixing", "new_equipment": "Mixer", "classification_score": -1}', (None, None, None, "invalid_reply")),
    5: ('{"equipment_group_name": "Mixing", "new_equipment": "Mixer", "classification_score": 101}', (None, None, None, "invalid_reply")),
    6: ('{"equipment_group_name": "Mixing", "new_equ', (None, None, None, "invalid_reply")),
    7: ("It is a mixer.", (None, None, None, "invalid_reply")),
    8: (None, (None, None, None, "no_reply")),
    9: ('{"equipment_group_name": "Mixing", "classification_score": 3}', (None, None, None, "invalid_reply")),
    10: ('{"equipment_group_name": "Mixing", "new_equipment": "Mixer", "classification_score": 5.5}', (None, None, None, "invalid_reply")),
}


def test_match_replies(spark):
    rows = [(k, 1, 1, None, reply, None) for k, (reply, _) in MATCH.items()]
    got = {r["reply_id"]: (r["group_name"], r["new_equipment"], r["score"], r["error"])
           for r in replies.parse_match_replies(spark.createDataFrame(rows, SCHEMAS["match_replies"])).collect()}
    assert got == {k: exp for k, (_, exp) in MATCH.items()}


def test_group_replies(spark):
    good = '{"equipment_groups": [{"equipment_group_name": "Mixing", "equipments": ["Mixer", "Blender"]}, {"equipment_group_name": "Drying", "equipments": []}]}'
    rows = [
        (1, 7, 1, None, good, None),
        (2, 7, 2, None, '{"equipment_groups": []}', None),
        (3, 8, 1, None, '{"groups": []}', None),
        (4, 8, 1, None, '{"equipment_groups": [{"equipment_group_name": "X"}]}', None),
        (5, 9, 1, None, None, "timeout"),
    ]
    out = replies.parse_group_replies(spark.createDataFrame(rows, SCHEMAS["group_replies"])).collect()
    got = {(r["reply_id"], r["entry"]): (r["group_name"], r["members"], r["error"]) for r in out}
    assert got[(1, 0)] == ("Mixing", ["Mixer", "Blender"], None) and got[(1, 1)] == ("Drying", [], None)
    assert got[(2, None)] == (None, None, None)
    assert got[(3, None)][2] == "invalid_reply" and got[(4, None)][2] == "invalid_reply"
    assert got[(5, None)][2] == "no_reply"


def test_problems_of_a_proposed_catalogue(spark):
    records = spark.createDataFrame([("Pump",), ("Pump",), ("Fan",), ("Kiln",), (None,)], "equipment_name string")
    catalog = spark.createDataFrame([("B", ["Pump", "Robot"]), ("A", ["Pump", "Fan", "Robot"]), ("E", [])], "group_name string, members array<string>")
    assert rows_of(replies.catalog_problems(records, catalog)) == [
        ("Kiln", "left_out", (), 1), ("Pump", "several_groups", ("A", "B"), 2),
        ("Robot", "invented", ("A", "B"), 0), ("Robot", "several_groups", ("A", "B"), 0),
    ]
