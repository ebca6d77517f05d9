"""Names and texts shared by the jobs.

The texts below are the user-facing strings of the assessment conversation and the
column labels of the exported files; they must stay exactly as written because
downstream readers compare them literally.
"""

# The nine yes/no criteria of a site record, in export order.
CRITERIA = [
    "criteria_1", "criteria_2", "criteria_3", "criteria_4", "criteria_5",
    "criteria_6", "criteria_7", "criteria_8a", "criteria_8b",
]

# Display labels used in exported CSV headers and workbook headers.
GROUP_LABEL = "equipment_group_name"
MEMBERS_LABEL = "equipments"
CRITERIA_LABELS = [
    "Criteria 1", "Criteria 2", "Criteria 3", "Criteria 4", "Criteria 5",
    "Criteria 6", "Criteria 7", "Criteria 8a", "Criteria 8b",
]

# Column labels of the exported assessment report, in export order.
REPORT_GROUP_LABEL = "equipment group name"
REPORT_NAME_LABEL = "equipment name"

# Workbook header labels and the record columns they map to.
WORKBOOK_LABELS = {
    "Equipment Group ID": "record_id",
    "Equipment Group": "equipment_name",
    "Criteria 1": "criteria_1",
    "Criteria 2": "criteria_2",
    "Criteria 3": "criteria_3",
    "Criteria 4": "criteria_4",
    "Criteria 5": "criteria_5",
    "Criteria 6": "criteria_6",
    "Criteria 7": "criteria_7",
    "Criteria 8a": "criteria_8a",
    "Criteria 8b": "criteria_8b",
    "Site Name": "site_name",
    "Inspector Note": "inspector_note",
}

# Answer codes: the only texts that count as a valid yes or no.
YES_TEXTS = ["Yes", "1"]
NO_TEXTS = ["No", "0"]

# Conversation texts.
FIRST_QUESTION = "question_1"
END_NODE = "END"
QUESTION_END = "question_end"
QUESTIONS_DONE_TEXT = "Questionary is done"
REQUEST_DONE_TEMPLATE = "Your request for %s is done"
RESTART_TEXT = "The agent has  been restarted, please write the new equipment to check"
REPLY_PREFIX = "system answer:  "
OUTPUT_NOT_DONE = "output is not done"

# Error codes of requests and conversation turns.
UNKNOWN_EQUIPMENT = "unknown_equipment"
NO_PROFILE = "no_profile"
INVALID_ANSWER = "invalid_answer"

# Majority gate on criterion 8a: strictly above this share sends an
# assessment to the questionnaire.
GATE_THRESHOLD = 0.5

# Name matching: scores are 0..100; below MATCH_THRESHOLD a name is unknown, and a
# run of words shorter than the whole name counts only at RUN_THRESHOLD or above.
MATCH_THRESHOLD = 55
RUN_THRESHOLD = 80
# Spelling variants are linked for clustering at this score or above.
PAIR_THRESHOLD = 71
