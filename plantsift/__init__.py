"""plantsift: assess plant equipment against historical yes/no records with Spark.

Sites deliver workbooks of inspection records.  The library stacks them into one
table, groups inconsistent equipment names, computes each group's share of "Yes"
per criterion, matches free-text equipment names to groups, and replays
question-tree conversations over tables or streams of chat turns.  Every job is a
DataFrame -> DataFrame function; ``plantsift.jobs`` wires them to table folders.
"""

__all__ = ["constants"]
