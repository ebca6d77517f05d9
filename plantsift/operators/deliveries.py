"""What the deliveries of workbooks did: their faults, their changes, and the profiles of every day.

A delivery is a workbook that could be read.  Sites deliver a file again under the same name; its
versions are ordered by modification time, then path.  On any day, the records are those of the
latest version of every file name among the deliveries up to that day.

Profiles over time are built from changes alone: a version's sums count from the day it comes into
force until the day another version replaces it, and running totals of these changes give every
day's shares.  Every workbook is read and summed once, however many days there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantsift.constants import CRITERIA, GATE_THRESHOLD
from plantsift.functions.answers import encode_answer
from plantsift.functions.sizing import bounded_broadcast
from plantsift.operators.catalog import member_lookup
from plantsift.operators.profiles import profile_sums, shares_of_sums
from plantsift.sources.workbooks import decode_once, is_workbook, read_files, record_rows, workbook_discovery

RECORD = ["equipment_name", *CRITERIA]


def check_deliveries(files: DataFrame, catalog: DataFrame, out_dir: str) -> DataFrame:
    """One row per delivered file: path; status 'skipped' (not a workbook that the loader reads),
    'unreadable' or 'valid'; and for valid ones records, missing_labels (labels its header lacks),
    null_names, unmatched_names (rows whose name is no catalogue member) and invalid_answers
    (criteria cells).  Rows and the list of unreadable files are written to the new folder ``out_dir``."""
    decoded = decode_once(files, out_dir)
    members = bounded_broadcast(member_lookup(catalog).select(F.col("member").alias("equipment_name"), F.lit(True).alias("known")).distinct())
    invalid = sum((encode_answer(F.col(c)).isNull().cast("long") for c in CRITERIA), F.lit(0))
    counts = record_rows(decoded).join(members, "equipment_name", "left").groupBy(F.col("source_path").alias("path")).agg(
        F.count("*").alias("records"),
        F.count_if(F.col("equipment_name").isNull()).alias("null_names"),
        F.count_if(F.col("equipment_name").isNotNull() & F.col("known").isNull()).alias("unmatched_names"),
        F.sum(invalid).alias("invalid_answers"),
    )
    valid = F.col("missing_labels").isNotNull()
    status = F.when(~is_workbook(F.col("path")), "skipped").when(valid, "valid").otherwise("unreadable")
    count = lambda name: F.when(valid, F.coalesce(name, F.lit(0))).alias(name)
    return files.select("path").join(read_files(decoded), "path", "left").join(counts, "path", "left").select(
        "path", status.alias("status"), count("records"), "missing_labels", *map(count, ("null_names", "unmatched_names", "invalid_answers")),
    )


def deliveries(files: DataFrame, decoded: DataFrame) -> DataFrame:
    """The workbooks that could be read: path, file_name, folder (the delivery day), modification_time."""
    return workbook_discovery(files).join(read_files(decoded), "path", "left_semi").drop("missing_labels", "length")


def record_changes(files: DataFrame, out_dir: str) -> DataFrame:
    """Records that a file's new version holds more or less often than the version before it.

    source_path and previous_path, the record (name and criteria), old_count and new_count.  Every
    row is read once and counted for both versions that it is compared in; no two versions are joined.
    """
    decoded = decode_once(files, out_dir)
    order = Window.partitionBy("file_name").orderBy("modification_time", "path")
    pairs = deliveries(files, decoded).select("path", F.lag("path").over(order).alias("earlier"), F.lead("path").over(order).alias("later"))
    roles = pairs.select(F.col("path").alias("read_path"), F.explode(F.array(
        F.struct(F.col("path").alias("source_path"), F.col("earlier").alias("previous_path"), F.lit(1).alias("is_new")),
        F.struct(F.col("later").alias("source_path"), F.col("path").alias("previous_path"), F.lit(0).alias("is_new")),
    )).alias("role")).select("read_path", "role.*").where("source_path IS NOT NULL AND previous_path IS NOT NULL")
    rows = record_rows(decoded).select(F.col("source_path").alias("read_path"), *RECORD)
    counted = rows.join(roles, "read_path").groupBy("source_path", "previous_path", *RECORD).agg(
        F.sum(1 - F.col("is_new")).alias("old_count"), F.sum("is_new").alias("new_count"),
    )
    return counted.where("old_count != new_count")


def _in_force(versions: DataFrame) -> DataFrame:
    """When a version counts: path, day and sign, 1 on the day it comes into force, -1 on the day it is replaced.

    A version that is older than what an earlier day delivered never counts."""
    days = Window.partitionBy("file_name").orderBy("folder")
    best = versions.groupBy("file_name", "folder").agg(F.max(F.struct("modification_time", "path")).alias("version"))
    held = best.select("file_name", "folder", F.max("version").over(days)["path"].alias("path"))
    changes = held.select("folder", "path", F.lag("path").over(days).alias("before")).where(~F.col("path").eqNullSafe(F.col("before")))
    return changes.select(F.col("folder").alias("day"), F.explode(F.array(
        F.struct("path", F.lit(1).alias("sign")), F.struct(F.col("before").alias("path"), F.lit(-1).alias("sign")),
    )).alias("change")).select("day", "change.*").where(F.col("path").isNotNull())


def profile_history(files: DataFrame, catalog: DataFrame, out_dir: str) -> DataFrame:
    """Every group's shares on every day with a delivery, and what the day changed.

    delivery_day, group_name, the criteria shares, records, gate (criteria_8a strictly above one half)
    and change: 'new' without a profile on the delivery day before, 'flipped' when the gate differs
    from that day's, else 'same'.
    """
    decoded = decode_once(files, out_dir)
    versions = deliveries(files, decoded)
    sums = profile_sums(record_rows(decoded), catalog, "source_path").withColumnRenamed("source_path", "path")
    parts = [*CRITERIA, "records"]
    changes = _in_force(versions).join(sums, "path").groupBy("group_name", "day").agg(*[F.sum(F.col("sign") * F.col(c)).alias(c) for c in parts])

    # One row per calendar day with a delivery: a small table, numbered in one window.
    calendar = versions.select(F.col("folder").alias("day")).distinct().select(
        "day", F.row_number().over(Window.orderBy("day")).alias("number"), F.count("*").over(Window.partitionBy()).alias("last"),
    )
    group = Window.partitionBy("group_name").orderBy("number")
    totals = changes.join(calendar, "day").select(
        "group_name", "number", F.coalesce(F.lead("number").over(group) - 1, "last").alias("until"), *[F.sum(c).over(group).alias(c) for c in parts],
    )
    daily = totals.where("records > 0").select("group_name", F.explode(F.sequence("number", "until")).alias("number"), *shares_of_sums(), "records")
    gated = daily.withColumn("gate", F.col("criteria_8a") > GATE_THRESHOLD)
    before = F.when(F.lag("number").over(group) == F.col("number") - 1, F.lag("gate").over(group))
    change = F.when(before.isNull(), "new").when(before != F.col("gate"), "flipped").otherwise("same")
    return gated.withColumn("change", change).join(calendar.select(F.col("day").alias("delivery_day"), "number"), "number").select(
        "delivery_day", "group_name", *CRITERIA, "records", "gate", "change",
    )


def recheck_requests(requests: DataFrame, matches: DataFrame, history: DataFrame) -> DataFrame:
    """How the gate of every matched request stood on the delivery day in force when it was made, and stands now.

    ``matches`` is classify_names of the requests, ``history`` the profile_history (read several times:
    pass a written table).  The day in force is the latest delivery day up to the request's UTC date.
    request_id, equipment_name, group_name, delivery_day, share_then, gate_then, share_now, gate_now and
    outcome: 'flipped', 'gained' (a profile only now), 'lost' (only then) or 'same'.
    """
    date = F.date_format(F.to_utc_timestamp("requested_at", F.current_timezone()), "yyyy-MM-dd")
    asked = requests.select("request_id", "equipment_name", date.alias("date"))
    days = history.select(F.col("delivery_day").alias("date"), F.col("delivery_day").alias("day")).distinct()
    # Calendar days again: the latest delivery day up to each date, in one small window.
    dates = asked.select("date").distinct().withColumn("day", F.lit(None).cast("string")).unionByName(days)
    in_force = dates.select("date", F.max("day").over(Window.orderBy("date")).alias("delivery_day")).distinct()
    grouped = matches.where(F.col("group_name").isNotNull()).select("equipment_name", "group_name")
    placed = asked.join(bounded_broadcast(grouped), "equipment_name").join(bounded_broadcast(in_force), "date")

    gate = lambda when: history.select("group_name", "delivery_day", F.col("criteria_8a").alias(f"share_{when}"), F.col("gate").alias(f"gate_{when}"))
    now = gate("now").join(bounded_broadcast(days.agg(F.max("day").alias("delivery_day"))), "delivery_day").drop("delivery_day")
    differ = F.col("gate_then") != F.col("gate_now")
    outcome = (
        F.when(differ, "flipped").when(F.col("gate_then").isNull() & F.col("gate_now").isNotNull(), "gained")
        .when(F.col("gate_then").isNotNull() & F.col("gate_now").isNull(), "lost").otherwise("same")
    )
    return placed.join(bounded_broadcast(gate("then")), ["group_name", "delivery_day"], "left").join(bounded_broadcast(now), "group_name", "left").select(
        "request_id", "equipment_name", "group_name", "delivery_day", "share_then", "gate_then", "share_now", "gate_now", outcome.alias("outcome"),
    )
