"""Prompts for a language model, calling it, and the model-backed jobs.

The model is any Python callable ``model(prompt: str) -> str`` supplied by the
caller (for example a client of a hosted model set to temperature 0).  Prompts
are deduplicated first, so each distinct prompt is sent once; calls run inside
``mapInPandas`` on the executors, with bounded retries, and every failure is
recorded as an error row instead of failing the job.  Replies should be
materialised (written) before reuse, since a re-run task may get another reply.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantsift.functions.scan import global_rank
from plantsift.functions.sizing import bounded_broadcast, collect_bounded, shared_dir
from plantsift.operators import replies as rep
from plantsift.operators.replies import match_reply_columns
from plantsift.operators.catalog import catalog_context

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Reply formats requested from the model; the validators in operators.replies
# accept exactly these shapes.
GROUPS_REPLY_FORMAT = (
    '{"equipment_groups": [{"equipment_group_name": "<group name>", "equipments": ["<name>", ...]}, ...]}'
)
MATCH_REPLY_FORMAT = (
    '{"equipment_group_name": "<one of the categories>", "new_equipment": "<the equipment name>", '
    '"classification_score": <integer 0 to 100>}'
)

GROUPING_TEMPLATE = (
    "You group plant equipment names. Put names that denote the same kind of equipment into one "
    "group, despite plurals, synonyms and misspellings, and give every group a short meaningful name. "
    "Every name must appear in exactly one group.\n"
    "Names: %s\n"
    "Answer with JSON only, in this format: %s"
)
MATCHING_TEMPLATE = (
    "You classify plant equipment. Assign the equipment to one of the categories below, allowing for "
    "plurals, synonyms and misspellings, and rate your confidence from 0 to 100.\n"
    "Categories: %s\n"
    "Catalogue:\n%s\n"
    "Equipment: %s\n"
    "Answer with JSON only, in this format: %s"
)

# Catalogue texts above this size are refused as prompt context.
MAX_CONTEXT_CHARS = 1_000_000


def name_list(records: DataFrame, size: int = 500) -> DataFrame:
    """Distinct recorded names in order of first appearance (smallest source_file,
    then source_row), cut into blocks of ``size``: block, names (', '-joined),
    n_names."""
    firsts = (
        records.where(F.col("equipment_name").isNotNull())
        .groupBy("equipment_name")
        .agg(F.min(F.struct("source_file", "source_row")).alias("first"))
        .select("equipment_name", F.col("first.source_file").alias("f"), F.col("first.source_row").alias("r"))
    )
    ranked = global_rank(firsts, ["f", "r", "equipment_name"])
    blocks = ranked.withColumn("block", F.floor(F.col("rank") / F.lit(size)).cast("long"))
    return blocks.groupBy("block").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("rank", "equipment_name"))), lambda x: x["equipment_name"]),
            ", ",
        ).alias("names"),
        F.count(F.lit(1)).cast("int").alias("n_names"),
    )


def grouping_prompts(blocks: DataFrame) -> DataFrame:
    """One grouping prompt per name block: kind, input_key, prompt."""
    return blocks.select(
        F.lit("grouping").alias("kind"),
        F.col("block").cast("string").alias("input_key"),
        F.format_string(GROUPING_TEMPLATE, F.col("names"), F.lit(GROUPS_REPLY_FORMAT)).alias("prompt"),
    )


def matching_prompts(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """One matching prompt per distinct requested name: kind, input_key, prompt.

    The catalogue text is one small row, computed once and embedded as a literal.
    """
    ctx = collect_bounded(catalog_context(catalog), 1, "catalogue context")[0]
    if ctx["context"] is not None and len(ctx["context"]) > MAX_CONTEXT_CHARS:
        raise ValueError("catalogue too large to paste into a prompt; use blocked matching instead")
    names = requests.select("equipment_name").where(F.col("equipment_name").isNotNull()).distinct()
    return names.select(
        F.lit("matching").alias("kind"),
        F.col("equipment_name").alias("input_key"),
        F.format_string(
            MATCHING_TEMPLATE, F.lit(ctx["categories"] or ""), F.lit(ctx["context"] or ""),
            F.col("equipment_name"), F.lit(MATCH_REPLY_FORMAT),
        ).alias("prompt"),
    )


def build_prompts(records: DataFrame, catalog: DataFrame, requests: DataFrame, size: int = 500) -> DataFrame:
    """Grouping prompts for every name block and matching prompts for every
    distinct requested name."""
    return grouping_prompts(name_list(records, size)).unionByName(matching_prompts(requests, catalog))


INFERENCE_SCHEMA = T.StructType(
    [
        T.StructField("prompt", T.StringType()),
        T.StructField("attempts", T.IntegerType()),
        T.StructField("reply", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def model_inference(prompts: DataFrame, model: Callable[[str], str], retries: int = 2) -> DataFrame:
    """Send every distinct prompt to ``model`` once, retrying a failed call up to
    ``retries`` times: prompt, attempts, reply, error."""

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for prompt in batch["prompt"]:
                reply, error, attempts = None, None, 0
                for attempts in range(1, retries + 2):
                    try:
                        reply, error = model(prompt), None
                        break
                    except Exception as exc:  # a failed call is recorded, then retried
                        reply, error = None, f"{type(exc).__name__}: {exc}"[:500]
                rows.append((prompt, attempts, reply, error))
            yield pd.DataFrame(rows, columns=["prompt", "attempts", "reply", "error"], dtype=object)

    return prompts.select("prompt").distinct().mapInPandas(call, INFERENCE_SCHEMA)


def group_with_model(records: DataFrame, model: Callable[[str], str], size: int = 500) -> DataFrame:
    """A catalogue proposed by the model: group_name, members, blocks."""
    prompts = grouping_prompts(name_list(records, size))
    # Written once: what follows reads the replies more than once, and each call may cost money.
    shared_dir(records.sparkSession)
    answered = prompts.join(model_inference(prompts, model).checkpoint(), "prompt")
    as_replies = answered.select(
        F.monotonically_increasing_id().alias("reply_id"),
        F.col("input_key").cast("long").alias("block_id"),
        F.col("attempts").alias("attempt"),
        "reply",
    )
    return rep.catalog_from_replies(rep.parse_group_replies(as_replies))


def classify_with_model(requests: DataFrame, catalog: DataFrame, model: Callable[[str], str]) -> DataFrame:
    """Per request: the model's group, echoed name and score; error is the reply
    validation error, 'model_error' when every call failed, or 'unknown_group'
    for a group outside the catalogue."""
    shared_dir(requests.sparkSession)
    prompts = matching_prompts(requests, catalog)
    answered = prompts.join(model_inference(prompts, model).checkpoint(), "prompt")
    per_name = answered.select(
        F.col("input_key").alias("equipment_name"),
        F.col("error").alias("call_error"),
        *match_reply_columns(F.col("reply")),
    )
    groups = catalog.select("group_name").where(F.col("group_name").isNotNull()).distinct().withColumn(
        "_known", F.lit(True)
    )
    joined = requests.select("request_id", "equipment_name").join(per_name, "equipment_name", "left").join(
        bounded_broadcast(groups), "group_name", "left"
    )
    error = (
        F.when(F.col("equipment_name").isNull(), F.lit("unknown_equipment"))
        .when(F.col("call_error").isNotNull(), F.lit("model_error"))
        .when(F.col("error").isNotNull(), F.col("error"))
        .when(F.col("_known").isNull(), F.lit(rep.UNKNOWN_GROUP))
    )
    return joined.select("request_id", "equipment_name", "group_name", "new_equipment", "score", error.alias("error"))


NAME_LIST_SQL = """
WITH firsts AS (
  SELECT equipment_name, min({'f': source_file, 'r': source_row}) AS first
  FROM site_records WHERE equipment_name IS NOT NULL GROUP BY equipment_name),
ranked AS (
  SELECT equipment_name, row_number() OVER (ORDER BY first.f, first.r, equipment_name) - 1 AS p FROM firsts)
SELECT (p // 500)::BIGINT AS block, string_agg(equipment_name, ', ' ORDER BY p) AS names, count(*)::INT AS n_names
FROM ranked GROUP BY p // 500
"""
