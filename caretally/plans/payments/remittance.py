"""Parse the JSON remittance advice in payment message bodies. Each job parses only the fields it needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    create_map,
    lit,
    map_contains_key,
    posexplode_outer,
    try_element_at,
    when,
)

from caretally.functions import all_not_null
from caretally.functions.json_text import with_parsed_json
from caretally.functions.maps import (
    sorted_entries,
    deduplicate_keys,
    put_entry,
    drop_keys,
)
from caretally.functions.text import to_lower
from caretally.runtime.parallelism import repartition_if_small
from caretally.sources.tables import read_table

DECODED, DEAD_LETTER = "decoded", "dead_letter"
DECODED_COLUMNS = (
    "pay_method",
    "trace",
    "payer_plan",
    "payer_tier",
    "adjustment_count",
)

_SUMMARY_SCHEMA = """struct<
    method: string, trace: string, payer: struct<plan: string, tier: int>, adjustments: array<struct<code: string>>
>"""
_ADJUSTMENTS_SCHEMA = "struct<payer: struct<plan: string>, adjustments: array<struct<code: string, amount: decimal(12,2)>>>"
_TAGS_SCHEMA = "struct<tags: map<string, string>>"


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add ``route`` and the ``DECODED_COLUMNS``, which are null if the body is not a single valid JSON object."""
    advice = col("advice")
    return with_parsed_json(messages, "body", _SUMMARY_SCHEMA, "advice").select(
        *messages.columns,
        when(advice.isNull(), DEAD_LETTER).otherwise(DECODED).alias("route"),
        to_lower(advice.method).alias("pay_method"),
        advice.trace.alias("trace"),
        advice.payer.plan.alias("payer_plan"),
        advice.payer.tier.alias("payer_tier"),
        when(
            advice.isNotNull(), coalesce(array_size(advice.adjustments), lit(0))
        ).alias("adjustment_count"),
    )


def remittance_adjustment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each parseable message into one row per adjustment, or one row with null adjustment fields if it has none."""
    messages = (
        _read_parsed_messages(spark, data_dir, _ADJUSTMENTS_SCHEMA)
        .select("message_id", "claim_id", "advice")
        .distinct()
    )
    lines = messages.select(
        "*", posexplode_outer("advice.adjustments").alias("line_index", "line")
    )
    return lines.select(
        "message_id",
        "line_index",
        "claim_id",
        col("advice.payer.plan").alias("payer_plan"),
        "line.code",
        col("line.amount").alias("adjustment"),
    )


def remittance_tag_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each parseable message's channel and desk tags, drop its debug tag and set its stage tag to posted."""
    tags = coalesce("advice.tags", create_map())
    updated_tags = put_entry(
        drop_keys(deduplicate_keys(tags), "debug"), "stage", "posted"
    )
    return (
        _read_parsed_messages(spark, data_dir, _TAGS_SCHEMA)
        .select(
            "message_id",
            try_element_at(tags, lit("channel")).alias("channel"),
            map_contains_key(tags, "desk").alias("has_desk"),
            sorted_entries(updated_tags).alias("tags"),
        )
        .distinct()
    )


def _read_parsed_messages(spark: SparkSession, data_dir: str, schema: str) -> DataFrame:
    """Read messages with a parseable body. Callers deduplicate after parsing to avoid shuffling raw JSON."""
    events = repartition_if_small(read_table(spark, data_dir, "payment_events"))
    return with_parsed_json(events, "body", schema, "advice").where(
        all_not_null("advice")
    )
