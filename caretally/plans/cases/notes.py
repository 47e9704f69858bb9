"""Regex matching and extraction on free-text case notes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    split,
)

from caretally.functions import all_not_null
from caretally.functions.text import WHITESPACE_PATTERN, first_match
from caretally.sources.tables import read_table

URGENT_PREFIX_PATTERN = r"(?i)\Aurgent"
DIGITS_PATTERN = r"[0-9]+"
NUMBER_PAIR_PATTERN = r"([0-9]{3}) ([0-9]{2})"


def case_note_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search, split and clean the full text of each case note with regular expressions.

    Returns whether the note starts with "urgent", its numbers and the text around them, the note with
    whitespace removed, and the capture groups and span of its first number pair.
    """
    notes = read_table(spark, data_dir, "patient_cases").where(all_not_null("notes"))
    return notes.withColumn(
        "pair", first_match("notes", NUMBER_PAIR_PATTERN, groups=2)
    ).select(
        "case_id",
        col("notes").rlike(URGENT_PREFIX_PATTERN).alias("starts_urgent"),
        regexp_extract_all("notes", lit(DIGITS_PATTERN), 0).alias("numbers"),
        split("notes", DIGITS_PATTERN).alias("pieces"),
        regexp_replace("notes", WHITESPACE_PATTERN, "").alias("squeezed"),
        regexp_count("notes", lit(WHITESPACE_PATTERN)).alias("runs_removed"),
        "pair.group_1",
        "pair.group_2",
        col("pair.start").alias("match_start"),
        col("pair.end").alias("match_end"),
    )
