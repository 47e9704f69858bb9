"""Convert a point-in-interval range join into an equi-join on the date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, datediff, explode, sequence, when

SHORT_INTERVAL_DAYS = 31


def explode_intervals_by_day(
    intervals_df: DataFrame, start_col: str, end_col: str, days_df: DataFrame
) -> DataFrame:
    """Explode each interval into one row per day it covers, so that it joins only to events on those days.

    ``days_df`` has a single date column containing at least the days on which events occur; the added column takes
    its name. Long intervals are exploded only to those days, so a mistyped year does not produce millions of
    rows. The days are collected into a set, whose size is bounded by the number of calendar dates.
    """
    (day_col,) = days_df.columns
    start, end = col(start_col), col(end_col)
    is_long = datediff(end, start) > SHORT_INTERVAL_DAYS
    event_days = when(is_long, days_df.agg(collect_set(day_col)).scalar())
    covered_days = F.filter(
        "_event_days", lambda event_day: event_day.between(start, end)
    )
    return (
        intervals_df.where(start <= end)
        .withColumn("_event_days", event_days)
        .withColumn(
            day_col,
            explode(when(is_long, covered_days).otherwise(sequence(start, end))),
        )
        .drop("_event_days")
    )
