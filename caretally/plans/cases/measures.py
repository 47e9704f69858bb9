"""Per-case metrics, two of which are computed by UDFs that the caller can override."""

from __future__ import annotations

import math

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, factorial, greatest, sqrt, when

from caretally.functions.custom import CustomFunction, register_pickle_by_value
from caretally.functions.numeric import floor_div, floor_mod, nan_to_null
from caretally.functions.temporal import TIME_OF_DAY_PATTERN
from caretally.sources.tables import read_table

register_pickle_by_value(__name__)

MINUTES_PER_TIME_UNIT = 15
MAX_FACTORIAL_INPUT = 20
MAX_SQUARE_INPUT = math.isqrt(2**63 - 1)


def square(numbers: pa.Array) -> pa.Array:
    """Square each integer, returning null on overflow."""
    in_range = pc.and_(
        pc.greater_equal(numbers, -MAX_SQUARE_INPUT),
        pc.less_equal(numbers, MAX_SQUARE_INPUT),
    )
    return pc.if_else(in_range, pc.multiply(numbers, numbers), None)


def minutes_between(start: pa.Array, end: pa.Array) -> pa.Array:
    """Return the signed minutes between two same-day ``HH:mm`` strings, or null if either is invalid."""

    def parse_minute_of_day(times: pa.Array) -> pa.Array:
        valid_times = pc.if_else(
            pc.match_substring_regex(times, rf"\A{TIME_OF_DAY_PATTERN}\z"), times, None
        )
        hours, minutes = (
            pc.utf8_slice_codeunits(valid_times, pos, pos + 2).cast("int32")
            for pos in (0, 3)
        )
        return pc.add(pc.multiply(hours, 60), minutes)

    return pc.subtract(parse_minute_of_day(end), parse_minute_of_day(start)).cast(
        "int32"
    )


SQUARE_UDF = CustomFunction(square, returns="bigint", takes="arrow")
MINUTES_BETWEEN_UDF = CustomFunction(minutes_between, returns="int", takes="arrow")


def case_custom_functions(
    spark: SparkSession,
    data_dir: str,
    page_udf: CustomFunction = SQUARE_UDF,
    duration_udf: CustomFunction = MINUTES_BETWEEN_UDF,
) -> DataFrame:
    """Apply the given UDFs to every case, and derive billing time units and other metrics.

    ``page_udf`` receives the page count. It is registered and called as the SQL function ``case_page_measure``.
    ``duration_udf`` receives the start and end times. All other metrics use built-in Spark functions.
    """
    page_udf.register(spark, "case_page_measure")
    cases = read_table(spark, data_dir, "patient_cases").withColumns(
        {
            "pages_squared": expr("case_page_measure(page_count)"),
            "clock_minutes": duration_udf("start_time", "end_time"),
        }
    )
    minutes = col("clock_minutes")
    pages = col("page_count")
    return cases.select(
        "case_id",
        "pages_squared",
        "clock_minutes",
        floor_div(minutes, MINUTES_PER_TIME_UNIT).cast("int").alias("time_units"),
        floor_mod(minutes, MINUTES_PER_TIME_UNIT).alias("spare_minutes"),
        greatest(minutes / 60, nan_to_null("worked_hours")).alias("longer_hours"),
        when(pages >= 0, sqrt(pages)).alias("pages_root"),
        when(
            pages.between(0, MAX_FACTORIAL_INPUT), factorial(pages.try_cast("int"))
        ).alias("page_orderings"),
    )
