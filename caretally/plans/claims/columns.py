"""Centralised type casting for the claims extract, which stores its dates and some numbers as strings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, datediff

from caretally.functions.numeric import fill_zero, parse_number
from caretally.functions.temporal import parse_date
from caretally.sources.tables import read_table

DATE_COLUMNS = (
    "service_date",
    "filed_date",
    "batch_date",
    "last_payment_date",
    "paid_date",
)
NUMERIC_COLUMNS = ("charge", "units", "expected", "allowed")
PAYMENT_COLUMNS = ("payment_1", "payment_2", "payment_3", "payment_last")


def typed_columns(
    date_parser: Callable[[str], Column] = parse_date,
) -> dict[str, Column]:
    """Return a parsing expression for each date and numeric column. Unparseable values become null."""
    return {name: date_parser(name) for name in DATE_COLUMNS} | {
        name: parse_number(name) for name in NUMERIC_COLUMNS
    }


def cast_claims(claims: DataFrame) -> DataFrame:
    """Cast the date and numeric columns. Column pruning means only those used downstream are parsed."""
    return claims.withColumns(typed_columns())


def read_typed_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the claims table and cast its date and numeric columns."""
    return cast_claims(read_table(spark, data_dir, "claims"))


def is_open() -> Column:
    """Return whether a typed claim has not been paid in full."""
    return col("paid_date").isNull()


def days_after_service(date_column: str) -> Column:
    """Return the number of days from a typed claim's service date to ``date_column``."""
    return datediff(date_column, "service_date")


def outstanding_balance() -> Column:
    """Return the combined amount that the patient and insurer still owe on a claim."""
    return fill_zero("due_patient") + fill_zero("due_insurance")
