"""Reports on payment messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    date_format,
    date_part,
    day,
    hour,
    lit,
    month,
    percentile_approx,
    stddev_samp,
    struct,
    try_divide,
    year,
)

from caretally.functions import all_not_null
from caretally.functions.numeric import MONEY_TOTAL, count_true
from caretally.functions.temporal import (
    SECONDS_PER_DAY,
    calendar_days_between,
    elapsed_periods,
    calendar_months_between,
    plus_days,
    plus_months,
)
from caretally.operators.profiling import QUARTILES
from caretally.operators.sequences import find_sequence_gaps
from caretally.operators.windows import SplitWindow, lag
from caretally.plans.payments.messages import read_messages
from caretally.sources.tables import read_table


def payments_above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments whose amount exceeds the overall average.

    Compares ``amount * count`` with the sum so that rounding the average cannot affect the result.
    """
    totals = struct(F.sum("amount").alias("sum"), count("amount").alias("count"))
    overall_totals = read_messages(spark, data_dir, "amount").agg(totals).scalar()
    messages = read_messages(spark, data_dir, "carrier", "amount").withColumn(
        "overall", overall_totals
    )
    amount_sum = col("overall.sum")
    amount_count = col("overall.count")
    above_average = messages.where(col("amount") * amount_count > amount_sum)
    return above_average.withColumn(
        "average_amount", try_divide(amount_sum.cast("double"), amount_count)
    ).drop("overall")


def payment_approx_quartiles(
    spark: SparkSession, data_dir: str, accuracy: int = 10_000
) -> DataFrame:
    """Estimate each carrier's payment quartiles in bounded memory, with a rank error of at most n / ``accuracy``."""
    amounts = read_messages(spark, data_dir, "carrier", "amount").where(
        all_not_null("amount")
    )
    carrier_stats = amounts.groupBy("carrier").agg(
        count("*").alias("amount_count"),
        percentile_approx("amount", list(QUARTILES.values()), accuracy).alias(
            "quartiles"
        ),
    )
    quartile_columns = [
        col("quartiles")[index].alias(name) for index, name in enumerate(QUARTILES)
    ]
    return carrier_stats.select("carrier", "amount_count", *quartile_columns)


def payment_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the message id sequence and the time the queue resumed after each."""
    arrivals = read_table(spark, data_dir, "payment_events").select(
        "message_id", "enqueued_at"
    )
    gaps = find_sequence_gaps(arrivals, "message_id")
    return gaps.select(
        "gap_start", "gap_end", "missing_count", col("enqueued_at").alias("resumed_at")
    )


def account_running_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment with its account's running total, three-payment moving average and summary statistics."""
    required_columns = ["account", "posted_at", "amount"]
    events = (
        read_table(spark, data_dir, "payment_events")
        .select("message_id", *required_columns)
        .where(all_not_null(*required_columns))
    )
    window = SplitWindow.over(
        events.distinct(), ["account"], ["posted_at", "message_id"], sample_from=events
    )
    payments = (
        window.running_sum("running_total", "amount", total="account_total")
        .navigate(previous=lag("amount"), second_previous=lag("amount", 2))
        .aggregate(
            account_min=F.min("amount"),
            account_max=F.max("amount"),
            account_std=stddev_samp("amount"),
        )
        .result()
    )
    recent_amounts = [col(name) for name in ("amount", "previous", "second_previous")]
    recent_sum = sum(coalesce(amount, lit(0)) for amount in recent_amounts)
    return payments.select(
        "message_id",
        "account",
        "amount",
        col("running_total").cast(MONEY_TOTAL),
        (
            recent_sum.cast("double")
            / count_true(amount.isNotNull() for amount in recent_amounts)
        ).alias("moving_mean"),
        col("account_total").cast(MONEY_TOTAL),
        "account_min",
        "account_max",
        "account_std",
    )


def payment_calendar_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive date parts, offset and formatted dates, and the arrival delay from each posting timestamp."""
    posted_at = col("posted_at")
    enqueued_at = col("enqueued_at")
    return (
        read_messages(spark, data_dir, "posted_at", "enqueued_at")
        .where(posted_at.isNotNull())
        .select(
            "message_id",
            year(posted_at).alias("posted_year"),
            month(posted_at).alias("posted_month"),
            day(posted_at).alias("posted_day"),
            hour(posted_at).alias("posted_hour"),
            (date_part(lit("second"), posted_at) % 1 * 1_000_000)
            .cast("int")
            .alias("posted_micros"),
            date_format(posted_at.cast("date"), "MM-dd-yy").alias("posted_text"),
            plus_days(posted_at, 10).alias("plus_10_days"),
            plus_months(posted_at, -1).alias("minus_1_month"),
            elapsed_periods(posted_at, enqueued_at, SECONDS_PER_DAY)
            .cast("int")
            .alias("elapsed_days"),
            calendar_days_between(posted_at, enqueued_at).alias("days_crossed"),
            calendar_months_between(posted_at, enqueued_at).alias("months_crossed"),
            current_timestamp().alias("run_at"),
        )
    )
