"""Streaming jobs for payment messages.

Each ``start_`` function takes a streaming DataFrame with the ``payment_events`` schema, from any source, and
writes its tables and checkpoint under one folder. The ``stream_`` jobs replay stored messages through them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hour,
    make_dt_interval,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from caretally.functions import all_not_null
from caretally.functions.numeric import sum_money
from caretally.functions.temporal import from_event_time, month_key, to_event_time
from caretally.plans.payments.remittance import (
    DEAD_LETTER,
    DECODED,
    DECODED_COLUMNS,
    decode_messages,
)
from caretally.runtime.parallelism import get_task_count
from caretally.runtime.workspace import resolve_output_folder
from caretally.sources.catalog import ensure_database, replace_bucketed
from caretally.sources.numbered import AppendTable, VersionedTable
from caretally.sources.tables import read_table
from caretally.streaming.dedup import deduplicate_by_key, deduplicate_within_watermark
from caretally.streaming.replay import DEFAULT_NUM_BATCHES, replay
from caretally.streaming.sinks import (
    UpsertTable,
    start_append_sink,
    start_foreach_batch_sink,
)

_HOURLY_TOTALS_SCHEMA = """
    window_start timestamp_ntz, carrier string,
    message_count bigint, net_amount decimal(22,2), largest_amount decimal(12,2)
"""


def start_deduplication(
    events: DataFrame,
    folder: str,
    retention: str = "1 day",
    every: str | None = None,
    thin_first: bool = True,
) -> StreamingQuery:
    """Append the first delivery of each message to ``payments``.

    If redeliveries never come in bursts, disable ``thin_first`` to avoid serializing wide rows through Python.
    """
    deduplicated_df = deduplicate_by_key(
        events, "message_id", "enqueued_at", retention, thin_first=thin_first
    )
    return start_append_sink(
        deduplicated_df, f"{folder}/payments", f"{folder}/checkpoint", every
    )


def start_decoding(
    events: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Route each delivery to ``decoded`` or, with its raw body, to ``dead_letter``. Each body is parsed once."""

    def write_batch(batch_df: DataFrame, batch_number: int) -> None:
        for route, drop_cols in ((DECODED, ["body"]), (DEAD_LETTER, DECODED_COLUMNS)):
            routed_df = batch_df.where(col("route") == route).drop(*drop_cols)
            AppendTable(batch_df.sparkSession, f"{folder}/{route}").write_once(
                routed_df, batch_number
            )

    return start_foreach_batch_sink(
        decode_messages(events), write_batch, f"{folder}/checkpoint", every
    )


def hourly_totals_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the output table of :func:`start_hourly_totals`. Counts only increase, so they serve as row versions."""
    return UpsertTable(
        spark,
        f"{folder}/hourly_payments",
        _HOURLY_TOTALS_SCHEMA,
        ["window_start", "carrier"],
        "message_count",
    )


def start_hourly_totals(
    events: DataFrame,
    folder: str,
    retention: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain totals per carrier and posting hour. Windows never close, so late messages are still counted."""
    posted_df = events.where(all_not_null("posted_at")).select(
        "message_id", "enqueued_at", "posted_at", "carrier", "amount"
    )
    deduplicated_df = _deduplicate_messages(posted_df, retention)
    hour_start = col("posted_at").cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour("posted_at")
    )
    totals_df = deduplicated_df.groupBy(
        hour_start.alias("window_start"), "carrier"
    ).agg(
        count("*").alias("message_count"),
        sum_money("amount").alias("net_amount"),
        F.max("amount").alias("largest_amount"),
    )
    table = hourly_totals_table(events.sparkSession, folder)
    return start_foreach_batch_sink(
        totals_df, table.merge, f"{folder}/checkpoint", every, output_mode="update"
    )


def start_daily_close(
    events: DataFrame, folder: str, wait: str = "24 hours", every: str | None = None
) -> StreamingQuery:
    """Append each day's total to ``daily_payments`` once the watermark passes the end of that day.

    The watermark trails the latest posting time by ``wait``. When a day closes, its state is evicted and any
    later messages for it are dropped.
    """
    posted_df = events.where(all_not_null("posted_at")).withColumn(
        "posted", to_event_time("posted_at")
    )
    deduplicated_df = deduplicate_within_watermark(
        posted_df.select("message_id", "posted", "amount"), "message_id", "posted", wait
    )
    windowed_df = deduplicated_df.groupBy(window("posted", "1 day")).agg(
        count("*").alias("message_count"),
        sum_money(when(col("amount") > 0, col("amount"))).alias("received"),
    )
    daily_totals_df = windowed_df.select(
        from_event_time("window.start").cast("date").alias("posted_on"),
        "message_count",
        "received",
    )
    return start_append_sink(
        daily_totals_df, f"{folder}/daily_payments", f"{folder}/checkpoint", every
    )


def write_bucketed_claim_sites(claims_df: DataFrame, folder: str) -> DataFrame:
    """Write the claim-to-site lookup table, bucketed and sorted by ``claim_id`` so that joins do not shuffle it."""
    spark = claims_df.sparkSession
    sites_df = claims_df.select("claim_id", "location_id")
    table_name = f"{ensure_database(spark, folder)}.claim_sites"
    return replace_bucketed(
        sites_df, table_name, f"{folder}/claim_sites", "claim_id", get_task_count(spark)
    )


def start_location_revenue(
    events: DataFrame,
    folder: str,
    sites: DataFrame,
    target_lag: str | None = None,
    retention: str | None = None,
) -> StreamingQuery:
    """Incrementally refresh ``location_revenue`` from new messages every ``target_lag``.

    Version n of the table is version n - 1 plus batch n, so replaying a batch is idempotent. Each batch is
    pre-aggregated by claim to avoid hot keys in the join with ``sites`` (see :func:`write_bucketed_claim_sites`),
    and only the batch's ``claim_id`` range is read from that table.
    """

    def write_batch(batch_df: DataFrame, batch_number: int) -> None:
        table = VersionedTable(batch_df.sparkSession, f"{folder}/location_revenue")
        claim_totals_df = batch_df.groupBy(
            "claim_id", month_key("posted_at").alias("month")
        ).agg(
            count("*").alias("message_count"),
            count_if(col("amount") < 0).alias("refund_count"),
            sum_money("amount").alias("net_amount"),
        )
        pruned_sites_df = sites.where(
            col("claim_id").between(
                *batch_df.agg(F.min("claim_id"), F.max("claim_id")).first()
            )
        )
        increment_df = claim_totals_df.join(pruned_sites_df, "claim_id", "left").drop(
            "claim_id"
        )
        combined_df = (
            increment_df
            if batch_number == 1
            else increment_df.unionByName(table.read(batch_number - 1))
        )
        totals_df = combined_df.groupBy("location_id", "month").agg(
            F.sum("message_count").alias("message_count"),
            F.sum("refund_count").alias("refund_count"),
            sum_money("net_amount").alias("net_amount"),
        )
        table.write_once(totals_df, batch_number)

    projected_df = events.select(
        "message_id", "enqueued_at", "posted_at", "claim_id", "amount"
    )
    return start_foreach_batch_sink(
        _deduplicate_messages(projected_df, retention),
        write_batch,
        f"{folder}/checkpoint",
        target_lag,
    )


def stream_payment_dedup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    retention: str = "1 day",
    waves: int = DEFAULT_NUM_BATCHES,
    thin_first: bool = True,
) -> DataFrame:
    """Deduplicate redelivered messages in the payment stream so that each payment is written once."""
    folder = resolve_output_folder(spark, "stream_payment_dedup", output_dir)
    columns = ["claim_id", "account", "carrier", "posted_at"]
    start_query = partial(
        start_deduplication, retention=retention, thin_first=thin_first
    )
    _replay_payments(
        spark, data_dir, columns, folder, start_query, waves, needs_order=True
    )
    return spark.read.parquet(f"{folder}/payments")


def stream_remittance_decode(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    waves: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Decode the JSON body of each message as it arrives, and route malformed ones to a dead-letter table."""
    folder = resolve_output_folder(spark, "stream_remittance_decode", output_dir)
    _replay_payments(spark, data_dir, ["body"], folder, start_decoding, waves)
    decoded_df, dead_letter_df = (
        AppendTable(spark, f"{folder}/{route}").read()
        for route in (DECODED, DEAD_LETTER)
    )
    return decoded_df.unionByName(dead_letter_df, allowMissingColumns=True).select(
        "message_id", "amount", "route", *DECODED_COLUMNS
    )


def stream_hourly_payments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    waves: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Maintain running payment totals per carrier in one-hour tumbling windows of posting time."""
    folder = resolve_output_folder(spark, "stream_hourly_payments", output_dir)
    _replay_payments(
        spark, data_dir, ["carrier", "posted_at"], folder, start_hourly_totals, waves
    )
    return hourly_totals_table(spark, folder).fold()


def stream_late_payments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    wait: str = "24 hours",
    waves: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Emit each day's final payment total once, after waiting for late messages. Days still open produce no row."""
    folder = resolve_output_folder(spark, "stream_late_payments", output_dir)
    start_query = partial(start_daily_close, wait=wait)
    _replay_payments(
        spark, data_dir, ["posted_at"], folder, start_query, waves, needs_order=True
    )
    return spark.read.parquet(f"{folder}/daily_payments")


def stream_location_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target_lag: str | None = None,
    waves: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Incrementally maintain a table of monthly revenue per site from the payment stream."""
    folder = resolve_output_folder(spark, "stream_location_revenue", output_dir)
    sites_df = write_bucketed_claim_sites(read_table(spark, data_dir, "claims"), folder)
    start_query = partial(start_location_revenue, sites=sites_df, target_lag=target_lag)
    _replay_payments(
        spark, data_dir, ["claim_id", "posted_at"], folder, start_query, waves
    )
    return VersionedTable(spark, f"{folder}/location_revenue").read()


def _deduplicate_messages(events: DataFrame, retention: str | None) -> DataFrame:
    return deduplicate_by_key(events, "message_id", "enqueued_at", retention)


def _replay_payments(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str],
    folder: str,
    start_query: Callable[[DataFrame, str], StreamingQuery],
    waves: int,
    needs_order: bool = False,
) -> None:
    events_df = read_table(spark, data_dir, "payment_events").select(
        "message_id", *columns, "enqueued_at", "amount"
    )
    source_dir = f"{folder}/inbox"
    replay(
        events_df,
        "enqueued_at",
        source_dir,
        lambda stream_df: start_query(stream_df, folder),
        waves,
        needs_order=needs_order,
    )
