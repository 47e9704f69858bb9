"""Storage layouts for claims: file formats, bucketing for repeated joins, and partition balancing."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    pmod,
    spark_partition_id,
)

from caretally.functions import all_not_null
from caretally.functions.numeric import sum_money, total
from caretally.operators.joins import find_hot_keys, rebalance
from caretally.operators.sets import differing_rows, fingerprint, union_with_label
from caretally.runtime.filesystem import get_folder_size
from caretally.runtime.literals import literal_table
from caretally.runtime.parallelism import run_concurrently, get_task_count
from caretally.runtime.workspace import resolve_output_folder
from caretally.sources.catalog import ensure_database, replace_bucketed
from caretally.sources.parquet import read_with_same_schema, replacing_writer
from caretally.sources.tables import read_table

FORMATS = (
    ("parquet", "snappy"),
    ("parquet", "gzip"),
    ("orc", "snappy"),
    ("orc", "zlib"),
)
AMOUNT_TOLERANCE = 0.005

_CONVERSION_REPORT_SCHEMA = """
    file_format string not null, codec string not null, row_count bigint not null, account_count bigint not null,
    payments double not null, differing_rows bigint not null, size_bytes bigint not null
"""


def claims_format_conversion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    formats: Sequence[tuple[str, str]] = FORMATS,
) -> DataFrame:
    """Write claims with each (file format, codec) pair, verify the round trip, and compare output sizes.

    A copy whose checksum matches the source is reported as having no differing rows. The row-level comparison
    shuffles both tables, so it only runs on a mismatch. The source checksum is computed during the first write,
    and each copy's checksum during its aggregation.
    """
    folder = resolve_output_folder(spark, "claims_format_conversion", output_dir)
    claims = read_table(spark, data_dir, "claims")

    def write_copy(file_format: str, codec: str, df: DataFrame) -> None:
        path = f"{folder}/{file_format}_{codec}"
        replacing_writer(df, path).save(path, file_format, compression=codec)

    first_writer, *other_writers = (
        partial(write_copy, *format_spec) for format_spec in formats
    )
    write_tasks = [
        partial(fingerprint, claims, during=first_writer),
        *(partial(writer, claims) for writer in other_writers),
    ]
    source_checksum = run_concurrently(write_tasks, spark)[0]

    def verify_copy(file_format: str, codec: str) -> tuple:
        path = f"{folder}/{file_format}_{codec}"
        totals = []
        copy_df = spark.read.load(path, file_format, claims.schema)
        agg_exprs = count("*"), count_distinct("account"), total("total_payments")
        checksum = fingerprint(
            copy_df, during=lambda df: totals.extend(df.agg(*agg_exprs).first())
        )
        diff_count = (
            0 if checksum == source_checksum else differing_rows(claims, copy_df)
        )
        return (
            file_format,
            codec,
            *totals,
            diff_count,
            get_folder_size(spark, path).size_bytes,
        )

    report = run_concurrently(
        (partial(verify_copy, *format_spec) for format_spec in formats), spark
    )
    return literal_table(spark, report, _CONVERSION_REPORT_SCHEMA)


def reconcile_payments(claims: DataFrame, messages: DataFrame) -> DataFrame:
    """Compare each claim's recorded payments with the sum of its payment messages, which must be deduplicated."""
    remitted = messages.groupBy("claim_id").agg(
        count("*").alias("message_count"), sum_money("amount").alias("remitted")
    )
    within_tolerance = F.abs(col("remitted") - col("total_payments")) < AMOUNT_TOLERANCE
    joined = remitted.join(
        claims.select("claim_id", "total_payments").hint("merge"), "claim_id"
    )
    return joined.withColumn("balanced", within_tolerance.eqNullSafe(True))


def claims_bucketed_reconciliation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write claims and payment messages bucketed by claim ID, and reconcile recorded payments with the messages.

    Both tables use the same bucketing, so this join and later ones need no shuffle. However, each bucket is read
    by a single task, so if the messages have a hot key they are read as plain files and aggregated in parallel
    instead. Messages with a null claim ID would all hash to one bucket, so they are stored in a separate partition
    that joins can prune by filtering on ``has_claim``.
    """
    folder = resolve_output_folder(spark, "claims_bucketed_reconciliation", output_dir)
    database, buckets = ensure_database(
        spark, folder, database
    ), buckets or get_task_count(spark)
    messages = (
        read_table(spark, data_dir, "payment_events")
        .distinct()
        .withColumn("has_claim", all_not_null("claim_id"))
    )

    def make_write_task(
        df: DataFrame, name: str, partition_col: str | None = None
    ) -> Callable[[], DataFrame]:
        return partial(
            replace_bucketed,
            df,
            f"{database}.{name}",
            f"{folder}/{name}",
            "claim_id",
            buckets,
            partition_col,
        )

    claims = read_table(spark, data_dir, "claims")
    write_tasks = make_write_task(claims, "claims_by_id"), make_write_task(
        messages, "payments_by_claim", "has_claim"
    )
    claims, messages = run_concurrently(write_tasks, spark)
    if find_hot_keys(messages.where("has_claim"), ["claim_id"]):
        messages = read_with_same_schema(messages, f"{folder}/payments_by_claim")
    return reconcile_payments(claims, messages.where("has_claim"))


def claims_partition_balance(
    spark: SparkSession, data_dir: str, partitions: int | None = None
) -> DataFrame:
    """Count claims per partition in three layouts to show skew before and after rebalancing.

    ``as_read`` is the scan's partitioning. ``by_account`` is hash partitioning by account, computed from the
    partitioner's hash to avoid running the skewed shuffle. ``rebalanced`` keeps each non-skewed account in one
    partition and spreads hot accounts across partitions. ``share`` is the partition's fraction of all claims.
    """
    claims = read_table(spark, data_dir, "claims").select("claim_id", "account")
    partitions = partitions or get_task_count(spark)
    layouts = {
        "as_read": claims.select(spark_partition_id()),
        "by_account": claims.select(pmod(F.hash("account"), lit(partitions))),
        "rebalanced": rebalance(claims, ["account"], partitions).select(
            spark_partition_id()
        ),
    }
    partition_ids = union_with_label(
        {layout: df.toDF("partition_id") for layout, df in layouts.items()}, "layout"
    )
    counts = partition_ids.groupBy("layout", "partition_id").agg(
        count("*").alias("claim_count")
    )
    return counts.withColumn(
        "share", col("claim_count") / claims.agg(count("*")).scalar()
    )
