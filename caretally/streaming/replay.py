"""Replay historical data through a streaming job in arrival order, as when backfilling a new consumer."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from caretally.operators.changes import split_by_arrival_time
from caretally.runtime.workspace import stage
from caretally.sources.numbered import AppendTable

DEFAULT_NUM_BATCHES = 3


def arrival_waves(
    df: DataFrame, arrival_col: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> list[DataFrame]:
    """Split rows into batches that span equal arrival time intervals. Rows with a null arrival time come last."""
    min_time, max_time = df.agg(F.min(arrival_col), F.max(arrival_col)).first()
    boundaries = (
        []
        if min_time is None
        else [
            min_time + (max_time - min_time) * i / num_batches
            for i in range(1, num_batches)
        ]
    )
    return split_by_arrival_time(df, arrival_col, boundaries)


def process_available_and_stop(query: StreamingQuery) -> None:
    """Block until the query has processed all available data, then stop it. Query failures are raised here."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def replay(
    df: DataFrame,
    arrival_col: str,
    source_dir: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_batches: int = DEFAULT_NUM_BATCHES,
    *,
    needs_order: bool = False,
) -> None:
    """Write rows to ``source_dir`` in batches, running the query from ``start_query`` to completion after each.

    A batch may span multiple files and is fully written before the query sees it, which preserves arrival order
    across batches. A rerun, after an interruption or with new input, writes only the rows missing from ``source_dir``.

    Raises:
        ValueError: If ``needs_order`` is set, as for a query with a watermark, and a new row has an earlier arrival
            time than rows already written. The query could silently drop that row as late data.
    """
    spark = df.sparkSession
    source_table = AppendTable(spark, source_dir, df.schema)

    def run_query() -> None:
        process_available_and_stop(
            start_query(
                spark.readStream.schema(df.schema)
                .option("recursiveFileLookup", True)
                .parquet(source_dir)
            )
        )

    if source_table.numbers():
        df, num_batches = stage(df.exceptAll(source_table.read())), max(
            num_batches - len(source_table.numbers()), 1
        )
        if df.isEmpty():
            run_query()
            return
        if (
            needs_order
            and not df.where(
                col(arrival_col) < source_table.read().agg(F.max(arrival_col)).scalar()
            ).isEmpty()
        ):
            raise ValueError(
                f"New rows arrived before some that {source_dir} already holds; replay into a new folder."
            )
    for batch_df in arrival_waves(df, arrival_col, num_batches):
        source_table.append(batch_df)
        run_query()
