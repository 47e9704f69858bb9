"""Read electronic payment messages. The queue may redeliver a message, always as an exact duplicate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caretally.sources.tables import read_table


def read_messages(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return deduplicated messages with ``message_id`` and the given columns.

    Redeliveries are exact duplicates, so ``distinct`` is sufficient. It runs as a hash aggregation and allows
    predicate pushdown, whereas deduplicating by id would require a sort and block pushdown.
    """
    return (
        read_table(spark, data_dir, "payment_events")
        .select("message_id", *columns)
        .distinct()
    )
