"""Streaming deduplication of redelivered messages, which are exact duplicates."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from caretally.functions.custom import register_pickle_by_value
from caretally.functions.temporal import to_event_time

register_pickle_by_value(__name__)


def deduplicate_by_key(
    stream_df: DataFrame,
    key_col: str,
    arrival_col: str,
    retention: str | None = None,
    *,
    thin_first: bool = True,
) -> DataFrame:
    """Keep one row per key. Without ``retention``, state never expires and rows may arrive in any order.

    With a retention such as ``"1 day"``, a key is evicted from state that long after its ``arrival_col`` time, and
    first deliveries must not be later than that. A redelivery keeps its original arrival time, so one that comes
    after its key is evicted is still dropped, as late data.

    ``thin_first`` deduplicates within each Arrow batch before the shuffle.
    """
    input_df = (
        _deduplicate_arrow_batches(stream_df, key_col) if thin_first else stream_df
    )
    if retention is None:
        return input_df.dropDuplicates([key_col])
    watermarked_df = input_df.withColumn(
        "_arrived", to_event_time(arrival_col)
    ).withWatermark("_arrived", retention)
    return watermarked_df.dropDuplicates([key_col, "_arrived"]).drop("_arrived")


def deduplicate_within_watermark(
    stream_df: DataFrame, key_col: str, event_time_col: str, delay: str
) -> DataFrame:
    """Keep one row per key, dropping rows more than ``delay`` late. The watermark stays on ``event_time_col``."""
    return (
        _deduplicate_arrow_batches(stream_df, key_col)
        .withWatermark(event_time_col, delay)
        .dropDuplicates([key_col, event_time_col])
    )


def _deduplicate_arrow_batches(stream_df: DataFrame, key_col: str) -> DataFrame:
    """Drop duplicate keys within each Arrow batch, without a shuffle.

    Streaming deduplication has no map-side step before its shuffle, so a burst of redeliveries of one message would
    otherwise all go to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key_col]), batch[key_col]))

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema)
