"""Load insurance coverage from a paginated API."""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import Any, NoReturn

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, posexplode

from caretally.functions import all_not_null
from caretally.functions.custom import register_pickle_by_value
from caretally.functions.temporal import parse_iso_date
from caretally.plans.landing.archive import COVERAGE_PAGE_GLOB, read_archived_files
from caretally.runtime.parallelism import repartition_if_small
from caretally.runtime.workspace import resolve_output_folder, stage
from caretally.sources.numbered import AppendTable, VersionedTable
from caretally.sources.web_pages import PageSource, RetryPolicy, fetch_pages

register_pickle_by_value(__name__)

LIVE_RETRY_POLICY = RetryPolicy()
# Saved responses do not change between retries, so keep the backoff short.
REPLAY_RETRY_POLICY = RetryPolicy(first_wait_seconds=0.01)

_COVERAGE_SCHEMA = "page string, record_index int, as_of date, account string, carrier string, active boolean, copay double"


def saved_answer(request: Mapping[str, Any]) -> str:
    """Replay the response saved with the request. Acts as a ``PageSource`` that makes no network calls."""
    if request["file_text"] is None:
        raise FileNotFoundError("the service never answered")
    return request["file_text"]


def validate_response(response: str | None) -> str:
    """Return the response if it is a valid JSON object with a ``records`` array; otherwise raise to trigger a retry."""

    def reject_constant(constant: str) -> NoReturn:
        raise ValueError(f"{constant} is not JSON")

    try:
        document = json.loads(response or "", parse_constant=reject_constant)
    except RecursionError:
        raise ValueError("the answer is nested too deeply") from None
    if not isinstance(document, dict) or not isinstance(document.get("records"), list):
        raise ValueError("the answer has no records array")
    return response


def flatten_pages(responses: DataFrame) -> DataFrame:
    """Explode each ``page``'s ``answer`` into one row per record, parsing records separately to isolate bad ones."""
    pages = responses.select(
        "page",
        from_json("answer", "as_of string, records array<string>").alias("document"),
    )
    raw_records = pages.select(
        "page",
        posexplode("document.records").alias("record_index", "text"),
        parse_iso_date("document.as_of").alias("as_of"),
    )
    record = from_json(
        "text",
        "account string, carrier string, active boolean, plan struct<copay: double>",
    )
    return raw_records.withColumn("record", record).select(
        "page",
        "record_index",
        "as_of",
        "record.account",
        "record.carrier",
        "record.active",
        "record.plan.copay",
    )


def load_coverage(
    requests: DataFrame,
    source: PageSource,
    output_dir: str,
    retry_policy: RetryPolicy = LIVE_RETRY_POLICY,
    connections: int = 1,
) -> DataFrame:
    """Fetch the requested pages not yet loaded, append their records to ``coverage``, and return that table.

    Pages that exhaust their retries go to ``dead_letters`` and are requested again on the next run. ``loaded_pages``
    is written last, so a rerun after an interruption overwrites the same batch instead of duplicating records.
    """
    spark = requests.sparkSession
    loaded_pages = AppendTable(spark, f"{output_dir}/loaded_pages", "page string")
    coverage = AppendTable(spark, f"{output_dir}/coverage", _COVERAGE_SCHEMA)
    pending = repartition_if_small(requests).join(
        loaded_pages.read(), "page", "left_anti"
    )
    results = stage(
        fetch_pages(
            pending,
            lambda request: validate_response(source(request)),
            retry_policy,
            connections,
        )
    )
    succeeded = results.where(col("error").isNull())
    batch_id = loaded_pages.next_number()
    coverage.write(flatten_pages(succeeded), batch_id)
    VersionedTable(spark, f"{output_dir}/dead_letters").publish(
        results.where(all_not_null("error")).drop("answer")
    )
    loaded_pages.write(succeeded.select("page"), batch_id)
    return coverage.read()


def coverage_api_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: PageSource = saved_answer,
    retry_policy: RetryPolicy = REPLAY_RETRY_POLICY,
) -> DataFrame:
    """Fetch all pages of the coverage API and store their records. Replays saved responses by default."""
    requests = read_archived_files(spark, data_dir, COVERAGE_PAGE_GLOB).select(
        col("file_name").alias("page"), "file_text"
    )
    return load_coverage(
        requests,
        source,
        resolve_output_folder(spark, "coverage_api_load", output_dir),
        retry_policy,
    )
