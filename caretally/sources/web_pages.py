"""Fetch pages from a web service on the executors."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame

from caretally.functions.custom import register_pickle_by_value

register_pickle_by_value(__name__)

PageSource = Callable[[Mapping[str, Any]], str]

MAX_BUFFERED_PAGES = 256

_FETCH_RESULT_SCHEMA = "page string, answer string, error string, attempts bigint"
_FETCH_RESULT_ARROW_SCHEMA = pa.schema(
    {
        "page": pa.string(),
        "answer": pa.string(),
        "error": pa.string(),
        "attempts": pa.int64(),
    }
)


@dataclass(frozen=True)
class RetryPolicy:
    """The maximum number of attempts per page, and the exponential backoff between them."""

    attempts: int = 3
    first_wait_seconds: float = 1.0
    growth: float = 2.0

    def waits(self) -> list[float]:
        """Return the delay in seconds before each attempt. The first attempt has no delay."""
        return [
            0.0,
            *(
                self.first_wait_seconds * self.growth**retry
                for retry in range(self.attempts - 1)
            ),
        ]


def fetch_pages(
    requests_df: DataFrame,
    source: PageSource,
    retry_policy: RetryPolicy,
    max_connections: int = 1,
) -> DataFrame:
    """Fetch each request, returning its ``page``, the ``answer`` or last ``error``, and the number of ``attempts``.

    ``source`` takes a request's columns and returns the response, raising ``OSError`` or ``ValueError`` on
    failure. Each task runs up to ``max_connections`` concurrent requests, and backs off once per retry round rather
    than once per failed page. Materialize the result before reusing it, or the pages will be fetched again.
    """

    def fetch_page(request: Mapping[str, Any]) -> dict[str, Any]:
        try:
            return {"page": request["page"], "answer": source(request)}
        except (OSError, ValueError) as error:
            return {
                "page": request["page"],
                "error": f"{type(error).__name__}: {error}",
            }

    def fetch_with_retries(
        pending: list[dict[str, Any]], pool: ThreadPoolExecutor
    ) -> Iterator[dict[str, Any]]:
        for attempt, delay in enumerate(retry_policy.waits(), start=1):
            time.sleep(delay if pending else 0)
            submitted, pending = pending, []
            for request, result in zip(
                submitted, pool.map(fetch_page, submitted), strict=True
            ):
                if "error" in result and attempt < retry_policy.attempts:
                    pending.append(request)
                else:
                    yield result | {"attempts": attempt}

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(max_connections) as pool:
            for batch in batches:
                for start in range(0, batch.num_rows, MAX_BUFFERED_PAGES):
                    results = fetch_with_retries(
                        batch.slice(start, MAX_BUFFERED_PAGES).to_pylist(), pool
                    )
                    yield pa.RecordBatch.from_pylist(
                        list(results), _FETCH_RESULT_ARROW_SCHEMA
                    )

    return requests_df.mapInArrow(fetch_batches, _FETCH_RESULT_SCHEMA)
