"""Temporary Spark configuration scoped to one step of a job."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply Spark settings, without overriding any that are already set on the session.

    The settings are visible to other threads that share the session, so results must not depend on them.
    """
    defaults = {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }
    try:
        for name, value in defaults.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name in defaults:
            spark.conf.unset(name)
