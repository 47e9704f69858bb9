"""Versioned and append-only tables, stored as numbered Parquet folders.

Parquet has no transactions, so data that readers may be using is never rewritten. Each change is written to its own
folder, which is committed only once Spark has marked it complete. Concurrent writers are not supported.
Cleanup of superseded folders is left to the storage retention policy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from caretally.runtime.filesystem import list_child_names, is_write_complete
from caretally.sources.parquet import write_table


class _NumberedFolders:
    label: str

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        """If ``schema`` is omitted, reads merge the schemas of the stored files."""
        self.spark = spark
        self.path = path
        self.schema = schema

    def folder(self, number: int) -> str:
        """Return the path of the folder with the given number."""
        return f"{self.path}/{self.label}={number}"

    def numbers(self) -> list[int]:
        """Return the folder numbers in ascending order, up to the last committed one."""
        prefix = f"{self.label}="
        names = list_child_names(self.spark, self.path)
        folder_numbers = sorted(
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        )
        while folder_numbers and not self.has(folder_numbers[-1]):
            folder_numbers.pop()
        return folder_numbers

    def has(self, number: int) -> bool:
        """Return whether the folder with the given number is committed."""
        return is_write_complete(self.spark, self.folder(number))

    def next_number(self) -> int:
        """Return the number after the last committed one, starting from 1."""
        return max(self.numbers(), default=0) + 1

    def write(self, df: DataFrame, number: int) -> DataFrame:
        """Write to a numbered folder, overwriting any output of an earlier attempt, and return the written rows."""
        return write_table(df, self.folder(number))

    def write_once(self, df: DataFrame, number: int) -> None:
        """Write to a numbered folder unless it is already committed, which makes replays idempotent."""
        if not self.has(number):
            self.write(df, number)

    def _read(self, numbers: Sequence[int]) -> DataFrame:
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return reader.option("mergeSchema", len(numbers) > 1).parquet(
            *map(self.folder, numbers)
        )


class VersionedTable(_NumberedFolders):
    """A table in which each version is a full snapshot. A failed write leaves the previous version readable."""

    label = "version"

    def publish(self, df: DataFrame) -> DataFrame:
        """Write the next version and return it. ``df`` may be derived from the current version."""
        return self.write(df, self.next_number())

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version, or the latest by default."""
        version = max(self.numbers(), default=1) if version is None else version
        if not self.has(version):
            raise FileNotFoundError(
                f"There is no complete version {version} at {self.path}."
            )
        return self._read([version])

    def read_or_start(self, initial_df: DataFrame) -> DataFrame:
        """Read the latest version, initializing the table with ``initial_df`` if it has none."""
        return self.read() if self.numbers() else self.publish(initial_df)


class AppendTable(_NumberedFolders):
    """An append-only table written in batches. Earlier batches are never rewritten."""

    label = "batch"

    def append(self, df: DataFrame) -> DataFrame:
        """Write the next batch and return it."""
        return self.write(df, self.next_number())

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        batch_ids = self.numbers() if batch_ids is None else batch_ids
        if not batch_ids and not self.schema:
            raise FileNotFoundError(f"Nothing has been stored at {self.path}.")
        return self._read(batch_ids)

    def columns(self) -> list[str]:
        """Return the column names across all batches, or an empty list if there are no batches."""
        return self.read().columns if self.numbers() else []
