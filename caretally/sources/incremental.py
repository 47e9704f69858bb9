"""Incremental loads: high-water marks, surrogate keys and SCD Type 2 merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, greatest, lit, pmod
from pyspark.sql.types import IntegerType, StructField, StructType

from caretally.functions import all_not_null
from caretally.operators.changes import ChangeLog
from caretally.operators.joins import skew_join
from caretally.operators.sequences import assign_sequential_keys
from caretally.operators.sets import union_with_label
from caretally.runtime.filesystem import list_child_names, make_folder
from caretally.runtime.workspace import stage
from caretally.sources.numbered import AppendTable, VersionedTable
from caretally.sources.parquet import write_partitioned

_LOAD_RUN_FIELD = StructField("load_run", IntegerType())


class HighWaterMarkLoader:
    """Incrementally load rows that arrived after the high-water mark, the latest arrival time already loaded.

    Each run writes its rows and then its mark, under the same run number. If it fails between the two writes, the
    next run reuses that number and the previous mark, so it overwrites the rows instead of duplicating them.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType, arrival_column: str
    ):
        self._arrival = schema[arrival_column]
        mark_field = StructField("mark_after", self._arrival.dataType)
        self.rows = AppendTable(
            spark, f"{folder}/rows", StructType([*schema, _LOAD_RUN_FIELD])
        )
        self.control = AppendTable(
            spark, f"{folder}/control", StructType([_LOAD_RUN_FIELD, mark_field])
        )

    def run(self, source_df: DataFrame) -> int:
        """Append the source's deduplicated new rows, advance the high-water mark, and return the run number."""
        run_id = self.control.next_number()
        previous_mark = (
            self.control.read([run_id - 1])
            .select(col("mark_after").cast("string"))
            .first()[0]
            if run_id > 1
            else None
        )
        # Use a literal so the filter is pushed down to the scan, which can then skip already loaded files.
        high_water_mark = lit(previous_mark).cast(self._arrival.dataType)
        arrival_time = col(self._arrival.name)
        new_df = (
            source_df
            if previous_mark is None
            else source_df.where(arrival_time > high_water_mark)
        )
        loaded_df = self.rows.write(
            new_df.distinct().withColumn("load_run", lit(run_id)), run_id
        )
        control_df = loaded_df.agg(
            lit(run_id).alias("load_run"),
            greatest(F.max(arrival_time), high_water_mark).alias("mark_after"),
        )
        self.control.write(control_df, run_id)
        return run_id

    def read(self) -> DataFrame:
        """Return the rows of all completed runs, each with its ``load_run`` and that run's ``mark_after``."""
        df = self.rows.read()
        return skew_join(df, self.control.read(), ["load_run"]).select(
            *df.columns, "mark_after"
        )


class SurrogateKeyRegistry:
    """A registry of sequential surrogate keys for string values. Keys never change once assigned."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        value_column: str,
        key: str,
        start: int = 1,
        step: int = 1,
    ):
        self._value = value_column
        self._key = key
        self._start = start
        self._step = step
        self._loads = AppendTable(
            spark, folder, f"{value_column} string, {key} bigint, load_run int"
        )

    def register(self, values_df: DataFrame) -> None:
        """Assign keys, in sort order, to the new non-null values in a single-column DataFrame."""
        existing_df = self.read()
        new_df = (
            values_df.toDF(self._value)
            .where(all_not_null(self._value))
            .distinct()
            .join(existing_df, self._value, "left_anti")
        )
        max_key = existing_df.agg(F.max(self._key)).first()[0]
        first_key = self._start if max_key is None else max_key + self._step
        keyed_df = assign_sequential_keys(
            stage(new_df), [self._value], self._key, first_key, self._step
        )
        self._loads.append(
            keyed_df.withColumn("load_run", lit(self._loads.next_number()))
        )

    def read(self) -> DataFrame:
        """Return every value with its surrogate key and the ``load_run`` that added it."""
        return self._loads.read()


class Scd2Table:
    """A persisted SCD Type 2 table. Merges are idempotent, and change batches may arrive in any order.

    The change log is persisted too, because the history alone is not enough: a no-op change does not appear in
    the history, but can take effect once an earlier change arrives late.

    A merge reads only the change log buckets that contain its keys, and writes only those keys' validity periods, as
    a revision that supersedes earlier ones. Every ``fold_every`` revisions, the history is compacted into a new version.
    """

    def __init__(
        self,
        snapshot_df: DataFrame,
        folder: str,
        change_log: ChangeLog,
        buckets: int = 8,
        fold_every: int = 16,
    ):
        """``snapshot_df`` is the table's state before the first change. ``buckets`` cannot change for a given folder."""
        self._snapshot = snapshot_df
        self._folder = folder
        self._log = change_log
        self._buckets = buckets
        self._fold_every = fold_every
        self._versions = VersionedTable(snapshot_df.sparkSession, f"{folder}/history")
        self._revisions = AppendTable(snapshot_df.sparkSession, f"{folder}/revisions")

    def merge(self, changes_df: DataFrame) -> DataFrame:
        """Recompute the validity periods of only the keys in this batch, and return the full history."""
        spark = changes_df.sparkSession
        keys = list(self._log.keys)
        bucket_column = f"bucket_of_{self._buckets}"
        bucketed_df = changes_df.withColumn(
            bucket_column, pmod(F.hash(*keys), lit(self._buckets))
        )
        changes_table = AppendTable(spark, f"{self._folder}/changes")
        last_merged_id = max([0, *self._versions.numbers(), *self._revisions.numbers()])
        batch_id = changes_table.next_number()
        self._require_layout(spark, bucket_column)
        write_partitioned(
            bucketed_df,
            changes_table.folder(batch_id),
            bucket_column,
            self._log.sequence,
        )

        def read_changes_since(first_batch_id: int) -> DataFrame:
            reader = spark.read.schema(bucketed_df.schema).option(
                "basePath", changes_table.path
            )
            return reader.parquet(
                *map(changes_table.folder, range(first_batch_id, batch_id + 1))
            )

        if not last_merged_id:
            return self._versions.write(
                self._log.history(self._snapshot, read_changes_since(1)), batch_id
            )

        # Revisions are numbered by their last batch, so this also picks up a batch written just before a failure.
        affected_keys_df = stage(
            read_changes_since(last_merged_id + 1)
            .select(*keys, bucket_column)
            .distinct()
        )
        pruned_changes_df = read_changes_since(1).where(
            col(bucket_column).isin(
                affected_keys_df.agg(collect_set(bucket_column)).first()[0]
            )
        )
        rebuilt_df = self._log.history(
            *(
                df.join(affected_keys_df, keys, "left_semi")
                for df in (self._snapshot, pruned_changes_df)
            )
        )
        # A key-only tombstone row supersedes the key's earlier periods, even if it has no periods left.
        self._revisions.write(
            rebuilt_df.unionByName(
                affected_keys_df.drop(bucket_column), allowMissingColumns=True
            ),
            batch_id,
        )
        if len(self._open_revisions()) >= self._fold_every:
            self._versions.write(self.read(), batch_id)
        return self.read()

    def read(self) -> DataFrame:
        """Return the history as of the last completed merge."""
        base_df = self._versions.read()
        keys = list(self._log.keys)
        revisions = {
            number: self._revisions.read([number]) for number in self._open_revisions()
        }
        if not revisions:
            return base_df
        periods_df = (
            union_with_label({0: base_df} | revisions, "_written")
            .where(all_not_null("version_no"))
            .alias("period")
        )
        tombstones_df = (
            union_with_label(revisions, "_revised")
            .where(col("version_no").isNull())
            .alias("mark")
        )
        key_conditions = [col(f"period.{key}") == col(f"mark.{key}") for key in keys]
        return periods_df.join(
            tombstones_df,
            [*key_conditions, col("_written") < col("_revised")],
            "left_anti",
        ).drop("_written")

    def _open_revisions(self) -> list[int]:
        base_version = max(self._versions.numbers())
        return [
            number
            for number in self._revisions.numbers()
            if number > base_version and self._revisions.has(number)
        ]

    def _require_layout(self, spark: SparkSession, bucket_column: str) -> None:
        if conflicting_layouts := [
            name
            for name in list_child_names(spark, f"{self._folder}/_layout")
            if name != bucket_column
        ]:
            raise ValueError(
                f"The changes in {self._folder} are stored by {conflicting_layouts[0]}, not by {bucket_column}."
            )
        make_folder(spark, f"{self._folder}/_layout/{bucket_column}")
