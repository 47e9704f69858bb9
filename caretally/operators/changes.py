"""Change data capture (CDC): merge, apply and derive inserts, updates and deletes, and track their history.

A change log contains the key and all other columns of its table, a sequence number (higher is newer) and an
operation. Changes may be late, duplicated or out of order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, bool_or, col, inline, lit, max_by, struct, when

from caretally.functions import all_not_null
from caretally.functions.arrays import true_condition_names
from caretally.functions.temporal import is_before
from caretally.operators.ranking import get_latest_records
from caretally.operators.windows import SplitWindow, lag, lead
from caretally.runtime.workspace import stage

INSERT, UPDATE, DELETE = "I", "U", "D"


@dataclass(frozen=True)
class ChangeLog:
    """The schema of a table's change log, with CDC operations on snapshots and changes."""

    keys: Sequence[str]
    values: Sequence[str]
    sequence: str = "change_seq"
    operation: str = "op"
    time: str = "changed_at"

    def snapshot_states(self, snapshot_df: DataFrame) -> DataFrame:
        """Convert a snapshot to state rows: keys, values, ``is_deleted`` and a null ``last_seq``."""
        null_seq = lit(None).cast("long").alias("last_seq")
        return snapshot_df.select(
            *self.keys, *self.values, lit(False).alias("is_deleted"), null_seq
        )

    def change_states(self, changes_df: DataFrame, *extra_cols: str) -> DataFrame:
        """Convert each change to its resulting state row. A delete becomes a tombstone with null values."""
        is_deleted = col(self.operation).eqNullSafe(DELETE)
        values = [when(~is_deleted, col(name)).alias(name) for name in self.values]
        last_seq = col(self.sequence).alias("last_seq")
        return changes_df.select(
            *self.keys, *values, is_deleted.alias("is_deleted"), last_seq, *extra_cols
        )

    def newest(self, states_df: DataFrame) -> DataFrame:
        """Return the state with the highest ``last_seq`` for each key, including tombstones."""
        return get_latest_records(states_df, self.keys, ["last_seq"])

    def merge(self, states_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Merge changes into the states. Tombstones are retained so a late, older change cannot restore a deleted key."""
        return self.newest(states_df.unionByName(self.change_states(changes_df)))

    def apply(self, snapshot_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Apply changes to a snapshot, adding the ``last_seq`` of the change that produced each row."""
        return drop_tombstones(
            self.merge(self.snapshot_states(snapshot_df), changes_df)
        )

    def upsert(self, snapshot_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Upsert the latest values for each key, ignoring deletes, and record the ``merge_action``."""
        states_df = self.snapshot_states(snapshot_df).unionByName(
            self.change_states(changes_df)
        )
        merged_df = (
            drop_tombstones(states_df)
            .groupBy(*self.keys)
            .agg(
                max_by(struct(*self.values), struct("last_seq")).alias("newest"),
                bool_or(col("last_seq").isNull()).alias("existed"),
                bool_or(col("last_seq").isNotNull()).alias("changed"),
            )
        )
        action = (
            when(~col("existed"), "inserted")
            .when(col("changed"), "updated")
            .otherwise("kept")
        )
        return merged_df.select(*self.keys, "newest.*", action.alias("merge_action"))

    def as_of(
        self,
        snapshot_df: DataFrame,
        changes_df: DataFrame,
        cutoff_col: str,
        cutoffs: Sequence[Column],
    ) -> DataFrame:
        """Return the table as of each cutoff on ``cutoff_col``, the log's timestamp or sequence number column.

        Both inputs are read and shuffled once, regardless of the number of cutoffs.
        """
        states_df = self.snapshot_states(snapshot_df).unionByName(
            self.change_states(changes_df, cutoff_col), allowMissingColumns=True
        )
        state = struct(*self.values, "is_deleted", "last_seq")

        def state_as_of(cutoff: Column) -> Column:
            is_visible = col("last_seq").isNull() | (col(cutoff_col) <= cutoff)
            latest_state = max_by(state, when(is_visible, struct("last_seq")))
            return struct(cutoff.alias("as_of"), latest_state.alias("state"))

        timeline_df = states_df.groupBy(*self.keys).agg(
            array(*map(state_as_of, cutoffs)).alias("timeline")
        )
        return drop_tombstones(
            timeline_df.select(*self.keys, inline("timeline")).select(
                "as_of", *self.keys, "state.*"
            )
        )

    def history(self, snapshot_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Build an SCD Type 2 history with one row per key and contiguous period of unchanged values.

        Only the latest change per key and timestamp is used, and no-op changes do not create a new version.
        ``valid_from`` is null for the snapshot row; ``valid_to`` is exclusive and null for the current version.
        """
        states_df = self.snapshot_states(snapshot_df).unionByName(
            self.change_states(changes_df, self.time), allowMissingColumns=True
        )
        deduplicated_df = get_latest_records(
            states_df, [*self.keys, self.time], ["last_seq"]
        ).select(
            *self.keys,
            self.time,
            when(~col("is_deleted"), struct(*self.values)).alias("state"),
        )
        versions_df = (
            SplitWindow.over(stage(deduplicated_df), self.keys, [self.time])
            .navigate(state_before=lag("state"))
            .where(~col("state").eqNullSafe(col("state_before")))
            .navigate(valid_to=lead(self.time))
            .running_sum("version_no", col("state").isNotNull().cast("int"))
            .result()
        )
        return versions_df.where(all_not_null("state")).select(
            *self.keys,
            col("version_no").cast("int"),
            "state.*",
            col(self.time).alias("valid_from"),
            "valid_to",
            col("valid_to").isNull().alias("is_current"),
        )

    def diff(self, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Derive the changes between two snapshots, listing the ``changed_columns`` of each update."""
        before, after = col("before"), col("after")
        joined_df = old_df.select(
            *self.keys, struct(*self.values).alias("before")
        ).join(
            new_df.select(*self.keys, struct(*self.values).alias("after")),
            list(self.keys),
            "full",
        )
        operation = (
            when(before.isNull(), INSERT).when(after.isNull(), DELETE).otherwise(UPDATE)
        )
        change_flags = {
            name: (operation == UPDATE) & ~before[name].eqNullSafe(after[name])
            for name in self.values
        }
        return joined_df.where(~before.eqNullSafe(after)).select(
            *self.keys,
            operation.alias(self.operation),
            "after.*",
            true_condition_names(change_flags).alias("changed_columns"),
        )


def drop_tombstones(states_df: DataFrame) -> DataFrame:
    """Filter out tombstones and drop the ``is_deleted`` column."""
    return states_df.where(~col("is_deleted")).drop("is_deleted")


def split_by_arrival_time(
    df: DataFrame, arrival_col: str, cutoffs: Sequence[date | str]
) -> list[DataFrame]:
    """Split rows into consecutive batches at ascending cutoffs. Rows with a null arrival time go to the last batch."""
    before_cutoff = [
        lit(False),
        *(is_before(arrival_col, cutoff) for cutoff in cutoffs),
        lit(True),
    ]
    return [
        df.where(~before_start & before_end)
        for before_start, before_end in pairwise(before_cutoff)
    ]


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Delete matching rows. As in SQL DELETE, rows where the condition is null are kept."""
    return df.where(~condition.eqNullSafe(True))


def update_where(
    df: DataFrame,
    condition: Column,
    assignments: Mapping[str, Column],
    flag_col: str = "was_updated",
) -> DataFrame:
    """Update matching rows as in SQL UPDATE, adding ``flag_col`` to mark rows whose values actually changed."""
    updated_cols = {
        name: when(condition, value).otherwise(col(name))
        for name, value in assignments.items()
    }
    is_changed = ~struct(*updated_cols.values()).eqNullSafe(struct(*assignments))
    return df.withColumns({**updated_cols, flag_col: is_changed})
