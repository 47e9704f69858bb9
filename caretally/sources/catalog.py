"""Helpers for managed, external and bucketed catalog tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType


def ensure_database(
    spark: SparkSession, parent_folder: str, name: str | None = None
) -> str:
    """Create a database under ``parent_folder`` if it does not exist and return its name, which is unique by default."""
    name = name or f"caretally_{uuid.uuid4().hex[:12]}"
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {_quote_sql_string(f'{parent_folder}/{name}.db')}"
    )
    return name


def replace_managed_table(rows: DataFrame, table: str) -> None:
    """Create or replace a managed table. Dropping the table also deletes its data files."""
    rows.write.saveAsTable(table, format="parquet", mode="overwrite")


def insert_by_name(rows: DataFrame, table: str) -> None:
    """Append to a table, matching columns by name. Plain ``insertInto`` matches them by position."""
    rows.select(*rows.sparkSession.table(table).columns).write.insertInto(table)


def create_external_table(
    spark: SparkSession, table: str, folder: str, schema: StructType, partition: str
) -> None:
    """Create an external table over a partitioned folder and register its existing partitions.

    Dropping the table does not delete its data files.
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({schema.toNullable().toDDL()}) USING parquet "
        f"PARTITIONED BY ({partition}) LOCATION {_quote_sql_string(folder)}"
    )
    spark.sql(f"REPAIR TABLE {table} SYNC PARTITIONS")


def replace_bucketed(
    rows: DataFrame,
    table: str,
    folder: str,
    key: str,
    buckets: int,
    partition: str | None = None,
) -> DataFrame:
    """Create or replace a table bucketed and sorted by ``key``, so joins and aggregations on it avoid a shuffle.

    Rebalancing by bucket ID produces one file per bucket, while allowing a skewed bucket to be split across tasks.
    """
    rebalanced_df = rows.withColumn("_bucket", pmod(F.hash(key), lit(buckets))).hint(
        "rebalance", "_bucket"
    )
    writer = rebalanced_df.drop("_bucket").write.bucketBy(buckets, key).sortBy(key)
    writer.saveAsTable(
        table, format="parquet", mode="overwrite", partitionBy=partition, path=folder
    )
    return rows.sparkSession.table(table)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
