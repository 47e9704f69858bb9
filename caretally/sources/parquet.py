"""Read and write plain Parquet tables."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from caretally.runtime.filesystem import list_child_names
from caretally.runtime.parallelism import get_task_count

_SPARK_OUTPUT_PATTERN = re.compile(r"\.?(part-|_|spark-staging-)|\w+=")


def replacing_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that overwrites the whole table and adds a ``_SUCCESS`` marker, regardless of cluster defaults.

    Raises:
        FileExistsError: If the path contains anything other than Spark output. This guards against mistyped paths.
    """
    if unexpected_names := [
        name
        for name in list_child_names(rows.sparkSession, path)
        if not _SPARK_OUTPUT_PATTERN.match(name)
    ]:
        raise FileExistsError(
            f"{path} holds {unexpected_names[0]!r}, which is no part of a table, and will not be replaced."
        )
    return (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    )


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write the rows, overwriting any previous output, and return the written table."""
    replacing_writer(rows, path).parquet(path)
    return read_with_same_schema(rows, path)


def write_partitioned(
    rows: DataFrame, path: str, partition: str, row_key: str
) -> DataFrame:
    """Write the rows partitioned by the ``partition`` column, and return the written table."""
    replacing_writer(repartition_for_write(rows, partition, row_key), path).partitionBy(
        partition
    ).parquet(path)
    return read_with_same_schema(rows, path)


def repartition_for_write(rows: DataFrame, partition: str, row_key: str) -> DataFrame:
    """Range-partition rows so that a small table partition becomes one file and a large one is split across tasks.

    The source Spark partition ID breaks ties, so even duplicate rows can be spread across tasks.
    """
    tagged_df = rows.withColumn("_origin", spark_partition_id())
    return tagged_df.repartitionByRange(
        get_task_count(rows.sparkSession), partition, row_key, "_origin"
    ).drop("_origin")


def read_with_same_schema(rows: DataFrame, path: str) -> DataFrame:
    """Read a table with the schema of ``rows``. This skips schema inference, so the table may be empty."""
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
