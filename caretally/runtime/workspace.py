"""Output, checkpoint and staging locations, always on shared storage that survives executor loss."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from caretally.runtime.filesystem import resolve_hadoop_path

log = logging.getLogger(__name__)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    Where that is unset, a single-machine session gets a temporary folder. A cluster does not, since other
    machines could not see it.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="caretally-"))
    return sc.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, job_name: str, output_dir: str | None = None
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path for the job under the shared folder."""
    if output_dir:
        return output_dir.rstrip("/")
    folder = f"{get_shared_folder(spark)}/caretally/{job_name}-{uuid.uuid4().hex}"
    log.info("%s writes to %s", job_name, folder)
    return folder


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder. Unlike :func:`stage`, this preserves its partitioning."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()


def stage(df: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize a DataFrame as a temporary Parquet table and read it back.

    This truncates lineage in a way that survives executor loss. Unlike ``checkpoint()``, it also gives the
    optimizer accurate size statistics and allows column and partition pruning. Each call writes to a new
    folder, which is deleted when the application exits.
    """
    spark = df.sparkSession
    staging_dir = f"{get_shared_folder(spark)}/caretally/scratch-{uuid.uuid4().hex}"
    df.write.parquet(
        staging_dir, mode="errorifexists", partitionBy=list(partition_by) or None
    )
    file_system, path = resolve_hadoop_path(spark, staging_dir)
    file_system.deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(staging_dir)
