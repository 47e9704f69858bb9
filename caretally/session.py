"""SparkSession builders with the recommended settings for this library's jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings only affect performance and memory usage, never results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app_name: str = "caretally", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the master specified by ``spark-submit`` or ``settings``."""
    options = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def local_session(
    cores: int, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a local-mode session with minimal logging and no UI, for development and tests."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # On a local disk, the default checkpoint file manager spawns several shell commands per committed file.
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
    }
    spark = build_session(settings={**local_settings, **(settings or {})})
    spark.sparkContext.setLogLevel("ERROR")
    return spark
