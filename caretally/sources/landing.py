"""Read a landing folder in which each delimited file has its own header.

Small files, the common case, are read whole. Larger files are split on line boundaries into chunks that are read in
parallel, each with a copy of the header. Both go through the same parsing code, so the output does not depend on file
size, and no shuffle is needed to attach a header to its records.

A *records* DataFrame has ``file_name``, that file's ``header`` as an array of column names, the record's ``line``
and its ``fields``. Header names are trimmed unless ``trim_header`` is false; fields are never trimmed. Lines end in LF
or CRLF, and empty lines are skipped. The header line itself appears as a row with null ``line`` and
``fields``, so header-only files are still represented.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    explode,
    get,
    left,
    length,
    lit,
    octet_length,
    posexplode_outer,
    regexp_replace,
    replace,
    split,
    substring_index,
    try_url_decode,
    when,
)

from caretally.functions import evaluate_once
from caretally.functions.delimited import split_fields, trim_header_names
from caretally.sources.file_parts import read_file_chunks

MAX_WHOLE_FILE_BYTES = 16 * 1024 * 1024
FILE_SCAN_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_name`` of every file. Uses Spark's file index, because a scan skips empty files."""
    jvm = spark._jvm
    scan_df = spark.read.format("binaryFile").load(folder)
    paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    paths_dataset = spark._jsparkSession.createDataset(
        paths, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(paths_dataset.toDF(), spark).select(
        _decode_file_name(substring_index("value", "/", -1))
    )


def read_records(
    spark: SparkSession,
    folder: str,
    *patterns: str,
    trim_header: bool = True,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read records from the files whose name matches any of the patterns, or from all files if none are given."""
    texts_df = _read_texts(spark, folder, patterns, whole_file_bytes, headed=True)
    return _with_fields(_explode_lines_with_header(texts_df, trim_header))


def read_lines(
    spark: SparkSession,
    folder: str,
    *patterns: str,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read every ``line`` of the matching files, including empty lines. Lines end in LF, CRLF or CR."""
    text = replace(_normalize_line_endings(), lit("\r"), lit("\n"))
    without_final_newline = when(
        text.endswith("\n"), left(text, length(text) - 1)
    ).otherwise(text)
    texts_df = _read_texts(spark, folder, patterns, whole_file_bytes, headed=False)
    return texts_df.select(explode(split(without_final_newline, "\n")).alias("line"))


def parse_text_records(
    texts_df: DataFrame, whole_file_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Parse records from whole files in a ``file_text`` column. Large files are repartitioned to parse in parallel."""
    texts_df = texts_df.withColumn("continues", lit(False))
    is_small = octet_length("file_text") <= whole_file_bytes
    small_file_lines_df = _explode_lines_with_header(
        texts_df.where(is_small), trim_header=True
    )
    large_file_lines_df = _explode_lines_with_header(
        texts_df.where(~is_small), trim_header=True
    ).repartition("index")
    return _with_fields(small_file_lines_df.unionByName(large_file_lines_df))


def select_file_metadata(scan_df: DataFrame) -> DataFrame:
    """Select ``file_name``, ``uri`` and ``length`` from a batch or streaming ``binaryFile`` scan without opening files."""
    return scan_df.select(
        source_file_name(), col("_metadata.file_path").alias("uri"), "length"
    )


def read_file_records(
    files_df: DataFrame, chunk_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Read records from the files listed by :func:`select_file_metadata`."""
    return _with_fields(
        _explode_lines_with_header(
            read_file_chunks(files_df, chunk_bytes, headed=True), trim_header=True
        )
    )


def source_file_name() -> Column:
    """Return the original, unescaped ``file_name`` of a scanned row's source file."""
    return _decode_file_name(col("_metadata.file_name"))


def _normalize_line_endings() -> Column:
    """Replace CRLF with LF in ``file_text``. Splitting on one character is several times faster than on a regex."""
    return replace("file_text", lit("\r\n"), lit("\n"))


def _explode_lines_with_header(texts_df: DataFrame, trim_header: bool) -> DataFrame:
    non_empty_lines = evaluate_once(
        array_remove(split(_normalize_line_endings(), "\n"), "")
    ).alias("lines")
    header_names = split_fields(get("lines", 0))
    with_header_df = texts_df.select(
        "file_name", "continues", non_empty_lines
    ).withColumn(
        "header", trim_header_names(header_names) if trim_header else header_names
    )
    lines_df = with_header_df.select(
        "file_name",
        "continues",
        "header",
        posexplode_outer("lines").alias("index", "text"),
    )
    without_repeated_headers_df = lines_df.where(
        col("index") >= col("continues").cast("int")
    )
    return without_repeated_headers_df.withColumn(
        "line", when(col("index") > 0, col("text"))
    )


def _with_fields(lines_df: DataFrame) -> DataFrame:
    return lines_df.select(
        "file_name",
        "header",
        "line",
        evaluate_once(split_fields("line")).alias("fields"),
    )


def _read_texts(
    spark: SparkSession,
    folder: str,
    patterns: Sequence[str],
    max_bytes: int,
    *,
    headed: bool,
) -> DataFrame:
    """Read small files whole and large files in chunks. The size filter uses only file listing metadata."""
    # Only * and ? are supported as wildcards, so escape Hadoop's other glob metacharacters.
    glob = (
        "{"
        + ",".join(
            re.sub(r"[][{},\\]", r"\\\g<0>", pattern) for pattern in patterns or ["*"]
        )
        + "}"
    )
    scan_df = spark.read.load(folder, "binaryFile", pathGlobFilter=glob)
    is_small = col("_metadata.file_size") <= max_bytes
    text = col("content").cast("string").alias("file_text")
    texts_df = scan_df.where(is_small).select(
        source_file_name(), lit(False).alias("continues"), text
    )
    large_files_df = select_file_metadata(scan_df.where(~is_small))
    return (
        texts_df
        if large_files_df.isEmpty()
        else texts_df.unionByName(
            read_file_chunks(large_files_df, max_bytes, headed=headed)
        )
    )


def _decode_file_name(encoded_name: Column) -> Column:
    """Reverse Spark's URL encoding, then the escaping by :func:`caretally.sources.transfer.escape_file_name`."""
    return _unescape(_unescape(encoded_name)).alias("file_name")


def _unescape(name: Column) -> Column:
    with_literals_escaped = replace(
        regexp_replace(name, "%(?![0-9A-F]{2})", "%25"), lit("+"), lit("%2B")
    )
    return coalesce(
        when(name.contains("%"), try_url_decode(with_literals_escaped)), name
    )
