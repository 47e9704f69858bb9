"""Read large text files in chunks, preserving their exact bytes.

Spark's line reader drops a leading byte-order mark and does not report whether a file ends with a line terminator.
Both matter when a line must be reproduced exactly as it was received.
"""

from __future__ import annotations

import re
from codecs import BOM_UTF8
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence

from caretally.functions.custom import register_pickle_by_value
from caretally.runtime.parallelism import get_task_count
from caretally.sources.transfer import resolve_filesystem

register_pickle_by_value(__name__)

_READ_BUFFER_BYTES = 64 * 1024
_FIRST_LINES_PER_TASK = 64
_LINE_FEED = re.compile(rb"\n")
_ANY_LINE_END = re.compile(rb"\n|\r(?=[^\n])")
_LINE_CONTENT = re.compile(rb"[^\r\n]|\r(?=[^\n])")
_NON_NEWLINE = re.compile(rb"[^\r\n]")
_CHUNK_SCHEMA = pa.schema(
    {"file_name": pa.string(), "continues": pa.bool_(), "file_text": pa.binary()}
)
_FIRST_LINE_SCHEMA = pa.schema({"file_name": pa.string(), "line": pa.binary()})
# Spark infers the compression codec from the suffix, so a file with any other suffix may be compressed.
_UNCOMPRESSED_SUFFIXES = (".csv", ".txt")


def read_file_chunks(
    files_df: DataFrame, chunk_bytes: int, *, headed: bool
) -> DataFrame:
    """Split each file (``file_name``, ``uri``, ``length``) into rows of about ``chunk_bytes`` of ``file_text``.

    Chunks end on line boundaries, and ``continues`` is true for all but a file's first chunk. If ``headed`` is set,
    a lone CR is not a line terminator, and every chunk starts with the header (the file's first non-empty line).
    """

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                file_system, path = resolve_filesystem(split["uri"])
                with file_system.open_input_file(path) as file:
                    text = _read_chunk(
                        file, split["start"], split["start"] + chunk_bytes, headed
                    )
                if text:
                    yield pa.record_batch(
                        [[split["file_name"]], [split["start"] > 0], [text]],
                        _CHUNK_SCHEMA,
                    )

    start_offsets = explode(
        sequence(lit(0), col("length") - 1, lit(chunk_bytes))
    ).alias("start")
    splits_df = files_df.where(col("length") > 0).select(
        "file_name", "uri", start_offsets
    )
    chunks_df = splits_df.repartition(
        get_task_count(files_df.sparkSession), "uri", "start"
    ).mapInArrow(read_batches, "file_name string, continues boolean, file_text binary")
    return chunks_df.withColumn("file_text", col("file_text").cast("string"))


def read_first_lines(files_df: DataFrame) -> DataFrame:
    """Read only the first non-empty ``line``, if any, of each file (``file_name``, ``uri``) in a scan.

    As in Spark's line reader, lines end in LF, CRLF or CR, and a byte-order mark is dropped. ``line`` is null for a
    file that requires Spark's reader, because it may be compressed or PyArrow cannot access it.
    """

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = [_read_first_line(uri) for uri in batch["uri"].to_pylist()]
            yield pa.record_batch(
                [batch["file_name"].to_pylist(), lines], _FIRST_LINE_SCHEMA
            )

    num_tasks = len(files_df._jdf.inputFiles()) // _FIRST_LINES_PER_TASK + 1
    lines_df = (
        files_df.select("file_name", "uri")
        .coalesce(num_tasks)
        .mapInArrow(read_batches, "file_name string, line binary")
    )
    return lines_df.withColumn("line", col("line").cast("string")).where(
        ~col("line").eqNullSafe("")
    )


def _read_first_line(uri: str) -> bytes | None:
    if not uri.lower().endswith(_UNCOMPRESSED_SUFFIXES):
        return None
    try:
        file_system, path = resolve_filesystem(uri)
        with file_system.open_input_file(path) as file:
            start = len(BOM_UTF8) if file.read_at(len(BOM_UTF8), 0) == BOM_UTF8 else 0
            end = _find_match_end(
                file, _ANY_LINE_END, _find_match_end(file, _NON_NEWLINE, start)
            )
            return file.read_at(end - start, start).strip(b"\r\n")
    except (OSError, pa.ArrowException):
        return None


def _read_chunk(file: pa.NativeFile, start: int, stop: int, headed: bool) -> bytes:
    """Read the lines that start within a byte range, prepending the header if the file has one."""
    line_end = _LINE_FEED if headed else _ANY_LINE_END
    header_end = (
        _find_match_end(file, _LINE_FEED, _find_match_end(file, _LINE_CONTENT, 0))
        if headed
        else 0
    )
    chunk_start, chunk_end = (
        max(_find_match_end(file, line_end, pos - 1) if pos else 0, header_end)
        for pos in (start, stop)
    )
    return file.read_at(header_end, 0) + file.read_at(
        chunk_end - chunk_start, chunk_start
    )


def _find_match_end(file: pa.NativeFile, pattern: re.Pattern, offset: int) -> int:
    """Return the end offset of the next match, or the file size if none. Reads overlap for a one-byte lookahead."""
    for pos in range(offset, file.size(), _READ_BUFFER_BYTES):
        if match := pattern.search(file.read_at(_READ_BUFFER_BYTES + 1, pos)):
            return pos + match.end()
    return file.size()
