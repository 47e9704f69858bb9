"""Write, copy and look up individual files by name, which Spark's readers and writers do not support.

The I/O runs on the executors. Writes are atomic and idempotent: a file gets its final name only once it is
complete, and a retried task writes the same bytes, so losing an executor is safe.
"""

from __future__ import annotations

import re
import shutil
import string
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StructField, StructType

from caretally.functions import all_not_null
from caretally.functions.custom import register_pickle_by_value
from caretally.runtime.filesystem import make_folder

register_pickle_by_value(__name__)

# Characters that could allow path traversal, break a Hadoop path, hide the file from Spark, or look like an escape sequence.
_UNSAFE_NAME_PATTERN = re.compile(r"[\x00-\x1f\x7f/\\:]|\A[._]|_\Z|%(?=[0-9A-F]{2})")


def write_files(files_df: DataFrame, folder: str) -> int:
    """Write each non-null ``file_text`` verbatim to a file named ``file_name``, and return the file count."""
    target_uri = make_folder(files_df.sparkSession, folder)

    def write_batch(batch: pa.RecordBatch) -> None:
        file_system, root = resolve_filesystem(target_uri)
        for name, content in zip(batch["file_name"], batch["content"], strict=True):
            with _open_atomic_output(file_system, root, name.as_py()) as stream:
                stream.write(content.as_buffer())

    contents_df = files_df.select(
        "file_name", col("file_text").cast("binary").alias("content")
    )
    return _for_each_batch(contents_df.where(all_not_null("content")), write_batch)


def copy_files(files_df: DataFrame, source_folder: str, target_folder: str) -> int:
    """Copy the files listed in the ``file_name`` column between folders, and return the file count."""
    source_uri, target_uri = (
        make_folder(files_df.sparkSession, folder)
        for folder in (source_folder, target_folder)
    )

    def copy_batch(batch: pa.RecordBatch) -> None:
        (source_fs, source_root), (target_fs, target_root) = resolve_filesystem(
            source_uri
        ), resolve_filesystem(target_uri)
        for name in batch["file_name"].to_pylist():
            input_stream = source_fs.open_input_stream(
                f"{source_root}/{escape_file_name(name)}", compression=None
            )
            with input_stream, _open_atomic_output(
                target_fs, target_root, name
            ) as output_stream:
                shutil.copyfileobj(input_stream, output_stream)

    return _for_each_batch(files_df.select("file_name"), copy_batch)


def with_file_sizes(files_df: DataFrame, folder: str) -> DataFrame:
    """Add a ``size_bytes`` column with the size of each ``file_name`` in the folder, or null if it does not exist."""
    source_uri = make_folder(files_df.sparkSession, folder)

    def add_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_filesystem(source_uri)
        for batch in batches:
            paths = [
                f"{root}/{escape_file_name(name)}"
                for name in batch["file_name"].to_pylist()
            ]
            sizes = [info.size for info in file_system.get_file_info(paths)]
            yield batch.append_column("size_bytes", pa.array(sizes, pa.int64()))

    return files_df.mapInArrow(
        add_sizes, StructType([*files_df.schema, StructField("size_bytes", LongType())])
    )


def escape_file_name(name: str) -> str:
    """Percent-encode only the unsafe characters in a file name, to keep the result as short as possible."""
    return _UNSAFE_NAME_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", name)


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI to a PyArrow file system and a path within it, for use in executor tasks."""
    return FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", uri), safe=string.punctuation)
    )


@contextmanager
def _open_atomic_output(
    file_system: FileSystem, root: str, name: str
) -> Iterator[pa.NativeFile]:
    temp_path = f"{root}/.{uuid.uuid4().hex}.part"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    file_system.move(temp_path, f"{root}/{escape_file_name(name)}")


def _for_each_batch(df: DataFrame, handler: Callable[[pa.RecordBatch], None]) -> int:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            handler(batch)
            yield pa.record_batch({"handled": [batch.num_rows]})

    return (
        df.mapInArrow(process_batches, "handled bigint")
        .agg(F.sum("handled"))
        .first()[0]
        or 0
    )
