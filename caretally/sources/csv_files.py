"""Read and write folders of CSV files with a header row, preserving text values exactly."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, monotonically_increasing_id, struct
from pyspark.sql.types import StringType, StructField, StructType

from caretally.functions.delimited import split_fields, trim_header_names
from caretally.sources.file_parts import read_first_lines
from caretally.sources.landing import select_file_metadata, source_file_name
from caretally.sources.parquet import replacing_writer

# Multiline CSV files are not splittable across tasks, so cap their size.
MAX_RECORDS_PER_FILE = 1_000_000

# RFC 4180 quoting. By default, Spark escapes with a backslash and trims values on write.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class HeaderError(ValueError):
    """The header of a CSV export does not match the declared schema."""


def write_csv(rows: DataFrame, folder: str) -> None:
    """Write rows as CSV files with a header, overwriting any previous output."""
    replacing_writer(rows, folder).options(
        **_CSV_OPTIONS, maxRecordsPerFile=MAX_RECORDS_PER_FILE
    ).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read CSV files, matching columns to the declared schema by position."""
    return spark.read.schema(schema).options(**_CSV_OPTIONS, multiLine=True).csv(folder)


def read_extract(
    spark: SparkSession,
    folder: str,
    schema: str,
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read spreadsheet exports by header name, ignoring padding, column order and extra columns.

    ``rename`` maps headers, such as ``CHARGE $``, to declared columns. All other columns are matched by name.

    Raises:
        HeaderError: If a file is missing a declared column, or the files have different headers.
    """
    declared_schema = StructType.fromDDL(schema)
    header_by_column = {name: header for header, name in (rename or {}).items()}
    if len(header_by_column) < len(rename or {}) or not set(header_by_column) <= set(
        declared_schema.names
    ):
        raise ValueError(
            f"Each header must be mapped to a different one of {declared_schema.names}."
        )
    expected_fields = {
        header_by_column.get(field.name, field.name).strip(" "): field
        for field in declared_schema
    }
    headers = _read_headers(spark, folder)
    for names, example_file in headers:
        if missing := [name for name in expected_fields if name not in names]:
            raise HeaderError(
                f"{example_file} in {folder} lacks the expected columns: {', '.join(missing)}."
            )
    if len(headers) > 1:
        raise HeaderError(
            f"{headers[0].example} and {headers[1].example} in {folder} have different headers."
        )

    names = headers[0].names if headers else list(expected_fields)
    fields = [
        expected_fields.pop(name, StructField(f"_unused_{position}", StringType()))
        for position, name in enumerate(names)
    ]
    return read_csv(spark, folder, StructType(fields)).select(*declared_schema.names)


def _read_headers(spark: SparkSession, folder: str) -> list[Row]:
    """Return up to two distinct headers, each with its trimmed column ``names`` and an ``example`` file.

    A header is a file's first non-empty line. Only the start of each file is read, unless the folder contains
    files that require Spark's own reader.
    """

    def collect_distinct_headers(first_lines_df: DataFrame) -> list[Row]:
        grouped_by_header = first_lines_df.groupBy(
            trim_header_names(split_fields("line")).alias("names")
        )
        # Two distinct headers are enough to fail validation.
        return grouped_by_header.agg(F.min("file_name").alias("example")).take(2)

    headers = collect_distinct_headers(
        read_first_lines(select_file_metadata(spark.read.load(folder, "binaryFile")))
    )
    return (
        headers
        if all(names for names, _ in headers)
        else collect_distinct_headers(_scan_first_lines(spark, folder))
    )


def _scan_first_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's first non-empty ``line``, without a byte-order mark, using a full scan."""
    position = struct(
        "_metadata.file_block_start", monotonically_increasing_id()
    ).alias("position")
    lines_df = (
        spark.read.text(folder)
        .select(source_file_name(), "value", position)
        .where(col("value") != "")
    )
    return lines_df.groupBy("file_name").agg(min_by("value", "position").alias("line"))
