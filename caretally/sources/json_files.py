"""Read and write folders of JSON records, either as JSON Lines or pretty-printed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, struct
from pyspark.sql.types import StructType

from caretally.functions.json_text import sort_struct_fields
from caretally.sources.parquet import replacing_writer


def write_json(rows: DataFrame, folder: str, *, indented: bool = False) -> None:
    """Write one JSON object per row, including null fields, overwriting any previous output.

    The ``indented`` format is human-readable: fields are sorted by name, and a blank line follows each record.
    """
    if indented:
        rows = rows.select(
            sort_struct_fields(struct("*"), rows.schema).alias("row")
        ).select("row.*")
    writer = replacing_writer(rows, folder).options(
        ignoreNullFields=False, pretty=indented
    )
    writer.json(folder, lineSep=_record_separator(indented))


def read_json(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    *,
    indented: bool = False,
) -> DataFrame:
    """Read :func:`write_json` output, adding each record's raw text as ``json_line``. Fails on malformed records."""
    raw_df = spark.read.text(folder, lineSep=_record_separator(indented))
    parsed = from_json("value", schema, {"mode": "FAILFAST"})
    return raw_df.select(parsed.alias("row"), col("value").alias("json_line")).select(
        "row.*", "json_line"
    )


def _record_separator(indented: bool) -> str:
    return "\n\n" if indented else "\n"
