"""Build small DataFrames from driver-side values, such as settings and lookup rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def literal_table(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from in-memory records and a DDL schema.

    Passing the records as an Arrow table embeds them in the query plan, so the optimizer knows their size and
    no Python worker is started to read them.
    """
    struct_type = StructType.fromDDL(schema)
    row_dicts = [
        dict(zip(struct_type.names, record, strict=True)) for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
    )
