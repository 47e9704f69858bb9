"""Table-level data cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from caretally.functions.numeric import nan_to_null
from caretally.functions.text import empty_to_null


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings and NaN with null, since both represent a blank cell in a spreadsheet."""
    cleaners = {"string": empty_to_null, "double": nan_to_null}
    return df.withColumns(
        {name: cleaners[dtype](name) for name, dtype in df.dtypes if dtype in cleaners}
    )


def count_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate rows and count their occurrences in ``copies``. Nulls compare as equal."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))
