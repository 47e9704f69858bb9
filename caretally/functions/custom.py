"""Python user-defined functions (UDFs) as column expressions. Rows are sent to Python in Arrow batches."""

from __future__ import annotations

import sys
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, pandas_udf, udf

from caretally.functions import ColumnOrName

_UDF_FACTORIES = {
    "arrow": arrow_udf,
    "pandas": pandas_udf,
    "values": lambda func, return_type: udf(func, return_type, useArrow=True),
}


@dataclass(frozen=True)
class CustomFunction:
    """A UDF over one or more columns, with the SQL return type given by ``returns``.

    ``takes`` selects the input and output format: ``"arrow"`` for Arrow arrays, ``"pandas"`` for pandas Series, or
    ``"values"`` for row-at-a-time Python scalars, which is the simplest option but by far the slowest.
    """

    function: Callable
    returns: str
    takes: str = "values"

    def __post_init__(self) -> None:
        if self.takes not in _UDF_FACTORIES:
            raise ValueError(
                f"takes must be one of {sorted(_UDF_FACTORIES)}, not {self.takes!r}."
            )

    def __call__(self, *cols: ColumnOrName) -> Column:
        """Apply the UDF to the given columns."""
        return self._udf()(*cols)

    def register(self, spark: SparkSession, name: str) -> None:
        """Register the UDF under ``name`` for use in the session's SQL queries."""
        spark.udf.register(name, self._udf())

    def _udf(self) -> Callable[..., Column]:
        return _UDF_FACTORIES[self.takes](self.function, self.returns)


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions by value so that it does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
