"""Column expression helpers. All run natively in the JVM except the UDFs in :mod:`.custom`."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode_outer, lit

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine any number of conditions with logical AND."""
    return reduce(lambda left, right: left & right, conditions, lit(True))


def all_not_null(*cols: ColumnOrName) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this supports predicate pushdown to the scan."""
    return all_of(as_column(col).isNotNull() for col in cols)


def evaluate_once(expr: Column) -> Column:
    """Prevent downstream filters from re-evaluating an expensive expression. Use at most once per ``select``.

    The optimizer pushes a filter below a projection by inlining the projected expression at every reference.
    Wrapping the expression in a generator blocks that pushdown.
    """
    return explode_outer(array(expr))
