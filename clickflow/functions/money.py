"""Exact money sums.

Revenue is stored as DOUBLE, but summing doubles makes the total depend on
the order in which partitions are combined. Each value is therefore taken as
DECIMAL(28,6), summed exactly, rounded half up to cents and returned as
DOUBLE. NULL, NaN and infinite values are skipped; a group with no usable
value sums to NULL. A finite value too large for the type is an error, never
left out of a sum.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY_TYPE = T.DecimalType(28, 6)


def as_money(value: Column | str) -> Column:
    """The value as an exact decimal; NaN and infinity give NULL, a finite value that does not fit is an error."""
    c = F.col(value) if isinstance(value, str) else value
    finite = F.abs(c.cast("double")) < float("inf")
    too_large = F.raise_error(F.concat(F.lit("amount too large to sum exactly: "), c.cast("string")))
    return F.when(finite, F.coalesce(c.try_cast(MONEY_TYPE), too_large.cast(MONEY_TYPE)))


def round_money(total: Column) -> Column:
    """Round an exact total half up to cents and return it as DOUBLE."""
    return F.round(total, 2).cast(T.DoubleType())


def exact_sum(value: Column | str) -> Column:
    """Aggregate: exact sum of the values, rounded half up to 2 places, as DOUBLE."""
    return round_money(F.sum(as_money(value)))


# DuckDB equivalent of exact_sum over a SQL expression.
def exact_sum_sql(value_sql: str) -> str:
    return (
        f"CAST(round(sum(CASE WHEN isfinite({value_sql}) THEN CAST({value_sql} AS DECIMAL(28,6)) END), 2) AS DOUBLE)"
    )
