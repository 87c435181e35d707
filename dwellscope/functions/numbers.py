"""Column expressions for parsing, comparing and rounding numbers."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    lit,
    replace,
    rint,
    trim,
    try_divide,
    when,
)

from dwellscope.functions.columns import ColumnOrName, as_column

# Stricter than a cast, which also accepts "1.5f", "0x1p3" and "Infinity".
_DECIMAL_PATTERN = r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinities with null. Relies on Spark ordering NaN above infinity."""
    value = as_column(value)
    return when(F.abs(value) < math.inf, value)


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a decimal string, ignoring surrounding whitespace. Return null if it is invalid."""
    text = as_column(text)
    return finite_or_null(when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double")))


def parse_kilometres(text: ColumnOrName) -> Column:
    """Parse a distance such as ``2.517 km``, ``10.2km`` or ``0.83``. Return null if invalid."""
    number = trim(replace(as_column(text), lit("km"), lit("")))
    return finite_or_null(
        when(number.rlike(r"\A[0-9]+(\.[0-9]+)?\z"), number.try_cast("double"))
    )


def percentage(
    part: ColumnOrName, total: ColumnOrName, decimals: int | None = None
) -> Column:
    """Return ``100 * part / total``, or null if ``total`` is 0, with optional half-even rounding."""
    percent = try_divide(as_column(part) * 100.0, total)
    return percent if decimals is None else bround(percent, decimals)


def rounded_sort_key(value: ColumnOrName, decimals: int) -> Column:
    """Return a sort key that treats values equal after rounding to ``decimals`` places as ties."""
    return rint(as_column(value) * 10.0**decimals)


def mean_ignoring_nulls(values: Sequence[ColumnOrName]) -> Column:
    """Return the unweighted row-wise mean of the non-null values, or null if all are null."""
    values = [as_column(value) for value in values]
    total = sum(coalesce(value, lit(0.0)) for value in values)
    return try_divide(total, sum(value.isNotNull().cast("int") for value in values))
