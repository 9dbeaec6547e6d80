"""Division, rounding and bucketing helpers that are robust to floating-point error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    greatest,
    lit,
    struct,
    try_divide,
    try_mod,
    when,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return col(column) if isinstance(column, str) else column


def as_double(name: str) -> Column:
    """Cast the named column to double. Monetary values are summed as decimals and cast last."""
    return col(name).cast("double").alias(name)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null if the denominator is zero."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int = 2
) -> Column:
    """Divide counts or monetary values, rounding half away from zero.

    The quotient is first truncated to `places + 1` decimal places to avoid double rounding of
    values just below a half. Returns null if the denominator is zero.
    """
    scale = 10 ** (places + 1)
    dividend = as_column(numerator).cast("decimal(38,2)") * scale
    divisor = as_column(denominator).cast("decimal(38,2)")
    truncated = try_divide(dividend - try_mod(dividend, divisor), divisor)
    return F.round(truncated, -1).cast("double") / scale


def integer_divide(numerator: Column, denominator: Column | int) -> Column:
    """Perform exact integer division, even for operands that exceed double precision."""
    return call_function("div", numerator, lit(denominator))


def fraction_sort_key(count: ColumnOrName, total: ColumnOrName) -> Column:
    """Build an exact sort key for `count / total`, for integers with 0 <= count <= total.

    The key holds the first 36 decimal places, enough to distinguish any two fractions of counts
    below 10^18.
    """
    scale = 10**18
    scaled = as_column(count).cast("decimal(19,0)") * scale
    total = as_column(total)
    return struct(
        integer_divide(scaled, total), integer_divide(scaled % total * scale, total)
    )


def ntile_bucket(row_number: Column, row_count: Column, num_buckets: int) -> Column:
    """Return the 1-based NTILE bucket for a row number. Earlier buckets get the remainder rows."""
    base_size = integer_divide(row_count, num_buckets)
    remainder = row_count % num_buckets
    in_large_bucket = row_number <= remainder * (base_size + 1)
    return 1 + when(
        in_large_bucket, integer_divide(row_number - 1, base_size + 1)
    ).otherwise(integer_divide(row_number - 1 - remainder, greatest(base_size, lit(1))))


def clamp(column: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp values to `[low, high]`, preserving nulls."""
    return when(column < low, low).when(column > high, high).otherwise(column)
