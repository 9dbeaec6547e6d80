"""Helper functions for building aggregation expressions."""

from collections.abc import Mapping

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from tallyhouse.functions.arithmetic import ColumnOrName


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def sum_or_zero(value: ColumnOrName) -> Column:
    """Return the sum of `value`, or 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def window_total(value: ColumnOrName, *partition_cols: str) -> Column:
    """Return, for each row, the sum of `value` over a window partitioned by `partition_cols`.

    Each window partition is processed by a single task, so use this only after aggregating by
    keys with bounded cardinality, such as months, regions or catalogue items.
    `operators.summaries.share_of_total` does not have this limitation.
    """
    return F.sum(value).over(Window.partitionBy(*partition_cols))
