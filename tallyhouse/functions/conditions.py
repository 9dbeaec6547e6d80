"""Predicate and labelling expressions."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from tallyhouse.functions.arithmetic import ColumnOrName, as_column


class Range(NamedTuple):
    """A labelled range: `[low, high]` inclusive, or strictly above `low` if `high` is None."""

    label: str
    low: float
    high: float | None = None

    def holds(self, column: ColumnOrName) -> Column:
        column = as_column(column)
        return (
            column > self.low
            if self.high is None
            else column.between(self.low, self.high)
        )


def bucket_by_ranges(
    column: ColumnOrName, ranges: Sequence[Range], default: str | None = None
) -> Column:
    """Return the label of the first range containing the value, or `default` if none does."""
    return coalesce(
        *(when(bucket.holds(column), bucket.label) for bucket in ranges), lit(default)
    )


def map_labels(column: ColumnOrName, labels: Mapping) -> Column:
    """Map values to their `labels`, returning null for unmapped values."""
    return coalesce(
        *(when(as_column(column) == key, label) for key, label in labels.items())
    )


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR, using a balanced tree to limit expression depth."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else lit(False)
    return any_of(conditions[::2]) | any_of(conditions[1::2])


def all_not_null(*names: str) -> Column:
    """Check that all of the named columns are non-null."""
    return all_of(col(name).isNotNull() for name in names)
