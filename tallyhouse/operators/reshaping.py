"""Unpivot columns into rows so that multiple measures can be computed in one pass."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct

from tallyhouse.functions.aggregates import alias_columns
from tallyhouse.functions.arithmetic import ColumnOrName


def stack(
    df: DataFrame,
    label: str,
    cases: Mapping[object, Mapping[str, Column]],
    keep: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Unpivot each input row into one row per case.

    Each output row has the `keep` columns, the case's key as `label`, and the case's columns.
    """
    structs = [
        struct(lit(key).alias(label), *alias_columns(columns))
        for key, columns in cases.items()
    ]
    return df.select(*keep, inline(array(*structs)))
