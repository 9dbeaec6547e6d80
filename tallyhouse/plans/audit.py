"""Data quality checks for the source tables."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, every, get, lit, when

from tallyhouse.functions.aggregates import sum_or_zero
from tallyhouse.operators.reshaping import stack
from tallyhouse.operators.sizing import sized_for
from tallyhouse.sources.scratch import materialize


class ForeignKey(NamedTuple):
    """A column in `child` that references the column of the same name in `parent`."""

    child: str
    parent: str
    column: str


FOREIGN_KEYS = (
    ForeignKey("purchases", "players", "id"),
    ForeignKey("purchases", "item_catalog", "item_code"),
    ForeignKey("players", "race", "race_id"),
    ForeignKey("advertisement", "flats", "id"),
    ForeignKey("flats", "advertisement", "id"),
    ForeignKey("flats", "city", "city_id"),
    ForeignKey("flats", "settlement_type", "type_id"),
)


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts for every column, scanning each table once."""
    columns = [(name, column) for name, df in tables.items() for column in df.columns]
    dtypes = sorted({dtype for df in tables.values() for _, dtype in df.dtypes})
    # Use one value column per data type so that values compare exactly, without casting.
    value_cols = {dtype: f"slot_{index}" for index, dtype in enumerate(dtypes)}

    def unpivot_table(name: str) -> DataFrame:
        column_types = dict(tables[name].dtypes)
        null_values = {
            value_cols[dtype]: lit(None).cast(dtype) for dtype in column_types.values()
        }
        projections = {
            columns.index((name, column)): {
                **null_values,
                value_cols[dtype]: col(column),
            }
            for column, dtype in column_types.items()
        }
        return stack(tables[name], "number", projections)

    counts_df = (
        _union([unpivot_table(name) for name in tables])
        .groupBy("number", *value_cols.values())
        .count()
    )
    has_value = coalesce(
        *(when(col(column).isNotNull(), True) for column in value_cols.values())
    )
    profile_df = _aggregate_by_check(
        counts_df,
        columns,
        ["table_name", "column_name"],
        sum_or_zero("count").alias("row_count"),
        sum_or_zero(when(has_value.isNull(), col("count"))).alias("null_count"),
        count(has_value).alias("distinct_count"),
    )
    # Tasks hold their distinct values in memory, and IDs and timestamps have high cardinality.
    with sized_for(*tables.values()):
        return materialize(profile_df)


def audit_keys(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Check referential integrity by counting null and orphaned child rows per foreign key."""
    key_dfs = [
        tables[table_name].select(
            lit(index).alias("number"),
            col(key.column).alias("key"),
            lit(in_child).alias("in_child"),
        )
        for index, key in enumerate(foreign_keys)
        for table_name, in_child in ((key.child, True), (key.parent, False))
    ]
    key_counts_df = (
        _union(key_dfs)
        .groupBy("number", "key")
        .agg(count_if("in_child").alias("rows"), every("in_child").alias("no_parent"))
    )
    is_null = col("key").isNull()
    is_orphan = col("no_parent") & ~is_null
    return _aggregate_by_check(
        key_counts_df,
        [(key.child, key.parent) for key in foreign_keys],
        ["child_table", "parent_table"],
        sum_or_zero("rows").alias("child_rows"),
        sum_or_zero(when(is_null, col("rows"))).alias("null_rows"),
        sum_or_zero(when(is_orphan, col("rows"))).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_keys"),
    )


def _aggregate_by_check(
    df: DataFrame,
    checks: Sequence[tuple[str, ...]],
    label_cols: Sequence[str],
    *measures: Column,
) -> DataFrame:
    """Aggregate to one labelled row per check index (`number`), even for empty tables."""
    check_ids_df = df.sparkSession.range(len(checks), numPartitions=1).toDF("number")
    label_exprs = [
        get(lit(list(labels)), col("number").cast("int")).alias(label_col)
        for label_col, labels in zip(label_cols, zip(*checks))
    ]
    return (
        _union([df, check_ids_df])
        .groupBy("number")
        .agg(*label_exprs, *measures)
        .drop("number")
    )


def _union(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
