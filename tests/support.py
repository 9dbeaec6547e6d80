"""Helpers for building small source tables and comparing results."""

import uuid
from collections.abc import Iterable, Mapping, Sequence
from math import isclose
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.catalog import load_sql_definitions
from tallyhouse.session import BROADCAST_BYTES, HOT_GROUP_ROWS
from tallyhouse.sources.schemas import SCHEMAS

DEFINITIONS = load_sql_definitions()

# Force small tables through the large-data code paths: hot-group splitting and shuffle joins.
LARGE_DATA_CONF = {
    BROADCAST_BYTES: "0",
    HOT_GROUP_ROWS: "12",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    "spark.sql.shuffle.partitions": "5",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}


def create_df(spark, rows: Iterable[Sequence], schema: str):
    """Create a Spark DataFrame from rows and a DDL schema string."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def source_table(name: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build a source table from tuples or dicts, cast to its schema. Omitted values are null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(SCHEMAS[name], row))
        for row in rows
    ]
    columns = {}
    for column, dtype in SCHEMAS[name].items():
        raw_values = [
            None if row.get(column) is None else str(row[column]) for row in records
        ]
        columns[column] = pa.array(raw_values, pa.string()).cast(_ARROW_TYPES[dtype])
    return pa.table(columns)


def add_file(folder: Path | str, name: str, table: pa.Table) -> None:
    """Atomically add a file to a source table so a running stream never reads a partial write."""
    table_dir = Path(folder) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, table_dir / "_arriving")
    (table_dir / "_arriving").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def write_tables(folder: Path, tables: Mapping[str, Sequence], files: int = 1) -> str:
    """Write all source tables. Those missing from `tables` are written empty."""
    for name in SCHEMAS:
        for part in range(files):
            add_file(
                folder, name, source_table(name, tables.get(name, [])[part::files])
            )
    return str(folder)


def sql(folder: Path | str, statement: str) -> pa.Table:
    """Run DuckDB SQL on the source tables in a folder."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def collect_rows(result) -> list[tuple]:
    """Return the rows of a Spark DataFrame, Arrow table or list as plain tuples."""
    if isinstance(result, list):
        return [tuple(row) for row in result]
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""

    def sort_key(row):
        exact_values = [
            repr(value) for value in row if not isinstance(value, float | None)
        ]
        return exact_values, [
            f"{value:.6g}" if isinstance(value, float) else repr(value) for value in row
        ]

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return isclose(left, right, rel_tol=1e-9, abs_tol=1e-10)
        return left == right

    actual = sorted(collect_rows(actual), key=sort_key)
    expected = sorted(collect_rows(expected), key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_definition(df, name: str, folder: Path | str) -> None:
    """Assert that the DataFrame's columns, types and rows match the query's SQL definition."""
    actual = df.toArrow()
    expected = sql(folder, DEFINITIONS[name])
    assert actual.schema.names == expected.schema.names, actual.schema
    assert actual.schema.types == expected.schema.types, actual.schema
    assert_same_rows(actual, expected)


def components_of(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
