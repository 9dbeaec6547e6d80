"""Run the game and housing analyses on catalog tables and publish the reports as SQL tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_if, inline, isnull, lit, struct
from pyspark.sql.types import NumericType

from tallyhouse.functions.aggregates import alias_columns
from tallyhouse.housing.listings import DEFAULT_MARKET, Market, listing_facts
from tallyhouse.plans import report_runs
from tallyhouse.sources.files import qualify_path
from tallyhouse.sources.tables import read_catalog_table


def run_catalog_reports(
    spark: SparkSession,
    sources: Mapping[str, str],
    namespace: str,
    location: str | None = None,
    market: Market = DEFAULT_MARKET,
) -> DataFrame:
    """Publish the eleven reports as `<namespace>.<report>` and return their `column_totals`.

    `sources` maps source table names to catalog names where they differ. All sources are validated
    before anything is written. The reports are external Parquet tables under `location`, which
    defaults to the namespace location. A rerun fully overwrites each report.
    """
    game_dfs, housing_dfs = (
        [
            read_catalog_table(spark, name, sources.get(name, name))
            for name in table_names
        ]
        for table_names in (report_runs.GAME_TABLES, report_runs.HOUSING_TABLES)
    )
    builders = {
        **report_runs.game_reports(*game_dfs),
        **report_runs.housing_reports(listing_facts(*housing_dfs, market), market),
    }
    # The catalog would resolve a relative path against the warehouse directory.
    location = location and qualify_path(spark, location)
    location_clause = f"LOCATION {_quote_sql_string(location)}" if location else ""
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS IDENTIFIER({_quote_sql_string(namespace)}) {location_clause}"
    )
    location = location or spark.catalog.getDatabase(namespace).locationUri

    totals = []
    for name, report_df in report_runs.publish_reports(
        spark, builders, location
    ).items():
        table = f"IDENTIFIER({_quote_sql_string(f'{namespace}.{name}')})"
        path = _quote_sql_string(f"{location}/{name}")
        schema_ddl = report_df.schema.toDDL()
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({schema_ddl}) USING parquet LOCATION {path}"
        )
        # Repoint a table previously published elsewhere and invalidate its cached file listing.
        spark.sql(f"ALTER TABLE {table} SET LOCATION {path}")
        totals.append(column_totals(spark.table(f"{namespace}.{name}"), name))
    return reduce(DataFrame.union, totals)


def column_totals(report_df: DataFrame, report_name: str) -> DataFrame:
    """Compute control totals for each report column: row count, null count and sum if numeric."""
    totals = []
    for field in report_df.schema:
        value_sum = (
            F.sum(field.name) if isinstance(field.dataType, NumericType) else lit(None)
        )
        metrics = {
            "report": lit(report_name),
            "column_name": lit(field.name),
            "row_count": count("*"),
            "null_count": count_if(isnull(field.name)),
            "value_sum": value_sum.cast("double"),
        }
        totals.append(struct(*alias_columns(metrics)))
    return report_df.agg(array(*totals).alias("totals")).select(inline("totals"))


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
