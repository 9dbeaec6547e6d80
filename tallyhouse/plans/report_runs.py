"""End-to-end pipelines from source tables to published reports."""

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, year

from tallyhouse.housing import reports as housing
from tallyhouse.housing.listings import DEFAULT_MARKET, Market, listing_facts
from tallyhouse.monetisation import reports as game
from tallyhouse.monetisation.purchases import buyer_totals, filter_paid_purchases
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import publish
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import read_tables

ReportBuilders = Mapping[str, Callable[[], DataFrame]]

GAME_TABLES = ("players", "race", "purchases", "item_catalog")
HOUSING_TABLES = ("flats", "advertisement", "city", "settlement_type")


def run_monetisation_reports(
    spark: SparkSession, folder: str, output: str
) -> DataFrame:
    """Write the eight game reports to `<output>/<report>` and return their row counts."""
    builders = game_reports(*read_tables(spark, folder, *GAME_TABLES))
    return _row_counts(publish_reports(spark, builders, output))


def run_housing_reports(
    spark: SparkSession, folder: str, output: str, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Write the three housing reports to `<output>/<report>` and return their row counts."""
    facts_df = listing_facts(*read_tables(spark, folder, *HOUSING_TABLES), market)
    return _row_counts(
        publish_reports(spark, housing_reports(facts_df, market), output)
    )


def game_reports(
    players_df: DataFrame,
    race_df: DataFrame,
    purchases_df: DataFrame,
    item_catalog_df: DataFrame,
) -> ReportBuilders:
    """Return builders for the eight game reports, materializing the shared buyer totals once."""
    buyers_df = materialize(buyer_totals(filter_paid_purchases(purchases_df)))
    return {
        "payer_share": partial(game.payer_share, players_df),
        "payer_share_by_segment": partial(
            game.payer_share_by_segment, players_df, race_df
        ),
        "purchase_amount_stats": partial(game.purchase_amount_stats, purchases_df),
        "zero_purchase_share": partial(game.zero_purchase_share, purchases_df),
        "payer_activity": partial(game.payer_activity, players_df, buyers_df),
        "item_popularity": partial(game.item_popularity, purchases_df, item_catalog_df),
        "segment_activity": partial(
            game.segment_activity, players_df, buyers_df, race_df
        ),
        "purchase_frequency": partial(game.purchase_frequency, players_df, buyers_df),
    }


def housing_reports(facts_df: DataFrame, market: Market) -> ReportBuilders:
    """Return builders for the three housing reports, materializing the shared facts once."""
    unused_cols = ("id", "city_id", "type_id", "ceiling_height", "floor", "last_price")
    facts_df = materialize(facts_df.drop(*unused_cols))
    return {
        "listing_duration_profile": partial(
            housing.listing_duration_profile, facts_df, market
        ),
        "listing_seasonality": partial(housing.listing_seasonality, facts_df, market),
        "locality_market": partial(housing.locality_market, facts_df, market),
    }


def publish_reports(
    spark: SparkSession, builders: ReportBuilders, output: str
) -> dict[str, DataFrame]:
    """Build and write the reports concurrently, and return them as read back from storage."""
    report_dfs = run_concurrently(
        spark, lambda name: publish(builders[name](), output, name), list(builders)
    )
    return dict(zip(builders, report_dfs))


def build_listing_facts(
    spark: SparkSession, folder: str, output: str, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Write enriched listings without outliers to `listing_facts`, partitioned by posting year."""
    facts_df = listing_facts(
        *read_tables(spark, folder, *HOUSING_TABLES), market
    ).select(
        "id",
        "city",
        "settlement_type",
        "region",
        col("first_day_exposition").alias("posted_on"),
        "removed_on",
        "sales_period",
        "cost_per_square_meter",
        year("first_day_exposition").alias("posting_year"),
    )
    return publish(facts_df, output, "listing_facts", ["posting_year"]).drop(
        "posting_year"
    )


def _row_counts(reports: Mapping[str, DataFrame]) -> DataFrame:
    count_dfs = (
        report_df.agg(lit(name).alias("report"), count("*").alias("row_count"))
        for name, report_df in reports.items()
    )
    return reduce(DataFrame.union, count_dfs)
