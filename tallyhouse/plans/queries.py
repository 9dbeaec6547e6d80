"""Entry points that run each batch job with default parameters on the source tables in `folder`.

Jobs write their tables to `output`, or to a scratch directory for a trial run if it is omitted.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.housing.listings import DEFAULT_MARKET, Market
from tallyhouse.monetisation.cube import purchase_cube
from tallyhouse.monetisation.estimates import buyer_rollup, daily_buyer_sketches
from tallyhouse.plans import audit, ledger, report_runs
from tallyhouse.plans.adverts import AdvertTable, price_history
from tallyhouse.plans.buyer_totals import BuyerTotals
from tallyhouse.plans.catalog_run import run_catalog_reports
from tallyhouse.plans.scenarios import run_housing_scenarios, default_scenarios
from tallyhouse.sources.files import publish
from tallyhouse.sources.scratch import scratch_path
from tallyhouse.sources.tables import read_table, read_tables

# The initial backfill checkpoints its progress at these load timestamps.
BACKFILL_CUTS = (datetime(2023, 1, 1), datetime(2023, 7, 1))


def monetisation_report_run(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all eight game reports."""
    return report_runs.run_monetisation_reports(
        spark, folder, output or scratch_path(spark)
    )


def housing_report_run(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    market: Market = DEFAULT_MARKET,
) -> DataFrame:
    """Write all three housing reports."""
    return report_runs.run_housing_reports(
        spark, folder, output or scratch_path(spark), market
    )


def housing_scenario_run(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    market: Market = DEFAULT_MARKET,
) -> DataFrame:
    """Write the housing reports for the standard, strict and wide scenarios."""
    output = f"{output or scratch_path(spark)}/scenarios"
    return run_housing_scenarios(spark, folder, output, default_scenarios(market))


def catalog_report_run(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    market: Market = DEFAULT_MARKET,
) -> DataFrame:
    """Publish all eleven reports to the catalog as `tallyhouse_reports.<report>`."""
    views = {}
    for name, df in _read_report_sources(spark, folder).items():
        views[name] = f"tallyhouse_{name}"
        df.createOrReplaceTempView(views[name])
    location = f"{output or scratch_path(spark)}/tallyhouse_reports"
    return run_catalog_reports(spark, views, "tallyhouse_reports", location, market)


def purchase_cube_build(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write a cube of purchases, spend and buyers by month, race, payer flag and item."""
    cube_df = purchase_cube(*read_tables(spark, folder, "purchases", "players"))
    return publish(
        cube_df, output or scratch_path(spark), "purchase_cube", ["grouped_by"]
    )


def listing_facts_build(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    market: Market = DEFAULT_MARKET,
) -> DataFrame:
    """Write the enriched listings, excluding outliers, partitioned by posting year."""
    return report_runs.build_listing_facts(
        spark, folder, output or scratch_path(spark), market
    )


def source_table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return row, null and distinct counts for every column of the report source tables."""
    return audit.profile_columns(_read_report_sources(spark, folder))


def source_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the null and orphaned foreign keys that cause reports to drop or relabel rows."""
    return audit.audit_keys(_read_report_sources(spark, folder))


def purchase_ledger_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load valid purchases into a monthly ledger and quarantine the rest with a reason."""
    purchases_df = read_table(spark, folder, "purchases")
    return ledger.load_ledger(purchases_df, output or scratch_path(spark))


def buyer_totals_refresh(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the per-buyer totals from unprocessed files."""
    totals_table = BuyerTotals(spark, f"{output or scratch_path(spark)}/buyer_totals")
    totals_table.refresh(folder, BACKFILL_CUTS)
    return totals_table.read()


def advert_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge new, repriced, closed and deleted listings into the advertisement table."""
    adverts_df, changes_df = read_tables(
        spark, folder, "advertisement", "advert_changes"
    )
    advert_table = AdvertTable(spark, f"{output or scratch_path(spark)}/adverts")
    advert_table.start_from(adverts_df)
    advert_table.merge_log(changes_df, batches=2)
    return advert_table.read()


def advert_price_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the asking price history of each listing."""
    history_df = price_history(
        *read_tables(spark, folder, "advertisement", "advert_changes")
    )
    return publish(history_df, output or scratch_path(spark), "advert_price_history")


def approx_buyer_rollup(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write daily buyer sketches and merge them to estimate distinct buyers over longer periods."""
    sketches_df = daily_buyer_sketches(read_table(spark, folder, "purchases"))
    return buyer_rollup(
        publish(sketches_df, output or scratch_path(spark), "daily_buyer_sketches")
    )


def _read_report_sources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    table_names = (*report_runs.GAME_TABLES, *report_runs.HOUSING_TABLES)
    return dict(zip(table_names, read_tables(spark, folder, *table_names)))
