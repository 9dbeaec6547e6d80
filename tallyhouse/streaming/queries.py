"""Entry points that run each streaming job with default parameters over all available input.

Each job stores its tables and checkpoints in `output`, so later runs read only new files. If
`output` is omitted, the job does a trial run in a scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.scratch import scratch_path
from tallyhouse.sources.tables import read_table, read_tables, stream_table
from tallyhouse.streaming import buyers, sales, stock


def stream_daily_sales(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Aggregate daily sales per item, quarantining rows loaded more than 72 hours late."""
    purchases = stream_table(spark, folder, "purchases")
    return sales.daily_sales(purchases, output or scratch_path(spark)).catch_up()


def stream_zero_purchase_watch(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compute the zero-amount purchase share per sliding 24-hour window to catch pricing errors."""
    purchases = stream_table(spark, folder, "purchases")
    return sales.zero_purchase_watch(
        purchases, output or scratch_path(spark)
    ).catch_up()


def stream_segment_spend(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Aggregate weekly spend by race and payer flag."""
    purchases = stream_table(spark, folder, "purchases")
    players = read_table(spark, folder, "players")
    return sales.segment_spend(
        purchases, players, output or scratch_path(spark)
    ).catch_up()


def stream_item_leaderboard(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Rank each month's top ten items by distinct buyer count."""
    purchases = stream_table(spark, folder, "purchases")
    catalog = read_table(spark, folder, "item_catalog")
    return sales.item_leaderboard(
        purchases, catalog, output or scratch_path(spark)
    ).catch_up()


def stream_purchase_dedup(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Deduplicate purchases that upstream loads deliver more than once."""
    purchases = stream_table(spark, folder, "purchases")
    return buyers.purchase_dedup(purchases, output or scratch_path(spark)).catch_up()


def stream_regular_buyers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return players with at least 25 purchases and when they reached that threshold."""
    purchases = stream_table(spark, folder, "purchases")
    return buyers.regular_buyers(purchases, output or scratch_path(spark)).catch_up()


def stream_purchase_sessions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Sessionize each player's purchases, splitting on gaps longer than 30 minutes."""
    purchases = stream_table(spark, folder, "purchases")
    return buyers.purchase_sessions(purchases, output or scratch_path(spark)).catch_up()


def stream_locality_stock(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Update open and closed listing counts and asking prices per locality from the CDC stream."""
    changes = stream_table(spark, folder, "advert_changes")
    tables = read_tables(spark, folder, "advertisement", "flats")
    return stock.locality_stock(
        changes, *tables, output or scratch_path(spark)
    ).catch_up()
