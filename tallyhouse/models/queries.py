"""Entry points that train and apply each model with default parameters on the tables in a folder."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import buyers, forecast, listings, recommendations
from tallyhouse.sources.tables import read_table, read_tables


def payer_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each buyer's probability of being a payer."""
    return buyers.payer_propensity(*read_tables(spark, folder, "players", "purchases"))


def buyer_churn_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each active buyer's probability of making no purchase in the next quarter."""
    return buyers.buyer_churn(read_table(spark, folder, "purchases"))


def buyer_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group buyers into five clusters by purchase count, mean amount and micro purchase share."""
    return buyers.buyer_clusters(read_table(spark, folder, "purchases"))


def item_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend five items to each buyer that they have not purchased yet."""
    tables = read_tables(spark, folder, "purchases", "item_catalog")
    return recommendations.item_recommendations(*tables)


def listing_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each listing's price with a model trained on historical asking prices."""
    return listings.listing_prices(
        *read_tables(spark, folder, "flats", "advertisement")
    )


def fast_sale_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each listing's probability of closing within 90 days."""
    return listings.fast_sales(*read_tables(spark, folder, "flats", "advertisement"))


def sale_speed_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each feature group's contribution, in days, to a listing's expected time on market."""
    return listings.sale_speed_attribution(
        *read_tables(spark, folder, "flats", "advertisement")
    )


def posting_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast a year of monthly postings for each locality from trend and seasonality."""
    return forecast.posting_forecast(
        *read_tables(spark, folder, "flats", "advertisement")
    )
