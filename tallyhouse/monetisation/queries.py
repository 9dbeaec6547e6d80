"""Entry points that read source tables from a directory and run game analyses with defaults."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.monetisation import (
    amounts,
    buyers,
    estimates,
    items,
    reports,
    significance,
    timeline,
)
from tallyhouse.monetisation.purchases import buyer_totals, filter_paid_purchases
from tallyhouse.sources.tables import read_table, read_tables


def payer_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return the registered player count and the share of payers."""
    return reports.payer_share(read_table(spark, folder, "players"))


def payer_share_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of payers in each character race."""
    return reports.payer_share_by_segment(
        *read_tables(spark, folder, "players", "race")
    )


def purchase_amount_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count, sum, range, mean, exact median and standard deviation of all amounts."""
    return reports.purchase_amount_stats(read_table(spark, folder, "purchases"))


def zero_purchase_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and share of zero-amount purchases."""
    return reports.zero_purchase_share(read_table(spark, folder, "purchases"))


def payer_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Compare purchases and spend per buyer between payers and non-payers."""
    players, purchases = read_tables(spark, folder, "players", "purchases")
    return reports.payer_activity(
        players, buyer_totals(filter_paid_purchases(purchases))
    )


def item_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales and buyer reach for every catalogue item, including unsold items."""
    return reports.item_popularity(
        *read_tables(spark, folder, "purchases", "item_catalog")
    )


def segment_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise buyers, paying buyers and spend by race."""
    players, purchases, race = read_tables(
        spark, folder, "players", "purchases", "race"
    )
    return reports.segment_activity(
        players, buyer_totals(filter_paid_purchases(purchases)), race
    )


def purchase_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise regular buyers by purchase frequency tertile."""
    players, purchases = read_tables(spark, folder, "players", "purchases")
    return reports.purchase_frequency(
        players, buyer_totals(filter_paid_purchases(purchases))
    )


def quantile_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each regular buyer's frequency tier for campaign targeting."""
    return reports.frequency_tiers(
        buyer_totals(
            filter_paid_purchases(read_table(spark, folder, "purchases"), "id")
        )
    )


def micro_purchase_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of micro purchases and their share of spend."""
    return amounts.micro_purchase_share(read_table(spark, folder, "purchases"))


def numeric_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return amount statistics per item, including exact medians."""
    return amounts.item_amount_profile(read_table(spark, folder, "purchases"))


def minimum_price_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return the purchases, spend and buyers that each of five price floors would have affected."""
    return amounts.minimum_price_impact(read_table(spark, folder, "purchases"))


def purchase_amount_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return purchases above the 99th percentile of their item's amounts."""
    return amounts.purchase_amount_outliers(read_table(spark, folder, "purchases"))


def demand_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top two items' share of total sales."""
    return items.demand_concentration(read_table(spark, folder, "purchases"))


def unsold_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the catalogue items that have never sold."""
    return items.unsold_items(*read_tables(spark, folder, "item_catalog", "purchases"))


def favourite_item(spark: SparkSession, folder: str) -> DataFrame:
    """Return each buyer's most purchased item."""
    return items.favourite_item(
        *read_tables(spark, folder, "purchases", "item_catalog")
    )


def item_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Return item pairs with common buyers for bundle recommendations."""
    return items.item_affinity(read_table(spark, folder, "purchases"))


def next_item_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the frequency and mean gap in days of each item-to-next-item transition."""
    return items.next_item_transitions(read_table(spark, folder, "purchases"))


def race_item_preference(spark: SparkSession, folder: str) -> DataFrame:
    """Return each race's top five items by lift."""
    return items.race_item_preference(
        *read_tables(spark, folder, "purchases", "players", "race")
    )


def mean_event_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Return the active span and mean days between purchases of every buyer, regular or not."""
    return buyers.buyer_rhythm(read_table(spark, folder, "purchases"))


def share_of_total(spark: SparkSession, folder: str) -> DataFrame:
    """Return each buyer's share of their race's spend and of total spend."""
    return buyers.spend_shares(*read_tables(spark, folder, "purchases", "players"))


def conversion_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Return the conversion funnel from player to regular paying buyer for each race."""
    return buyers.player_funnel(*read_tables(spark, folder, "players", "purchases"))


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return buyers.rfm_scores(read_table(spark, folder, "purchases"))


def spend_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all buyers by spend and compute the cumulative share of the total."""
    return buyers.spend_concentration(read_table(spark, folder, "purchases"))


def purchase_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return each purchase with the days since the buyer's previous purchase."""
    return timeline.purchase_gaps(read_table(spark, folder, "purchases"))


def distinct_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of each month's buyers who bought each item."""
    return timeline.monthly_item_reach(read_table(spark, folder, "purchases"))


def per_entity_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Return average purchases and spend per active buyer, by month and payer flag."""
    return timeline.monthly_buyer_averages(
        *read_tables(spark, folder, "purchases", "players")
    )


def monthly_spend_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each month's spend change by new, returning, retained and lapsed buyers."""
    return timeline.monthly_spend_bridge(read_table(spark, folder, "purchases"))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return buyer retention and spend by month of first purchase."""
    return timeline.cohort_retention(read_table(spark, folder, "purchases"))


def rolling_active_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact rolling 1-, 7- and 30-day active buyer counts for each day."""
    return timeline.rolling_active_buyers(read_table(spark, folder, "purchases"))


def payer_difference_test(spark: SparkSession, folder: str) -> DataFrame:
    """Test whether purchases and spend differ significantly between payers and non-payers."""
    return significance.payer_difference_test(
        *read_tables(spark, folder, "purchases", "players")
    )


def race_difference_test(spark: SparkSession, folder: str) -> DataFrame:
    """Test whether purchases per buyer differ significantly between races."""
    tables = read_tables(spark, folder, "purchases", "players", "race")
    return significance.race_difference_test(*tables)


def approx_item_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct buyer count and reach of each item."""
    return estimates.approx_item_reach(read_table(spark, folder, "purchases"))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the quartiles and tail percentiles of each item's amounts."""
    return estimates.approx_amount_quantiles(read_table(spark, folder, "purchases"))


def approx_heavy_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the high-volume accounts that can skew per-player averages."""
    return estimates.approx_heavy_buyers(read_table(spark, folder, "purchases"))
