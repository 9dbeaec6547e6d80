"""Entry points that run each housing analysis with its defaults on a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.housing import (
    matching,
    prices,
    relistings,
    reports,
    significance,
    speed,
    stock,
    supply,
)
from tallyhouse.housing.listings import (
    DEFAULT_MARKET,
    Market,
    listing_facts,
    filter_outlier_flats,
)
from tallyhouse.sources.tables import read_table, read_tables


def listing_duration_profile(
    spark: SparkSession, folder: str, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Profile town flats by time on market in the metro city and the province."""
    facts_df = _load_listing_facts(spark, folder, market, "city", "settlement_type")
    return reports.listing_duration_profile(facts_df, market)


def listing_seasonality(
    spark: SparkSession, folder: str, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Summarize listing postings and removals by calendar month."""
    return reports.listing_seasonality(
        _load_listing_facts(spark, folder, market, "settlement_type"), market
    )


def listing_seasonality_as_written(
    spark: SparkSession, folder: str, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Reproduce the legacy seasonality report (postings on both sides) for reconciliation."""
    facts_df = _load_listing_facts(spark, folder, market, "settlement_type")
    return reports.listing_seasonality_as_written(facts_df, market)


def locality_market(
    spark: SparkSession, folder: str, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Report volume, sell-through, price and time on market for each province locality."""
    return reports.locality_market(
        _load_listing_facts(spark, folder, market, "city"), market
    )


def sale_speed_mix(
    spark: SparkSession, folder: str, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Compute the distribution of fast and slow sales within each region."""
    return reports.sale_speed_mix(
        _load_listing_facts(spark, folder, market, "city", "settlement_type"), market
    )


def fast_small_localities(
    spark: SparkSession, folder: str, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Find smaller localities where flats sell faster than in the three largest."""
    return reports.fast_small_localities(
        _load_listing_facts(spark, folder, market, "city"), market
    )


def threshold_coverage(
    spark: SparkSession, folder: str, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Compute province coverage for each minimum locality size threshold."""
    return reports.threshold_coverage(
        _load_listing_facts(spark, folder, market, "city"), market
    )


def percentile_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact percentile bounds used to identify outlier flats."""
    return stock.outlier_limits(read_table(spark, folder, "flats"))


def approx_percentile_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate outlier bounds and count the flats within them."""
    return stock.approx_outlier_limits(read_table(spark, folder, "flats"))


def trim_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return non-outlier flats with the columns used for outlier detection."""
    trimmed_df = filter_outlier_flats(read_table(spark, folder, "flats"))
    return trimmed_df.select("id", "total_area", "rooms", "balcony", "ceiling_height")


def trim_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Count the flats removed by each outlier rule."""
    return stock.trim_impact(read_table(spark, folder, "flats"))


def flag_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute apartment and open-plan rates by city and room count."""
    return stock.layout_rates(read_table(spark, folder, "flats"))


def listing_stratified_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a weighted 10% stratified sample of flats that keeps small localities represented."""
    return stock.sample_by_locality(read_table(spark, folder, "flats"))


def bucket_by_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Bucket each year's postings into fast sales, slow sales and open listings."""
    return speed.yearly_sales_periods(read_table(spark, folder, "advertisement"))


def layout_liquidity(
    spark: SparkSession, folder: str, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Summarize time on market by room count and layout, with subtotals."""
    return speed.layout_liquidity(
        _load_listing_facts(spark, folder, market, "city", "settlement_type"), market
    )


def duration_drivers(
    spark: SparkSession, folder: str, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Compute the rank correlation of each feature with time on market, per region."""
    return speed.duration_drivers(
        _load_listing_facts(spark, folder, market, "city", "settlement_type"), market
    )


def region_distribution_gap(
    spark: SparkSession, folder: str, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Test whether and where each feature's distribution differs between the two regions."""
    facts_df = _load_listing_facts(spark, folder, market, "city", "settlement_type")
    return significance.region_distribution_gap(facts_df, market)


def locality_speed_confidence(
    spark: SparkSession, folder: str, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Estimate uncertainty in each locality's mean time on market and its gap to the busiest."""
    return significance.locality_speed_confidence(
        _load_listing_facts(spark, folder, market, "city"), market
    )


def market_segment_search(spark: SparkSession, folder: str) -> DataFrame:
    """Find the feature combinations with the largest excess of first-month sales."""
    return speed.market_segment_search(*_read_sources(spark, folder))


def time_on_market_survival(
    spark: SparkSession, folder: str, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Estimate the survival curve: the probability that a listing is still open after N days."""
    return speed.time_on_market_survival(*_read_sources(spark, folder, "city"), market)


def posting_year_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report which years have postings in every month."""
    return supply.posting_year_coverage(read_table(spark, folder, "advertisement"))


def seasonal_profile(
    spark: SparkSession, folder: str, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Summarize postings, prices and time on market by region and posting month."""
    return supply.regional_seasonality(
        _load_listing_facts(spark, folder, market, "city"), market
    )


def locality_peak_months(
    spark: SparkSession, folder: str, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Find each locality's peak posting and removal months for campaign planning."""
    return supply.locality_peak_months(
        _load_listing_facts(spark, folder, market), market
    )


def active_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly postings, removals and active inventory per locality."""
    return supply.active_inventory(*_read_sources(spark, folder))


def price_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each locality's quarterly median price per square metre and its change."""
    return prices.price_trend(*_read_sources(spark, folder))


def comparable_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each listing's price with comparable listings from the previous 90 days."""
    return prices.comparable_prices(*_read_sources(spark, folder))


def price_outlier_clipping(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each locality's price range after removing mistyped prices by sigma clipping."""
    return prices.price_outlier_clipping(*_read_sources(spark, folder))


def mix_adjusted_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a monthly price index adjusted for the mix of listed flats."""
    return prices.mix_adjusted_price_index(*_read_sources(spark, folder))


def similar_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five most similar closed listings in the same locality for each open listing."""
    return matching.similar_listings(*_read_sources(spark, folder))


def relisting_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Link relistings of the same home into chains to identify removals that were not sales."""
    return relistings.relisting_chains(*_read_sources(spark, folder))


def _read_sources(
    spark: SparkSession, folder: str, *lookup_names: str
) -> list[DataFrame]:
    return read_tables(spark, folder, "flats", "advertisement", *lookup_names)


def _load_listing_facts(
    spark: SparkSession, folder: str, market: Market, *lookup_names: str
) -> DataFrame:
    flats, advertisement, *lookup_dfs = _read_sources(spark, folder, *lookup_names)
    return listing_facts(
        flats, advertisement, market=market, **dict(zip(lookup_names, lookup_dfs))
    )
