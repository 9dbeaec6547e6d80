"""Statistical significance tests for differences between buyer groups."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, percentile

from tallyhouse.monetisation.purchases import buyer_totals, filter_paid_purchases
from tallyhouse.operators.statistics import kruskal_wallis, welch_test
from tallyhouse.sources.scratch import materialize


def payer_difference_test(purchases: DataFrame, players: DataFrame) -> DataFrame:
    """Run Welch's t-test on purchase count and spend for paying versus non-paying buyers."""
    buyers = buyer_totals(filter_paid_purchases(purchases)).join(
        players.filter(col("payer").isin(0, 1)), "id"
    )
    return welch_test(buyers, ["count_buy", "sum_buy"], col("payer") == 1).select(
        "measure",
        col("n_first").alias("n_paying"),
        col("n_second").alias("n_other"),
        col("mean_first").alias("mean_paying"),
        col("mean_second").alias("mean_other"),
        "t_statistic",
        "degrees_of_freedom",
    )


def race_difference_test(
    purchases: DataFrame, players: DataFrame, race: DataFrame
) -> DataFrame:
    """Run the Kruskal-Wallis test on purchases per buyer across races.

    The test is rank-based, so it is robust to outlier accounts.
    """
    histogram = materialize(
        buyer_totals(filter_paid_purchases(purchases))
        .join(players, "id")
        .groupBy("race_id", "count_buy")
        .agg(count("*").alias("frequency"))
        .join(race, "race_id", "left_semi")
    )
    # N purchases yield at most sqrt(2N) distinct counts, few enough for the built-in percentile.
    medians = histogram.groupBy("race_id").agg(
        percentile("count_buy", 0.5, col("frequency")).alias("median_count_buy")
    )
    return (
        kruskal_wallis(histogram, "race_id", "count_buy")
        .join(medians, "race_id")
        .withColumnRenamed("size", "buyers")
        .select("race_id", "buyers", "median_count_buy", "mean_rank", "h_statistic")
    )
