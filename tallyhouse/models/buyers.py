"""Buyer models: payer propensity, churn prediction and clustering."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    count,
    count_if,
    datediff,
    every,
    explode,
    lit,
    log,
    log1p,
    when,
)

from tallyhouse.functions.aggregates import alias_columns
from tallyhouse.functions.arithmetic import clamp, ratio
from tallyhouse.functions.conditions import map_labels
from tallyhouse.functions.dates import to_calendar_date
from tallyhouse.models.learning import fit_predict_probability, with_target_encoding
from tallyhouse.monetisation.purchases import MICRO_AMOUNT, filter_paid_purchases
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.sources.scratch import materialize


def payer_propensity(
    players: DataFrame, purchases: DataFrame, holdout_modulus: int = 5
) -> DataFrame:
    """Predict each registered buyer's probability of being a payer from race and purchase history.

    Buyers with a known payer flag whose id is a multiple of `holdout_modulus` are `held_out`: they
    are scored but excluded from training, so they can be used to evaluate the model.
    """
    sales = filter_paid_purchases(purchases)
    is_micro = F.col("amount") <= MICRO_AMOUNT
    log_price = when(~is_micro, log("amount"))
    item_means = materialize(
        sales.groupBy("item_code").agg(avg(log_price).alias("usual"))
    )
    premium = clamp(log_price - F.col("usual"), -2.0, 2.0)
    # Pseudocounts in the denominators shrink the ratios towards zero for buyers with few purchases.
    purchase_features = {
        "log_purchases": log(count("*")),
        "micro_share": count_if(is_micro) / (count("*") + 5),
        "price_premium": F.sum(premium) / (count(premium) + 1),
    }
    payer_flag = when(F.col("payer").isin(0, 1), F.col("payer"))
    buyers = materialize(
        sales.join(broadcast_if_small(item_means), "item_code", "left")
        .groupBy("id")
        .agg(*alias_columns(purchase_features))
        .join(players, "id")
        .withColumn(
            "held_out", payer_flag.isNotNull() & (F.col("id") % holdout_modulus == 0)
        )
    )
    label = when(~F.col("held_out"), payer_flag)
    train_df, buyers = with_target_encoding(buyers, "race_id", label, "race_effect")
    score = fit_predict_probability(
        train_df, [*purchase_features, "race_effect"], label
    )
    return buyers.select("id", "payer", "held_out", score.alias("score"))


def buyer_churn(
    purchases: DataFrame,
    as_of: date = date(2023, 10, 1),
    months: int = 3,
    train_periods: int = 3,
) -> DataFrame:
    """Predict the churn probability of buyers active in the `months` before `as_of`.

    Churn means no purchase in the following `months`. The model is trained on `train_periods`
    earlier periods, whose outcomes were known by `as_of`. Later purchases are used only to fill in
    `churned`, the actual outcome.
    """
    day, cutoff = F.col("day"), F.col("cut")
    cutoffs = array(
        *(add_months(lit(as_of), -months * n) for n in range(train_periods + 1))
    )
    days_before_cutoff = when(day < cutoff, datediff(cutoff, day))
    histories = materialize(
        filter_paid_purchases(purchases, "id", "date")
        .select("id", to_calendar_date("date").alias("day"))
        .distinct()
        .withColumn("cut", explode(cutoffs))
        .filter(day < add_months(cutoff, months))
        .groupBy("id", "cut")
        .agg(
            F.min(days_before_cutoff).alias("idle"),
            F.max(days_before_cutoff).alias("tenure"),
            count(days_before_cutoff).alias("active_days"),
            count_if((day < cutoff) & (day >= add_months(cutoff, -months))).alias(
                "recent_days"
            ),
            every(day < cutoff).alias("churned"),
        )
        .filter(F.col("recent_days") > 0)
    )
    # Expected number of purchase days in the idle period, at the buyer's historical purchase rate.
    missed_days = F.col("idle") * (F.col("active_days") - 1) / F.col("tenure")
    features = {
        **{
            f"log_{name}": log(name)
            for name in ("idle", "tenure", "active_days", "recent_days")
        },
        "log_missed_days": log1p(missed_days),
    }
    features_df = histories.withColumns(features)
    score = fit_predict_probability(
        features_df, features, when(cutoff < as_of, F.col("churned"))
    )
    return features_df.filter(cutoff == as_of).select(
        "id", "churned", score.alias("score")
    )


def buyer_clusters(
    purchases: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster buyers with k-means on purchase count, mean amount and micro purchase share.

    Clusters are numbered from 1 in descending order of size.
    """
    buyers = materialize(
        filter_paid_purchases(purchases, "id")
        .groupBy("id")
        .agg(
            count("*").alias("count_buy"),
            # Divide whole cents so that equal means give identical doubles and cluster together.
            ratio(F.sum("amount") * 100, count("*") * 100).alias("avg_amount"),
            ratio(count_if(F.col("amount") <= MICRO_AMOUNT), count("*")).alias(
                "share_micro"
            ),
        )
    )
    features = [log("count_buy"), log("avg_amount"), F.col("share_micro")]
    stats = buyers.agg(
        *(
            array(avg(col), when(F.min(col) < F.max(col), F.stddev(col)))
            for col in features
        )
    ).first()
    scaled = [
        (col - mean) / stddev for col, (mean, stddev) in zip(features, stats) if stddev
    ]
    if not scaled:
        return buyers.withColumn("cluster_no", lit(1).cast("bigint"))

    features_df = buyers.withColumn("features", array_to_vector(array(*scaled)))
    model = KMeans(k=num_clusters, seed=seed, maxIter=40, tol=0.01).fit(features_df)
    sizes = model.summary.clusterSizes
    ids_by_size = sorted(range(len(sizes)), key=lambda cluster: -sizes[cluster])
    cluster_no = map_labels(
        "prediction", {cluster: n for n, cluster in enumerate(ids_by_size, start=1)}
    )
    predictions = model.transform(features_df)
    return predictions.select(
        *buyers.columns, cluster_no.cast("bigint").alias("cluster_no")
    )
