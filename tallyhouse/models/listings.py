"""Listing models: price prediction, fast-sale probability and time-on-market attribution."""

import operator
from datetime import date
from functools import reduce
from math import pi

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    exp,
    expm1,
    greatest,
    lit,
    log,
    median,
    month,
    rint,
    sin,
    try_divide,
    unix_date,
    when,
)

from tallyhouse.functions.arithmetic import clamp
from tallyhouse.housing.listings import days_observed, listings, priced_listings
from tallyhouse.models.learning import (
    fit,
    fit_predict_probability,
    with_target_encoding,
)
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.sources.scratch import materialize

# A log cost further than this from the city median is treated as a data entry error.
_MAX_PRICE_PREMIUM = 1.0


def listing_prices(
    flats: DataFrame, advertisement: DataFrame, train_cutoff: date = date(2018, 12, 31)
) -> DataFrame:
    """Predict each listing's price from its city, flat features and posting date.

    Listings posted after `train_cutoff` are `held_out`: scored, but excluded from training.
    """
    is_train = col("first_day_exposition") <= train_cutoff
    df = _with_listing_features(_dated_listings(flats, advertisement), is_train)
    premium = col("price_premium")
    label = when(is_train & (F.abs(premium) < _MAX_PRICE_PREMIUM), premium)
    model = fit(df, [*_flat_features(), "city_cost"], label)
    expected_premium = clamp(model.predictor(), -2.0, 2.0) if model else lit(0.0)
    price = exp(col("city_cost") + expected_premium) * col("total_area")
    return df.select(
        "id",
        "last_price",
        (~is_train).alias("held_out"),
        price.alias("predicted_price"),
    )


def fast_sales(
    flats: DataFrame,
    advertisement: DataFrame,
    horizon_days: int = 90,
    train_cutoff: date = date(2017, 12, 31),
    label_cutoff: date = date(2018, 12, 31),
) -> DataFrame:
    """Return each listing's probability of closing within `horizon_days`, and the actual outcome.

    The outcome is null for listings posted after `label_cutoff`, which may be right-censored.
    """
    posted_on = col("first_day_exposition")
    sold_fast = (col("days_exposition") <= horizon_days).eqNullSafe(True)
    label = when(posted_on <= train_cutoff, sold_fast)
    df = _with_listing_features(
        _dated_listings(flats, advertisement), posted_on <= train_cutoff
    )
    train_df, df = with_target_encoding(df, "city_id", label, "city_speed")
    features = [*_flat_features(), "price_premium", "city_cost", "city_speed"]
    return df.select(
        "id",
        when(posted_on <= label_cutoff, sold_fast).alias("sold_fast"),
        fit_predict_probability(train_df, features, label).alias("score"),
    )


def sale_speed_attribution(flats: DataFrame, advertisement: DataFrame) -> DataFrame:
    """Return each listing's `expected_days` on the market and each feature group's contribution.

    `baseline_days`, the prediction for an average listing, and the `<group>_days` columns sum to
    `expected_days`. Null features contribute zero, and the price group is the price per square
    metre relative to the city median. The model assumes a constant daily hazard of sale with
    multiplicative feature effects, so open listings count as exposure without a sale. The effects
    are associations, not causal estimates. All estimates are null if no listing has closed.
    """
    days = col("days")
    df = listings(flats, advertisement).withColumn("days", days_observed(advertisement))
    df = _with_listing_features(df, learned=lit(True))
    log_exposure = when(days >= 0, log(greatest(days, lit(1))))
    train_df, df = with_target_encoding(df, "city_id", log_exposure, "city_speed")
    groups = {
        "price": ["price_premium"],
        "locality": ["city_cost", "city_speed"],
        **{group: list(features) for group, features in _feature_groups().items()},
    }
    sold = when(days >= 0, col("days_exposition").isNotNull())
    features = [feature for group in groups.values() for feature in group]
    model = fit(train_df, features, sold, "poisson", offset=log_exposure)
    if model is None:
        names = ["baseline", "expected", *groups]
        return df.select(
            "id", *(lit(None).cast("double").alias(f"{n}_days") for n in names)
        )

    # Effects are multiplicative, so allocate the change in days in proportion to their logarithms.
    effects = df.select("id", *((-model.effect_of(groups[g])).alias(g) for g in groups))
    baseline = exp(lit(-model.baseline))
    total = col("total")
    days_per_unit = baseline * coalesce(try_divide(expm1(total), total), lit(1))
    return effects.withColumn("total", reduce(operator.add, map(col, groups))).select(
        "id",
        baseline.alias("baseline_days"),
        (baseline * exp(total)).alias("expected_days"),
        *((col(group) * days_per_unit).alias(f"{group}_days") for group in groups),
    )


def _dated_listings(flats: DataFrame, advertisement: DataFrame) -> DataFrame:
    return priced_listings(flats, advertisement, "first_day_exposition")


def _with_listing_features(df: DataFrame, learned: Column) -> DataFrame:
    """Add flat features, the city's median log cost and the listing's `price_premium` over it.

    Medians use the training rows selected by `learned`. Unseen cities fall back to the median of
    the city medians.
    """
    df = materialize(df.drop("type_id", "removed_on", "sales_period"))
    log_cost = log("cost_per_square_meter")
    # Rounding to 1% steps keeps cardinality low, so an exact median is cheap for any city size.
    median_log_cost = median(rint(log_cost * 100)) / 100
    cities = materialize(
        df.filter(learned).groupBy("city_id").agg(median_log_cost.alias("city_cost"))
    )
    (fallback,) = cities.agg(median("city_cost")).first()
    premium = clamp(
        log_cost - col("city_cost"), -_MAX_PRICE_PREMIUM, _MAX_PRICE_PREMIUM
    )
    return (
        df.join(broadcast_if_small(cities), "city_id", "left")
        .withColumn("city_cost", coalesce("city_cost", lit(fallback)))
        .withColumns({"price_premium": premium, **_flat_features()})
    )


def _flat_features() -> dict[str, Column]:
    return {
        name: value
        for features in _feature_groups().values()
        for name, value in features.items()
    }


def _feature_groups() -> dict[str, dict[str, Column]]:
    """Return flat and posting date features by group, clamping or nulling implausible values."""
    area = col("total_area")
    floor = col("floor")
    ceiling = col("ceiling_height")
    month_angle = month("first_day_exposition") * (pi / 6)
    return {
        "area": {"log_area": when(area > 0, log(clamp(area, 10, 300)))},
        "rooms": {"room_count": _clamp_column("rooms", 0, 7)},
        "floor": {
            "on_ground_floor": (floor == 1).cast("int"),
            "on_top_floor": (floor == col("floors_total")).cast("int"),
        },
        "building": {
            "storeys": _clamp_column("floors_total", 1, 40),
            "ceiling": when(ceiling.between(2, 5), ceiling),
        },
        "layout": {
            "balconies": _clamp_column("balcony", 0, 5),
            "apartment": _clamp_column("is_apartment", 0, 1),
            "open_layout": _clamp_column("open_plan", 0, 1),
        },
        "surroundings": {
            "parks": _clamp_column("parks_around3000", 0, 5),
            "ponds": _clamp_column("ponds_around3000", 0, 5),
        },
        "timing": {
            "years": unix_date("first_day_exposition") / 365.25,
            **{f"sin_{harmonic}": sin(month_angle * harmonic) for harmonic in (1, 2)},
            **{f"cos_{harmonic}": cos(month_angle * harmonic) for harmonic in (1, 2)},
        },
    }


def _clamp_column(name: str, low: float, high: float) -> Column:
    return clamp(col(name), low, high)
