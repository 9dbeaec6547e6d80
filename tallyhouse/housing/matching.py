"""Nearest-neighbour matching of open listings to comparable closed listings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions.aggregates import alias_columns
from tallyhouse.housing.listings import listings
from tallyhouse.operators.neighbours import nearest_neighbours

# Feature scales: the difference in each feature that counts as one unit of distance.
SIMILARITY_UNITS = {"total_area": 10.0, "rooms": 1.0, "floor": 5.0, "floors_total": 5.0}


def similar_listings(
    flats: DataFrame, advertisement: DataFrame, k: int = 5
) -> DataFrame:
    """Find the exact `k` nearest closed listings in the same city for each open listing."""
    features = {name: col(name) / scale for name, scale in SIMILARITY_UNITS.items()}
    is_open = col("days_exposition").isNull().alias("is_open")
    features_df = listings(flats, advertisement, "city_id", *features).select(
        "id", "city_id", is_open, *alias_columns(features)
    )
    open_df = features_df.filter("is_open")
    closed_df = features_df.filter(~col("is_open"))
    neighbours_df = nearest_neighbours(open_df, closed_df, "city_id", list(features), k)
    return neighbours_df.withColumnRenamed("neighbour_id", "similar_id")
