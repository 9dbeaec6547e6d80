"""Detect homes that were removed and then relisted rather than sold."""

from decimal import Decimal
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_min,
    asc,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    date_from_unix_date,
    desc,
    exists,
    explode,
    flatten,
    floor,
    inline,
    lit,
    size,
    struct,
    unix_date,
    when,
    xxhash64,
)

from tallyhouse.housing.listings import listings
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.operators.reshaping import stack
from tallyhouse.session import hot_group_rows
from tallyhouse.sources.schemas import SCHEMAS
from tallyhouse.sources.scratch import materialize

# Two listings refer to the same home if they match on all of these columns.
HOME_KEY_COLUMNS = tuple(column for column in SCHEMAS["flats"] if column != "id")

# Comparing a home's listings within a single array is quadratic, so cap the array size.
_MAX_LISTINGS_PER_ROW = 256
_CELL_KEY = ["home", "is_removal", "span", "band"]


def relisting_chains(
    flats: DataFrame,
    advertisement: DataFrame,
    max_gap_days: int = 60,
    price_tolerance: Decimal = Decimal("0.1"),
) -> DataFrame:
    """Return each listing's chain id (smallest listing id), chain size and first posting date.

    A listing is a relisting of another for the same home if it was posted 0 to `max_gap_days`
    days after the other's removal, at a price within `price_tolerance` of the other's price.
    Chains are the connected components of these links, treated as undirected edges. An unlinked
    listing forms a chain of size one.
    """
    listings_df = (
        listings(flats, advertisement, "city_id", "total_area", "first_day_exposition")
        .filter(col("last_price") > 0)
        .withColumns(
            {
                "hash": xxhash64(*HOME_KEY_COLUMNS),
                "posting": _box("first_day_exposition", 0, Decimal(0)),
                "removal": _box("removed_on", max_gap_days, price_tolerance),
            }
        )
    )
    hot_key_threshold = min(_MAX_LISTINGS_PER_ROW, hot_group_rows(flats.sparkSession))
    key_counts_df = flats.groupBy(xxhash64(*HOME_KEY_COLUMNS).alias("hash")).count()
    hot_keys_df = materialize(key_counts_df.filter(col("count") > hot_key_threshold))
    if hot_keys_df.isEmpty():
        return _build_chains_local(listings_df)
    hot_keys_df = broadcast_if_small(hot_keys_df)
    local_chains_df = _build_chains_local(
        listings_df.join(hot_keys_df, "hash", "left_anti")
    )
    skewed_df = listings_df.join(hot_keys_df, "hash", "left_semi")
    return local_chains_df.union(
        _build_chains_distributed(skewed_df, max_gap_days, price_tolerance)
    )


def _box(start_col: str, days: int, tolerance: Decimal) -> Column:
    """Build a bounding box in days and cents. Overlapping posting and removal boxes form a link."""
    start_day = unix_date(start_col)
    price_cents = col("last_price") * 100
    return struct(
        start_day.alias("day"),
        (start_day + days).alias("last_day"),
        ceil(price_cents * (1 - tolerance)).cast("bigint").alias("low"),
        floor(price_cents * (1 + tolerance)).cast("bigint").alias("high"),
    )


def _boxes_overlap(left: Column, right: Column) -> Column:
    days_overlap = (left.day <= right.last_day) & (right.day <= left.last_day)
    return days_overlap & (left.low <= right.high) & (right.low <= left.high)


def _build_chains_local(listings_df: DataFrame) -> DataFrame:
    """Build chains in a single aggregation, for homes known to have few listings."""

    def merge_into_chains(chains: Column, listing: Column) -> Column:
        def is_linked(member: Column) -> Column:
            return _boxes_overlap(member.removal, listing.posting) | _boxes_overlap(
                listing.removal, member.posting
            )

        def has_link(chain: Column) -> Column:
            return exists(chain, is_linked).eqNullSafe(True)

        merged_chain = array_append(flatten(F.filter(chains, has_link)), listing)
        return array_append(
            F.filter(chains, lambda chain: ~has_link(chain)), merged_chain
        )

    single_chain = array("listings")
    chains = when(size("listings") == 1, single_chain).otherwise(
        aggregate("listings", F.slice(single_chain, 1, 0), merge_into_chains)
    )
    return (
        listings_df.groupBy("hash", *HOME_KEY_COLUMNS)
        .agg(collect_list(struct("id", "posting", "removal")).alias("listings"))
        .select(explode(chains).alias("chain"))
        .select(
            explode("chain.id").alias("id"),
            array_min("chain.id").alias("chain_id"),
            size("chain").cast("bigint").alias("chain_size"),
            date_from_unix_date(array_min("chain.posting.day")).alias("first_posted"),
        )
    )


def _build_chains_distributed(
    listings_df: DataFrame, max_gap_days: int, tolerance: Decimal
) -> DataFrame:
    """Build chains with distributed connected components, for any number of listings per home."""
    # Wrapping the key columns in a struct makes the join null-safe.
    home_key = struct(*HOME_KEY_COLUMNS).alias("traits")
    nodes_df = materialize(listings_df.select("id", home_key, "posting", "removal"))
    homes_df = materialize(nodes_df.groupBy("traits").agg(F.min("id").alias("home")))
    nodes_with_home_df = nodes_df.join(broadcast_if_small(homes_df), "traits")
    edges_df = _build_spanning_edges(
        _build_events(nodes_with_home_df, max_gap_days, tolerance)
    )
    members_df = materialize(
        nodes_df.join(
            connected_components(edges_df), col("id") == col("node"), "left"
        ).select("id", coalesce("component", "id").alias("chain_id"), "posting.day")
    )
    chains_df = members_df.groupBy("chain_id").agg(
        count("*").alias("chain_size"),
        date_from_unix_date(F.min("day")).alias("first_posted"),
    )
    chains_df = broadcast_if_small(materialize(chains_df))
    return members_df.join(chains_df, "chain_id").select("id", *chains_df.columns)


def _build_events(
    listings_df: DataFrame, max_gap_days: int, tolerance: Decimal
) -> DataFrame:
    """Unpivot listings into posting and removal events, each with a `box` and a grid cell.

    A cell is a date bucket (`span`) and a price bucket (`band`). Cells are small enough that, for
    any two cells, only one date bound and one price bound can determine whether events are linked.
    """
    price_cents = col("posting.low")
    band_width = 0.49 * log((1 + tolerance) / (1 - tolerance))
    band = floor(F.log(price_cents) / band_width) if tolerance else price_cents
    boxes = {False: {"box": col("posting")}, True: {"box": col("removal")}}
    return (
        stack(listings_df, "is_removal", boxes, keep=["home", "id", band.alias("band")])
        .filter(col("box.day").isNotNull())
        .withColumn("span", floor(col("box.day") / (max_gap_days + 1)))
    )


def _pareto_frontier(events_df: DataFrame) -> DataFrame:
    """Return each cell's events that are non-dominated in any of the four date/price directions.

    If an event links to an event in another cell, a frontier event from its cell does too.
    Each cell has at most two frontier events per day.
    """
    candidate = struct("box.low", "box.high", "id", "box")
    cell_window = Window.partitionBy(*_CELL_KEY)
    agg_funcs = {"cheapest": F.min, "dearest": F.max}
    running_extrema = [
        when(
            col(name) == agg_func(name).over(cell_window.orderBy(direction("day"))),
            col(name),
        )
        for name, agg_func in agg_funcs.items()
        for direction in (asc, desc)
    ]
    return (
        events_df.groupBy(*_CELL_KEY, "box.day")
        .agg(*(agg_func(candidate).alias(name) for name, agg_func in agg_funcs.items()))
        .withColumn("records", array_distinct(array_compact(array(*running_extrema))))
        .select(*_CELL_KEY, inline("records"))
        .select(events_df.columns)
    )


def _build_spanning_edges(events_df: DataFrame) -> DataFrame:
    """Build edges (`a`, `b`) that preserve chain connectivity, with a bounded number per listing.

    It is sufficient to keep the edges between frontier events, plus one edge from each event to
    the frontier of each cell it links to. This avoids an all-pairs join of a home's listings.
    """
    frontier_df = materialize(_pareto_frontier(events_df))
    candidate_spans = array(
        "span", col("span") + when(col("is_removal"), 1).otherwise(-1)
    )
    probes_df = (
        events_df.withColumn("on_frontier", lit(False))
        .unionByName(frontier_df.withColumn("on_frontier", lit(True)))
        .withColumn("span", explode(candidate_spans))
    )
    targets_df = frontier_df.withColumn(
        "is_removal", ~col("is_removal")
    ).withColumnsRenamed({"id": "b", "box": "other_box"})
    return (
        probes_df.drop("band")
        .join(targets_df, ["home", "is_removal", "span"])
        .filter(_boxes_overlap(col("box"), col("other_box")))
        .groupBy(
            "id", *_CELL_KEY, when(col("on_frontier"), col("b")).alias("kept_apart")
        )
        .agg(F.min("b").alias("b"))
        .select(col("id").alias("a"), "b")
    )
