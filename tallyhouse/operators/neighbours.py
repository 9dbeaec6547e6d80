"""Exact k-nearest-neighbour search for low-dimensional data, using only equi-joins.

1. Deduplicate points: each distinct query point is searched once, and each candidate point keeps
   at most k ids.
2. Use the candidates adjacent to the query on a Z-order curve to find an initial search radius
   guaranteed to contain k candidates.
3. Pack consecutive candidates on the curve into a hierarchy of bounding boxes. Traverse it level
   by level, pruning boxes outside the search radius. Each box with at least k candidates gives an
   upper bound that tightens the radius, so even a query far from all candidates soon intersects
   only a few boxes.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_sort,
    coalesce,
    col,
    conv,
    explode,
    floor,
    greatest,
    least,
    lit,
    row_number,
    sqrt,
    when,
    xxhash64,
)

from tallyhouse.functions.arithmetic import integer_divide
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.operators.ordering import running_totals
from tallyhouse.sources.scratch import materialize, release

# The Z-order key quantizes coordinates to steps of 1/64. This affects performance, not results.
_Z_ORDER_STEPS_PER_UNIT = 64
# Pads every radius so that rounding errors cannot exclude a candidate exactly on the boundary.
_RADIUS_TOLERANCE = 1e-9
_BOX_FANOUT = 12


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    group: str,
    coordinates: Sequence[str],
    k: int,
) -> DataFrame:
    """Find the `k` nearest candidates in the same group for each query `id`, or all if fewer.

    Both inputs need non-null `id`, `group` and `coordinates` columns. The result has `id`,
    `neighbour_no`, `neighbour_id` and the Euclidean `distance`. Ties are broken by the smaller id.
    """
    point_cols = [group, *coordinates]
    # Query points get a null id to distinguish them from candidates. Queries can share a point.
    points = candidates.select(*point_cols, "id").unionByName(
        queries.select(point_cols), allowMissingColumns=True
    )
    is_query = col("id").isNull()
    duplicate_rank = row_number().over(
        Window.partitionBy(*coordinates, group, is_query).orderBy("id")
    )
    # A simple `<= k` predicate lets Spark drop excess duplicates in each task, before the shuffle.
    dedup_filter = (col("_copy") <= k) & (~is_query | (col("_copy") == 1))
    points = (
        points.withColumn("_copy", duplicate_rank).filter(dedup_filter).drop("_copy")
    )
    z_ordered = materialize(
        running_totals(
            points.withColumn("_curve", _z_order(coordinates)),
            order=["_curve", *coordinates, "id"],
            measures={"candidates": (~is_query).cast("int")},
            by=[group],
        ).select(*point_cols, "id", col("running_candidates").alias("_place"))
    )
    query_points = z_ordered.filter(is_query).drop("id")
    candidate_points = z_ordered.filter(~is_query).withColumnsRenamed(
        {"id": "neighbour_id", **{name: f"_other_{name}" for name in coordinates}}
    )

    query_points = _with_initial_radius(
        query_points, candidate_points, group, coordinates, k
    )
    distance_window = Window.partitionBy(*point_cols).orderBy(
        "distance", "neighbour_id"
    )
    matched_boxes = _find_candidate_leaf_boxes(
        query_points, candidate_points, group, coordinates, k
    )
    leaf_points = candidate_points.withColumn("_box", _parent_box_id(col("_place") - 1))
    neighbours = materialize(
        matched_boxes.join(broadcast_if_small(leaf_points), [group, "_box"])
        .withColumn("distance", _distance(coordinates))
        .filter(col("distance") <= col("_radius"))
        .withColumn("neighbour_no", row_number().over(distance_window))
        .filter(col("neighbour_no") <= k)
        .select(
            *point_cols, col("neighbour_no").cast("bigint"), "neighbour_id", "distance"
        )
    )
    release(z_ordered, matched_boxes)
    return queries.join(neighbours, point_cols).select(
        "id", "neighbour_no", "neighbour_id", "distance"
    )


def _with_initial_radius(
    query_points: DataFrame,
    candidate_points: DataFrame,
    group: str,
    coordinates: Sequence[str],
    k: int,
) -> DataFrame:
    """Compute a radius containing k candidates from the two Z-order blocks around each query.

    Candidates are assigned round-robin to 2k buckets, and the radius is the k-th smallest of the
    per-bucket minimum distances. This is nearly as tight as the k-th smallest distance overall,
    and avoids collecting or sorting the candidates.
    """
    num_buckets, block_size = 2 * k, 4 * k
    first_block = floor(col("_place") / block_size - 0.5)
    query_blocks = query_points.withColumn(
        "_block", explode(array(first_block, first_block + 1))
    ).drop("_place")
    candidate_blocks = candidate_points.withColumn(
        "_block", floor((col("_place") - 1) / block_size)
    )
    pairs = query_blocks.join(candidate_blocks, ["_block", group]).withColumns(
        {"distance": _distance(coordinates), "_lane": col("_place") % num_buckets}
    )
    min_distances = [
        F.min(when(col("_lane") == bucket, col("distance")))
        for bucket in range(num_buckets)
    ]
    radius = _pad_radius(array_max(F.slice(array_sort(array(*min_distances)), 1, k)))
    return pairs.groupBy(group, *coordinates).agg(radius.alias("_radius"))


def _find_candidate_leaf_boxes(
    query_points: DataFrame,
    candidate_points: DataFrame,
    group: str,
    coordinates: Sequence[str],
    k: int,
) -> DataFrame:
    """Materialize a row per query point and leaf `_box` that may contain a k-nearest neighbour."""
    axis_gaps = [
        (col(f"_low_{c}") - col(c), col(c) - col(f"_high_{c}")) for c in coordinates
    ]
    min_distance = _euclidean_norm([greatest(*gaps, lit(0.0)) for gaps in axis_gaps])
    within_radius = col("_least") <= col("_radius")
    # A window cannot reuse a shuffle on floating-point keys, but it can reuse one on their hash.
    query_window = Window.partitionBy("_spot", *coordinates, group)

    frontier = materialize(query_points.withColumn("_box", lit(0).cast("bigint")))
    for boxes in reversed(
        _build_bounding_box_levels(candidate_points, group, coordinates, k)
    ):
        children = boxes.withColumnRenamed("_box", "_inner")
        children = broadcast_if_small(
            children.withColumn("_box", _parent_box_id(col("_inner")))
        )
        next_frontier = materialize(
            frontier.join(children, [group, "_box"])
            .withColumns({"_least": min_distance, "_box": col("_inner")})
            .filter(within_radius)
            .withColumn("_spot", xxhash64(*coordinates, group))
            # Shuffling here keeps each stage's generated code small enough to be compiled.
            .repartition("_spot")
            .transform(_tighten_radius, coordinates, k)
            .withColumn("_radius", F.min("_radius").over(query_window))
            .filter(within_radius)
            .select(frontier.columns)
        )
        release(frontier, boxes)
        frontier = next_frontier
    return frontier


def _build_bounding_box_levels(
    candidate_points: DataFrame, group: str, coordinates: Sequence[str], k: int
) -> list[DataFrame]:
    """Materialize each level of the bounding box hierarchy, leaves first, excluding the root.

    A box spans `_low` to `_high` on each axis. If it has at least k candidates, then at least k lie
    at or below `_floor`, and at least k lie at or above `_roof`.
    """
    agg_funcs = {"low": F.min, "high": F.max, "floor": F.min, "roof": F.max}
    bound_aggs = [
        agg_funcs[bound](f"_{bound}_{c}").alias(f"_{bound}_{c}")
        for c in coordinates
        for bound in agg_funcs
    ]
    has_k = col("_count") >= k
    point_bounds = {}
    slab_bounds = {}
    for c in coordinates:
        point_bounds[f"_low_{c}"] = point_bounds[f"_high_{c}"] = col(f"_other_{c}")
        point_bounds[f"_floor_{c}"] = point_bounds[f"_roof_{c}"] = lit(None).cast(
            "double"
        )
        slab_bounds[f"_floor_{c}"] = coalesce(
            f"_floor_{c}", when(has_k, col(f"_high_{c}"))
        )
        slab_bounds[f"_roof_{c}"] = coalesce(
            f"_roof_{c}", when(has_k, col(f"_low_{c}"))
        )

    boxes = candidate_points.withColumns(
        {"_box": col("_place") - 1, "_count": lit(1), **point_bounds}
    )
    max_group_size = candidate_points.agg(F.max("_place")).first()[0] or 0
    levels = []
    while max_group_size > _BOX_FANOUT ** (len(levels) + 1):
        by_parent = boxes.groupBy(group, _parent_box_id(col("_box")).alias("_box"))
        boxes = materialize(
            by_parent.agg(F.sum("_count").alias("_count"), *bound_aggs).withColumns(
                slab_bounds
            )
        )
        levels.append(boxes)
    return levels


def _tighten_radius(pairs: DataFrame, coordinates: Sequence[str], k: int) -> DataFrame:
    """Cap the radius at the distance to the farthest corner of the box's nearest slab.

    A slab is a section of the box, cut along one axis, that contains at least k candidates.
    """

    def max_axis_distance(c: str, low: str, high: str) -> Column:
        return greatest(col(c) - col(f"_{low}_{c}"), col(f"_{high}_{c}") - col(c))

    axis_distances, corner_distances = {}, []
    for c in coordinates:
        axis_distances[f"_whole_{c}"] = max_axis_distance(c, "low", "high")
        axis_distances[f"_slab_{c}"] = least(
            max_axis_distance(c, "low", "floor"), max_axis_distance(c, "roof", "high")
        )
        distance_cols = (
            f"_slab_{c}" if axis == c else f"_whole_{axis}" for axis in coordinates
        )
        corner_distances.append(_euclidean_norm(list(map(col, distance_cols))))
    upper_bound = when(col("_count") >= k, _pad_radius(reduce(least, corner_distances)))
    return pairs.withColumns(axis_distances).withColumn(
        "_radius", least("_radius", upper_bound)
    )


def _parent_box_id(child_id: Column) -> Column:
    return integer_divide(child_id, _BOX_FANOUT)


def _pad_radius(radius: Column) -> Column:
    return radius * (1 + _RADIUS_TOLERANCE) + _RADIUS_TOLERANCE


def _distance(coordinates: Sequence[str]) -> Column:
    return _euclidean_norm([col(name) - col(f"_other_{name}") for name in coordinates])


def _euclidean_norm(components: Sequence[Column]) -> Column:
    return sqrt(reduce(operator.add, (x * x for x in components)))


def _z_order(coordinates: Sequence[str]) -> Column:
    """Interleave coordinate bits into a Z-order key. Nearby keys usually mean nearby points."""
    dimensions = len(coordinates)
    max_value = 2 ** (62 // dimensions) - 1
    key = lit(0)
    for name in coordinates:
        quantized = floor(col(name) * _Z_ORDER_STEPS_PER_UNIT)
        bits = F.bin(least(greatest(quantized, lit(0)), lit(max_value)))
        # Parsing binary digits in base 2^d inserts d - 1 zero bits between adjacent digits.
        key = key * 2 + conv(bits, 2**dimensions, 10).cast("bigint")
    return key
