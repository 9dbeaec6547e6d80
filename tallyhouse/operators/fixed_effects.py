"""Two-way fixed effects regression, with one effect per stratum and one per calendar period."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, sqrt, struct, unix_date

from tallyhouse.operators.gram import gram_matrix
from tallyhouse.session import broadcast_bytes
from tallyhouse.sources.scratch import materialize, temporarily

MatVec = Callable[[np.ndarray], np.ndarray]

_ENTRY_BYTES = 24
# Convergence tolerance for the solver, relative to the initial residual norm.
_TOLERANCE = 1e-13


def period_effects(
    df: DataFrame, value: str, strata: Sequence[str], period: str
) -> DataFrame:
    """Return `count_rows` and the `effect` of each `period` (a date), relative to the earliest.

    The effect is null for periods not connected to the earliest one through shared strata. Spark
    absorbs any number of stratum effects by demeaning within each stratum. The remaining system has
    one equation per period and is solved by conjugate gradients, using a few vectors of that size.
    """
    stratum_window = Window.partitionBy(*strata)
    row_count = col("rows")
    stratum_size = F.sum(row_count).over(stratum_window)
    cells = materialize(
        df.groupBy(*strata, period)
        .agg(count("*").alias("rows"), F.sum(value).alias("total"))
        .withColumns(
            {
                "day": unix_date(period),
                "excess": col("total")
                - row_count * F.sum("total").over(stratum_window) / stratum_size,
                "loading": row_count / sqrt(stratum_size),
            }
        )
    )
    period_totals = cells.groupBy(period, "day").agg(
        F.sum(row_count).alias("count_rows"), F.sum("excess").alias("excess")
    )
    days, rhs = map(
        np.asarray, period_totals.select("day", "excess").toArrow().sort_by("day")
    )
    overlaps = gram_matrix(cells, struct(*strata), "day", "loading")
    with temporarily(overlaps.where(col("left") != col("right"))) as overlaps:
        effects = pa.array(
            _solve_normal_equations(_build_matvec(overlaps, days), rhs),
            from_pandas=True,
        )
    effects_df = df.sparkSession.createDataFrame(
        pa.table({"day": days, "effect": effects})
    )
    return period_totals.join(effects_df, "day").select(period, "count_rows", "effect")


def _build_matvec(overlaps: DataFrame, days: np.ndarray) -> MatVec:
    """Build a function that multiplies the symmetric overlap matrix by a vector.

    Small matrices are collected to the driver. Larger ones are multiplied using a join.
    """
    spark = overlaps.sparkSession
    transposed = overlaps.select("right", "left", "product")
    entries = overlaps.union(transposed)
    if entries.count() * _ENTRY_BYTES < broadcast_bytes(spark):
        left, right, weights = map(np.asarray, entries.toArrow())
        left, right = np.searchsorted(days, left), np.searchsorted(days, right)
        return lambda vector: np.bincount(left, weights * vector[right], len(days))

    def distributed_matvec(vector: np.ndarray) -> np.ndarray:
        # Safe to broadcast: the vector has at most one element per calendar day.
        vector_df = broadcast(
            spark.createDataFrame(pa.table({"right": days, "factor": vector}))
        )
        terms = entries.join(vector_df, "right").groupBy("left")
        left, sums = map(
            np.asarray, terms.agg(F.sum(col("product") * col("factor"))).toArrow()
        )
        return np.bincount(np.searchsorted(days, left), sums, len(days))

    return distributed_matvec


def _solve_normal_equations(matvec: MatVec, rhs: np.ndarray) -> np.ndarray:
    """Solve the normal equations (a graph Laplacian) with the first period's effect fixed at 0."""
    connected = frontier = is_baseline = np.arange(len(rhs)) == 0
    while frontier.any() and not connected.all():
        frontier = (matvec(frontier.astype(float)) > 0) & ~connected
        connected = connected | frontier
    is_free = connected & ~is_baseline
    degrees = np.where(is_free, matvec(np.ones(len(rhs))), 1.0)

    effects = np.zeros(len(rhs))
    residual = rhs * is_free
    direction = residual / degrees
    norm_sq = initial_norm_sq = residual @ direction
    while norm_sq > _TOLERANCE**2 * initial_norm_sq:
        laplacian_product = (degrees * direction - matvec(direction)) * is_free
        step_size = norm_sq / (direction @ laplacian_product)
        effects = effects + step_size * direction
        residual = residual - step_size * laplacian_product
        norm_sq, previous_norm_sq = residual @ (residual / degrees), norm_sq
        direction = residual / degrees + norm_sq / previous_norm_sq * direction
    return np.where(connected, effects, np.nan)
