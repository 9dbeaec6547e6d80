"""Significance tests and rank correlation, computed from grouped sums."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    get,
    inline,
    lit,
    posexplode,
    sqrt,
    struct,
    var_samp,
    when,
)

from tallyhouse.functions.aggregates import window_total
from tallyhouse.functions.arithmetic import ratio
from tallyhouse.operators.joins import broadcast_if_small, join_null_safe
from tallyhouse.operators.ordering import running_totals
from tallyhouse.operators.quantiles import centred_rank, with_cumulative_counts
from tallyhouse.sources.scratch import materialize


def welch_test(
    df: DataFrame, measures: Sequence[str], in_first_sample: Column
) -> DataFrame:
    """Run Welch's t-test between rows where `in_first_sample` is true and rows where it is false.

    Each `measure` gets `n_first`, `n_second`, `mean_first`, `mean_second`, `t_statistic` and
    `degrees_of_freedom`. The last two are null if either sample has fewer than two rows or both
    have zero variance.
    """

    def summarize_sample(measure: str, suffix: str, in_sample: Column) -> list[Column]:
        value = when(in_sample, col(measure).cast("double"))
        # Force zero variance for constant values: merging partial variances adds rounding error.
        variance = var_samp(value) * (F.min(value) < F.max(value)).cast("int")
        return [
            count(value).alias(f"n_{suffix}"),
            avg(value).alias(f"mean_{suffix}"),
            ratio(variance, count(value)).alias(f"_error_{suffix}"),
        ]

    sample_stats = [
        struct(
            lit(measure).alias("measure"),
            *summarize_sample(measure, "first", in_first_sample),
            *summarize_sample(measure, "second", ~in_first_sample),
        )
        for measure in measures
    ]
    se_sq_first = col("_error_first")
    se_sq_second = col("_error_second")
    dof_denominator = ratio(se_sq_first**2, col("n_first") - 1) + ratio(
        se_sq_second**2, col("n_second") - 1
    )
    result_cols = {
        "t_statistic": ratio(
            col("mean_first") - col("mean_second"), sqrt(se_sq_first + se_sq_second)
        ),
        "degrees_of_freedom": ratio((se_sq_first + se_sq_second) ** 2, dof_denominator),
    }
    per_measure = df.agg(array(*sample_stats).alias("samples")).select(
        inline("samples")
    )
    return per_measure.withColumns(result_cols).drop(se_sq_first, se_sq_second)


def kruskal_wallis(histogram: DataFrame, group: str, value: str) -> DataFrame:
    """Compute each group's `size` and pooled `mean_rank`, and the tie-corrected `h_statistic`.

    `histogram` holds the `frequency` of each value in each of a few groups, and is read twice.
    """
    pooled = histogram.groupBy(value).agg(F.sum("frequency").alias("frequency"))
    ranks = with_cumulative_counts(pooled, value).select(
        value, centred_rank().alias("rank")
    )
    weight, rank = col("frequency"), col("rank")
    group_stats = (
        histogram.join(ranks, value)
        .groupBy(group)
        .agg(
            F.sum(weight).alias("size"),
            (F.sum(weight * rank) / F.sum(weight)).alias("offset"),
            F.sum(weight * rank * rank).alias("squares"),
        )
    )
    total_count = window_total("size")
    explained_ratio = ratio(
        window_total(col("size") * col("offset") ** 2), window_total("squares")
    )
    return group_stats.select(
        group,
        "size",
        (col("offset") + (total_count + 1) / 2).alias("mean_rank"),
        when(col("size") < total_count, (total_count - 1) * explained_ratio).alias(
            "h_statistic"
        ),
    )


def rank_correlations(
    df: DataFrame, features: Sequence[str], target: str, by: Sequence[str]
) -> DataFrame:
    """Compute Spearman's `rank_correlation` with a non-null `target` per group and `feature`.

    Each feature is ranked over the `count_pairs` rows where it is non-null, and tied values get
    their average rank. The correlation is null if either variable is constant.
    """
    rows = materialize(df.select(*by, target, *features))
    # Rank the target for all features in one pass, counting only each feature's non-null rows.
    target_counts = rows.groupBy(*by, target).agg(
        *(count(name).alias(name) for name in features)
    )
    ranks = array(*(centred_rank(name, name) for name in features)).alias("ranks")
    cumulative_counts = running_totals(
        target_counts, [target], {name: col(name) for name in features}, by
    )
    target_ranks = materialize(cumulative_counts.select(*by, target, ranks))
    target_rank = get("ranks", "number")
    feature_histogram = (
        join_null_safe(rows, broadcast_if_small(target_ranks), [*by, target])
        .select(*by, "ranks", posexplode(array(*features)).alias("number", "value"))
        .groupBy("number", *by, "value")
        .agg(
            count("*").alias("frequency"),
            F.sum(target_rank).alias("target_sum"),
            F.sum(target_rank * target_rank).alias("target_squares"),
        )
    )

    def sum_non_null(term: Column) -> Column:
        return F.sum(when(col("value").isNotNull(), term))

    rank = centred_rank()
    denominator = sqrt(
        sum_non_null(col("frequency") * rank * rank)
        * sum_non_null(col("target_squares"))
    )
    return (
        with_cumulative_counts(feature_histogram, "value", ["number", *by])
        .groupBy("number", *by)
        .agg(
            get(lit(list(features)), "number").alias("feature"),
            F.max("total_places").alias("count_pairs"),
            ratio(sum_non_null(rank * col("target_sum")), denominator).alias(
                "rank_correlation"
            ),
        )
        .drop("number")
    )
