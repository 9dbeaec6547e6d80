"""Recommendations of items a buyer has not purchased yet, based on item co-occurrence."""

from datetime import date
from functools import reduce

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, lit, row_number

from tallyhouse.functions.dates import to_calendar_date
from tallyhouse.monetisation.purchases import filter_paid_purchases
from tallyhouse.operators.gram import gram_matrix
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.sources.scratch import materialize

# Pseudocount added to observed and expected co-occurrences, so rare pairs get weights near zero.
_SMOOTHING = 5.0
# Limits the buyer-item matrix that a task holds in memory to 32 MiB.
_CELLS_PER_BATCH = 1 << 22


def item_recommendations(
    purchases: DataFrame,
    item_catalog: DataFrame,
    as_of: date = date(2023, 7, 1),
    count: int = 5,
    max_weights: int = 4_000_000,
) -> DataFrame:
    """Recommend the top `count` unpurchased catalogue items to each buyer active before `as_of`.

    Scores use naive Bayes: the log of the candidate's buyer count plus its log lift (observed over
    expected co-occurrence) with each item the buyer owns. At most `max_weights` weights are
    broadcast at once; larger catalogues are scored in multiple passes.
    """
    buyer_items = materialize(
        filter_paid_purchases(purchases, "id")
        .filter(to_calendar_date("date") < as_of)
        .select("id", "item_code")
        .distinct()
        .join(broadcast_if_small(item_catalog), "item_code", "left_semi")
    )
    pair_counts = materialize(gram_matrix(buyer_items, "id", "item_code", lit(1)))
    is_off_diagonal = col("left") != col("right")
    pair_counts = pair_counts.union(
        pair_counts.filter(is_off_diagonal).select("right", "left", "product")
    )
    # Per item: the buyer count (the diagonal) and total co-occurrences with other items.
    item_stats = pair_counts.groupBy("left").agg(
        F.max("product"), F.sum("product") - F.max("product")
    )
    codes, buyer_counts, marginals = (
        column.to_numpy() for column in item_stats.toArrow().sort_by("left")
    )
    baskets = buyer_items.groupBy("id").agg(collect_list("item_code").alias("items"))

    block_size = max(1, max_weights // max(1, len(codes)))
    block_results = []
    for start in range(0, max(1, len(codes)), block_size):
        block = slice(start, start + block_size)
        observed = _cooccurrence_counts(pair_counts, codes, codes[block])
        expected = np.outer(marginals, marginals[block]) / max(1.0, marginals.sum())
        weights = np.log((observed + _SMOOTHING) / (expected + _SMOOTHING))
        model = buyer_items.sparkSession.sparkContext.broadcast(
            (codes, start, buyer_counts[block], weights)
        )
        block_results.append(materialize(_recommend_top_items(baskets, model, count)))
        model.destroy()

    rank_window = Window.partitionBy("id").orderBy(desc("score"), "item_code")
    return (
        reduce(DataFrame.union, block_results)
        .withColumn("item_rank", row_number().over(rank_window))
        .filter(col("item_rank") <= count)
        .select("id", col("item_rank").cast("bigint"), "item_code", "score")
    )


def _cooccurrence_counts(
    pair_counts: DataFrame, codes: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Return a matrix of shared buyer counts between all items and a contiguous candidate block."""
    counts = np.zeros((len(codes), len(candidates)))
    if len(candidates):
        in_block = col("right").between(int(candidates[0]), int(candidates[-1]))
        left, right, product = (
            column.to_numpy() for column in pair_counts.filter(in_block).toArrow()
        )
        counts[np.searchsorted(codes, left), np.searchsorted(candidates, right)] = (
            product
        )
    return counts


def _recommend_top_items(baskets: DataFrame, model: Broadcast, count: int) -> DataFrame:
    """Return each buyer's top `count` unpurchased items among the model's candidates."""

    # Nested so that it is pickled by value: executors do not need this package installed.
    def score_batches(batches):
        import pyarrow as pa

        codes, start, buyer_counts, weights = model.value
        chunk_size = max(1, _CELLS_PER_BATCH // max(1, len(codes)))
        chunks = (
            batch[i : i + chunk_size]
            for batch in batches
            for i in range(0, len(batch), chunk_size)
        )
        for chunk in chunks:
            items = chunk.column("items")
            interactions = np.zeros((len(items), len(codes)))
            buyer_indices = np.repeat(
                np.arange(len(items)), items.value_lengths().to_numpy()
            )
            interactions[
                buyer_indices, np.searchsorted(codes, items.flatten().to_numpy())
            ] = 1
            # Round so that floating-point error cannot break ties between items.
            scores = (np.log(buyer_counts) + interactions @ weights).round(9)
            scores[interactions[:, start : start + len(buyer_counts)] > 0] = -np.inf
            top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :count]
            rows, ranks = np.isfinite(
                np.take_along_axis(scores, top_indices, axis=1)
            ).nonzero()
            cols = top_indices[rows, ranks]
            yield pa.record_batch(
                [
                    chunk.column("id").take(rows),
                    codes[start + cols],
                    scores[rows, cols],
                ],
                names=["id", "item_code", "score"],
            )

    return baskets.mapInArrow(
        score_batches, "id bigint, item_code bigint, score double"
    )
