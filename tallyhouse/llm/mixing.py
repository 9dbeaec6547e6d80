"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of its documents, reshuffled for each epoch. A document's virtual finish
time is the source's cumulative size up to and including it, divided by the source's weight. All
queues are sorted together by that time and truncated at the budget. Any prefix of the mix thus has
the target proportions, and an exhausted source's share is redistributed to the others by weight.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    xxhash64,
)

from tallyhouse.llm.corpus import (
    KEY,
    left_join_by_key,
    key_columns,
    materialize_corpus,
    temp_column_name,
    text_or_empty,
)
from tallyhouse.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    with_constants,
)
from tallyhouse.operators.ordering import with_row_number, running_totals

_ENTRY_COLUMNS = (*KEY, "source")


def word_count() -> Column:
    """Count the words in `text`, delimited by ASCII whitespace."""
    return regexp_count(text_or_empty(), lit(r"[^\x20\x09-\x0D]+")).cast("bigint")


def cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight`, cycling through `pattern` in code point order, null last."""
    sources = with_row_number(
        docs.select("source").distinct(), [asc_nulls_last("source")]
    )
    index = ((col("position") - 1) % len(pattern)).cast("int")
    return sources.select(
        "source", lit(list(map(float, pattern)))[index].alias("weight")
    )


class CorpusMix:
    """A weighted sample of documents, limited to `budget` times their total size.

    `weights` has a `weight` per `source`. Null is a valid source, and sources without a positive
    weight are excluded. No document is sampled more than `max_epochs` times. `size` defaults to
    the word count; documents of size 0 or null are excluded. Rows with the same `doc_id`, `source`
    and text form one queue entry, and so are sampled equally often. The same `seed` gives the same
    mix regardless of input partitioning.

    `sources` has each source's `source_size`, `weight` and `target`. `schedule` has a row for each
    time a document is sampled: its key, `source`, `epoch` and 1-based `position` in the mix.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        budget: float = 1.0,
        max_epochs: int = 1,
        size: Column | None = None,
        seed: int = 0,
    ) -> None:
        size = word_count() if size is None else greatest(size.cast("bigint"), lit(0))
        self._docs = docs
        self._sizes = materialize_corpus(
            docs.select(*key_columns(), "source", size.alias("size"))
        )
        totals = self._sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        weights = weights.filter(col("weight") > 0).groupBy("source")
        weights = weights.agg(F.sum("weight").cast("double").alias("weight"))
        totals = materialize_corpus(join_null_safe(totals, weights, ["source"], "left"))
        size_limit = budget * (totals.agg(F.sum("source_size")).first()[0] or 0)
        self.sources = materialize_corpus(_with_targets(totals, size_limit, max_epochs))
        self.schedule = materialize_corpus(
            _build_schedule(self._sizes, totals, size_limit, max_epochs, seed)
        )
        self._copies = materialize_corpus(
            self.schedule.groupBy(*_ENTRY_COLUMNS).agg(count("*").alias("copies"))
        )

    def report(self) -> DataFrame:
        """Return each input row's `size`, source size and `target`, and sampled size and copies."""
        rows = join_null_safe(
            self._sizes, broadcast_if_small(self._copies), _ENTRY_COLUMNS, "left"
        )
        rows = join_null_safe(rows, broadcast_if_small(self.sources), ["source"])
        copies = coalesce("copies", lit(0))
        return rows.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (copies * col("size")).alias("taken"),
            "source",
            copies.alias("copies"),
        )

    def documents(self) -> DataFrame:
        """Return each input row once per time it is sampled, with its columns unchanged."""
        copies_col = temp_column_name(self._docs)
        with_copies = left_join_by_key(
            self._docs, self._copies.withColumnRenamed("copies", copies_col), ["source"]
        )
        return with_copies.withColumn(
            copies_col, explode(sequence(lit(1), copies_col))
        ).drop(copies_col)

    def in_order(self) -> DataFrame:
        """Return the `documents` with each sample's `epoch` and `position`, sorted by position.

        Rows that form one queue entry share their positions.
        """
        scheduled = left_join_by_key(self._docs, self.schedule, ["source"])
        return scheduled.filter(col("position").isNotNull()).orderBy("position")


def _with_targets(totals: DataFrame, size_limit: float, max_epochs: int) -> DataFrame:
    """Add each source's `target`: a common level times its weight, up to `max_epochs` of data."""
    capacity = col("source_size") * max_epochs
    weight = col("weight")
    # Water-filling: for each source, assume that all earlier ones are exhausted and the rest split
    # the remaining budget. The true level is the maximum over these cases.
    by_depletion = running_totals(
        totals.filter(weight.isNotNull()),
        [capacity / weight, "source"],
        {"supply": capacity, "weight": weight},
    )
    remaining_budget = size_limit - (col("running_supply") - capacity)
    remaining_weight = col("total_weight") - col("running_weight") + weight
    level = by_depletion.agg(F.max(remaining_budget / remaining_weight).alias("level"))
    target = least(capacity, coalesce(col("level") * weight, lit(0.0)))
    return with_constants(totals, level).select(*totals.columns, target.alias("target"))


def _build_schedule(
    sizes: DataFrame, totals: DataFrame, size_limit: float, max_epochs: int, seed: int
) -> DataFrame:
    size = col("size")
    entries = (
        sizes.filter(size > 0)
        .groupBy(*_ENTRY_COLUMNS)
        .agg(F.sum(size).alias("size"))
        .withColumn("epoch", explode(sequence(lit(1), lit(max_epochs))))
        .withColumn("lot", xxhash64(lit(seed), "epoch", *KEY))
    )
    queue_order = ["epoch", "lot", *KEY]
    queued = running_totals(entries, queue_order, {"queued": size}, by=["source"])
    weights = broadcast_if_small(
        totals.select("source", "weight").dropna(subset="weight")
    )
    with_finish_time = join_null_safe(queued, weights, ["source"]).select(
        *entries.columns, (col("running_queued") / col("weight")).alias("finish_time")
    )
    measures = {"size": size, "rows": lit(1)}
    scheduled = running_totals(
        with_finish_time, ["finish_time", "source", *queue_order], measures
    )
    within_budget = scheduled.filter(col("running_size") <= size_limit)
    return within_budget.select(
        *_ENTRY_COLUMNS, "epoch", col("running_rows").alias("position")
    )
