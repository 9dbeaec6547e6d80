"""Incremental Parquet tables for restartable batch loads and streams.

Batch IDs are consecutive from 0, after an optional initial snapshot. Each batch is committed
atomically as a `batch=<id>` directory, and rewriting a committed batch is a no-op. A job that
reads its tables as they were `before` a batch can therefore safely replay it after a restart.

Every 8 batches are also compacted into one directory under `_merged`, every 8 of those into the
next tier, and so on. The range of batches in one directory is called a run. After n batches, a
read opens about log n directories and each row has been rewritten about log n times.
Concurrent writers to the same table are not supported.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import groupby
from math import inf

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number, xxhash64

from tallyhouse.operators.joins import join_null_safe, filter_by_keys
from tallyhouse.sources import files
from tallyhouse.sources.scratch import temporarily

START_BATCH = -1

_TIERS = 8
# Parquet skips data at page level, so small pages reduce the data scanned by small key lookups.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "500"}


class _BatchedTable:
    """Base class for batch storage and compaction. Files are sorted by `laid_out_by`, if set."""

    merge_every = 8

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        laid_out_by: str | None = None,
    ) -> None:
        self._spark = spark
        self.path = path
        self._laid_out_by = laid_out_by
        self._empty = spark.createDataFrame([], f"{schema}, batch bigint").limit(0)

    def next_batch(self) -> int:
        """Return the next expected batch ID."""
        return max((run.stop for run in self._runs()), default=0)

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return any(batch_id in run for run in self._runs())

    def _add(self, rows: DataFrame, batch_id: int) -> None:
        if not self.has(batch_id):
            if batch_id not in (START_BATCH, self.next_batch()):
                raise ValueError(
                    f"{self.path} lacks the batches before batch {batch_id}"
                )
            self._store(rows, range(batch_id, batch_id + 1))
        while runs_to_compact := self._due_for_merging():
            rows = self._condensed(self._read(runs_to_compact))
            if self._laid_out_by:
                rows = rows.repartitionByRange(
                    self._laid_out_by, xxhash64(*rows.columns)
                )
            self._store(rows, range(runs_to_compact[0].start, runs_to_compact[-1].stop))

    def _condensed(self, rows: DataFrame) -> DataFrame:
        return rows

    def _due_for_merging(self) -> list[range]:
        for size, tier_runs in groupby(
            (run for run in self._runs() if run.start >= 0), len
        ):
            candidates = list(tier_runs)[: self.merge_every]
            if len(candidates) == self.merge_every and size < self.merge_every**_TIERS:
                return candidates
        return []

    def _runs(self, before: float = inf) -> list[range]:
        """Return the fewest runs covering batch IDs below `before`, without listing directories."""
        runs, start = [], 0
        if before > START_BATCH and self._is_stored(
            initial_run := range(START_BATCH, 0)
        ):
            runs.append(initial_run)
        for size in (self.merge_every**tier for tier in range(_TIERS, -1, -1)):
            while start + size <= before and self._is_stored(
                run := range(start, start + size)
            ):
                runs.append(run)
                start = run.stop
        return runs

    def _parent(self, size: int) -> str:
        return self.path if size == 1 else f"{self.path}/_merged/{size}"

    def _is_stored(self, run: range) -> bool:
        return files.exists(self._spark, f"{self._parent(len(run))}/batch={run[-1]}")

    def _store(self, rows: DataFrame, run: range) -> None:
        schema = self._empty.drop("batch").schema
        rows = rows.select(schema.names).to(schema)
        if self._laid_out_by:
            rows = rows.sortWithinPartitions(self._laid_out_by)
        files.publish(
            rows, self._parent(len(run)), f"batch={run[-1]}", **_SMALL_PAGE_OPTIONS
        )

    def _read(self, runs: Sequence[range]) -> DataFrame:
        """Read the given runs, with each row's `batch` set to the last batch ID of its run."""
        tier_dfs = [
            self._spark.read.schema(self._empty.schema)
            .option("basePath", self._parent(size))
            .parquet(*(f"{self._parent(size)}/batch={run[-1]}" for run in tier_runs))
            for size, tier_runs in groupby(runs, len)
        ]
        return reduce(DataFrame.union, tier_dfs) if tier_dfs else self._empty

    def _thinned(self, rows: DataFrame, keys: DataFrame) -> DataFrame:
        pruning_col = self._laid_out_by if self._laid_out_by in keys.columns else None
        return filter_by_keys(rows, keys, pruning_col)


class AppendTable(_BatchedTable):
    """An append-only table that any Parquet reader can read."""

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append `rows` as the given batch, unless it is already committed."""
        self._add(rows, batch_id)

    def appended_in(self, batch_id: int) -> DataFrame:
        """Return the rows appended by a committed batch."""
        return self._read([range(batch_id, batch_id + 1)]).drop("batch")

    def read(self, before: float = inf, matching: DataFrame | None = None) -> DataFrame:
        """Read all rows, or only those from batch IDs below `before`.

        `matching` is a materialized DataFrame of join keys. If given, only matching rows are kept.
        """
        runs = self._runs(before)
        rows = self._read(runs).drop("batch")
        return rows if matching is None or not runs else self._thinned(rows, matching)


class KeyedTable(_BatchedTable):
    """A merge-on-read table with one current row per key. Each batch stores only changed rows."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        laid_out_by: str | None = None,
    ) -> None:
        super().__init__(spark, path, f"{schema}, _deleted boolean", laid_out_by)
        self._key = list(key)

    def upsert(
        self, rows: DataFrame, batch_id: int, delete_where: Column | None = None
    ) -> None:
        """Upsert `rows`, which must be unique by key, unless the batch is already committed."""
        is_deleted = lit(False) if delete_where is None else delete_where
        self._add(rows.withColumn("_deleted", is_deleted), batch_id)

    def accumulate(
        self, rows: DataFrame, batch_id: int, **aggs: Callable[[str], Column]
    ) -> None:
        """Aggregate `rows` by key and merge into the table, unless the batch is already committed.

        `aggs` maps each column to an aggregate function that can be reapplied to its own partial
        results, such as sum or max.
        """
        agg_exprs = [agg_func(name).alias(name) for name, agg_func in aggs.items()]
        batch_totals = rows.groupBy(*self._key).agg(*agg_exprs)
        if not self._runs() or self.has(batch_id):
            self.upsert(batch_totals, batch_id)
            return
        with temporarily(batch_totals) as batch_totals:
            combined = batch_totals.unionByName(
                self.read(matching=batch_totals.select(self._key))
            )
            self.upsert(combined.groupBy(*self._key).agg(*agg_exprs), batch_id)

    def upserted_in(self, batch_id: int) -> DataFrame:
        """Return the rows inserted or updated by a committed batch."""
        return _drop_tombstones(self._read([range(batch_id, batch_id + 1)]))

    def read(
        self,
        before: float = inf,
        matching: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding batch `before`.

        Both filters are applied before deduplicating to the latest version. `matching` is a
        materialized DataFrame with some of the key columns; only matching rows are kept. `where`
        must be monotonic: once true for a key, it must hold for all later versions of that key.
        """
        runs = self._runs(before)
        base = self._read(runs[:1])
        deltas = self._read(runs[1:])
        if where is not None:
            base = base.filter(where)
            deltas = deltas.filter(where)
        if matching is not None and runs:
            rows = self._thinned(base.union(deltas), matching)
            return _drop_tombstones(self._condensed(rows) if runs[1:] else rows)
        # The anti join avoids shuffling the large base as long as the deltas are small.
        unchanged = join_null_safe(
            base, deltas.select(self._key), self._key, "left_anti"
        )
        return _drop_tombstones(unchanged.union(self._condensed(deltas)))

    def _parent(self, size: int) -> str:
        return f"{self.path}/changes" if size == 1 else super()._parent(size)

    def _condensed(self, rows: DataFrame) -> DataFrame:
        row_num = row_number().over(
            Window.partitionBy(*self._key).orderBy(desc("batch"))
        )
        return rows.withColumn("_age", row_num).filter(col("_age") == 1).drop("_age")


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(~col("_deleted")).drop("_deleted", "batch")
