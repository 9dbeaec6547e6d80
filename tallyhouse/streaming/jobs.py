"""Helpers for running streaming queries that write to incremental tables.

No job sets a watermark, because late data must never be dropped. Spark replays an unfinished
micro-batch from its checkpoint with the same batch ID, and table writes are idempotent per ID.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.sources import files
from tallyhouse.sources.incremental import AppendTable, KeyedTable


@dataclass(frozen=True)
class StreamJob:
    """Configured stream writers and a callable that reads their current output."""

    writers: Sequence[DataStreamWriter]
    result: Callable[[], DataFrame]

    def start(self, **trigger) -> list[StreamingQuery]:
        """Start the streams with a trigger, such as `processingTime="1 minute"`."""
        return [writer.trigger(**trigger).start() for writer in self.writers]

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run, stop, and return the result."""
        queries = self.start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()


def checkpointed_writer(stream: DataFrame, path: str) -> DataStreamWriter:
    """Return a stream writer that checkpoints inside the target table's directory, `path`."""
    return stream.writeStream.option("checkpointLocation", f"{path}/_checkpoint")


def foreach_batch_writer(
    table: AppendTable | KeyedTable,
    stream: DataFrame,
    batch_func: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Return a writer that calls `batch_func(batch_df, batch_id)` to update `table`."""
    has_checkpoint = files.exists(stream.sparkSession, f"{table.path}/_checkpoint")
    if not has_checkpoint and table.next_batch() > 0:
        # Batch IDs would restart at 0, and new batches would be skipped as already committed.
        raise RuntimeError(
            f"{table.path} has lost its checkpoint; start over in a new folder"
        )
    return checkpointed_writer(stream, table.path).foreachBatch(batch_func)


def upsert_totals(totals: DataFrame, key: Sequence[str], path: str) -> StreamJob:
    """Upsert the changed rows of a streaming aggregation into a table at `path`."""
    # Ignore nullability: a count is non-nullable here, but nullable when read back from Parquet.
    schema = ", ".join(f"{name} {dtype}" for name, dtype in totals.dtypes)
    table = KeyedTable(totals.sparkSession, path, schema, key)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # Spark commits aggregation state only when the rows are consumed, even on a replay.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, batch_id)

    return StreamJob(
        [foreach_batch_writer(table, totals, upsert_batch).outputMode("update")],
        table.read,
    )
