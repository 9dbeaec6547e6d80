"""Per-buyer totals, updated incrementally from new input files."""

from collections.abc import Sequence
from datetime import datetime
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tallyhouse.functions.arithmetic import as_double
from tallyhouse.monetisation.purchases import buyer_totals, filter_paid_purchases
from tallyhouse.operators.reshaping import stack
from tallyhouse.operators.summaries import mean_interval_days
from tallyhouse.sources.incremental import AppendTable, KeyedTable
from tallyhouse.sources.schemas import ddl
from tallyhouse.sources.tables import read_table

_SCHEMA = (
    "id bigint, count_buy bigint, sum_buy decimal(38,2), count_dated bigint, "
    "first_day date, last_day date"
)
_PLAN_SCHEMA = "file string, number bigint, after timestamp_ntz, through timestamp_ntz"


class BuyerTotals:
    """A persisted table of per-buyer totals over all purchase files processed so far.

    A refresh first records the files and load time range of each new batch, then merges the
    pending batches. Every row is counted exactly once, even if a load spans several deliveries or
    arrives out of order. As with a streaming file source, input files must not change or move.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._table = KeyedTable(spark, path, _SCHEMA, key=["id"], laid_out_by="id")
        self._plans = AppendTable(spark, f"{path}/plans", _PLAN_SCHEMA)

    def loaded_through(self) -> datetime | None:
        """Return the latest load timestamp with any rows included in the totals."""
        applied_df = self._plans.read().filter(col("number") < self._table.next_batch())
        return applied_df.agg(F.max("through")).first()[0]

    def refresh(self, folder: str, cutoffs: Sequence[datetime] = ()) -> None:
        """Merge new purchases in batches: those loaded before each cutoff, then the remainder."""
        self._apply_plans()
        self._plan(read_table(self._spark, folder, "purchases").inputFiles(), cutoffs)
        self._apply_plans()

    def read(self) -> DataFrame:
        """Return each buyer's purchase count, spend, date range and mean days between purchases."""
        return self._table.read().select(
            "id",
            "count_buy",
            as_double("sum_buy"),
            "first_day",
            "last_day",
            mean_interval_days("first_day", "last_day", "count_dated").alias(
                "avg_count_day"
            ),
        )

    def _plan(self, input_files: Sequence[str], cutoffs: Sequence[datetime]) -> None:
        files_df = self._spark.createDataFrame(
            pa.table({"file": pa.array(input_files, pa.string())})
        )
        files_df = files_df.join(self._plans.read(), "file", "left_anti")
        loaded_at = col("loaded_at")
        end_exprs = [
            F.max(when(loaded_at < _timestamp_literal(cutoff), loaded_at))
            for cutoff in cutoffs
        ]
        end_times = sorted(
            set(self._purchases(files_df).agg(*end_exprs, F.max(loaded_at)).first())
            - {None}
        )
        intervals = enumerate(
            zip([None, *end_times], end_times), start=self._table.next_batch()
        )
        batches = {
            batch_id: {
                "after": _timestamp_literal(start),
                "through": _timestamp_literal(end),
            }
            for batch_id, (start, end) in intervals
        }
        if batches:
            self._plans.append(
                stack(files_df, "number", batches, ["file"]), self._plans.next_batch()
            )

    def _apply_plans(self) -> None:
        pending_df = self._plans.read().filter(
            col("number") >= self._table.next_batch()
        )
        for batch_id, start, end in sorted(
            pending_df.drop("file").distinct().collect()
        ):
            in_batch = col("loaded_at") <= _timestamp_literal(end)
            if start:
                in_batch &= col("loaded_at") > _timestamp_literal(start)
            purchases_df = self._purchases(pending_df.filter(col("number") == batch_id))
            self._table.accumulate(
                buyer_totals(purchases_df.filter(in_batch)),
                batch_id,
                count_buy=F.sum,
                sum_buy=F.sum,
                count_dated=F.sum,
                first_day=F.min,
                last_day=F.max,
            )

    def _purchases(self, files_df: DataFrame) -> DataFrame:
        paths = [unquote(row.file) for row in files_df.select("file").collect()]
        return filter_paid_purchases(
            self._spark.read.schema(ddl("purchases")).parquet(*paths), "id"
        )


def _timestamp_literal(value: datetime | None) -> Column:
    # Cast from a string: a datetime literal would be shifted by the Python and session time zones.
    return lit(value and value.isoformat()).cast("timestamp_ntz")
