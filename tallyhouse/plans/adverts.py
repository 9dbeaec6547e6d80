"""Change data capture (CDC) merges and price history for advertisements."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from tallyhouse.functions.arithmetic import ratio
from tallyhouse.operators.ordering import with_sequence_columns
from tallyhouse.sources.incremental import START_BATCH, KeyedTable
from tallyhouse.sources.schemas import ddl
from tallyhouse.sources.scratch import materialize, temporarily

STORED_ADVERT_SCHEMA = f"{ddl('advertisement')}, change_id bigint, is_deleted int"


class AdvertTable:
    """A persisted table holding the current state of each advertisement.

    Each row records its last applied `change_id`, and deleted listings are kept as tombstones.
    Changes can therefore be replayed or arrive out of order: a stale change never overwrites a
    newer row or restores a deleted listing.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(
            spark, path, STORED_ADVERT_SCHEMA, key=["id"], laid_out_by="id"
        )

    def start_from(self, adverts_df: DataFrame) -> None:
        """Write the initial snapshot unless the table is already initialized."""
        self._table.upsert(to_initial_snapshot(adverts_df), START_BATCH)

    def merge(self, changes_df: DataFrame) -> None:
        """Upsert each listing's latest change unless it is stale or already applied.

        Nothing is written if there are no new changes.
        """
        with temporarily(get_latest_changes(changes_df)) as latest_df:
            stored_df = self._table.read(matching=latest_df.select("id"))
            with temporarily(filter_newer_changes(latest_df, stored_df)) as updates_df:
                if not updates_df.isEmpty():
                    self._table.upsert(updates_df, self._table.next_batch())

    def merge_log(self, changes_df: DataFrame, batches: int) -> None:
        """Merge a large change log in equal `change_id` ranges, committing each one separately."""
        min_id, max_id = changes_df.agg(F.min("change_id"), F.max("change_id")).first()
        if min_id is None:
            return
        step = (max_id - min_id) // batches + 1
        for start in range(min_id, max_id + 1, step):
            self.merge(
                changes_df.filter(
                    col("change_id").between(start, min(start + step - 1, max_id))
                )
            )

    def read(self) -> DataFrame:
        """Return the current advertisements with their last `change_id`, null if never changed."""
        return drop_tombstones(self._table.read())


def to_initial_snapshot(adverts_df: DataFrame) -> DataFrame:
    """Add the initial CDC columns: a null `change_id` and `is_deleted` set to 0."""
    cdc_defaults = {"change_id": lit(None).cast("bigint"), "is_deleted": lit(0)}
    return adverts_df.withColumns(cdc_defaults)


def get_latest_changes(changes_df: DataFrame) -> DataFrame:
    """Return the change with the highest `change_id` for each listing."""
    # Spark keeps only the top row per listing in each task before the shuffle.
    row_number = F.row_number().over(
        Window.partitionBy("id").orderBy(desc("change_id"))
    )
    return changes_df.withColumn("age", row_number).filter(col("age") == 1).drop("age")


def filter_newer_changes(changes_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Keep changes that are newer than the listing's stored row or have no stored row."""
    applied_df = stored_df.select("id", col("change_id").alias("applied"))
    is_newer = col("applied").isNull() | (col("change_id") > col("applied"))
    return changes_df.join(applied_df, "id", "left").filter(is_newer).drop("applied")


def drop_tombstones(stored_df: DataFrame) -> DataFrame:
    """Filter out tombstones and drop the `is_deleted` column."""
    return stored_df.filter(col("is_deleted") != 1).drop("is_deleted")


def price_history(adverts_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of asking prices, with each version bounded by change IDs.

    A new version starts whenever a listing's price differs from its last known price. Deletions
    and rows with a null price neither open nor close a version.
    """
    price = col("last_price")
    prices_df = (
        changes_df.filter(col("is_deleted") != 1)
        .select("id", "change_id", "changed_at", price)
        .unionByName(adverts_df.select("id", price), allowMissingColumns=True)
        .filter(price.isNotNull())
    )
    # The snapshot row has a null change ID, so it sorts first. A duplicate change repeats the
    # previous price and is filtered out.
    order_cols = ["change_id", "last_price"]
    versions_df = materialize(
        with_sequence_columns(prices_df, ["id"], order_cols)
        .filter(~price.eqNullSafe(col("previous.last_price")))
        .select(prices_df.columns)
    )
    return with_sequence_columns(versions_df, ["id"], order_cols).select(
        "id",
        col("position").alias("version_no"),
        price,
        col("change_id").alias("from_change_id"),
        col("changed_at").alias("valid_from"),
        col("following.change_id").alias("to_change_id"),
        ratio(price, "previous.last_price").alias("price_ratio"),
    )
