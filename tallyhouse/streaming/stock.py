"""Streaming listing metrics per locality, computed from the advertisement CDC stream."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tallyhouse.functions.aggregates import alias_columns
from tallyhouse.functions.arithmetic import ratio
from tallyhouse.operators.joins import filter_by_keys
from tallyhouse.plans.adverts import (
    STORED_ADVERT_SCHEMA,
    to_initial_snapshot,
    drop_tombstones,
    get_latest_changes,
    filter_newer_changes,
)
from tallyhouse.sources.incremental import START_BATCH, KeyedTable
from tallyhouse.sources.scratch import temporarily
from tallyhouse.streaming.jobs import StreamJob, foreach_batch_writer


def locality_stock(
    changes: DataFrame, advertisement: DataFrame, flats: DataFrame, output: str
) -> StreamJob:
    """Maintain open and closed listing counts, mean open price and mean time on market per city.

    The first call writes the initial snapshot. Each batch then updates the totals incrementally
    by retracting each changed listing's old row and adding its new one. Stored rows include
    `city_id`, so only new listings are looked up in `flats`.
    """
    adverts_table = KeyedTable(
        changes.sparkSession,
        f"{output}/locality_stock_adverts",
        f"{STORED_ADVERT_SCHEMA}, city_id bigint",
        key=["id"],
        laid_out_by="id",
    )
    # Sum days as decimals so that retractions introduce no floating-point error.
    totals_table = KeyedTable(
        changes.sparkSession,
        f"{output}/locality_stock",
        "city_id bigint, open_advert bigint, removal_advert bigint, open_priced bigint, "
        "open_prices decimal(38,2), closed_days decimal(38,15)",
        key=["city_id"],
    )
    city_lookup = flats.select("id", "city_id")

    def update_totals(batch_id: int, previous: DataFrame) -> None:
        additions = adverts_table.upserted_in(batch_id).withColumn("sign", lit(1))
        measures = _signed_measures()
        retractions = previous.join(additions, "id", "left_semi").withColumn(
            "sign", lit(-1)
        )
        deltas = drop_tombstones(additions.unionByName(retractions)).select(
            "city_id", *alias_columns(measures)
        )
        totals_table.accumulate(deltas, batch_id, **dict.fromkeys(measures, F.sum))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with (
            temporarily(get_latest_changes(batch_df)) as latest,
            temporarily(
                adverts_table.read(before=batch_id, matching=latest.select("id"))
            ) as existing,
            temporarily(
                latest.select("id").join(existing, "id", "left_anti")
            ) as new_ids,
        ):
            advert_cities = existing.select(city_lookup.columns).union(
                filter_by_keys(city_lookup, new_ids, along="id")
            )
            adverts_table.upsert(
                filter_newer_changes(latest, existing).join(advert_cities, "id"),
                batch_id,
            )
            update_totals(batch_id, existing)

    def read_metrics() -> DataFrame:
        nonempty_cities = totals_table.read().filter(
            col("open_advert") + col("removal_advert") > 0
        )
        return nonempty_cities.select(
            "city_id",
            "open_advert",
            "removal_advert",
            ratio("open_prices", "open_priced").alias("avg_open_price"),
            ratio("closed_days", "removal_advert").alias("avg_days_exposition"),
        )

    adverts_table.upsert(
        to_initial_snapshot(advertisement).join(city_lookup, "id"), START_BATCH
    )
    update_totals(START_BATCH, adverts_table.read(before=START_BATCH))
    return StreamJob(
        [foreach_batch_writer(totals_table, changes, process_batch)], read_metrics
    )


def _signed_measures() -> dict[str, Column]:
    days_on_market = col("days_exposition")
    open_price = when(days_on_market.isNull(), col("last_price"))
    measures = {
        "open_advert": days_on_market.isNull().cast("int"),
        "removal_advert": days_on_market.isNotNull().cast("int"),
        "open_priced": open_price.isNotNull().cast("int"),
        "open_prices": open_price,
        "closed_days": days_on_market.cast("decimal(38,15)"),
    }
    return {
        name: when(col("sign") > 0, expr).otherwise(-expr)
        for name, expr in measures.items()
    }
