"""Validate raw purchases, load them into a monthly ledger and quarantine rejected rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tallyhouse.functions.conditions import all_not_null
from tallyhouse.functions.dates import truncate_date
from tallyhouse.monetisation.purchases import PURCHASE_COLUMNS
from tallyhouse.operators.ordering import with_sequence_columns
from tallyhouse.sources.files import publish


def classify_purchases(purchases_df: DataFrame) -> DataFrame:
    """Add a `status` column using the first matching rule.

    - `repeat`: a duplicate other than the earliest-loaded copy of the purchase.
    - `incomplete`: a required column is null.
    - `not_positive`: the amount is zero or negative.
    - `accepted`: all other rows.
    """
    status = (
        when(col("position") > 1, "repeat")
        .when(~all_not_null(*PURCHASE_COLUMNS), "incomplete")
        .when(col("amount") <= 0, "not_positive")
        .otherwise("accepted")
    )
    ranked_df = with_sequence_columns(
        purchases_df, by=PURCHASE_COLUMNS, order=["loaded_at"]
    )
    return ranked_df.select(*purchases_df.columns, status.alias("status"))


def load_ledger(purchases_df: DataFrame, output: str) -> DataFrame:
    """Write all purchases and return the written row count and total amount by month and status.

    Accepted rows go to `purchase_books/book=ledger` and rejected rows to
    `purchase_books/book=quarantine`, both partitioned by `month_start`. They are written in one
    pass and published together, so they always reconcile to the same input.
    """
    book = when(col("status") == "accepted", "ledger").otherwise("quarantine")
    partition_cols = {"book": book, "month_start": truncate_date("month", "date")}
    # Rebalance to avoid small files. Unlike repartition, it still splits a large month over tasks.
    classified_df = (
        classify_purchases(purchases_df)
        .withColumns(partition_cols)
        .hint("rebalance", *partition_cols)
    )
    return (
        publish(classified_df, output, "purchase_books", list(partition_cols))
        .groupBy("month_start", "status")
        .agg(
            count("*").alias("row_count"),
            F.sum("amount").cast("double").alias("sum_amount"),
        )
    )
