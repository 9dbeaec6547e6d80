"""Purchase filters and per-buyer aggregates shared by the game analyses.

A *buyer* has a purchase with a positive amount. A *payer* has bought game currency for real
money. Neither implies the other. Rows are not deduplicated, since a redelivered row is
indistinguishable from a repeat purchase.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyhouse.functions.conditions import all_not_null
from tallyhouse.operators.summaries import mean_event_gap

# Rows that match on these columns are potential duplicates.
PURCHASE_COLUMNS = ("id", "item_code", "amount", "date")
# Minimum purchase count for a regular buyer.
MIN_REGULAR_PURCHASES = 25
# Regular buyer tiers, ordered from the shortest to the longest mean gap between purchases.
FREQUENCY_TIERS = ("high", "moderate", "low")
# Maximum amount of a micro purchase (inclusive).
MICRO_AMOUNT = 1


def filter_paid_purchases(purchases: DataFrame, *required_cols: str) -> DataFrame:
    """Return purchases with a positive amount and no nulls in `required_cols`."""
    return purchases.filter((col("amount") > 0) & all_not_null(*required_cols))


def buyer_totals(paid_purchases: DataFrame) -> DataFrame:
    """Aggregate paid purchases to one row per `id`.

    Returns `count_buy`, `sum_buy`, `count_dated`, `first_day`, `last_day` and `avg_count_day`.
    Join to players after this step to avoid skew from high-volume accounts.
    """
    aggregates = {"count_buy": count("*"), "sum_buy": F.sum("amount")}
    return mean_event_gap(paid_purchases, "id", "date", aggregates)
