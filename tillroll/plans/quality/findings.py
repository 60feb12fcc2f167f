"""Receipt-level validation rules shared by the audits and the review queue."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillroll.functions.numbers import differs
from tillroll.operators.joins import salted_join, with_match_flag


def receipt_findings(
    receipts: DataFrame,
    items: DataFrame,
    users: DataFrame,
    keep: Sequence[str] = (),
    item_aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Return the ids, totals, ``keep`` columns and data quality flags for each row of ``receipts``.

    ``item_spend`` and ``item_count`` are sums over the receipt's line items, and ``item_aggregates``
    are computed in the same pass; all are null for a receipt without items. The three flags are
    never null. ``spend_mismatch`` and ``count_mismatch`` are false if either side is null, and
    ``unknown_user`` is true for a null or unmatched user id.
    """
    headers = receipts.select(
        "receipt_id", "user_id", "total_spent", "purchased_item_count", *keep
    )
    item_totals = items.groupBy("receipt_id").agg(
        F.sum("final_price").alias("item_spend"),
        F.sum("quantity_purchased").alias("item_count"),
        *item_aggregates,
    )
    with_user_flag = with_match_flag(headers, users, "user_id", "known_user")
    with_totals = salted_join(
        with_user_flag, item_totals, "receipt_id", "left", keys_from=headers
    )
    flags = {
        "spend_mismatch": differs("total_spent", "item_spend"),
        "count_mismatch": differs("purchased_item_count", "item_count"),
        "unknown_user": ~col("known_user"),
    }
    return with_totals.withColumns(flags).drop("known_user")
