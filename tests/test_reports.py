"""Tests for the business reports and their options against hand-computed results."""

from decimal import Decimal

import pytest

from tests.support import assert_rows_equal, physical_plan, write_tables
from tillroll.plans.quality.outliers import item_count_outliers, spend_outliers
from tillroll.plans.reports.new_users import (
    new_user_receipts,
    top_brand_spend_new_users,
)
from tillroll.plans.reports.statuses import avg_spend_by_status
from tillroll.plans.reports.top_barcodes import (
    brand_rank_change,
    top_brands_previous_month,
    top_brands_recent_month,
)


def _make_rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    """Write a small test dataset and return its directory.

    u1 is duplicated, u2 signed up exactly at the cutoff, and two brands share a barcode.
    """
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        users=_make_rows(
            "user_id created_date",
            ("u1", "2021-08-31 12:00:00"),
            ("u1", "2021-08-31 12:00:00"),
            ("u2", "2021-02-28 12:00:00"),
            ("u3", "2021-02-28 11:59:59.999"),
        ),
        brands=_make_rows(
            "brand_id barcode name category",
            ("b1", "0100", "Acme", "Snacks"),
            ("b2", "0100", "Zest", "Baking"),
            ("b3", "0200", "Bolt", None),
        ),
        receipts=_make_rows(
            "receipt_id user_id date_scanned rewards_receipt_status total_spent",
            ("r1", "u1", "2021-09-01", "FINISHED", "12.51"),
            ("r2", "u2", "2021-08-31", "REJECTED", "16.00"),
            ("r3", "u3", "2021-08-01", "FINISHED", "0.80"),
            ("r4", "u3", "2021-07-31", "PENDING", None),
        ),
        receipt_items=_make_rows(
            "receipt_id barcode description final_price",
            ("r1", "0100", "ACME CHIPS", "5.00"),
            ("r1", "0100", "acme chips", "5.00"),
            ("r1", None, "loose", "2.50"),
            ("r2", "0200", "Bolt Cable", "15.00"),
            ("r2", None, None, None),
            ("r3", "0200", None, "0.80"),
            ("r4", "4011", None, None),
        ),
    )


def test_labels_are_aggregated_independently_and_null_barcode_ranks_last(spark, shop):
    assert [tuple(row) for row in top_brands_recent_month(spark, shop).collect()] == [
        ("0100", "acme chips", "Zest", "Snacks", 1),
        (None, "loose", None, None, 1),
    ]


@pytest.mark.parametrize(
    ("include_end", "expected"),
    [(True, [("0200", 2), (None, 2), ("0100", 1)]), (False, [("0200", 2), (None, 1)])],
)
def test_previous_month_end_bound_can_be_exclusive(spark, shop, include_end, expected):
    ranking = top_brands_previous_month(spark, shop, include_end=include_end).collect()
    assert [(row.barcode, row.receipts_scanned) for row in ranking] == expected


def test_rank_change_handles_null_and_newly_ranked_barcodes(spark, shop):
    expected = [("0100", 1, 1, None, None, None), (None, 1, 2, 1, 2, 0)]
    assert_rows_equal(brand_rank_change(spark, shop), expected)


@pytest.mark.parametrize(
    ("dedupe", "receipt_ids", "winner"),
    [
        (False, ["r1", "r1", "r2"], ("b2", "Zest", "acme chips", 40)),
        (True, ["r1", "r2"], ("b3", "Bolt", "Bolt Cable", 15)),
    ],
)
def test_duplicates_inflate_spend_unless_deduplicated(
    spark, shop, dedupe, receipt_ids, winner
):
    assert_rows_equal(
        new_user_receipts(spark, shop, dedupe=dedupe).select("receipt_id"),
        zip(receipt_ids),
    )
    assert_rows_equal(top_brand_spend_new_users(spark, shop, dedupe=dedupe), [winner])


def test_avg_spend_supports_custom_statuses(spark, shop):
    result_df = avg_spend_by_status(spark, shop, statuses=["FINISHED", "PENDING"])
    assert_rows_equal(result_df, [("FINISHED", Decimal("6.66")), ("PENDING", None)])


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (item_count_outliers, "purchased_item_count"),
        (spend_outliers, "total_spent"),
    ],
)
def test_outliers_are_sorted_descending_and_threshold_is_pushed_down(
    spark, sample_dir, job, column
):
    result_df = job(spark, sample_dir)
    assert f"GreaterThan({column}" in physical_plan(result_df)
    values = [row[column] for row in result_df.collect()]
    assert values and values == sorted(values, reverse=True)
