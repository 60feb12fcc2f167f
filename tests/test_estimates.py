"""Tests that approximate jobs stay within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from tests.support import assert_rows_equal, connect_duckdb, physical_plan, read_rows
from tillroll.model import TABLES
from tillroll.plans.quality.outliers import MEASURES, approx_outlier_thresholds
from tillroll.plans.quality.value_profiles import approx_column_profile
from tillroll.plans.reports.reach import approx_monthly_barcode_receipts


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_column_profile(spark, data_dir):
    profile = {
        row[:2]: row[2:] for row in approx_column_profile(spark, data_dir).collect()
    }
    assert len(profile) == 43
    connection = connect_duckdb(data_dir)
    for table in TABLES:
        for column in table.columns:
            query = f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM {table.name}"
            ((n_rows, n_non_null, n_distinct),) = connection.sql(query).fetchall()
            expected = (
                n_rows,
                n_rows - n_non_null,
                pytest.approx(n_distinct, rel=0.03),
            )
            assert profile[table.name, column] == expected


def test_monthly_barcode_receipts(spark, data_dir):
    connection = connect_duckdb(data_dir)
    exact_rows = connection.sql(
        """SELECT date_trunc('month', date_scanned)::DATE, barcode,
                  count(DISTINCT receipt_id), count(DISTINCT user_id)
           FROM receipt_items JOIN receipts USING (receipt_id)
           WHERE date_scanned IS NOT NULL GROUP BY ALL"""
    ).fetchall()
    rows = approx_monthly_barcode_receipts(spark, data_dir).collect()
    assert len(rows) == len(exact_rows)
    estimates = {row[:2]: row[2:] for row in rows}
    for row in exact_rows:
        assert estimates[row[:2]] == pytest.approx(row[2:], rel=0.03)


@pytest.mark.parametrize(("n_users", "is_reduced_first"), [(2, False), (40, True)])
def test_reach_counts_ignore_duplicates_and_nulls(
    spark, make_data, n_users, is_reduced_first
):
    scans = [("r1", f"u{n}", "2024-03-05") for n in range(n_users)] * 2
    scans += [
        ("r1", None, "2024-04-01"),
        ("r2", "u0", "2024-03-31"),
        ("r3", "u0", None),
    ]
    scans += [(None, "u0", "2024-03-05"), ("", "", "2024-05-01")]
    items = [("r1", "7"), ("r1", "7"), ("r2", "7"), ("r2", None), ("r3", "8")]
    items += [(None, "9"), ("", "")]
    data_dir = make_data(
        receipts=[
            dict(zip(("receipt_id", "user_id", "date_scanned"), row)) for row in scans
        ],
        receipt_items=[dict(zip(("receipt_id", "barcode"), row)) for row in items],
    )
    reach_df = approx_monthly_barcode_receipts(spark, data_dir)
    assert ("hll_union_agg" in physical_plan(reach_df)) == is_reduced_first
    assert_rows_equal(
        [(row.scan_month.month, *row[1:]) for row in reach_df.collect()],
        [(3, "7", 2, n_users), (3, None, 1, 1), (4, "7", 1, 0), (5, "", 1, 1)],
    )


def test_outlier_thresholds(spark, data_dir):
    values = defaultdict(list)
    for receipt in read_rows(data_dir, "receipts"):
        scan_date = receipt["date_scanned"]
        for period in ["all", f"{scan_date:%Y-%m}"] if scan_date else ["all"]:
            for measure in MEASURES:
                if receipt[measure] is not None:
                    values[period, measure].append(receipt[measure])

    rows = approx_outlier_thresholds(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(values)
    for period, measure, n, threshold, n_above in rows:
        ordered = sorted(values[period, measure])
        n_below = bisect_left(ordered, threshold)
        n_at_or_below = bisect_right(ordered, threshold)
        assert (n, n_above) == (len(ordered), len(ordered) - n_at_or_below)
        assert n_below < n_at_or_below
        assert n_at_or_below >= 0.9895 * n - 1 and n_below <= 0.9905 * n + 1
