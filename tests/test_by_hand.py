"""Hand-computed expected results for ``tests.market``, derived independently of the code and SQL.

Each row is written as space-separated values, with a dash for null.
"""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from decimal import Decimal
from typing import NamedTuple

import pytest

from tests import market
from tests.support import write_tables
from tillroll.jobs import all_jobs


class ExpectedResult(NamedTuple):
    rows: list[str]
    columns: list[str]
    options: dict


def parse_expected(*rows: str, of: str = "*", **options: object) -> ExpectedResult:
    """Parse expected rows from ``;``-separated strings. A prefix such as ``2x`` repeats a row."""
    expanded_rows = []
    for row in "; ".join(rows).split("; "):
        expanded_rows += [row[3:]] * int(row[0]) if row[1:3] == "x " else [row]
    return ExpectedResult(sorted(expanded_rows), of.split(), options)


EXPECTED_REPORTS = {
    "items_purchased_by_status": parse_expected("FINISHED 4; REJECTED 5"),
    "avg_spend_by_status": parse_expected("FINISHED 4.5", statuses="FINISHED"),
    "recent_signups": parse_expected("2x u1; u2", of="user_id"),
    "top_brand_transactions_new_users": parse_expected(
        "b2 Acme Tea acme tea 2; - - - ITEM NOT FOUND 1", k=2
    ),
    "new_user_brand_leaders": parse_expected("acme plus 5 2; old mill 3.25 1"),
    "new_user_spend_inflation": parse_expected(
        "0100 3 5 34; 4011 1 1 4; - 1 3.25 3.25"
    ),
    "signup_cohort_spend": parse_expected(
        "2024-08-01 2024-09-01 1 1 1 5; 2024-02-01 2024-09-01 1 1 1 4",
        "2024-01-01 2024-08-01 1 1 1 3",
    ),
    "monthly_brand_leaders": parse_expected(
        "2024-08-01 bolt 2 1 -; 2024-08-01 old mill 2 2 -",
        "2024-09-01 acme plus 2 1 -; 2024-09-01 old mill 1 2 2",
        k=2000,
    ),
    "rankings_without_placeholders": parse_expected(
        "recent_month 1 0100 acme tea Acme 2; recent_month 2 - Old Mill rye - 1",
        "previous_month 1 0200 - Bolt 2; previous_month 2 200 old mill rye - 2",
        "previous_month 3 0100 ACME PLUS tea Acme 1",
        "new_users 1 0100 acme tea Acme 2; new_users 2 - Old Mill rye - 1",
    ),
}

EXPECTED_QUALITY = {
    "users_null_profile": parse_expected(
        "6 1 6 2",
        of="total_rows missing_user_id missing_active non_null_sign_up_source",
    ),
    "brands_null_profile": parse_expected(
        "6 1 1 2", of="total_rows missing_barcode missing_name non_null_category_code"
    ),
    "missing_values_by_account": parse_expected(
        "active 6 3 3 u1 2; created_date 0 0 0 - 0; last_login 2 1 0 u3 1; role 1 0 0 - 0",
        "sign_up_source 4 2 1 u1 2; state 2 1 0 u1 1",
    ),
    "category_code_null_rate": parse_expected("0.666667"),
    "receipts_completeness": parse_expected("6 4 1 1 0"),
    "missing_totals_by_status": parse_expected(
        "FINISHED 2 0 0 0; PENDING 1 1 1 0; REJECTED 1 0 0 0; FLAGGED 1 1 0 0; - 1 0 0 1"
    ),
    "items_missing_barcode": parse_expected("1"),
    "users_duplicate_rate": parse_expected("1 3 0.333333"),
    "user_duplicate_conflicts": parse_expected(
        "u1 2 2 last_login,state; u3 2 2 created_date,last_login,sign_up_source"
    ),
    "duplicate_barcodes": parse_expected("0100 2; 0200 2"),
    "duplicate_barcode_rows": parse_expected("b1; b2; 2x b3", of="brand_id"),
    "duplicate_receipt_scans": parse_expected("r3 2024-07-01 3 2 2 2"),
    "duplicate_uploads": parse_expected("users b.json a.json"),
    "orphan_user_ids": parse_expected("ghost; -"),
    "unmatched_barcodes": parse_expected("4011; -; 200; 777"),
    "unmatched_items": parse_expected("2x 4011; 2x 200; 777", of="barcode"),
    "relationship_profile": parse_expected(
        "users_receipts 3 2 0 6 1 1 2; receipts_items 4 1 0 11 1 1 3; brands_items 3 2 1 11 1 5 3"
    ),
    "spend_reconciliation": parse_expected("r2 4 4.25"),
    "count_reconciliation": parse_expected("r3 5 2"),
    "spend_reconciliation_whole_units": parse_expected(
        "r2 4 4.25 4 4 cents_only; r3 3 3 3 4 rounding_only; r4 3 3 3 4 rounding_only"
    ),
    "outlier_agreement": parse_expected("True True - 1"),
    "points_at_risk": parse_expected(
        "unrecognized_item 5 4 40 0.833333; totals_mismatch 2 2 25 0.333333",
        "unknown_user 2 1 5 0.333333; shared_barcode 3 2 30 0.5",
    ),
    "barcode_format_profile": parse_expected(
        "brands numeric 5 3; brands missing 1 0",
        "receipt_items numeric 10 5; receipt_items missing 1 0",
    ),
    "description_case_profile": parse_expected(
        "mixed 3; upper 1; lower 3; letterless 1"
    ),
    "price_difference_profile": parse_expected(
        "final_lower 2 -1 0.5; equal 5 0 0; final_higher 1 0.49 0.49",
        "item_missing 1 - -; both_missing 1 - -; final_missing 1 - -",
    ),
    "json_key_profile": parse_expected(
        "users _id object 1 True; users lastLogin object 1 True; users Role null 1 False",
        "brands barcode number 2 True; brands cpg object 2 True",
        "receipts _id object 1 True; receipts modifyDate object 1 True",
        "receipts totalSpent number 1 True; receipts totalSpent string 1 True",
        "receipts purchasedItemCount number 2 True; receipts rewardsReceiptItemList array 1 True",
        "receipt_items barcode string 1 True",
    ),
}

EXPECTED_CLEANSING = {
    "placeholder_barcodes": parse_expected(
        "3x 0100 catalogued; 2x 0200 catalogued; 2x 4011 placeholder; - missing",
        "2x 200 uncatalogued; 777 uncatalogued",
        of="barcode barcode_status",
        placeholders=4011,
    ),
    "detect_placeholder_barcodes": parse_expected(
        "4011 2 1 1 1 1; 0200 2 2 2 0 1", min_receipts=1
    ),
    "repair_barcode_formats": parse_expected("200 0200 2"),
    "recover_item_barcodes": parse_expected(
        "r1 4011 777 shopper; r2 - 200 description; - 4011 - none",
        of="receipt_id barcode recovered_barcode recovered_from",
    ),
    "barcode_correction_chains": parse_expected(
        "200 0200 2 catalogued; 777 0200 1 catalogued"
    ),
    "brand_labeling_worklist": parse_expected(
        "200 2 2 3 old mill rye 1; 777 1 1 - 42 2"
    ),
    "category_code_backfill": parse_expected(
        "b1 0100 Tea TEA False; b2 0100 Tea TEA True; 2x b3 0200 Soap - False",
        "b5 - - - False; b6 0900 Tea TEA False",
    ),
    "shared_barcode_owners": parse_expected(
        "0100 acme 1 1 misattributed; 0100 acme plus 2 4 owner"
    ),
    "consolidate_brands": parse_expected(
        "b1 0100 2; b3 0200 2; b5 - 1; b6 0900 1", of="brand_id barcode n_merged"
    ),
    "brand_entry_groups": parse_expected("b1 b1 3; b2 b1 3; b3 b1 3; b5 b5 1; b6 b6 1"),
    "brand_from_description": parse_expected(
        "3x 0100 acme plus catalogue; 2x 0200 bolt catalogue; - old mill description",
        "2x 200 old mill description; 2x 4011 - none; 777 - none",
        of="barcode resolved_brand brand_source",
    ),
    "clean_item_facts": parse_expected(
        "2x r1 0100 FINISHED 2024-08-31 b1; r1 4011 FINISHED 2024-08-31 -",
        "r2 0100 FINISHED 2024-02-29 b1; r2 - FINISHED 2024-02-29 -",
        "r3 200 REJECTED 2024-01-05 -; r3 0200 REJECTED 2024-01-05 b3",
        "r4 200 FLAGGED - -; r4 0200 FLAGGED - b3; r9 777 - - -; - 4011 - - -",
        of="receipt_id barcode rewards_receipt_status user_created brand_id",
    ),
    "remediate_warehouse": parse_expected(
        "users 6 2 1 0 3; brands 6 2 1 1 4; receipts 6 1 4 0 1; receipt_items 11 0 8 0 3"
    ),
}

EXPECTED_LOADING = {
    "normalize_brands": parse_expected(
        f"2x {market.LONG_BARCODE} c1 Cogs", of="barcode cpg_id cpg_ref"
    ),
    "normalize_receipts": parse_expected(
        "r7 2024-09-28 12.5 100; - - - 5",
        of="receipt_id modify_date total_spent purchased_item_count",
    ),
    "table_replace": parse_expected("2x r1; r2; r3; r4; -", of="receipt_id"),
    "table_append": parse_expected("3x u1; u2; 2x u3; -", of="user_id"),
}

EXPECTED_EXPLORATION = {
    "users_by_state_and_source": parse_expected(
        "WI - 1; - - 2; WI Email 1; IL Email 1; IL - 1"
    ),
    "account_activity": parse_expected(
        "2x u1 consumer 2 5; u2 staff 1 4; 2x u3 consumer 1 3"
    ),
    "new_user_spend_by_source": parse_expected("- 1 2 5; Email 1 1 4"),
    "latest_scan_by_user": parse_expected(
        "u1 2024-09-01 2024-09-01; u2 2024-09-15 2024-09-16; u3 2024-08-10 2024-07-01",
        "ghost 2024-08-31 2024-07-01; - - -",
    ),
    "top_spenders": parse_expected(
        "u1 5; u2 4; ghost 3", of="user_id total_spend", k=3
    ),
    "dormant_accounts": parse_expected("u2 2024-03-09"),
    "all_line_items": parse_expected(
        "3x r1; 2x r2; 2x r3; 2x r4; r9; -", of="receipt_id"
    ),
    "line_discounts": parse_expected("2x 0.5; 5x 0; -0.49; 3x -", of="discount"),
    "described_items_without_barcode": parse_expected("Old Mill rye", of="description"),
    "line_price_outliers": parse_expected("3.25", of="final_price"),
    "recent_month_items": parse_expected(
        "2x r1 0100; r1 4011; r2 0100; r2 -", of="receipt_id barcode"
    ),
    "items_with_brand_names": parse_expected(
        "3x 0100 Acme; 3x 0100 ACME Plus; 2x 0200 Bolt; 2x 4011 -; - -; 2x 200 -; 777 -",
        of="barcode brand_name",
    ),
    "items_without_receipt": parse_expected("r9 777; - 4011", of="receipt_id barcode"),
    "items_with_shared_barcode": parse_expected("3x 0100; 2x 0200", of="barcode"),
    "spend_by_status_and_category": parse_expected(
        "FINISHED Tea 3 5; FINISHED - 2 4.25; REJECTED - 1 1.5; REJECTED Soap 1 1.5",
        "FLAGGED - 1 1.5; FLAGGED Soap 1 1.5",
    ),
    "items_null_profile": parse_expected(
        "11 1 8 11",
        of="total_rows missing_barcode non_null_description missing_needs_review",
    ),
    "shopper_correction_counts": parse_expected("11 3 0 0"),
    "receipt_line_totals": parse_expected(
        "r1 5 3; r2 4.25 1; r3 3 2; r4 3 2; r9 - -; - - -"
    ),
    "barcode_reach": parse_expected(
        "0100 2 2; 4011 1 1; - 1 1; 200 2 1; 0200 2 0; 777 1 1"
    ),
    "average_price_by_barcode": parse_expected(
        "0100 1.84; 4011 1; - -; 200 1.5; 0200 1.5; 777 -"
    ),
    "category_code_pairs": parse_expected("Tea TEA; Tea -; Soap -; - -"),
    "item_list_elements": parse_expected("1 r7 1 object 1; 1 r7 2 number -"),
    "exported_makers": parse_expected("c1 Cogs 2"),
    "receipt_deliveries": parse_expected("1 day.json r7 1727567999999; 2 day.json - -"),
    "receipt_totals_as_written": parse_expected("1 12.5 100 12.50 1e2; 2 - 5 n/a 5.0"),
    "exported_login_times": parse_expected("1 u1 - 2024-09-28 23:59:59.999000"),
    "delivery_delays": parse_expected("3 1; - 1"),
    "previous_month_receipts": parse_expected("r3; r4", of="receipt_id"),
    "refused_receipts": parse_expected("r3; r4", of="receipt_id"),
    "processed_receipts_without_totals": parse_expected("r4", of="receipt_id"),
    "purchases_after_scan": parse_expected("r2", of="receipt_id"),
    "repeated_receipt_ids": parse_expected("r1 2"),
    "receipts_by_points": parse_expected(
        "r2 20; r1 10; r3 5; r4 5; r1 -; - -", of="receipt_id points_earned"
    ),
    "exact_outlier_thresholds": parse_expected(
        "total_spent 5 8.84; purchased_item_count 4 8.88"
    ),
    "monthly_scan_volume": parse_expected(
        "2024-09-01 3 9 2024-09-15; 2024-08-01 2 6 2024-08-31; - 1 9 -"
    ),
    "monthly_acceptance_rate": parse_expected(
        "2024-09-01 2 0 1; 2024-08-01 2 2 0; - 0 0 -"
    ),
    "average_bonus_by_reason": parse_expected("- 2.51"),
    "scan_delay_bands": parse_expected(
        "same_day 2 0; before_purchase 1 0; later 2 2; undated 1 0"
    ),
}

EXPECTED_RESULTS = (
    EXPECTED_REPORTS
    | EXPECTED_QUALITY
    | EXPECTED_CLEANSING
    | EXPECTED_LOADING
    | EXPECTED_EXPLORATION
)


def written(value: object) -> str:
    if isinstance(value, float | Decimal):
        return f"{float(value):g}"
    return "-" if value is None else str(value).removesuffix(" 00:00:00")


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Run the selected jobs concurrently, because one small job leaves most cores idle."""
    data_dir = write_tables(tmp_path_factory.mktemp("market"), **market.TABLES)
    jobs = all_jobs()

    def run_job(name: str) -> list[str]:
        result_df = jobs[name](
            spark.newSession(), data_dir, **EXPECTED_RESULTS[name].options
        )
        rows = result_df.select(*EXPECTED_RESULTS[name].columns).collect()
        return sorted(" ".join(map(written, row)) for row in rows)

    selected_tests = (
        test for test in request.session.items if test.module is request.module
    )
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        name: pool.submit(run_job, name)
        for name in (t.callspec.params["name"] for t in selected_tests)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_job_matches_hand_computed_result(results, name):
    assert results[name].result() == EXPECTED_RESULTS[name].rows
