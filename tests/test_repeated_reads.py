"""Tests that remediation reuses intermediate results and handles edge-case rows correctly."""

from unittest import mock

import pytest

from tests import market
from tests.support import assert_matches_sql, assert_rows_equal, tables_read
from tillroll.model import STATUS_COLUMN, TABLES
from tillroll.plans.cleansing.catalogue import find_catalogue_additions
from tillroll.plans.cleansing.item_brands import get_dictionary_names
from tillroll.plans.cleansing.remediation import remediate_warehouse
from tillroll.plans.quality import audits
from tillroll.session import session_settings
from tillroll.sizing import estimate_size_bytes
from tillroll.sources.warehouse import read_table, read_tables

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
REPAIR_INPUTS = (*(table.name for table in TABLES), "brand_dictionary")


@pytest.fixture
def products(spark, make_data):
    """Return synthetic items, brands and dictionary tables with nulls, blanks and duplicates."""
    descriptions = {
        "1": ["OLD  mill rye", "OLD  mill rye", "old oak", None, " "],
        "2": ["old mill by the sea salt"],
        "3": ["old mill by the", "old"],
        "4": ["older mill", "", None],
        "5": [f"old mill {n}" for n in range(5000)],
        "4011": ["old mill"],
        None: ["old mill"],
    }
    names = (
        "Old",
        "old mill",
        "OLD MILL",
        "old mill by the sea",
        "mill by the",
        " ",
        None,
    )
    data_dir = make_data(
        receipt_items=[
            {"barcode": barcode, "description": text}
            for barcode, texts in descriptions.items()
            for text in texts
        ],
        brands=[{"barcode": barcode} for barcode in ("5", "5", "", None)],
        brand_dictionary=[{"brand_name": name} for name in names],
    )
    return read_tables(spark, data_dir, "receipt_items", "brands", "brand_dictionary")


@pytest.mark.parametrize("size", ["small", "at_the_limit", "large"])
def test_items_are_aggregated_once_for_any_dictionary_size(spark, products, size):
    n_bytes = estimate_size_bytes(get_dictionary_names(products[-1]))
    limit = {"small": 100 * n_bytes, "at_the_limit": n_bytes, "large": -1}[size]
    with session_settings(spark, {BROADCAST_THRESHOLD_KEY: str(limit)}), tables_read(
        spark
    ) as reads:
        assert_rows_equal(
            find_catalogue_additions(*products, max_words=None),
            [
                ("1", "old mill", 2, 5),
                ("2", "old mill by the sea", 1, 1),
                ("3", "old", 1, 2),
            ],
        )
    # One scan to detect skewed barcodes and one for the aggregation.
    assert sum("receipt_items" in tables for tables in reads) <= 2


@pytest.mark.parametrize("limit", ["10m", "-1"])
def test_no_matches_for_names_over_word_limit_or_empty_dictionary(
    spark, products, limit
):
    items_df, brands_df, dictionary_df = products
    with session_settings(spark, {BROADCAST_THRESHOLD_KEY: limit}):
        result_df = find_catalogue_additions(items_df, brands_df, dictionary_df).select(
            "barcode", "name"
        )
        assert_rows_equal(
            result_df, [("1", "old mill"), ("2", "old mill"), ("3", "old")]
        )
        assert_rows_equal(
            find_catalogue_additions(
                items_df, brands_df, dictionary_df.limit(0), max_words=None
            ),
            [],
        )


def test_ledger_does_not_rescan_audited_tables(spark, make_data):
    data_dir = make_data(**{name: market.TABLES[name] * 2 for name in REPAIR_INPUTS})
    with tables_read(spark) as reads:
        ledger_df = remediate_warehouse(spark, data_dir)
    assert_matches_sql(ledger_df, "remediate_warehouse", data_dir)
    assert "receipts_held" in reads[-1] and reads[-1].isdisjoint(
        table.name for table in TABLES
    )


def test_remediation_shares_findings_with_initial_audit(spark, awkward_dir, output_dir):
    findings_patch = mock.patch.object(
        audits, "receipt_findings", side_effect=audits.receipt_findings
    )
    with findings_patch as findings_spy:
        remediate_warehouse(spark, awkward_dir, output_dir=output_dir)
    (call,) = findings_spy.call_args_list
    assert all(output_dir in file for file in call.args[0].inputFiles())
    for phase, audited_dir in {"before": awkward_dir, "after": output_dir}.items():
        audit_df = read_table(spark, f"{output_dir}/audit_{phase}", "quality_audit")
        assert_matches_sql(audit_df, "quality_audit", audited_dir)


def test_only_latest_receipt_version_is_validated(spark, make_data, output_dir):
    # Synthetic receipts: a was corrected, b became invalid, and c's versions differ only in status.
    columns = ("receipt_id", "modify_date", "total_spent", "user_id", STATUS_COLUMN)
    versions = [
        ("a", None, 9, None, "PENDING"),
        ("a", "2024-05-02", 1, "u", "FINISHED"),
        ("b", "2024-05-01", 1, "u", "PENDING"),
        ("b", "2024-05-02", 9, "u", "FINISHED"),
        ("c", None, None, "u", "FLAGGED"),
        ("c", None, None, "u", "REJECTED"),
        *[(None, None, 9, "u", None)] * 2,
    ]
    data_dir = make_data(
        users=[{"user_id": user_id} for user_id in ("u", "u", None)],
        receipts=[dict(zip(columns, version)) for version in versions],
        receipt_items=[
            {"receipt_id": key, "final_price": 1} for key in ("a", "b", None)
        ],
    )
    remediate_warehouse(spark, data_dir, output_dir=output_dir)
    valid_df, quarantined_df = read_tables(
        spark, output_dir, "receipts", "receipts_held"
    )
    assert_rows_equal(
        valid_df.select("receipt_id", STATUS_COLUMN),
        [("a", "FINISHED"), ("c", "REJECTED")],
    )
    expected_reasons = [("b", "spend_mismatch"), *[(None, "no_receipt_id")] * 2]
    assert_rows_equal(quarantined_df.select("receipt_id", "reason"), expected_reasons)
