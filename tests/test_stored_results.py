"""Tests for persisted job output, including reruns and recovery from interrupted runs."""

from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import market
from tests.support import (
    arrow_table,
    assert_rows_equal,
    to_multiset,
    document,
    make_raw_line_rows,
    read_rows,
    stopping_at,
)
from tillroll.model import TABLES
from tillroll.plans.cleansing.catalogue import expand_brand_catalogue
from tillroll.plans.cleansing.descriptions import standardize_descriptions
from tillroll.plans.cleansing.duplicates import dedupe_users
from tillroll.plans.cleansing.remediation import remediate_warehouse
from tillroll.plans.loading.end_to_end import export_to_report
from tillroll.plans.loading.merges import (
    enforce_unique_barcodes,
    upsert_receipt_items,
    upsert_receipts,
    upsert_users,
)
from tillroll.plans.quality.audits import (
    monthly_quality_trend,
    quality_audit,
    receipt_review_queue,
)
from tillroll.sources.warehouse import read_table


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (upsert_users, "users"),
        (upsert_receipts, "receipts"),
        (upsert_receipt_items, "receipt_items"),
    ],
)
def test_in_place_upsert_recovers_and_is_idempotent(
    spark, awkward_dir, awkward_copy, job, table
):
    expected = job(spark, awkward_dir)
    with stopping_at(table), pytest.raises(OSError, match="stopped"):
        job(spark, awkward_copy, output_dir=awkward_copy)
    for _ in range(2):
        assert_rows_equal(job(spark, awkward_copy, output_dir=awkward_copy), expected)
        assert to_multiset(read_table(spark, awkward_copy, table)) == to_multiset(
            expected.drop("outcome", "origin")
        )


def test_upsert_rewrites_only_affected_files(spark, make_data, output_dir):
    table_dir = Path(output_dir, "receipts.parquet")
    table_dir.mkdir(parents=True)
    for name, ids in {
        "old.parquet": ["a", None],
        "new 100%.parquet": ["b", "b", "c"],
    }.items():
        pq.write_table(
            arrow_table("receipts", [{"receipt_id": i} for i in ids]), table_dir / name
        )
    data_dir = make_data(receipt_docs=make_raw_line_rows(document("b"), document("d")))
    with stopping_at("receipts"), pytest.raises(OSError, match="stopped"):
        upsert_receipts(spark, data_dir, output_dir=output_dir)

    assert_rows_equal(
        upsert_receipts(spark, data_dir, output_dir=output_dir).select(
            "receipt_id", "outcome"
        ),
        [
            ("a", "kept"),
            (None, "kept"),
            ("b", "updated"),
            ("c", "kept"),
            ("d", "inserted"),
        ],
    )
    assert (table_dir / "old.parquet").exists() and not (
        table_dir / "new 100%.parquet"
    ).exists()


def test_remediation_recovers_and_records_quarantine_reasons(
    spark, make_data, output_dir
):
    data_dir = make_data(**market.TABLES)
    with pytest.raises(ValueError, match="must differ"):
        remediate_warehouse(spark, data_dir, output_dir=f"{data_dir}/")
    with stopping_at("receipts"), pytest.raises(OSError, match="stopped"):
        remediate_warehouse(spark, data_dir, output_dir=output_dir)
    remediate_warehouse(spark, data_dir, output_dir=output_dir)

    assert {
        row["receipt_id"]: row["reason"]
        for row in read_rows(output_dir, "receipts_held")
    } == {
        "r2": "spend_mismatch",
        "r3": "count_mismatch",
        "r4": "unknown_user",
        None: "no_receipt_id,unknown_user",
    }
    before, after = (
        {
            row["check_name"]
            for row in read_rows(f"{output_dir}/audit_{stage}", "quality_alerts")
        }
        for stage in ("before", "after")
    )
    assert {"duplicate_user_id", "duplicate_barcode", "unknown_user"} <= before - after


def test_item_upsert_is_unaffected_by_prior_receipt_upsert(
    spark, awkward_dir, output_dir
):
    upsert_receipts(spark, awkward_dir, output_dir=output_dir)
    assert_rows_equal(
        upsert_receipt_items(spark, awkward_dir, output_dir=output_dir),
        upsert_receipt_items(spark, awkward_dir),
    )


def test_interrupted_pipeline_completes_on_rerun(spark, awkward_dir, tmp_path):
    baseline_dir = str(tmp_path / "smooth")
    rerun_dir = str(tmp_path / "stopped")
    export_to_report(spark, awkward_dir, output_dir=baseline_dir)
    with stopping_at("receipt_items"), pytest.raises(OSError, match="stopped"):
        export_to_report(spark, awkward_dir, output_dir=rerun_dir)
    export_to_report(spark, awkward_dir, output_dir=rerun_dir)
    for name in [*(table.name for table in TABLES), "business_report"]:
        assert_rows_equal(
            read_table(spark, rerun_dir, name), read_table(spark, baseline_dir, name)
        )


def test_barcode_to_brand_mapping_is_stable_across_loads(spark, make_data, output_dir):
    brands = [
        {"brand_id": "b2", "barcode": "1", "name": "rival"},
        {"brand_id": "b1", "barcode": "1", "name": "stored"},
        {"brand_id": None, "barcode": "9", "name": "ownerless"},
    ]
    first_export = make_raw_line_rows(
        document("b2", barcode="1", name="refused"),
        document("b5", barcode="2", name="first"),
        document("b5", barcode="2", name="last"),
        document("b4", barcode="2", name="too late"),
        document("b6", name="no barcode"),
    )
    enforce_unique_barcodes(
        spark, make_data(brands=brands, brand_docs=first_export), output_dir=output_dir
    )
    verdict_counts = Counter(
        row["verdict"] for row in read_rows(output_dir, "brand_verdicts")
    )
    assert verdict_counts == {"accepted": 2, "conflict": 2, "incomplete": 1}

    next_load_dir = make_data(
        brands=brands, brand_docs=make_raw_line_rows(document("b4", barcode="2"))
    )
    result = enforce_unique_barcodes(spark, next_load_dir, output_dir=output_dir)
    assert_rows_equal(result, [(1, "b4", "2", "b5", "conflict")])
    catalogue = read_table(spark, output_dir, "brands_unique").select("barcode", "name")
    assert_rows_equal(catalogue, [("1", "stored"), ("2", "last")])


def test_audit_applies_per_check_alert_thresholds(spark, make_data, output_dir):
    data_dir = make_data(
        users=[{"user_id": "u", "sign_up_source": "Email"}, {"user_id": "u"}]
    )
    quality_audit(
        spark, data_dir, output_dir=output_dir, thresholds={"duplicate_user_id": 0.5}
    )
    assert len(read_rows(output_dir, "quality_audit")) == 13
    alerts = read_rows(output_dir, "quality_alerts")
    assert [(row["check_name"], row["rate"]) for row in alerts] == [
        ("missing_sign_up_source", 0.5)
    ]


def test_audit_rejects_threshold_for_unknown_check(spark, empty_dir):
    with pytest.raises(ValueError, match="no such checks"):
        quality_audit(spark, empty_dir, thresholds={"duplicate_users": 0.5})


def test_quality_trend_rerun_overwrites_only_selected_month(
    spark, make_data, output_dir
):
    receipts = [
        {"date_scanned": day, "user_id": "u"} for day in ("2024-01-31", "2024-02-29")
    ]
    monthly_quality_trend(spark, make_data(receipts=receipts), output_dir=output_dir)
    repaired_dir = make_data(receipts=receipts, users=[{"user_id": "u"}])
    trend = monthly_quality_trend(
        spark, repaired_dir, output_dir=output_dir, months=["2024-02"]
    )
    assert_rows_equal(
        trend.where("check_name = 'unknown_user'").select(
            "scan_month", "rate", "previous_rate"
        ),
        [(date(2024, 1, 1), 1.0, None), (date(2024, 2, 1), 0.0, 1.0)],
    )


def test_month_missing_from_source_stays_in_history_but_not_trend(
    spark, make_data, output_dir
):
    receipts = [{"date_scanned": day} for day in ("2024-01-31", "2024-02-29")]
    monthly_quality_trend(spark, make_data(receipts=receipts), output_dir=output_dir)
    february_dir = make_data(receipts=receipts[1:])
    trend = monthly_quality_trend(
        spark, february_dir, output_dir=output_dir, months="2024-02"
    )
    assert_rows_equal(
        trend.select("scan_month", "previous_rate"), [(date(2024, 2, 1), None)] * 4
    )
    assert len(read_rows(output_dir, "quality_history")) == 8


def test_every_receipt_is_either_queued_or_passed(spark, awkward_dir, output_dir):
    queued = receipt_review_queue(spark, awkward_dir, output_dir=output_dir)
    passed = read_table(spark, output_dir, "receipts_passed")
    assert passed.where("spend_mismatch OR count_mismatch OR unknown_user").isEmpty()
    columns = ("receipt_id", "user_id", "total_spent")
    receipts = read_table(spark, awkward_dir, "receipts")
    assert_rows_equal(
        queued.unionByName(passed).select(*columns), receipts.select(*columns)
    )


def test_dedupe_users_quarantines_null_ids_and_is_idempotent(
    spark, awkward_dir, make_data, output_dir
):
    deduplicated = dedupe_users(spark, awkward_dir, output_dir=output_dir)
    null_id_users = read_table(spark, awkward_dir, "users").where("user_id IS NULL")
    assert_rows_equal(read_table(spark, output_dir, "users_without_id"), null_id_users)
    rerun_result = dedupe_users(
        spark, make_data(users=read_rows(output_dir, "users_deduplicated"))
    )
    assert_rows_equal(rerun_result, deduplicated)


def test_catalogue_expansion_is_idempotent(spark, awkward_dir, make_data, output_dir):
    n_added = expand_brand_catalogue(spark, awkward_dir, output_dir=output_dir).count()
    before = read_rows(awkward_dir, "brands")
    after = read_rows(output_dir, "brands_expanded")
    assert n_added > 0 and len(after) == len(before) + n_added
    assert all(row in after for row in before)
    other_tables = {
        name: read_rows(awkward_dir, name)
        for name in ("receipt_items", "brand_dictionary")
    }
    assert expand_brand_catalogue(
        spark, make_data(brands=after, **other_tables)
    ).isEmpty()


def test_all_items_are_written_with_standardized_descriptions(
    spark, make_data, output_dir
):
    descriptions = ["Mint Tea", "Mint Tea", "MINT\ttea ", " ", None]
    data_dir = make_data(receipt_items=[{"description": text} for text in descriptions])
    standardize_descriptions(spark, data_dir, output_dir=output_dir)
    output_rows = read_rows(output_dir, "receipt_items_standardized")
    assert Counter(row["description"] for row in output_rows) == {
        "Mint Tea": 3,
        " ": 1,
        None: 1,
    }
