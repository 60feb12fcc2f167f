"""Tests that streaming output is independent of batch boundaries, arrival order and restarts."""

import re
from datetime import date
from decimal import Decimal
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from tests.support import (
    arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    document,
    to_export_timestamp,
    make_raw_line_rows,
    physical_plan,
    read_rows,
    stopping_at,
)
from tillroll.concurrency import run_concurrently
from tillroll.errors import DataError
from tillroll.jobs import all_jobs
from tillroll.model import DECLARED_SCHEMAS, USER_EXPORT
from tillroll.session import session_settings
from tillroll.sizing import get_shuffle_partitions
from tillroll.sources.documents import documents, parse_lines
from tillroll.sources.scratch import materialize
from tillroll.sources.warehouse import read_table
from tillroll.streaming import live_reports, newest_values
from tillroll.streaming.runner import STATE_SETTINGS, ExportStream

# Job name -> (source table, last table written in each micro-batch).
STREAMS = {
    "stream_receipt_ingest": ("receipt_docs", "ingested_receipt_items"),
    "stream_dedupe_users": ("user_docs", "new_accounts"),
    "stream_status_totals": ("receipt_docs", "status_totals"),
    "stream_monthly_top_barcodes": ("receipt_docs", "monthly_top_barcodes"),
    "stream_quality_alerts": ("receipt_docs", "daily_quality_alerts"),
}


@pytest.mark.parametrize("name", STREAMS)
def test_output_is_unaffected_by_late_files_and_mid_batch_failure(
    spark, awkward_dir, tmp_path, output_dir, name
):
    job, (source_table, last_table) = all_jobs()[name], STREAMS[name]
    data_dir = tmp_path / "data"
    source_dir = data_dir / f"{source_table}.parquet"
    source_dir.mkdir(parents=True)
    for table in DECLARED_SCHEMAS.keys() - {source_table}:
        (data_dir / f"{table}.parquet").symlink_to(
            Path(awkward_dir, f"{table}.parquet")
        )
    lines = read_rows(awkward_dir, source_table)

    def write_part_file(part: int) -> None:
        pq.write_table(
            arrow_table(source_table, lines[part::3]), source_dir / f"{part}.parquet"
        )

    def run_and_compare() -> None:
        assert_matches_sql(
            job(spark, str(data_dir), output_dir=output_dir), name, str(data_dir)
        )

    assert job(spark, str(data_dir), output_dir=output_dir).isEmpty()
    write_part_file(2)
    run_and_compare()
    write_part_file(0)
    with stopping_at(last_table), pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        job(spark, str(data_dir), output_dir=output_dir)
    write_part_file(1)
    run_and_compare()
    run_and_compare()


def test_single_file_is_split_into_batches_and_ingested_once(
    spark, awkward_dir, output_dir
):
    job = all_jobs()["stream_receipt_ingest"]
    for _ in range(2):
        result = job(spark, awkward_dir, output_dir=output_dir, min_batches=4)
    assert {row["batch_id"] for row in read_rows(output_dir, "ingested_receipts")} == {
        0,
        1,
        2,
        3,
    }
    assert_matches_sql(result, "stream_receipt_ingest", awkward_dir)


def test_all_streams_read_lines_added_to_single_file(spark, awkward_copy, output_dir):
    def run_and_compare(name: str) -> None:
        options = {"output_dir": f"{output_dir}/{name}", "min_batches": 1}
        result = all_jobs()[name](spark.newSession(), awkward_copy, **options)
        assert_matches_sql(result, name, awkward_copy)

    lines = {
        table: read_rows(awkward_copy, table) for table in ("receipt_docs", "user_docs")
    }
    for step in (3, 1):
        for table, rows in lines.items():
            pq.write_table(
                arrow_table(table, rows[::step]), f"{awkward_copy}/{table}.parquet"
            )
        run_concurrently(spark, run_and_compare, STREAMS)


def test_small_export_preserves_shuffle_partitions_and_avoids_user_shuffle(
    spark, make_data
):
    users = [{"user_id": str(n)} for n in range(1000)]
    data_dir = make_data(users=users, user_docs=make_raw_line_rows("7"))
    stream = ExportStream(spark, USER_EXPORT, data_dir, None)
    observed = []

    def write_batch(batch, batch_id: int) -> None:
        known_users = stream.known_users(materialize(batch, "batch"))
        has_shuffle = bool(re.search(r"\bExchange", physical_plan(known_users)))
        observed.append(
            (
                get_shuffle_partitions(batch.sparkSession),
                has_shuffle,
                known_users.collect(),
            )
        )
        stream.target.put_batch("ids", batch_id, known_users)

    stream.catch_up(
        "ids", lambda lines: lines.selectExpr("doc AS user_id"), write_batch
    )
    assert observed == [(get_shuffle_partitions(spark), False, [("7",)])]


def test_batch_with_late_duplicates_writes_only_affected_accounts(
    spark, make_data, output_dir
):
    batches = [["a1", "a2", "a3"], ["b1", "b2", "a1"], ["c1", "b1", "a1"]]
    lines = make_raw_line_rows(
        *(document(user_id) for batch in batches for user_id in batch)
    )
    job = all_jobs()["stream_dedupe_users"]
    accounts = job(spark, make_data(user_docs=lines), output_dir=output_dir)
    duplicates = accounts.where("n_deliveries > 1").select("user_id", "n_deliveries")
    assert_rows_equal(duplicates, [("a1", 3), ("b1", 2)])
    row_counts = [
        len(read_rows(output_dir, name))
        for name in ("new_accounts", "new_account_updates")
    ]
    assert row_counts == [6, 3] and not Path(output_dir, "_replaced").exists()


def test_status_totals_track_status_changes_without_per_receipt_python_state(
    spark, output_dir
):
    def make_receipt(
        receipt_id: str, millis: int | None, status: str | None, spent: str | None
    ) -> dict:
        fields = {
            "rewardsReceiptStatus": status,
            "totalSpent": spent,
            "purchasedItemCount": spent,
        }
        return document(receipt_id, modifyDate={"$date": millis}, **fields)

    # Synthetic receipts: "a" changes status and then gets a stale update, "b" has tied timestamps,
    # "c" starts with a null timestamp, and "d" is a hot key.
    batches = [
        [
            make_receipt("a", 1, "PENDING", "1"),
            make_receipt("b", 5, "FLAGGED", "9"),
            make_receipt("c", None, "X", "3"),
        ],
        [
            make_receipt("a", 3, "FINISHED", "4"),
            make_receipt("b", 5, "FINISHED", "7"),
            make_receipt("c", 0, None, None),
        ],
        [make_receipt("a", 2, "REJECTED", "8"), make_receipt("c", None, "X", "3")],
    ]
    data_dir = Path(output_dir, "data")
    (source_dir := data_dir / "receipt_docs.parquet").mkdir(parents=True)
    for n, batch in enumerate(batches):
        hot_key_docs = [
            make_receipt("d", 12_000 * n + i, "SUBMITTED", "2") for i in range(12_000)
        ]
        lines = make_raw_line_rows(*batch, *hot_key_docs, first_id=20_000 * n)
        pq.write_table(arrow_table("receipt_docs", lines), source_dir / f"{n}.parquet")

    totals = all_jobs()["stream_status_totals"](
        spark, str(data_dir), output_dir=output_dir
    )
    expected = [
        ("FINISHED", 2, Decimal("5.5"), 11),
        ("SUBMITTED", 1, 2, 2),
        (None, 1, None, None),
    ]
    assert_rows_equal(totals, expected)
    checkpoint = f"{output_dir}/_checkpoints/status_totals"
    operators = spark.read.format("state-metadata").load(checkpoint)
    assert_rows_equal(
        operators.select("operatorName", "maxBatchId"), [("stateStoreSave", 2)]
    )


def test_task_emits_only_latest_row_for_hot_key(monkeypatch):
    table = pa.table(
        {"key": ["hot"] * 99 + ["rare"], "version": [7] * 100, "line_id": range(100)}
    )

    def get_emitted_line_ids() -> list[int]:
        output_batches = newest_values._drop_stale_versions(
            table.to_batches(max_chunksize=40)
        )
        return sorted(pa.Table.from_batches(output_batches)["line_id"].to_pylist())

    assert get_emitted_line_ids() == [98, 99]
    monkeypatch.setattr(newest_values, "COMPARED_BYTES", 1)
    assert get_emitted_line_ids() == [39, 79, 98, 99]


def test_barcode_count_adds_no_redundant_document_extractions(spark, awkward_dir):
    def count_extractions(df) -> int:
        return physical_plan(df).count("$[0]")

    lines = read_table(spark, awkward_dir, "receipt_docs")
    counts = live_reports._count_monthly_barcodes(lines)
    assert (
        0
        < count_extractions(counts)
        <= count_extractions(documents(parse_lines(lines)))
    )


def test_ranking_and_state_exclude_receipts_missing_id_or_date(
    spark, make_data, output_dir
):
    def make_receipt(
        receipt_id: str | None, scanned_at: object, *barcodes: str | None
    ) -> dict:
        items = [{"barcode": barcode} for barcode in barcodes]
        return document(
            receipt_id, dateScanned=scanned_at, rewardsReceiptItemList=items
        )

    # Synthetic lines, some deliberately malformed. Each is delivered twice.
    may_ts = to_export_timestamp("2024-05-31T23:59:59")
    valid_docs = [
        make_receipt("a", may_ts, "1", "1", None),
        make_receipt("", may_ts, None, ""),
        make_receipt("b", may_ts),
    ]
    invalid_docs = [
        make_receipt(None, may_ts, "1"),
        make_receipt("c", None, "1"),
        make_receipt("d", {"$date": "x"}, "1"),
        '{"cut',
    ]
    data_dir = make_data(
        receipt_docs=make_raw_line_rows(*(valid_docs + invalid_docs) * 2)
    )

    ranking = all_jobs()["stream_monthly_top_barcodes"](
        spark, data_dir, output_dir=output_dir
    )
    top_barcodes = [(1, None, None, 2), (2, "", None, 1), (3, "1", None, 1)]
    assert_rows_equal(ranking, [(date(2024, 5, 1), *row) for row in top_barcodes])
    checkpoint = f"{output_dir}/_checkpoints/monthly_top_barcodes"
    with session_settings(spark, STATE_SETTINGS):
        state = spark.read.format("statestore").option("operatorId", 1).load(checkpoint)
        assert_rows_equal(state.select("key.receipt_id").distinct(), [("a",), ("",)])


def test_batch_updates_each_barcode_count_once(spark, make_data):
    items = [{"barcode": "1"}, {"barcode": "2"}, {}]
    receipt = document(
        "a", dateScanned=to_export_timestamp("2024-05-02"), rewardsReceiptItemList=items
    )
    brand_pairs = [
        ("1", "Acme"),
        ("1", "Bolt"),
        ("1", "Bolt"),
        ("1", None),
        (None, "Dune"),
    ]
    brands = [{"barcode": barcode, "name": name} for barcode, name in brand_pairs]
    data_dir = make_data(
        receipt_docs=make_raw_line_rows(receipt, receipt), brands=brands
    )

    real_stop = StreamingQuery.stop
    with mock.patch.object(
        StreamingQuery, "stop", autospec=True, side_effect=real_stop
    ) as mock_stop:
        ranking = all_jobs()["stream_monthly_top_barcodes"](
            spark, data_dir, min_batches=1
        )
    assert_rows_equal(
        ranking.select("barcode", "brand_name"),
        [("1", "Bolt"), ("2", None), (None, None)],
    )
    (query,) = mock_stop.call_args.args
    assert [op.numRowsUpdated for op in query.recentProgress[0].stateOperators] == [
        3,
        3,
    ]


def test_rejects_existing_table_without_checkpoint(spark, empty_dir, output_dir):
    Path(output_dir, "status_totals.parquet").mkdir(parents=True)
    with pytest.raises(DataError, match="added to status_totals twice"):
        all_jobs()["stream_status_totals"](spark, empty_dir, output_dir=output_dir)


def test_large_backlog_is_processed_in_bounded_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tillroll.streaming.runner.MAX_TASK_BYTES", 1)
    source_dir = tmp_path / "receipt_docs.parquet"
    source_dir.mkdir()
    for n in range(2):
        pq.write_table(
            arrow_table("receipt_docs", make_raw_line_rows({}, first_id=n)),
            source_dir / f"{n}",
        )
    data_dir = str(tmp_path)
    all_jobs()["stream_receipt_ingest"](
        spark, data_dir, output_dir=data_dir, min_batches=1
    )
    assert sorted(
        row["batch_id"] for row in read_rows(data_dir, "ingested_receipts")
    ) == [0, 1]
