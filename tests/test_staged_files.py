"""Tests for reading plain, gzipped and archived export files. The corrupt files are synthetic."""

import gzip
import io
import json
import tarfile

import pytest

from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    make_raw_line_rows,
    read_rows,
    tar_bytes,
    tar_gz,
    make_upload_row,
)
from tillroll.model import EXPORTS, TABLES
from tillroll.plans.loading.staged_files import (
    full_refresh,
    json_gzip_source,
    json_tar_source,
)
from tillroll.sources.documents import document_summary_columns
from tillroll.sources.staging import read_staged_lines
from tillroll.sources.unpacking import read_blocks
from tillroll.sources.warehouse import Warehouse
from tillroll.statements import load_statement

LINES = b"".join(b'{"_id": {"$oid": "%d"}}\r\n' % number for number in range(200))


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def extract_members(payload: bytes) -> dict[str | None, bytes]:
    """Extract a file's contents entirely in memory, as a reference implementation."""
    if not payload.startswith(b"\x1f\x8b"):
        return {None: payload}
    try:
        content = gzip.decompress(payload)
    except EOFError:
        return {}
    if content[257:262] != b"ustar":
        return {None: content}
    with tarfile.open(fileobj=io.BytesIO(content)) as archive:
        names = [name for name in archive.getnames() if name.endswith(".json")]
        return {name: archive.extractfile(name).read() for name in names}


def read_staged_documents(data_dir: str) -> list[tuple[dict, str | None, dict]]:
    documents = []
    for file in read_rows(data_dir, "staged_files"):
        for member, content in extract_members(file["payload"]).items():
            for line in content.split(b"\n"):
                try:
                    document = json.loads(line)
                except ValueError:
                    continue
                if isinstance(document, dict):
                    documents.append((file, member, document))
    return documents


def summarize_document(document: dict) -> tuple:
    return document.get("_id", {}).get("$oid"), len(document)


def test_plain_and_gzip_files_match_reference_reader(spark, data_dir):
    expected = [
        (file["file_name"], file["export_name"], *summarize_document(document))
        for file, member, document in read_staged_documents(data_dir)
        if member is None
    ]
    assert_rows_equal(json_gzip_source(spark, data_dir), expected)


def test_archives_match_reference_reader(spark, data_dir):
    expected = [
        (file["file_name"], member, *summarize_document(document))
        for file, member, document in read_staged_documents(data_dir)
        if member is not None
    ]
    assert_rows_equal(json_tar_source(spark, data_dir), expected)


def test_full_refresh_is_idempotent(spark, data_dir, make_data, output_dir):
    full_refresh(spark, data_dir, output_dir=output_dir)
    report_df = full_refresh(spark, data_dir, output_dir=output_dir)

    documents = read_staged_documents(data_dir)
    raw_tables = {
        export.lines_table: make_raw_line_rows(
            *(
                document
                for file, _, document in documents
                if file["export_name"] == export.name
            )
        )
        for export in EXPORTS
    }
    connection = connect_duckdb(make_data(**raw_tables))
    expected_report = []
    for table in TABLES:
        rows = connection.sql(load_statement(f"normalize_{table.name}")).fetchall()
        assert_rows_equal(Warehouse(spark, output_dir).read(table.name), rows)
        amount_columns = {"total_spent", "final_price"} & set(table.columns)
        values = [
            row[table.columns.index(name)] for name in amount_columns for row in rows
        ]
        values = [value for value in values if value is not None]
        n_ids = len({row[0] for row in rows} - {None})
        n_nulls = sum(value is None for row in rows for value in row)
        total = sum(values) if values else None
        expected_report.append((table.name, len(rows), n_ids, n_nulls, total))
    assert_rows_equal(report_df, expected_report)


def test_corrupt_files_and_malformed_lines_are_reported(spark, make_data, output_dir):
    uploads = [
        make_upload_row("cut.json.gz", gzip.compress(LINES)[:-9]),
        make_upload_row("bad.json", b'{"a": "\xff"}'),
    ]
    result_df = json_gzip_source(
        spark, make_data(staged_files=uploads), output_dir=output_dir
    )
    assert result_df.isEmpty()
    landing_df = Warehouse(spark, output_dir).read("loose_files_landing")
    assert_rows_equal(
        landing_df.select("file_name", "outcome", "doc"),
        [("cut.json.gz", "damaged", None), ("bad.json", "rejected", '{"a": "�"}')],
    )


def test_staging_preserves_special_file_names(spark, make_data):
    names = ["_first", ".hidden", "../up", "a/b", "c:d *[1]", "100%25", "é", ""]
    data_dir = make_data(
        staged_files=[make_upload_row(name, b"{}", export_name=name) for name in names]
    )
    assert_rows_equal(
        json_gzip_source(spark, data_dir), [(name, name, None, 0) for name in names]
    )


def test_export_name_comes_from_top_level_directory(spark, tmp_path):
    (tmp_path / "users" / "2024").mkdir(parents=True)
    for name in ("users/2024/a.json", "stray.json"):
        (tmp_path / name).write_bytes(b"{}")
    lines_df = read_staged_lines(spark, f"{tmp_path}/").select(
        "export_name", "file_name"
    )
    assert_rows_equal(lines_df, [("users", "2024/a.json"), ("", "stray.json")])


def test_large_file_streaming_matches_default_read(spark, tmp_path):
    payloads = {
        "a": LINES,
        "b c": gzip.compress(LINES),
        "d": tar_gz({"x.json": LINES}),
        "e": b"{}",
    }
    (tmp_path / "users").mkdir()
    for name, payload in (payloads | {"cut": payloads["d"][:-20]}).items():
        (tmp_path / "users" / name).write_bytes(payload)

    def read_lines(**options):
        lines_df = read_staged_lines(spark, str(tmp_path), **options)
        return lines_df.select(
            "file_name", "byte_offset", "outcome", *document_summary_columns()
        )

    assert read_lines().count() == 602
    assert_rows_equal(read_lines(large_file_bytes=100), read_lines())


@pytest.mark.parametrize("step", [1, 2, 3, 5, 50])
def test_byte_range_splits_read_each_line_exactly_once(step):
    content = b"one\r\n\ntwo\nlast"
    starts = range(0, len(content), step)
    blocks = [
        block
        for start in starts
        for block in read_blocks(io.BytesIO(content), start, start + step)
    ]
    assert [
        line for block in blocks for line in block.text.splitlines()
    ] == content.splitlines()
    assert b"".join(block.text for block in blocks) == content


def test_strips_line_endings_and_records_byte_offsets(spark, tmp_path):
    (tmp_path / "a").write_bytes(b"one\r\n\n\r\nt\rwo\nlast")
    assert_rows_equal(
        read_staged_lines(spark, str(tmp_path)).select("byte_offset", "doc"),
        [(0, "one"), (5, ""), (6, ""), (8, "t\rwo"), (13, "last")],
    )


@pytest.mark.parametrize("held_bytes", [10, 10**6])
def test_extracts_only_requested_file_type(monkeypatch, held_bytes):
    monkeypatch.setattr("tillroll.sources.unpacking.HELD_BYTES", held_bytes)

    def read_texts(archives: bool) -> list[bytes]:
        files = map(
            io.BytesIO, (LINES, gzip.compress(LINES), tar_gz({"a.json": LINES}))
        )
        return [
            b"".join(b.text for b in read_blocks(file, 0, 10**6, archives))
            for file in files
        ]

    assert (read_texts(archives=False), read_texts(archives=True)) == (
        [LINES, LINES, b""],
        [b"", b"", LINES],
    )


def _corrupt_checksum(payload: bytes) -> bytes:
    return payload[:-6] + bytes([payload[-6] ^ 1]) + payload[-5:]


_ARCHIVE = tar_bytes({"a.json": b"{}\n", "b.json": LINES})


@pytest.mark.parametrize(
    "payload",
    [
        pytest.param(gzip.compress(LINES)[:2], id="gzip cut in its header"),
        pytest.param(
            gzip.compress(_ARCHIVE)[:-1], id="gzip cut after the archive's end"
        ),
        pytest.param(_corrupt_checksum(gzip.compress(LINES)), id="wrong checksum"),
        pytest.param(gzip.compress(_ARCHIVE[:1100]), id="archive cut in a header"),
        pytest.param(gzip.compress(_ARCHIVE[:2000]), id="archive cut in a member"),
    ],
)
def test_corrupt_file_yields_single_error_block(payload):
    (block,) = read_blocks(io.BytesIO(payload), 0, len(payload))
    assert block.damage and block.text is None


def test_empty_archive_is_not_reported_as_corrupt():
    assert list(read_blocks(io.BytesIO(tar_gz({})), 0, 1)) == []
