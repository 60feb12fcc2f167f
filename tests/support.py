"""Test data builders and assertion helpers."""

import gzip
import io
import json
import re
import tarfile
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll.model import DATE, DECLARED_SCHEMAS, TIMESTAMP, MONEY
from tillroll.session import build_session
from tillroll.sources.filesystem import FileSystem
from tillroll.statements import load_statement

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

_PARSERS = {MONEY: Decimal, DATE: date.fromisoformat, TIMESTAMP: datetime.fromisoformat}
_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def local_session() -> SparkSession:
    session = build_session(
        "tillroll tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "2g",
            # Use only the C1 JIT compiler, which is faster for the suite's many small queries.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseParallelGC"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow input table. Missing columns are null; money, dates and timestamps may be strings."""
    schema = DECLARED_SCHEMAS[name]

    def cast_value(column: str, value: object) -> object:
        parse = _PARSERS.get(schema[column].dataType)
        return parse(str(value)) if parse and value is not None else value

    records = [
        {column: cast_value(column, value) for column, value in row.items()}
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    for name in DECLARED_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.pop(name, ())), data_dir / f"{name}.parquet"
        )
    assert not tables, f"no such tables: {list(tables)}"
    return str(data_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    """Read a Parquet table as a list of dicts without using Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def make_raw_line_rows(
    *docs: str | dict, first_id: int = 1, file_name: str = "day.json"
) -> list[dict]:
    """Build rows for a raw line table. Dicts are serialized to JSON; strings are left unchanged."""
    return [
        {
            "line_id": line_id,
            "file_name": file_name,
            "staged_at": "2024-10-01",
            "doc": doc if isinstance(doc, str) else json.dumps(doc),
        }
        for line_id, doc in enumerate(docs, first_id)
    ]


def document(doc_id: str, **fields: object) -> dict:
    return {"_id": {"$oid": doc_id}, **fields}


def to_export_timestamp(timestamp: str) -> dict:
    """Convert a UTC ISO timestamp to the exports' ``$date`` format (epoch milliseconds)."""
    return {
        "$date": round(
            datetime.fromisoformat(timestamp).replace(tzinfo=UTC).timestamp() * 1000
        )
    }


def make_upload_row(file_name: str, payload: bytes, export_name: str = "users") -> dict:
    return {
        "file_name": file_name,
        "export_name": export_name,
        "staged_at": "2024-10-01",
        "payload": payload,
    }


def tar_bytes(members: Mapping[str, bytes | None]) -> bytes:
    """Build an uncompressed tar archive. Members with ``None`` content become directories."""
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w") as archive:
        for name, content in members.items():
            member = tarfile.TarInfo(name)
            member.type = tarfile.DIRTYPE if content is None else tarfile.REGTYPE
            member.size = len(content or b"")
            archive.addfile(member, io.BytesIO(content or b""))
    return buffer.getvalue()


def tar_gz(members: Mapping[str, bytes | None]) -> bytes:
    return gzip.compress(tar_bytes(members))


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "**/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset, rounding floats to nine significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(
            float(f"{value:.9g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, reporting a sample of any differences."""
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = list((actual - expected).items())
    missing = list((expected - actual).items())
    assert not (extra or missing), f"unexpected: {extra[:4]}\nmissing: {missing[:4]}"


def assert_matches_sql(result_df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that the columns, types and rows match the SQL statement ``name`` run in DuckDB."""
    connection = connect_duckdb(data_dir)
    expected = connection.sql(load_statement(name))
    types = [
        str(duckdb_type).lower().replace(" ", "") for duckdb_type in expected.types
    ]
    assert result_df.dtypes == [
        (c, _SPARK_TYPES.get(t, t)) for c, t in zip(expected.columns, types)
    ]
    assert_rows_equal(result_df, expected.fetchall())


@contextmanager
def stopping_at(table: str) -> Iterator[None]:
    """Simulate a worst-case job failure, just before the rename that commits data to ``table``."""
    original_move = FileSystem.move

    def move_or_fail(fs: FileSystem, source: str, target: str) -> None:
        if f"/{table}.parquet" in target:
            raise OSError("stopped")
        original_move(fs, source, target)

    with mock.patch.object(FileSystem, "move", move_or_fail):
        yield


@contextmanager
def tables_read(spark: SparkSession) -> Iterator[list[set[str]]]:
    """Record the names of the tables read by each collect or Parquet write inside the block."""
    df_class, reads = type(spark.range(0)), []
    original_collect = df_class.collect
    original_parquet = DataFrameWriter.parquet

    def record_inputs(df: DataFrame) -> None:
        matches = (re.search(r"/(\w+)\.parquet", file) for file in df.inputFiles())
        reads.append({match[1] for match in matches if match})

    def record_and_collect(df: DataFrame) -> list:
        record_inputs(df)
        return original_collect(df)

    def record_and_write(
        writer: DataFrameWriter, *args: object, **options: object
    ) -> None:
        record_inputs(writer._df)
        original_parquet(writer, *args, **options)

    with (
        mock.patch.object(df_class, "collect", record_and_collect),
        mock.patch.object(DataFrameWriter, "parquet", record_and_write),
    ):
        yield reads


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
