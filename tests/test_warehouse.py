"""Tests for table replacement, appends, failure recovery and the scratch data location."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests.support import assert_rows_equal
from tillroll.errors import SchemaMismatchError
from tillroll.session import session_settings
from tillroll.sources.filesystem import FileSystem
from tillroll.sources.scratch import CHECKPOINT_SETTING, materialize, scratch_folder
from tillroll.sources.warehouse import Warehouse


@pytest.fixture
def warehouse(spark, output_dir) -> Warehouse:
    return Warehouse(spark, output_dir)


def test_replace_overwrites_rows_and_schema(spark, warehouse):
    warehouse.replace("t", spark.sql("SELECT 1 AS old"))
    warehouse.replace("t", spark.sql("SELECT 'x' AS new"))
    assert [row.asDict() for row in warehouse.read("t").collect()] == [{"new": "x"}]


def test_replace_backs_up_previous_data(spark, warehouse):
    warehouse.replace("t", spark.range(2))
    warehouse.replace("t", warehouse.read("t").selectExpr("id + 10 AS id"))
    (backup_dir,) = Path(warehouse.root, "_replaced").iterdir()
    assert_rows_equal(warehouse.read("t"), [(10,), (11,)])
    assert_rows_equal(spark.read.parquet(str(backup_dir)), [(0,), (1,)])


def test_replace_enforces_declared_schema(spark, warehouse):
    with pytest.raises(SchemaMismatchError, match="users is declared as"):
        warehouse.replace("users", spark.range(1))


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.replace("t", spark.range(1))
    with pytest.raises(PySparkException):
        warehouse.replace("t", spark.range(3).selectExpr("1 div id AS id"))
    assert_rows_equal(warehouse.read("t"), [(0,)])


@pytest.mark.parametrize(("n_moves", "survivor"), [(0, 0), (1, 5), (2, 5)])
def test_failure_between_renames_loses_no_data(
    spark, warehouse, monkeypatch, n_moves, survivor
):
    warehouse.replace("t", spark.range(1))
    completed_moves, real_move = [], FileSystem.move

    def fail_after_n_moves(fs, source, target):
        if len(completed_moves) == n_moves:
            raise OSError("stopped")
        completed_moves.append(real_move(fs, source, target))

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(FileSystem, "move", fail_after_n_moves)
        warehouse.replace("t", spark.range(5, 6))
    assert_rows_equal(warehouse.read_for_update("t"), [(survivor,)])


def test_append_matches_columns_by_position(spark, warehouse):
    warehouse.replace("t", spark.sql("SELECT 'a' AS x, 'b' AS y"))
    table = warehouse.append("t", spark.sql("SELECT 'c' AS y, 'd' AS x"))
    assert_rows_equal(table.select("x", "y"), [("a", "b"), ("c", "d")])


@pytest.mark.parametrize("values", ["'c'", "'c', 1", "'c', 'd', 'e'"])
def test_append_rejects_schema_mismatch(spark, warehouse, values):
    warehouse.replace("t", spark.sql("SELECT 'a' AS x, 'b' AS y"))
    with pytest.raises(SchemaMismatchError):
        warehouse.append("t", spark.sql(f"SELECT {values}"))


def test_replayed_batch_overwrites_only_its_own_rows(spark, warehouse):
    for batch_id in (0, 1, 1):
        warehouse.put_batch("t", batch_id, spark.range(1))
    assert_rows_equal(warehouse.read("t"), [(0, 0), (0, 1)])


def test_scratch_data_is_written_to_session_checkpoint_dir(spark, tmp_path):
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    checkpoint_conf = {CHECKPOINT_SETTING: str(tmp_path)}
    with session_settings(spark, allow_core_confs), session_settings(
        spark, checkpoint_conf
    ):
        materialized = materialize(spark.range(3), "numbers")
    assert all(str(tmp_path) in file for file in materialized.inputFiles())


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "numbers")
