from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from cardmart.incremental import writes
from cardmart.sources import scratch
from cardmart.sources.catalog import register_views
from cardmart.sources.journal import Journal
from cardmart.sources.warehouse import MissingTableError, Warehouse
from tests.builders import make_df


@pytest.fixture
def table(spark, tmp_path):
    return Warehouse(spark, tmp_path / "with space").table("layer.numbers")


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def parity_partition():
    return F.when(F.col("id") % 2 == 0, "even").otherwise("odd")


def test_reading_unwritten_table_raises(table):
    assert not table.exists()
    with pytest.raises(MissingTableError):
        table.read()


def test_overwriting_table_from_itself_preserves_reader_snapshots(spark, table):
    table.replace(spark.range(3))
    snapshot_df = table.read()
    for _ in range(4):
        table.replace(table.read().select((F.col("id") + 10).alias("id")))
    assert (ids(snapshot_df), ids(table.read()), table.version) == (
        [0, 1, 2],
        [40, 41, 42],
        5,
    )
    assert len(table.unused_folders()) == 4


def test_failed_write_preserves_previous_version(spark, table):
    table.replace(spark.range(3), source="first")
    failing_df = spark.range(9).select(
        F.when(F.col("id") < 8, 1).otherwise(F.raise_error("stop"))
    )
    with pytest.raises(Exception, match="stop"):
        table.replace(failing_df.toDF("id"), source="second")
    assert (ids(table.read()), table.notes) == ([0, 1, 2], {"source": "first"})


def test_partition_overwrite_does_not_rewrite_other_partitions(spark, table):
    table.replace(spark.range(4), parity_partition())
    odd_files = table.read(["odd"]).inputFiles()
    table.replace_parts(spark.range(10, 11), parity_partition(), ["even"])
    assert ids(table.read()) == [1, 3, 10]
    assert table.read(["odd"]).inputFiles() == odd_files

    table.replace_parts(spark.range(0), parity_partition(), ["even", "odd"])
    assert (ids(table.read()), table.read().columns) == ([], ["id"])


def test_repeated_appends_are_compacted(spark, table, monkeypatch):
    monkeypatch.setattr(writes, "MAX_FOLDERS_PER_PART", 2)
    for start in range(0, 10, 2):
        writes.append_rows(table, spark.range(start, start + 2), parity_partition())
    assert ids(table.read()) == list(range(10))
    assert max(table.parts().values()) <= 2


def test_patches_apply_in_order_for_dataframe_and_sql_reads(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("cardmart.sources.warehouse.MAX_PATCHES", 3)
    warehouse = Warehouse(spark, tmp_path)
    table, expected = warehouse.table("patched.totals"), {1: 10, 2: 20}
    table.replace(make_df(spark, "key int, total int", expected.items()), owner="test")
    original_paths = table.paths()

    for patch_number, changes in enumerate(
        [{1: 0, 3: 30}, {1: 11, 3: 0}, {2: 21}, {2: 0}], 1
    ):
        changes_df = make_df(spark, "key int, total int", changes.items())
        table.patch(changes_df, ["key"], keep=F.col("total") > 0)
        expected = {key: total for key, total in (expected | changes).items() if total}
        register_views(warehouse)
        assert sorted(table.read().collect()) == sorted(expected.items())
        assert sorted(spark.table("patched.totals").collect()) == sorted(
            expected.items()
        )
        assert (table.paths() == original_paths) == (patch_number < 3)
    assert table.notes == {"owner": "test"} and len(table.unused_folders()) == 4


def test_conflicting_commit_of_same_version_is_rejected(table):
    journal = Journal(table.folder / "entries")
    journal.add({"writer": "first"}, after=None)
    with pytest.raises(FileExistsError):
        journal.add({"writer": "second"}, after=None)
    assert journal.latest()["writer"] == "first"


def test_scope_deletes_only_files_staged_inside_it(spark):
    unscoped_df = scratch.stage(spark.range(3))
    with scratch.scoped(spark):
        scoped_file = Path(urlparse(scratch.stage(spark.range(3)).inputFiles()[0]).path)
        assert scoped_file.exists()
    assert not scoped_file.exists()
    assert unscoped_df.count() == 3


def test_iteration_files_are_deleted_after_next_iteration_completes(spark):
    df, files = spark.range(3), []
    with scratch.iterations(spark) as run_iteration:
        for _ in range(3):
            df = run_iteration(scratch.stage, df.selectExpr("id + 1 AS id"))
            files.append(Path(urlparse(df.inputFiles()[0]).path))
        assert ids(df) == [3, 4, 5]
        assert [file.exists() for file in files] == [False, False, True]
    assert not files[-1].exists()


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.new_scratch_path(cluster_session)
