"""Tests for storage: atomic commits, partition rewrites, concurrent writers and maintenance."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import input_file_name, lit

from martwright import Export, Warehouse
from martwright.model.table import BIGINT, TEXT, TIMESTAMP, SCD2_COLUMNS, Table
from martwright.operators.changes import Changes, scd2, upsert
from martwright.plans.audit import BadDataError, format_error_status
from martwright.plans.upkeep import compact, find_unused_paths
from martwright.sources.scratch import ScratchDirectory, get_checkpoint_dir
from martwright.sources.table_files import PATCHES_FOLDER
from tests.support.spark import (
    create_df,
    measured,
    create_table_df,
    collect_sorted_tuples,
)

NOW = datetime(2025, 3, 1, 12, 0, 0, 123456)
COLUMNS = {
    "id": BIGINT,
    "code": TEXT,
    "name": TEXT,
    "update_dt": TIMESTAMP,
    "shelf": TEXT,
}
ITEMS = Table("items", COLUMNS, "id", ("code",))
PARTITIONED_ITEMS = Table("shelved", COLUMNS, "id", ("code",), partition_column="shelf")


def build_upsert_draft(warehouse, table, **names_by_code):
    """Build a draft that upserts names by code, using each code's first letter as its shelf."""
    rows = [(code, name, code[0]) for code, name in names_by_code.items()]
    source_df = create_df(
        warehouse.spark, "code string, name string, shelf string", rows
    )
    changes = upsert(warehouse.for_update(table), source_df, ["code"], ["name"], NOW)
    return warehouse.draft(table, changes)


def commit_upsert(warehouse, table, **names_by_code):
    return warehouse.commit(
        "load", [build_upsert_draft(warehouse, table, **names_by_code)], NOW
    )


def reopen_warehouse(warehouse):
    return Warehouse(warehouse.spark, warehouse.root.location)


@pytest.mark.parametrize(
    "table", [ITEMS, PARTITIONED_ITEMS], ids=["plain", "partitioned"]
)
def test_upsert_preserves_ids_and_is_idempotent(warehouse, table):
    commit_upsert(warehouse, table, a1="x", a2="x", b1="x")
    snapshot_df = warehouse[table]
    ids = dict(collect_sorted_tuples(snapshot_df, "code", "id"))

    entry = commit_upsert(warehouse, table, a1=None, a2="x", c1="y")
    assert (entry.rows_inserted, entry.rows_updated, entry.rows_after) == (1, 1, 4)
    *existing_rows, (_, _, new_id) = collect_sorted_tuples(
        warehouse[table], "code", "name", "id"
    )
    assert existing_rows == [
        ("a1", None, ids["a1"]),
        ("a2", "x", ids["a2"]),
        ("b1", "x", ids["b1"]),
    ]
    assert new_id > max(ids.values())
    assert collect_sorted_tuples(snapshot_df, "name") == [("x",)] * 3

    state = warehouse.state(table)
    commit_upsert(warehouse, table, a1=None, a2="x", c1="y")
    assert warehouse.state(table) == state


def test_only_partitions_with_an_updated_row_are_rewritten(warehouse):
    commit_upsert(warehouse, PARTITIONED_ITEMS, a1="x", b1="x", c1="x")
    folders_before = set(warehouse.state(PARTITIONED_ITEMS).folders)
    commit_upsert(warehouse, PARTITIONED_ITEMS, b1="changed", c2="new")
    unchanged_folders = folders_before & set(warehouse.state(PARTITIONED_ITEMS).folders)
    assert sorted(folder.rpartition("/")[2] for folder in unchanged_folders) == [
        "shelf=a",
        "shelf=c",
    ]


@pytest.mark.parametrize("adopted", [True, False], ids=["adopted", "own"])
def test_each_single_row_update_rewrites_one_file(warehouse, tmp_path, adopted):
    spark, table = warehouse.spark, ITEMS
    initial_df = spark.range(1600, numPartitions=16).selectExpr(
        "id",
        "'a' || id code",
        "'x' name",
        "CAST(NULL AS timestamp_ntz) update_dt",
        "'a' shelf",
    )
    if adopted:
        export = Export(spark, str(tmp_path / "50% é+"))
        initial_df.write.parquet(export.path(table))
        warehouse.adopt(export, [table])
    else:
        keyless_table = Table(table.name, COLUMNS)
        warehouse.commit(
            "load", [warehouse.draft(keyless_table, Changes(initial_df))], NOW
        )

    for i, code in enumerate(["a7", "a707", "a7"]):
        files_before = set(warehouse[table].inputFiles())
        with measured(spark) as metrics:
            commit_upsert(warehouse, table, **{code: f"change {i}", f"b{i}": "new"})
        assert len(files_before - set(warehouse[table].inputFiles())) == 1
        assert metrics["written"] == 100 + 2, "one file, one patch and one insert"
        assert metrics["read"] < 2 * 1603 + 200, "two narrow scans, and one file whole"

    updated_df = reopen_warehouse(warehouse)[table].filter("name LIKE 'change%'")
    assert collect_sorted_tuples(updated_df, "code", "name") == [
        ("a7", "change 2"),
        ("a707", "change 1"),
    ]
    assert spark.read.parquet(*warehouse.paths(warehouse.state(table))).count() == 1603
    superseded_files = [
        path
        for path in find_unused_paths(warehouse, table)
        if path.endswith(".parquet")
    ]
    assert len(superseded_files) == (0 if adopted else 2)


def test_closed_scd2_versions_are_not_rewritten(warehouse):
    table = Table("versions", {**COLUMNS, **SCD2_COLUMNS}, "id", ("code",))
    closed_version_files = []
    for name in "xyz":
        source_df = warehouse.spark.sql(
            f"SELECT 'a' AS code, '{name}' AS name, 'a' AS shelf"
        )
        changes = scd2(warehouse.for_update(table), source_df, ["code"], ["name"], NOW)
        warehouse.commit("load", [warehouse.draft(table, changes)], NOW)
        closed_df = warehouse[table].filter("is_active = 'N'")
        closed_version_files.append(
            set(
                collect_sorted_tuples(closed_df.select(input_file_name().alias("file")))
            )
        )
    assert closed_version_files[0] < closed_version_files[1] < closed_version_files[2]
    assert collect_sorted_tuples(warehouse[table], "name", "is_active") == [
        ("x", "N"),
        ("y", "N"),
        ("z", "Y"),
    ]


@pytest.mark.parametrize(
    "table", [ITEMS, PARTITIONED_ITEMS], ids=["plain", "partitioned"]
)
def test_parquet_files_contain_only_declared_columns(warehouse, table):
    expected_columns = [
        name for name in table.columns if name != table.partition_column
    ]
    for names_by_code in ({"a1": "x", "a2": "x"}, {"a1": "changed", "b1": "new"}):
        commit_upsert(warehouse, table, **names_by_code)
        folders = (
            Path(p.removeprefix("file:"))
            for p in warehouse.paths(warehouse.state(table))
        )
        files = [file for folder in folders for file in folder.glob("*.parquet")]
        assert files and all(
            pq.read_schema(file).names == expected_columns for file in files
        )


def test_readopting_modified_table_requires_discard_flag(warehouse, tmp_path):
    export = Export(warehouse.spark, str(tmp_path))
    create_table_df(warehouse.spark, ITEMS, [{"id": 1, "code": "a1"}]).write.parquet(
        export.path(ITEMS)
    )
    commit_upsert(warehouse.adopt(export, [ITEMS]), ITEMS, a1="changed")

    with pytest.raises(FileExistsError, match="items"):
        warehouse.adopt(export, [ITEMS])
    assert collect_sorted_tuples(warehouse[ITEMS], "name") == [("changed",)]
    assert collect_sorted_tuples(
        warehouse.adopt(export, [ITEMS], discard=True)[ITEMS], "name"
    ) == [(None,)]


def test_error_status_does_not_truncate_detail():
    assert format_error_status(
        BadDataError("22000", "Bad", "long " * 999 + "end")
    ).endswith("long end")


def test_adopted_files_are_never_modified(warehouse, tmp_path):
    export = Export(warehouse.spark, str(tmp_path))
    exported_rows = [
        {"id": 500_000, "code": "a1", "name": "x"},
        {"id": -1, "code": "a0", "name": "x"},
    ]
    create_table_df(warehouse.spark, ITEMS, exported_rows).write.parquet(
        export.path(ITEMS)
    )
    original_contents = {
        path: path.read_bytes() for path in Path(export.path(ITEMS)).iterdir()
    }

    warehouse.adopt(export, [ITEMS])
    commit_upsert(warehouse, ITEMS, a2="new")
    commit_upsert(warehouse, ITEMS, a2="changed")
    assert warehouse.state(ITEMS).adopted
    assert commit_upsert(warehouse, ITEMS, a1="changed").rows_after == 3

    assert (
        collect_sorted_tuples(warehouse[ITEMS].filter("id >= 500000"), "name")
        == [("changed",)] * 2
    )
    assert {
        path: path.read_bytes() for path in Path(export.path(ITEMS)).iterdir()
    } == original_contents


@pytest.mark.parametrize("table", [ITEMS, Table("keyless", {"code": TEXT})], ids=repr)
def test_task_retries_do_not_drop_or_duplicate_rows(warehouse, table):
    def fail_on_first_attempt(batches):
        from pyspark import TaskContext

        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("A failure made up for the test")

    codes_df = warehouse.spark.range(1000, numPartitions=3).selectExpr(
        "string(id) AS code"
    )
    flaky_df = codes_df.mapInArrow(fail_on_first_attempt, codes_df.schema)
    inserts_df = flaky_df.withColumns(
        dict.fromkeys(["name", "update_dt", "shelf"], lit(None))
    )
    entry = warehouse.commit("load", [warehouse.draft(table, Changes(inserts_df))], NOW)
    assert entry.rows_inserted == warehouse[table].count() == 1000
    assert warehouse[table].select(table.key_column).distinct().count() == 1000


@pytest.mark.parametrize(
    "table", [ITEMS, PARTITIONED_ITEMS], ids=["plain", "partitioned"]
)
def test_compaction_preserves_rows_and_leaves_old_folders_unused(warehouse, table):
    for code in ("a1", "a2", "a3"):
        commit_upsert(warehouse, table, **{code: "x"})
    rows_before = collect_sorted_tuples(warehouse[table])
    paths_before = warehouse.paths(warehouse.state(table))

    compact(warehouse, table, NOW)
    assert collect_sorted_tuples(warehouse[table]) == rows_before
    assert len(warehouse.state(table).folders) == 1
    unused_paths = find_unused_paths(warehouse, table)
    assert [path for path in unused_paths if PATCHES_FOLDER not in path] == sorted(
        paths_before
    )


def test_scratch_directory_uses_checkpoint_dir_and_is_removed_on_exit(spark):
    with ScratchDirectory(spark) as scratch:
        assert scratch.keep(spark.range(5)).count() == 5
        assert get_checkpoint_dir(spark) in scratch.location
    assert not scratch.exists(".")


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "/shared"}, sparkContext=spark_context
    )
    assert get_checkpoint_dir(configured_spark) == "/shared"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_updated_partitions_are_rewritten_in_one_shuffle(warehouse, monkeypatch):
    monkeypatch.setattr("martwright.sources.patching._STRETCH_ROWS", 4)
    names_by_code = {f"{shelf}{i}": str(i % 3) for shelf in "ab" for i in range(20)}
    commit_upsert(warehouse, PARTITIONED_ITEMS, **names_by_code)
    updates_df = (
        warehouse.for_update(PARTITIONED_ITEMS)
        .filter("name != '1'")
        .withColumn("name", lit(None))
    )
    with measured(warehouse.spark) as metrics:
        draft = warehouse.draft(
            PARTITIONED_ITEMS, Changes(None, updates_df, ("name",), balanced=True)
        )

    expected = sorted(
        (code, "1" if name == "1" else None) for code, name in names_by_code.items()
    )
    assert collect_sorted_tuples(warehouse.preview(draft), "code", "name") == expected
    assert (metrics["shuffled by _file"], metrics["shuffled by shelf"]) == (1, 0)
