"""Tests for versioned table storage and scratch data."""

import random
from pathlib import Path
from types import SimpleNamespace
from zipfile import ZipFile

import pytest
from pyspark import SparkFiles
from pyspark.errors import PySparkException

from lotbook.operators.checks import SchemaMismatchError
from lotbook.operators.groups import constant_rows
from lotbook.shipping import ship_package
from lotbook.sources import tables
from lotbook.sources.files import Folder
from lotbook.sources.scratch import (
    materialize,
    materialize_result,
    create_scratch_folder,
    scratch_scope,
)
from lotbook.sources.tables import ConcurrentCommit, Table, VersionPurged
from tests.comparing import assert_same_rows, collect_by_key


@pytest.fixture
def rows(spark):
    return lambda values: constant_rows(spark, values.items(), k="STRING", v="INT")


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda **kwargs: Table(spark, str(tmp_path / "a table"), **kwargs)


def read_as_dict(table, version=None):
    return collect_by_key("k", table.read(version), "v")


def test_upserts_and_deletes_match_dict_semantics_across_compactions(
    rows, open_table, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PATCHES", 3)
    rng, table, expected = random.Random(1), open_table(), {}
    for step in range(9):
        scope = rng.sample([*"abcdef", "", None], 4)
        updates = dict.fromkeys(scope[:2], step)
        if step % 2:
            table.upsert(rows(updates), ["k"], scope=rows(dict.fromkeys(scope, 0)))
            expected = {
                key: value for key, value in expected.items() if key not in scope
            } | updates
        else:
            table.upsert(rows(updates), ["k"])
            expected |= updates

        assert read_as_dict(open_table()) == expected


def test_failed_or_uncommitted_write_leaves_table_unchanged(rows, open_table):
    table = open_table()
    table.replace(rows({"a": 1}))
    failing_df = rows({"a": 2}).selectExpr(
        "k", "IF(v = 2, raise_error('lost'), v) AS v"
    )

    with pytest.raises(PySparkException, match="lost"):
        table.upsert(failing_df, ["k"])
    table.draft(rows({"a": 3}))

    assert read_as_dict(open_table()) == {"a": 1}
    open_table().upsert(rows({"b": 4}), ["k"])
    assert read_as_dict(open_table()) == {"a": 1, "b": 4}


def test_conflicting_commit_is_rejected_until_writer_reloads(rows, open_table):
    open_table().replace(rows({"a": 1}))
    first_writer = open_table()
    second_writer = open_table()
    first_writer.upsert(rows({"b": 2}), ["k"])

    with pytest.raises(ConcurrentCommit):
        second_writer.upsert(rows({"c": 3}), ["k"])
    assert read_as_dict(second_writer) == {"a": 1}

    second_writer.reload()
    second_writer.upsert(rows({"c": 3}), ["k"])
    assert read_as_dict(open_table()) == {"a": 1, "b": 2, "c": 3}


def test_schema_mismatch_is_rejected_before_writing(rows, open_table, tmp_path):
    with pytest.raises(SchemaMismatchError, match="v: found int, declared bigint"):
        open_table(declared={"k": "string", "v": "bigint"}).replace(rows({"a": 1}))
    assert not list(tmp_path.iterdir())

    open_table().replace(rows({"a": 1}))
    with pytest.raises(SchemaMismatchError):
        open_table().upsert(rows({"a": 1}).drop("v"), ["k"])


def test_changed_since_returns_old_and_new_rows_until_table_is_replaced(
    rows, open_table
):
    table = open_table()
    table.replace(rows({"a": 1, "b": 1}))
    table.upsert(rows({"b": 2, "c": 2}), ["k"])

    assert_same_rows(table.changed_since(1).collect(), [("b", 1), ("b", 2), ("c", 2)])
    assert read_as_dict(table, version=1) == {"a": 1, "b": 1}

    table.compact()
    assert table.changed_since(1) is None
    assert table.changed_since(2).isEmpty()

    table.replace(rows({"a": 5}))
    assert table.changed_since(3) is None


def test_purge_removes_only_files_written_by_same_handle(rows, open_table):
    (existing_file,) = open_table().replace(rows({"a": 1})).inputFiles()
    table = open_table()
    table.replace(rows({"a": 2}))
    table.replace(rows({"a": 3}))
    assert len(table.superseded()) == 2

    table.purge()

    assert [Path(folder).name for folder in table.superseded()] == [
        Path(existing_file).parent.name
    ]
    assert read_as_dict(table) == {"a": 3}


def test_folder_does_not_remove_entries_it_does_not_own(spark, tmp_path):
    (tmp_path / "foreign").write_text("kept")

    assert not Folder(spark, str(tmp_path)).remove_own("foreign")
    assert (tmp_path / "foreign").exists()


def test_scratch_data_uses_checkpoint_dir_and_is_deleted_on_scope_exit(spark, rows):
    with scratch_scope(spark):
        (file,) = materialize(rows({"a": 1}), "test").inputFiles()
        path = Path(file.removeprefix("file://"))
        assert path.exists()

    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert path.is_relative_to(checkpoint_dir.removeprefix("file:"))
    assert not path.exists()


def test_materialized_result_is_readable_after_scratch_cleanup(spark, rows):
    def compute():
        intermediate_df = materialize(rows({"a": 1}), "step")
        files.extend(intermediate_df.inputFiles())
        return intermediate_df

    files = []
    result_df = materialize_result(spark, "outcome", compute)

    assert result_df.collect() == [("a", 1)]
    assert files and not any(
        Path(file.removeprefix("file://")).exists() for file in files
    )


def test_package_is_shipped_to_executors_once(spark):
    ship_package(spark)
    ship_package(spark)

    (archive,) = (
        file for file in spark.sparkContext.listFiles if "lotbook" in Path(file).name
    )
    assert (
        "lotbook/sources/tables.py"
        in ZipFile(SparkFiles.get(Path(archive).name)).namelist()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=cluster_context), "test"
        )


def test_upserts_merge_patches_without_rewriting_base(rows, open_table):
    table = open_table()
    table.replace(rows({"base": 0, "0": 0}))
    base = table.head.base

    for step in range(30):
        table.upsert(rows({str(step % 4): step}), ["k"])

    assert table.head.base == base and len(table.head.patches) == 7
    assert read_as_dict(open_table()) == {"base": 0, "0": 28, "1": 29, "2": 26, "3": 27}
    assert table.read_with_replaced().count() == 2 + 4 + 6


def test_withdrawn_version_is_unreadable_even_from_stale_handle(rows, open_table):
    open_table().replace(rows({"a": 1, "secret": 1}))
    stale_table = open_table()
    open_table().replace(rows({"a": 1}), withdraw=True)
    open_table().replace(rows({"a": 2}))

    assert read_as_dict(stale_table) == {"a": 2}
    assert read_as_dict(open_table(), version=2) == {"a": 1}
    for table in (stale_table, open_table()):
        with pytest.raises(VersionPurged):
            table.read(1)
