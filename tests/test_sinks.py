"""Tests for published tables and materialized intermediate results."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from aulastat.sinks import Table, materialize, scratch, scratch_scope, tables
from aulastat.sinks.files import Folder
from tests.comparing import sorted_rows
from tests.stopping import get_file_mtimes, stopped_at_commit
from tests.tables import create_df


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, "id long, value string", list(values))


def test_uncommitted_write_is_not_visible(spark, tmp_path, rows):
    table = Table(spark, tmp_path)
    with stopped_at_commit(0):
        table.replace(rows((1, "lost")))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(rows((1, "old")))
    with stopped_at_commit(0):
        table.replace(rows((2, "new")))
    assert sorted_rows(Table(spark, tmp_path).read()) == [(1, "old")]
    table.replace(rows((3, "newest")))
    assert sorted_rows(spark.read.parquet(*table.unused_paths())) == [
        (1, "lost"),
        (2, "new"),
    ]


def test_append_is_idempotent_per_version(spark, tmp_path, rows):
    table = Table(spark, tmp_path)
    for version in (1, 2, 2):
        table.append(rows((version, "x")), version)
    assert sorted_rows(table.read()) == [(1, "x"), (2, "x")]
    assert sorted_rows(table.read(before=2)) == [(1, "x")]


def test_concurrent_refresh_fails_unless_labels_match(spark, tmp_path, rows):
    def build_with_concurrent_write(label):
        Table(spark, tmp_path).replace(rows((1, "faster")), label=label)
        return rows((1, "slower"))

    table = Table(spark, tmp_path)
    assert sorted_rows(
        table.refresh("a", lambda: build_with_concurrent_write("a"))
    ) == [(1, "faster")]
    with pytest.raises(FileExistsError):
        table.refresh("b", lambda: build_with_concurrent_write("c"))


def test_writer_compacts_folders_and_deletes_only_its_own(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 3)
    monkeypatch.setattr(tables, "KEPT_VERSIONS", 2)
    expected = {row_id: "first" for row_id in range(500)}
    Table(spark, tmp_path).upsert(rows(*expected.items()), ["id"])
    previous_run_mtimes = get_file_mtimes(tmp_path)

    table = Table(spark, tmp_path)
    for step in range(9):
        previous_rows = sorted(expected.items())
        changes = {step % 4: f"step {step}", (step + 1) % 4: None, 10 + step: None}
        table.upsert(
            rows(*changes.items()).coalesce(1), ["id"], delete=F.isnull("value")
        )
        expected = {key: value for key, value in (expected | changes).items() if value}
    assert sorted_rows(table.read()) == sorted(expected.items())
    assert sorted_rows(table.read(before=table.version())) == previous_rows
    assert len(table.folders()) <= 3
    assert len(list(tmp_path.glob("v*"))) <= 6
    assert previous_run_mtimes.items() <= get_file_mtimes(tmp_path).items()


def test_folder_does_not_delete_or_overwrite_unowned_files(spark, tmp_path):
    (tmp_path / "theirs").write_text("keep")
    folder = Folder(spark, str(tmp_path))
    folder.discard("theirs")
    with pytest.raises(FileExistsError):
        folder.create_text("theirs", "other")
    assert (tmp_path / "theirs").read_text() == "keep"


def test_materialized_results_stay_in_shared_folder_until_scope_exits(spark, rows):
    with scratch_scope():
        materialized_df = materialize(rows((1, "x")))
        assert sorted_rows(materialized_df) == [(1, "x")]
        path = Path(urlparse(materialized_df.inputFiles()[0]).path)
        assert path.is_relative_to(urlparse(scratch.shared_folder(spark)).path)
    assert not path.exists()


def test_cluster_requires_configured_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.aulastat.neverSet")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="every executor can reach"):
        scratch.shared_folder(spark)
