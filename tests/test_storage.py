"""Tests for intermediate data storage and cleanup."""

from types import SimpleNamespace

import pytest

from tablewright.errors import ConfigError
from tablewright.storage import (
    FileSystem,
    materialize,
    owning_copies,
    scratch_folder,
    shared_folder,
)
from tests.support import local_path


def test_scratch_data_is_stored_in_shared_directory_and_deleted_on_exit(spark):
    with scratch_folder(spark) as scratch_dir:
        (file,) = materialize(spark.range(3).coalesce(1), scratch_dir).inputFiles()
        assert local_path(file).is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not local_path(scratch_dir).exists()


def test_rejects_cluster_without_shared_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context), "rows")


def test_preexisting_directory_is_never_reused_or_deleted(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    fs = FileSystem(spark)
    with pytest.raises(FileExistsError):
        fs.create(str(tmp_path))
    fs.release_parts(str(tmp_path), ["theirs"])
    fs.release(str(tmp_path))
    assert (tmp_path / "theirs").exists()


def test_materialized_files_are_deleted_when_owning_context_exits(spark):
    with owning_copies(spark):
        (file,) = materialize(spark.range(3).coalesce(1)).inputFiles()
        assert local_path(file).exists()
    assert not local_path(file).exists()
