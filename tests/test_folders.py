"""Tests for scratch folders, JSON metadata files and DataFrame staging."""

from types import SimpleNamespace

import pytest

from enrichflow.sources import folders
from enrichflow.sources.folders import CHECKPOINT_DIR, create_scratch_folder, stage_once
from tests.support import to_multiset


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    first = create_scratch_folder(spark, "test")
    second = create_scratch_folder(spark, "test")
    assert first.path != second.path and first.path.startswith(
        checkpoint_dir.rstrip("/")
    )


def test_local_mode_without_checkpoint_dir_falls_back_to_temp_dir(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "CHECKPOINT_DIR", "a.setting.that.is.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(
        folders.tempfile, "gettempdir", lambda: str(tmp_path / "temp files")
    )
    assert to_multiset(folders.stage_in_scratch(spark.range(3), "test")) == to_multiset(
        spark.range(3)
    )
    assert list((tmp_path / "temp files").glob("test-*/rows/*.parquet"))


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "test"
        )


def test_metadata_file_is_never_overwritten(folder):
    assert folder.read_note("note.json") is None
    folder.write_note("note.json", {"hub": "Nørre"})
    with pytest.raises(FileExistsError):
        folder.write_note("note.json", {})
    assert folder.read_note("note.json") == {"hub": "Nørre"}


def test_stage_once_reuses_only_complete_output(spark, folder, tmp_path):
    (tmp_path / "rows").mkdir()
    (tmp_path / "rows" / "part-0.parquet").write_text("left by a stopped job")
    assert to_multiset(
        stage_once(folder / "rows", lambda: spark.range(3))
    ) == to_multiset(spark.range(3))
    assert to_multiset(stage_once(folder / "rows", pytest.fail)) == to_multiset(
        spark.range(3)
    )
