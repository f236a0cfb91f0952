"""Hadoop file system helpers and staging of intermediate results that survive executor loss."""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR = "spark.checkpoint.dir"


class Folder:
    """A path accessible to all executors. ``folder / name`` returns a child file or folder."""

    def __init__(self, spark: SparkSession, path: str | Path | Folder) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def make(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def is_complete(self) -> bool:
        """Return whether the folder has the ``_SUCCESS`` marker of a completed Spark write."""
        return (self / "_SUCCESS").exists()

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries."""
        fs, path = self._resolve()
        statuses = fs.listStatus(path) if fs.exists(path) else []
        return sorted(status.getPath().getName() for status in statuses)

    def for_output(self) -> str:
        """Return the path for overwriting, after checking that it contains only Spark output."""
        if any(
            not re.match(r"part-|_SUCCESS|_temporary|\w+=", name)
            for name in self.names()
        ):
            raise FileExistsError(f"{self} holds files that no Spark job wrote")
        return self.path

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def rename(self, target: Folder) -> None:
        """Move this file or folder to ``target``, which must not already exist."""
        fs, path = self._resolve()
        _, target_path = target._resolve()
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(path, target_path):
            raise FileExistsError(f"Could not move {self} to {target}")

    def write_note(self, name: str, content: dict) -> None:
        """Atomically write a small JSON metadata file, failing if it already exists."""
        temp_file = self / f"_draft-{uuid.uuid4().hex}"
        fs, path = temp_file._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        temp_file.rename(self / name)

    def read_note(self, name: str) -> dict | None:
        """Read a JSON metadata file, or return None if it does not exist."""
        fs, path = (self / name)._resolve()
        if not fs.exists(path):
            return None
        stream = fs.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def _resolve(self) -> tuple:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def validate_folder_name(name: str) -> str:
    """Validate that a run or load ID is a safe, non-hidden folder name and return it."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", name):
        raise ValueError(
            f"{name!r} must be letters and digits, optionally joined by . _ or -"
        )
    return name


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether all executors run on the local machine."""
    return spark.sparkContext.master.startswith("local")


def create_scratch_folder(spark: SparkSession, label: str) -> Folder:
    """Create a temporary folder under ``spark.checkpoint.dir``, deleted on application exit.

    The setting is optional only in local mode.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not is_single_machine(spark):
        raise RuntimeError(f"Set {CHECKPOINT_DIR} to a folder that all executors share")
    parent = Folder(spark, checkpoint_dir or f"file:{tempfile.gettempdir()}")
    folder = parent / f"{validate_folder_name(label)}-{uuid.uuid4().hex}"
    fs, path = folder._resolve()
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


def writer_with_success_marker(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that overwrites any partial output and adds ``_SUCCESS`` on completion."""
    marker_option = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    return rows.write.mode("overwrite").option(marker_option, "true")


def stage(rows: DataFrame, folder: Folder) -> DataFrame:
    """Materialize rows as Parquet in a folder and read them back, truncating their lineage."""
    writer_with_success_marker(rows).parquet(folder.for_output())
    return folder.spark.read.schema(rows.schema).parquet(folder.path)


def stage_in_scratch(rows: DataFrame, label: str) -> DataFrame:
    """Stage rows in a new scratch folder."""
    return stage(rows, create_scratch_folder(rows.sparkSession, label) / "rows")


def stage_and_count(rows: DataFrame, folder: Folder) -> tuple[DataFrame, int]:
    """Stage rows and count them in a single pass."""
    observation = Observation()
    staged_df = stage(rows.observe(observation, F.count("*").alias("rows")), folder)
    return staged_df, observation.get["rows"]


def stage_once(folder: Folder, compute: Callable[[], DataFrame]) -> DataFrame:
    """Return a folder's staged rows, computing them only if no previous attempt completed."""
    if folder.is_complete():
        return folder.spark.read.parquet(folder.path)
    return stage(compute(), folder)


def stage_partitioned(
    rows: DataFrame, partition_column: str, folder: Folder
) -> DataFrame:
    """Like ``stage_once``, but partition by a column to write multiple outputs in one pass."""
    if not folder.is_complete():
        writer = writer_with_success_marker(rows).option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy(partition_column).parquet(folder.for_output())
    return folder.spark.read.schema(rows.schema).parquet(folder.path)
