"""Target tables for the sync, with bucketing by key, schema evolution and idempotent appends."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from enrichflow.session import get_task_slots
from enrichflow.sources.folders import (
    Folder,
    validate_folder_name,
    writer_with_success_marker,
)

# A bucketed scan uses one task per bucket. A bucket up to SMALL_BUCKET_BYTES always fits in a task.
# One up to MAX_BUCKET_BYTES fits if it is at most MAX_BUCKET_SKEW times the mean bucket size.
SMALL_BUCKET_BYTES = 16 << 20
MAX_BUCKET_BYTES = 2 << 30
MAX_BUCKET_SKEW = 2

SMALL_BUCKET_COUNT = 16


class SchemaConflictError(ValueError):
    """Raised when a batch's schema conflicts with the table's and adding columns cannot fix it."""


class Table(Protocol):
    """Interface for the sync's history and error tables."""

    def exists(self) -> bool:
        """Return whether the table exists."""

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""

    def read(self) -> DataFrame:
        """Read all rows."""

    def read_by_key(self) -> DataFrame:
        """Read all rows, pre-partitioned by key if the table supports it."""
        return self.read()

    def read_ids(self) -> DataFrame:
        """Read all keys, possibly with duplicates. Remote tables transfer only the keys."""
        return self.read_by_key()

    def read_stamps(self, column: str) -> DataFrame:
        """Read all (key, parseable timestamp) pairs, possibly with duplicates.

        Remote tables transfer only these pairs.
        """
        return self.read_by_key()

    def append(self, batch_df: DataFrame, load_id: str) -> None:
        """Add the batch's new columns, then append its rows. Idempotent per load ID."""


def get_new_columns(table: StructType, batch_schema: StructType) -> list[StructField]:
    """Return the batch columns missing from the table as nullable fields; reject type changes."""
    table_types = {field.name.lower(): field.dataType.simpleString() for field in table}
    type_conflicts = [
        f"{field.name} is {table_types[field.name.lower()]}, not {field.dataType.simpleString()}"
        for field in batch_schema
        if table_types.get(field.name.lower())
        not in (None, field.dataType.simpleString())
    ]
    if type_conflicts:
        raise SchemaConflictError(
            f"The batch changes column types: {'; '.join(type_conflicts)}"
        )
    return [
        StructField(f.name, f.dataType)
        for f in batch_schema
        if f.name.lower() not in table_types
    ]


def by_bucket(rows: DataFrame, key: str, buckets: int) -> DataFrame:
    """Partition rows for a bucketed write, where each task writes one file per bucket it holds.

    With few buckets the files are large enough, so the shuffle is skipped. With many, rows are
    rebalanced by bucket first, and adaptive query execution splits skewed buckets across tasks.
    """
    return (
        rows if buckets <= SMALL_BUCKET_COUNT else rows.hint("rebalance", buckets, key)
    )


@dataclass(frozen=True)
class _TableLayout:
    version: int
    schema: dict
    key: str
    buckets: int
    live: str = "blue"
    retracted: Sequence[str] = ()

    @property
    def spare(self) -> str:
        return "green" if self.live == "blue" else "blue"

    @property
    def columns(self) -> StructType:
        return StructType.fromJson(self.schema)

    def next(self, **changes: object) -> _TableLayout:
        return replace(self, version=self.version + 1, **changes)


class FolderTable(Table):
    """A path-based, bucketed Parquet table that does not require a metastore.

    The location has two data folders, ``blue`` and ``green``, one of which is live. Each append
    writes a subfolder of the live folder, named after its load ID, and is invisible to readers
    until its ``_SUCCESS`` marker commits it. A rewrite populates the standby folder and then
    switches to it. The latest metadata file in ``_layout`` records the live folder, the schema,
    the bucket count and the retracted loads.

    Only one job may write at a time. An open DataFrame stays valid across one rewrite, but not two.
    """

    def __init__(
        self,
        location: Folder,
        key: str = "vanid",
        buckets: int | None = None,
        sort_by: str | None = None,
    ) -> None:
        """``key`` and ``buckets`` apply only to a new table; an existing one keeps its settings.

        Files are sorted by ``sort_by`` to enable data skipping for filters on that column.
        """
        self.spark = location.spark
        self.location = location
        self._layouts = location / "_layout"
        self._absorbed = location / "_rewritten"
        self._key = key
        self._buckets = buckets
        self._sort_by = sort_by

    def exists(self) -> bool:
        return self._has_version(1)

    def create(self, schema: StructType) -> None:
        if self.exists():
            return
        if set(self.location.names()) - {"_layout"}:
            raise FileExistsError(f"{self.location} is not empty and holds no table")
        schema_json = StructType(get_new_columns(StructType(), schema)).jsonValue()
        self._publish(
            _TableLayout(
                1, schema_json, self._key, self._buckets or get_task_slots(self.spark)
            )
        )

    def read(self) -> DataFrame:
        """Read all rows, splitting the scan by size so that hot keys do not skew tasks."""
        layout = self._layout()
        data_dir = self.location / layout.live
        paths = [(data_dir / load_id).path for load_id in self._published_loads(layout)]
        if any(_is_data_file(name) for name in data_dir.names()):
            paths.append(f"{data_dir}/part-*.parquet")
        return _read_files(self.spark, layout.columns, paths)

    def read_by_key(self) -> DataFrame:
        """Read all rows with a bucketed scan, so aggregations and joins by key need no shuffle.

        Falls back to ``read`` if a bucket is too large for one task. It also falls back while an
        uncommitted or retracted load is present, because a bucketed scan covers the whole folder.
        """
        layout = self._layout()
        data_dir = self.location / layout.live
        if not data_dir.exists() or not _buckets_fit_tasks(data_dir):
            return self.read()
        committed_loads = self._published_loads(layout)
        with self._catalog_name() as table_name:
            escaped_uri = data_dir.uri.replace("\\", "\\\\").replace("'", "\\'")
            self.spark.sql(
                f"CREATE TABLE {table_name} ({layout.columns.toDDL()}) USING parquet "
                "OPTIONS (recursiveFileLookup 'true') "
                f"CLUSTERED BY (`{layout.key}`) INTO {layout.buckets} BUCKETS LOCATION '{escaped_uri}'"
            )
            bucketed_df = self.spark.table(table_name)
        # Spark has already listed the files, so this also detects a load that started concurrently.
        return (
            bucketed_df
            if _list_load_folders(data_dir) == committed_loads
            else self.read()
        )

    def read_keys(self, keys: Sequence[int]) -> DataFrame:
        """Look up a small set of keys, using bucket pruning and, in sorted files, page skipping."""
        key_list = ", ".join(map(str, keys))
        predicate = f"`{self._layout().key}` IN ({key_list})" if keys else "false"
        return self.read_by_key().filter(predicate)

    def has_load(self, load_id: str) -> bool:
        """Return whether the load has been committed or retracted."""
        if not self.exists():
            return False
        layout = self._layout()
        load_dir = self.location / layout.live / validate_folder_name(load_id)
        return (
            load_dir.is_complete()
            or self._is_absorbed(load_id)
            or load_id in layout.retracted
        )

    def since_rewrite(self) -> tuple[int, float]:
        """Return the number of loads since the last rewrite and their fraction of table bytes."""
        layout = self._layout()
        data_dir = self.location / layout.live
        load_ids = self._published_loads(layout)
        appended_bytes = sum((data_dir / load_id).size() for load_id in load_ids)
        return len(load_ids), appended_bytes and appended_bytes / data_dir.size()

    def can_retract(self, load_id: str) -> bool:
        """Return whether the load can be retracted, i.e. no rewrite has compacted it."""
        return not self._is_absorbed(validate_folder_name(load_id))

    def retract(self, load_id: str) -> None:
        """Atomically and permanently roll back a single load without rewriting the others."""
        if not self.can_retract(load_id):
            raise ValueError(
                f"{self.location} has been rewritten since the load {load_id}"
            )
        layout = self._layout()
        if load_id not in layout.retracted:
            self._publish(layout.next(retracted=[*layout.retracted, load_id]))

    def append(self, batch_df: DataFrame, load_id: str) -> None:
        if self.has_load(validate_folder_name(load_id)):
            return
        self.create(batch_df.schema)
        layout = self._layout()
        if new_columns := get_new_columns(layout.columns, batch_df.schema):
            layout = layout.next(
                schema=StructType([*layout.columns, *new_columns]).jsonValue()
            )
            self._publish(layout)
        self._write(batch_df, layout, self.location / layout.live / load_id)

    def rewrite(self, rows: DataFrame, buckets: int | None = None) -> None:
        """Atomically overwrite the table with ``rows``, which may be derived from the table itself.

        A failure at any point leaves either the old data or the new data, never a mix. Pass
        ``buckets`` to rebucket a table that has outgrown its bucket count.
        """
        self.create(rows.schema)
        old_layout = self._layout()
        merged_schema = StructType(
            [*old_layout.columns, *get_new_columns(old_layout.columns, rows.schema)]
        )
        new_layout = old_layout.next(
            schema=merged_schema.jsonValue(),
            live=old_layout.spare,
            buckets=buckets or old_layout.buckets,
        )
        self._write(rows, new_layout, self.location / new_layout.live)
        # Record the IDs of compacted loads so that a late retry is still a no-op.
        for load_id in self._published_loads(old_layout):
            if not self._is_absorbed(load_id):
                self._absorbed.write_note(load_id, {})
        self._publish(new_layout)

    def clear_superseded(self) -> None:
        """Truncate the standby folder, which retains the pre-rewrite data for active readers."""
        layout = self._layout()
        empty_df = _read_files(self.spark, layout.columns, [])
        self._write(empty_df, layout, self.location / layout.spare)

    def _write(self, rows: DataFrame, layout: _TableLayout, folder: Folder) -> None:
        writer = writer_with_success_marker(
            by_bucket(rows.to(layout.columns), layout.key, layout.buckets)
        )
        writer = writer.bucketBy(layout.buckets, layout.key)
        if self._sort_by:
            writer = writer.sortBy(self._sort_by)
        with self._catalog_name() as table_name:
            writer.saveAsTable(table_name, format="parquet", path=folder.uri)

    def _published_loads(self, layout: _TableLayout) -> list[str]:
        data_dir = self.location / layout.live
        active_loads = (
            load_id
            for load_id in _list_load_folders(data_dir)
            if load_id not in layout.retracted
        )
        return [
            load_id for load_id in active_loads if (data_dir / load_id).is_complete()
        ]

    def _is_absorbed(self, load_id: str) -> bool:
        return (self._absorbed / load_id).exists()

    @contextmanager
    def _catalog_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark only supports bucketing for catalog tables. Dropping an external table keeps its data.
        """
        table_name = f"enrichflow_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")

    def _has_version(self, version: int) -> bool:
        return (self._layouts / f"{version}.json").exists()

    def _layout(self) -> _TableLayout:
        """Load the latest layout. Versions are contiguous, so exponential search avoids listing."""
        latest_version, step = 0, 1
        while step:
            if self._has_version(latest_version + step):
                latest_version = latest_version + step
                step = step * 2
            else:
                step //= 2
        if not latest_version:
            raise FileNotFoundError(f"There is no table at {self.location}")
        return _TableLayout(**self._layouts.read_note(f"{latest_version}.json"))

    def _publish(self, layout: _TableLayout) -> None:
        self._layouts.write_note(f"{layout.version}.json", asdict(layout))


def _is_data_file(name: str) -> bool:
    return name.startswith("part-") and name.endswith(".parquet")


def _list_load_folders(data_dir: Folder) -> list[str]:
    return [
        name
        for name in data_dir.names()
        if name[0] not in "_." and not _is_data_file(name)
    ]


def _read_files(
    spark: SparkSession, schema: StructType, paths: Sequence[str]
) -> DataFrame:
    if not paths:
        return spark.range(0).select().to(schema)
    return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


def _buckets_fit_tasks(data_dir: Folder) -> bool:
    if data_dir.size() <= SMALL_BUCKET_BYTES:
        return True
    files_df = data_dir.spark.read.load(
        data_dir.path, format="binaryFile", recursiveFileLookup=True
    )
    bucket_id = F.regexp_extract("path", r"_(\d+)\.[^/]*$", 1)
    bucket_sizes_df = files_df.groupBy(bucket_id).agg(F.sum("length").alias("bytes"))
    max_bytes, mean_bytes = bucket_sizes_df.agg(F.max("bytes"), F.avg("bytes")).first()
    if max_bytes is None:
        return True
    return max_bytes <= max(
        SMALL_BUCKET_BYTES, min(MAX_BUCKET_BYTES, MAX_BUCKET_SKEW * mean_bytes)
    )


class CatalogTable(Table):
    """A bucketed table in the session catalog, with one partition per load."""

    LOAD_COLUMN = "load_id"

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        key: str = "vanid",
        buckets: int | None = None,
        location: Folder | None = None,
    ) -> None:
        self.spark = spark
        self.name = name
        self._key = key
        self._buckets = buckets
        self._location = location

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def create(self, schema: StructType) -> None:
        table_schema = StructType(get_new_columns(StructType(), schema)).add(
            self.LOAD_COLUMN, "string"
        )
        writer = (
            self.spark.range(0)
            .select()
            .to(table_schema)
            .write.format("parquet")
            .mode("ignore")
        )
        if self._location:
            writer = writer.option("path", self._location.uri)
        num_buckets = self._buckets or get_task_slots(self.spark)
        writer.partitionBy(self.LOAD_COLUMN).bucketBy(
            num_buckets, self._key
        ).saveAsTable(self.name)

    def read(self) -> DataFrame:
        """Read all rows with a bucketed scan, or split by size if a bucket is too large."""
        bucketed_df = self._bucketed()
        location = Folder(self.spark, self._detail("Location"))
        if _buckets_fit_tasks(location):
            return bucketed_df
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return _read_files(
            self.spark,
            bucketed_df.schema,
            [(location / partition).path for (partition,) in partitions],
        )

    def append(self, batch_df: DataFrame, load_id: str) -> None:
        partition_spec = f"{self.LOAD_COLUMN} = '{validate_folder_name(load_id)}'"
        self.create(batch_df.schema)
        if new_columns := get_new_columns(self._bucketed().schema, batch_df.schema):
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({StructType(new_columns).toDDL()})"
            )
        num_buckets = int(self._detail("Num Buckets"))
        batch_df.sparkSession.sql(
            f"INSERT OVERWRITE {self.name} PARTITION ({partition_spec}) SELECT * FROM {{rows}}",
            rows=by_bucket(
                batch_df.to(self._bucketed().schema), self._key, num_buckets
            ),
        )

    def _bucketed(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name).drop(self.LOAD_COLUMN)

    def _detail(self, name: str) -> str:
        metadata_rows = self.spark.sql(f"DESCRIBE EXTENDED {self.name}").collect()
        return {row["col_name"]: row["data_type"] for row in metadata_rows}[name]


class ColumnMappedTable(Table):
    """A table adapter that renames columns; ``column_mapping`` maps logical to stored names."""

    def __init__(self, stored: Table, column_mapping: Mapping[str, str]) -> None:
        self.stored = stored
        self._theirs = dict(column_mapping)
        self._ours = {
            stored_name: logical_name
            for logical_name, stored_name in column_mapping.items()
        }

    def exists(self) -> bool:
        return self.stored.exists()

    def create(self, schema: StructType) -> None:
        renamed_fields = [
            StructField(self._theirs.get(f.name, f.name), f.dataType) for f in schema
        ]
        self.stored.create(StructType(renamed_fields))

    def read(self) -> DataFrame:
        return self.stored.read().withColumnsRenamed(self._ours)

    def read_by_key(self) -> DataFrame:
        return self.stored.read_by_key().withColumnsRenamed(self._ours)

    def read_ids(self) -> DataFrame:
        return self.stored.read_ids().withColumnsRenamed(self._ours)

    def read_stamps(self, column: str) -> DataFrame:
        timestamps_df = self.stored.read_stamps(self._theirs.get(column, column))
        return timestamps_df.withColumnsRenamed(self._ours)

    def append(self, batch_df: DataFrame, load_id: str) -> None:
        self.stored.append(batch_df.withColumnsRenamed(self._theirs), load_id)
