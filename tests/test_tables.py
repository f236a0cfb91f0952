"""Test appends, schema evolution and rewrites for folder and catalog tables."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from enrichflow.sources import tables
from enrichflow.sources.tables import CatalogTable, FolderTable
from tests.support import to_multiset, simulate_partial_commit, physical_plan, settings

NARROW_SCHEMA = "vanid bigint, race string"
EXISTING_ROWS = [(1, ""), (1, ""), (None, None), (-(2**40), " 🌱\n" * 20_000)]


@pytest.mark.parametrize("load_id", ["../outside", "_hidden", "it's", ""])
def test_append_rejects_invalid_load_id(spark, folder, load_id):
    with pytest.raises(ValueError, match="must be letters"):
        FolderTable(folder).append(
            spark.createDataFrame(EXISTING_ROWS, NARROW_SCHEMA), load_id
        )


def test_rewrite_rejects_folder_with_unrelated_files(spark, folder, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        FolderTable(folder).rewrite(spark.createDataFrame(EXISTING_ROWS, NARROW_SCHEMA))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_appends_preserve_bucketing_so_reads_avoid_shuffle(spark, folder):
    df = spark.range(200).toDF("vanid")
    FolderTable(folder, buckets=3).append(df, "first")
    reopened_table = FolderTable(folder, buckets=5)
    reopened_table.append(df, "second")

    bucket_id = F.regexp_extract(F.input_file_name(), r"_(\d{5})\.c", 1)
    key_buckets_df = (
        reopened_table.read().select("vanid", bucket_id.alias("bucket")).distinct()
    )
    assert (
        key_buckets_df.count(),
        key_buckets_df.select("bucket").distinct().count(),
    ) == (200, 3)
    counts_df = reopened_table.read_by_key().groupBy("vanid").count()
    assert "Exchange" not in physical_plan(counts_df)
    assert to_multiset(counts_df) == to_multiset((vanid, 2) for vanid in range(200))


@pytest.mark.parametrize("count", [8, 32])
def test_skewed_bucket_is_written_and_read_by_multiple_tasks(
    spark, folder, monkeypatch, count
):
    skewed_key = F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id")).alias("vanid")
    df = spark.range(0, 60_000, 1, 16).select(
        skewed_key, F.sha1(F.col("id").cast("string"))
    )
    table = FolderTable(folder, buckets=count)
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "300k"}):
        table.append(df.toDF("vanid", "text"), "first")
    bucket_ids = [
        re.search(r"_(\d{5})\.c", path)[1] for path in table.read().inputFiles()
    ]
    assert max(map(bucket_ids.count, bucket_ids)) >= 3
    assert count <= tables.SMALL_BUCKET_COUNT or len(bucket_ids) < 2 * count

    monkeypatch.setattr(tables, "SMALL_BUCKET_BYTES", 1000)
    assert "Exchange" in physical_plan(table.read_by_key().groupBy("vanid").count())


def test_rewrite_preserves_sort_order_within_files(spark, folder):
    table = FolderTable(folder, sort_by="day_no")
    table.append(
        spark.range(500).selectExpr("id AS vanid", "hash(id) AS day_no"), "first"
    )
    table.rewrite(table.read().distinct())
    days_per_file = [
        pq.read_table(path)["day_no"].to_pylist() for path in table.read().inputFiles()
    ]
    assert days_per_file and all(days == sorted(days) for days in days_per_file)


def test_failed_rewrite_leaves_table_unchanged(spark, folder):
    table = FolderTable(folder)
    table.append(spark.createDataFrame(EXISTING_ROWS, NARROW_SCHEMA), "first")
    failing_expr = F.when(F.col("vanid") == 1, F.raise_error("stopped")).otherwise(
        "new"
    )
    with pytest.raises(Exception, match="stopped"):
        table.rewrite(table.read().withColumn("hub", failing_expr))
    assert to_multiset(table.read()) == to_multiset(EXISTING_ROWS)


def test_rewrite_interrupted_before_publish_leaves_table_unchanged(
    spark, folder, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    table = FolderTable(folder)
    table.append(spark.createDataFrame(EXISTING_ROWS, NARROW_SCHEMA), "first")
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(FolderTable, "_publish", raise_interrupt)
        table.rewrite(table.read().distinct())
    assert to_multiset(table.read()) == to_multiset(EXISTING_ROWS)
    table.rewrite(table.read().distinct())
    assert to_multiset(table.read()) == to_multiset(set(EXISTING_ROWS))


def test_rewrites_preserve_load_ids_and_retain_at_most_two_versions(spark, folder):
    table = FolderTable(folder)
    df = spark.createDataFrame([(1, "a")], NARROW_SCHEMA)
    table.append(df, "first")
    for _ in range(3):
        table.rewrite(table.read())
    table.append(df, "first")
    assert to_multiset(table.read()) == to_multiset(df)
    assert len(list(Path(folder.path).rglob("*.parquet"))) == 2
    table.rewrite(df.limit(0))
    assert (
        table.read().isEmpty()
        and table.read_by_key().groupBy("vanid").count().isEmpty()
    )


def test_partially_committed_load_is_invisible_and_retry_is_idempotent(spark, folder):
    table = FolderTable(folder, buckets=4)
    df = spark.range(1000).toDF("vanid")
    table.append(df.filter("vanid < 10"), "first")
    table.append(df.filter("vanid >= 10"), "second")
    simulate_partial_commit(folder / "blue/second")
    assert not table.has_load("second")
    assert table.read().count() == table.read_by_key().count() == 10

    table.rewrite(table.read())
    for _ in range(2):
        table.append(df.filter("vanid >= 10"), "second")
    assert (
        to_multiset(table.read()) == to_multiset(table.read_by_key()) == to_multiset(df)
    )


def test_rewrite_can_rebucket_and_key_lookups_prune_buckets(spark, folder):
    table = FolderTable(folder, buckets=2)
    table.append(spark.range(100).toDF("vanid"), "first")
    table.rewrite(table.read(), buckets=8)
    table.append(spark.range(100).toDF("vanid"), "second")
    counts_df = table.read_keys([7]).groupBy("vanid").count()
    assert "SelectedBucketsCount: 1 out of 8" in physical_plan(counts_df)
    assert (
        to_multiset(counts_df) == to_multiset([(7, 2)])
        and table.read_keys([]).isEmpty()
    )


def test_skewed_catalog_bucket_is_read_by_multiple_tasks(
    spark, folder, monkeypatch, request
):
    table = CatalogTable(spark, "skewed", buckets=4, location=folder / "skewed")
    assert not table.exists()
    request.addfinalizer(lambda: spark.sql("DROP TABLE skewed"))
    columns = ("IF(id % 3 > 0, 7, id) AS vanid", "md5(string(id)) AS text")
    df = spark.range(0, 9000, 1, 4).selectExpr(*columns)
    table.append(df, "first")
    assert "Exchange" not in physical_plan(table.read_by_key().groupBy("vanid").count())

    monkeypatch.setattr(tables, "SMALL_BUCKET_BYTES", 1000)
    assert "Exchange" in physical_plan(table.read_by_key().groupBy("vanid").count())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        assert (
            table.read()
            .filter("vanid = 7")
            .select(F.spark_partition_id())
            .distinct()
            .count()
            > 1
        )
    assert to_multiset(table.read()) == to_multiset(df)
