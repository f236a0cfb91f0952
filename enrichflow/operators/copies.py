"""Deduplication with a task size that stays bounded as the table grows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichflow.operators.balance import repartition_by_row_count

# Rows are counted per hash bucket, so the driver collects a small result at any table size.
NUM_KEY_BUCKETS = 1024


def deduplicate_by_keys(
    df: DataFrame, keys: Sequence[str], rows_per_task: int
) -> DataFrame:
    """Keep one row per distinct value of ``keys``, in tasks of at most about ``rows_per_task``.

    All duplicates of a row would be shuffled to the same task. To avoid that skew, buckets that
    exceed the mean size by more than ``rows_per_task`` first have exact duplicates merged map-side.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(NUM_KEY_BUCKETS))
    bucket_counts = df.groupBy(bucket).count().collect()
    total = sum(count for _, count in bucket_counts)
    skewed_buckets = [
        bucket_id
        for bucket_id, count in bucket_counts
        if count > total / NUM_KEY_BUCKETS + rows_per_task
    ]
    if skewed_buckets:
        df = df.filter(~bucket.isin(skewed_buckets)).union(
            df.filter(bucket.isin(skewed_buckets)).distinct()
        )
    return repartition_by_row_count(df, keys, total, rows_per_task).dropDuplicates(
        list(keys)
    )
