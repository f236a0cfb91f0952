"""Salting and repartitioning helpers for skewed keys and tables with few input splits."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichflow.session import get_task_slots

ROWS_PER_SALT = 200_000

# A hot key accounts for more than 1 / HOT_KEY_DIVISOR of the rows. This bounds the number of hot
# keys at any table size and keeps their broadcast below 160 KB.
HOT_KEY_DIVISOR = 10_000

# Fewer than SMALL_DOCUMENT_COUNT documents do not justify a task. More than MANY_DOCUMENTS are
# large enough in bytes to fill a partition without repartitioning.
SMALL_DOCUMENT_COUNT = 500
MANY_DOCUMENTS = 20_000

# Sorting or grouping this many narrow numeric rows takes about 50 MB per task.
ROWS_PER_TASK = 500_000


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    row_count: int | None = None,
    hint: str | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup with few rows per key, salting hot keys to mitigate skew.

    Join keys must have the same types on both sides. Keys are counted first. Each hot key,
    including null, is split across as many salts as it needs, and only its lookup rows are
    replicated per salt. The salt is a hash of the row's values and partition ID. This separates
    even duplicate rows and, unlike a random salt, is deterministic across task retries.

    ``how`` is inner, left, left_semi or left_anti. Key counting is skipped if ``row_count`` is
    given and is too small for a hot key. ``hint`` is a join strategy hint for the lookup side.
    """

    def apply_hint(df: DataFrame) -> DataFrame:
        return df.hint(hint) if hint else df

    if row_count is not None and row_count <= ROWS_PER_SALT:
        return rows.join(apply_hint(lookup_df), list(on), how)

    key_hash = F.xxhash64(*on).alias("_key_hash")
    # A key that fits in one salt is never hot, so only larger keys count towards the total.
    large_keys_df = (
        rows.groupBy(key_hash).count().filter(F.col("count") > ROWS_PER_SALT)
    )
    total = large_keys_df.agg(F.sum("count")).scalar()
    hot_keys_df = large_keys_df.filter(F.col("count") > total / HOT_KEY_DIVISOR).select(
        "_key_hash", F.ceil(F.col("count") / ROWS_PER_SALT).alias("_salts")
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        return df.select("*", key_hash).join(
            F.broadcast(hot_keys_df), "_key_hash", "left"
        )

    num_salts = F.coalesce("_salts", F.lit(1))
    row_salt = F.pmod(F.xxhash64(F.spark_partition_id(), *rows.columns), num_salts)
    exploded_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    left_df = with_salt_count(rows).select(*rows.columns, row_salt.alias("_salt"))
    right_df = with_salt_count(lookup_df).select(
        *lookup_df.columns, exploded_salts.alias("_salt")
    )
    return left_df.join(apply_hint(right_df), [*on, "_salt"], how).drop("_salt")


def repartition_scan(
    scan_df: DataFrame, key: str, splits_per_slot: float = 0.5
) -> DataFrame:
    """Repartition a file scan with expensive rows if it has too few splits to use the cluster.

    Documents compress so well that a scan can have far fewer splits than task slots. A scan with
    more than ``splits_per_slot`` splits per slot is returned unchanged, avoiding the shuffle.
    """
    slots = get_task_slots(scan_df.sparkSession)
    has_enough_splits = scan_df.rdd.getNumPartitions() > splits_per_slot * slots
    return scan_df if has_enough_splits else scan_df.repartition(slots, key)


def repartition_shuffled(rows: DataFrame, key: str, row_count: int) -> DataFrame:
    """Like ``repartition_scan``, for shuffle output, which Spark also sizes by compressed bytes."""
    slots = get_task_slots(rows.sparkSession)
    num_partitions = min(slots, row_count // SMALL_DOCUMENT_COUNT)
    if num_partitions < 2 or row_count > slots * MANY_DOCUMENTS:
        return rows
    # Spark would drop a repartition on the key itself as redundant, then coalesce the partitions.
    return rows.repartition(num_partitions, F.xxhash64(key))


def repartition_by_row_count(
    rows: DataFrame,
    keys: Sequence[str],
    row_count: int,
    rows_per_task: int | None = None,
) -> DataFrame:
    """Hash-partition by non-skewed keys so that each task gets ``rows_per_task`` rows or fewer.

    Spark's default shuffles use a fixed partition count and coalesce by compressed bytes, so rows
    per task grow with the table. A downstream join, window or aggregation on the same keys reuses
    this partitioning instead of shuffling again. Input that fits in one task is returned unchanged.
    """
    required_tasks = row_count / (rows_per_task or ROWS_PER_TASK)
    slots = get_task_slots(rows.sparkSession)
    return (
        rows.repartition(slots * math.ceil(required_tasks / slots), *keys)
        if required_tasks > 1
        else rows
    )
