"""Rank and number rows without shuffling a whole table or a skewed group into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrichflow.sources.folders import stage_in_scratch


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies a limit of up to 1,000 in every task before the shuffle, so a skewed group
    shuffles at most ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def max_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each group's maximum row by the ``order_by`` columns, with nulls sorting lowest.

    This uses partial aggregation, so a skewed group shuffles only one row per task.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    max_rows = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("_row")
    )
    return max_rows.select(*keys, "_row.*").select(df.columns)


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global row number, starting at 1, that follows a total order.

    Range partitions are sorted in parallel, then each is offset by the number of preceding rows.
    Their boundaries come from sampling and could change on recomputation, so the result is staged.
    """
    position_cols = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    sorted_df = stage_in_scratch(
        df.orderBy(*order_by).withColumns(position_cols), "numbering"
    )
    # One row per partition, which bounds both the unpartitioned window and the broadcast.
    partition_stats = sorted_df.groupBy("_range").agg(
        F.count("*").alias("rows"), F.max("_serial").alias("last")
    )
    cumulative_count = F.sum("rows").over(Window.orderBy("_range"))
    offsets = partition_stats.select(
        "_range", (cumulative_count - F.col("last")).alias("_shift")
    )
    return sorted_df.join(F.broadcast(offsets), "_range").select(
        *df.columns, (F.col("_serial") + F.col("_shift")).alias(output_col)
    )
