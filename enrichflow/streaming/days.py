"""Date filters that limit table scans to the days a micro-batch can affect."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def day_number(timestamp_column: str) -> Column:
    """Return days since the Unix epoch as ``day_no``. The calendar bounds its cardinality."""
    return F.unix_date(F.to_date(timestamp_column)).alias("day_no")


def filter_by_days(df: DataFrame, day_numbers: Iterable[int]) -> DataFrame:
    """Filter to the given days. Loads are in arrival order, so Parquet can skip most other data."""
    day_list = ", ".join(map(str, sorted(set(day_numbers))))
    return df.filter(f"day_no IN ({day_list})" if day_list else "false")
