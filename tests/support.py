"""Shared test helpers."""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichflow.schemas import HISTORY_COLUMNS

# Maps the Spark types that queries return to their DuckDB type names.
SQL_TYPES = {
    "bigint": "BIGINT",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "double": "DOUBLE",
    "int": "INTEGER",
    "string": "VARCHAR",
    "timestamp_ntz": "TIMESTAMP",
}


def to_multiset(rows) -> Counter:
    """Convert a DataFrame or an iterable of rows to a multiset of tuples."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows
    )


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query against a directory of Parquet tables."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return connection.sql(sql)


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result has the same schema and rows as the SQL query, ignoring row order."""
    expected = run_sql(sql, data_dir)
    columns = [(name, SQL_TYPES[data_type]) for name, data_type in result.dtypes]
    assert columns == list(zip(expected.columns, map(str, expected.types))), columns
    actual_rows = to_multiset(result)
    expected_rows = to_multiset(expected.fetchall())
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not extra and not missing, f"surplus {extra[:3]}, missing {missing[:3]}"


def evaluate_expression(
    spark: SparkSession, expression, values: list, data_type: str = "string"
) -> list:
    """Evaluate a column expression on each value and return the results in order."""
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression(F.col("value"))).collect()]


def physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as printed by ``explain``."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily set Spark session configs. They are unset on exit, not restored to prior values."""
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


def make_person_json(vanid: int, hub: str | None = None, **extra_fields: object) -> str:
    """Build a person document as JSON. All people in the tests are fictional."""
    options = {"availableValues": [{"id": 1, "name": hub}]}
    custom_fields = [
        {"customFieldId": 12, "assignedValue": "1", "customField": options}
    ]
    return json.dumps({"vanId": vanid, "customFields": custom_fields, **extra_fields})


def make_history_row(
    vanid: int | None, date_updated: str | None, **attributes: str | None
) -> tuple:
    """Build a history table row, with unspecified attributes set to null."""
    values = {"vanid": vanid, "date_updated": date_updated, **attributes}
    return tuple(values.get(name) for name in HISTORY_COLUMNS)


def parse_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 timestamp that has no time zone."""
    return datetime.fromisoformat(text)


def simulate_partial_commit(load_dir: object) -> None:
    """Simulate a job failing mid-commit by deleting every other part file and the success marker."""
    part_files = sorted(Path(str(load_dir)).glob("part-*"))
    for file in [*part_files[1::2], Path(str(load_dir), "_SUCCESS")]:
        file.unlink()


def max_rows_per_task(df: DataFrame) -> int:
    """Return the row count of the largest partition."""
    return max(
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    )


def max_rows_written_per_task(folder: object) -> int:
    """Return the maximum number of rows written under a folder by a single task of any job."""
    row_counts = Counter()
    for file in Path(str(folder)).rglob("part-*.parquet"):
        task_and_job = tuple(file.name.split("-")[1:3])
        row_counts[task_and_job] += pq.read_metadata(file).num_rows
    return max(row_counts.values())
