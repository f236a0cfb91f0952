"""CSV and JSON Lines readers and writers that round-trip data losslessly."""

import uuid
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from enrichflow.schemas import STRING_TYPE
from enrichflow.session import run_concurrently
from enrichflow.sources.folders import Folder

# Corrupt record column: holds the raw text of an input record that failed to parse.
UNPARSED_COLUMN = "_unparsed"

_WRITE_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    # Multiline CSV is not splittable, so the file size determines the size of a read task.
    "maxRecordsPerFile": 1_000_000,
}

# RFC 4180 quoting. Null is written as an empty field and the empty string as "".
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class MissingColumnsError(ValueError):
    """Raised when an input folder is missing required columns."""

    def __init__(self, folder: Folder, missing_columns: Sequence[str]) -> None:
        super().__init__(f"{folder} lacks the columns {', '.join(missing_columns)}")


def write_csv(
    rows: DataFrame, folder: Folder, partition_by: Sequence[str] = ()
) -> None:
    """Write rows as UTF-8 CSV with a header, overwriting any previous export in the folder."""
    writer = rows.write.options(**_CSV_OPTIONS, **_WRITE_OPTIONS).partitionBy(
        *partition_by
    )
    writer.csv(folder.for_output(), "overwrite", lineSep="\n")


def export_tables(tables: Mapping[str, DataFrame], folder: Folder) -> None:
    """Write each table as CSV to ``folder/<name>``. Nothing is written anywhere else."""
    export_tasks = (
        partial(write_csv, df, folder / name) for name, df in tables.items()
    )
    run_concurrently(folder.spark, *export_tasks)


def write_json_lines(rows: DataFrame, folder: Folder) -> None:
    """Write one JSON object per row, including null fields, overwriting any previous export."""
    writer = rows.write.options(**_WRITE_OPTIONS)
    writer.json(folder.for_output(), "overwrite", ignoreNullFields=False)


def read_csv(folder: Folder, schema: StructType, **options: str) -> DataFrame:
    """Read CSV whose header matches the schema. By default, a malformed record fails the job."""
    # Spark reads an unquoted empty field as nullValue, then converts every matching string to null.
    # A random nullValue matches no real data, which preserves "" and strings such as \N.
    defaults = {"nullValue": uuid.uuid4().hex, "mode": "FAILFAST"}
    reader = folder.spark.read.options(**_CSV_OPTIONS, **{**defaults, **options})
    return reader.csv(folder.path, schema, multiLine=True, enforceSchema=False)


def read_first_column(folder: Folder, column_name: str) -> DataFrame:
    """Read the first column of all CSV files under a folder as strings, ignoring header names."""
    reader = folder.spark.read.options(
        **_CSV_OPTIONS, multiLine=True, recursiveFileLookup=True
    )
    return reader.csv(
        folder.path, StructType().add(column_name, STRING_TYPE), pathGlobFilter="*.csv"
    )


def read_csv_columns(folder: Folder, required_schema: StructType) -> DataFrame:
    """Read the required CSV columns by name, in any header order, plus ``UNPARSED_COLUMN``."""
    header = folder.spark.read.options(**_CSV_OPTIONS).csv(folder.path).columns
    if missing_columns := [
        name for name in required_schema.names if name not in header
    ]:
        raise MissingColumnsError(folder, missing_columns)
    read_schema = StructType(
        [
            (
                required_schema[name]
                if name in required_schema.names
                else StructField(name, STRING_TYPE)
            )
            for name in header
        ]
    ).add(UNPARSED_COLUMN, STRING_TYPE)
    df = read_csv(
        folder,
        read_schema,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=UNPARSED_COLUMN,
    )
    return df.select(*required_schema.names, UNPARSED_COLUMN)


def read_json_columns(folder: Folder, required_schema: StructType) -> DataFrame:
    """Read the required JSON Lines fields, plus ``UNPARSED_COLUMN``.

    Each required field must appear in at least one record.
    """
    keys_df = folder.spark.read.text(folder.path).select(
        F.json_object_keys("value").alias("names")
    )
    has_all_fields = (
        F.array_size(F.array_except(F.lit(required_schema.names), "names")) == 0
    )
    # The first record usually has every required field, which avoids a full scan.
    if keys_df.filter(has_all_fields).isEmpty() and not keys_df.isEmpty():
        found_flags = keys_df.agg(
            *(
                F.bool_or(F.array_contains("names", name))
                for name in required_schema.names
            )
        ).first()
        if missing_columns := [
            name for name, found in zip(required_schema.names, found_flags) if not found
        ]:
            raise MissingColumnsError(folder, missing_columns)
    read_schema = StructType(
        [*required_schema, StructField(UNPARSED_COLUMN, STRING_TYPE)]
    )
    return folder.spark.read.json(
        folder.path, read_schema, columnNameOfCorruptRecord=UNPARSED_COLUMN
    )
