"""Sync the contacts selected by a user-supplied SQL query."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from enrichflow.mapping import ColumnNames
from enrichflow.operators.changes import get_distinct_ids
from enrichflow.plans.run import Run
from enrichflow.plans.sync import SyncPipeline
from enrichflow.schemas import ERRORS_SCHEMA
from enrichflow.sources.tables import Table

_TABLE_CTES = """
    WITH contacts AS (TABLE {contacts}), history AS (TABLE {history}), errors AS (TABLE {errors})
"""


def sync_selected(
    pipeline: SyncPipeline,
    contacts: DataFrame,
    query: str,
    run_id: str,
    run_date: date,
    column_names: ColumnNames = ColumnNames(),
) -> Run:
    """Sync each distinct id from a Spark SQL query, ignoring the cap, changes and past failures.

    The query can reference ``contacts``, ``history`` and ``errors``, using the deployment's own
    ``column_names``. If its result lacks the id column, nothing is fetched or written.
    """
    spark = contacts.sparkSession

    def read_or_empty(table: Table | None, schema: StructType) -> DataFrame:
        table_exists = table is not None and table.exists()
        return column_names.from_standard(
            table.read() if table_exists else spark.range(0).select().to(schema)
        )

    escaped_query = (
        query.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    )
    selected = spark.sql(
        f"{_TABLE_CTES} SELECT * FROM (\n{escaped_query}\n)",
        contacts=contacts,
        history=read_or_empty(pipeline.history, pipeline.mapping.schema),
        errors=read_or_empty(pipeline.errors, ERRORS_SCHEMA),
    )
    if column_names.vanid.lower() not in map(str.lower, selected.columns):
        raise ValueError(f"The query must return the column {column_names.vanid}")
    ids = get_distinct_ids(
        selected.select(F.col(f"`{column_names.vanid}`").cast("bigint").alias("vanid"))
    )
    return pipeline.finish(
        pipeline.start(lambda: ids, run_id, run_date, selection=query)
    )
