"""Ad hoc enrichment of caller-supplied lookups, outside the scheduled sync."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichflow.mapping import STANDARD_MAPPING, ProfileMapping
from enrichflow.operators.balance import salted_join
from enrichflow.operators.changes import get_distinct_ids
from enrichflow.operators.lookups import resolve_ids
from enrichflow.operators.outcomes import is_synced
from enrichflow.plans.run import Run
from enrichflow.sources.api import Api
from enrichflow.sources.folders import (
    Folder,
    validate_folder_name,
    stage_once,
    stage_partitioned,
)


def enrich_lookups(
    lookups: DataFrame,
    external_ids: DataFrame,
    api: Api,
    output: Folder,
    run_id: str,
    run_date: date,
    mapping: ProfileMapping = STANDARD_MAPPING,
) -> DataFrame:
    """Enrich each lookup with its contact's flattened document, and return all results.

    Each contact is fetched once, however many lookups refer to it. Results are written to
    ``output/<run id>/lookups``, partitioned into ``result=enriched`` and ``result=unanswered``.
    """
    folder = output / validate_folder_name(run_id)
    resolved = stage_once(
        folder / "resolved", lambda: resolve_ids(lookups, external_ids)
    )
    contact_ids = get_distinct_ids(resolved.withColumnRenamed("resolved_id", "vanid"))
    run = Run(output, run_id, run_date, lambda: contact_ids, api, mapping)

    outcomes = run.outcomes.withColumnRenamed("requested_id", "resolved_id")
    joined = salted_join(resolved, outcomes, ["resolved_id"]).select(
        "request_id",
        "resolved_id",
        F.coalesce("problem", "outcome").alias("outcome"),
        *(name for name in mapping.columns if name != "date_updated"),
    )
    results = joined.withColumn(
        "result", F.when(is_synced(), "enriched").otherwise("unanswered")
    )
    return stage_partitioned(results, "result", folder / "lookups").drop("result")
