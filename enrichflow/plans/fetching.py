"""Jobs that fetch raw API responses without parsing them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichflow.functions.statuses import is_failure, truncate_error
from enrichflow.operators.balance import salted_join
from enrichflow.sources.api import Api
from enrichflow.sources.folders import Folder, validate_folder_name, stage_once
from enrichflow.sources.tables import Table


def fetch_answers(
    requests: DataFrame,
    api: Api,
    output: Folder,
    run_id: str,
    errors: Table | None = None,
) -> DataFrame:
    """Stage each request's final response under ``output/<run id>``, so reads make no API calls.

    If ``errors`` is given, requests that still fail after any retries are also appended to it.
    """
    folder = output / validate_folder_name(run_id)
    responses = stage_once(
        folder / "answers",
        lambda: api.answer_resumably(requests, requests.count(), folder / "calls"),
    )
    if errors is not None:
        message = truncate_error(F.col("error")).alias("error")
        errors.append(
            responses.filter(is_failure(F.col("status"))).select("vanid", message),
            run_id,
        )
    return responses


def fetch_requests(
    requests: DataFrame, api: Api, output: Folder, run_id: str
) -> DataFrame:
    """Fetch responses for any table with ``path`` and ``expand`` into ``output/<run id>/answered``.

    Adds ``status``, ``payload`` and ``error`` to each row. Requests with the same ``path`` and
    ``expand`` are deduplicated into one call. Rows with a null ``path`` make no call and get nulls.
    A null ``expand`` is treated as empty.
    """
    folder = output / validate_folder_name(run_id)
    join_keys = ["path", "expand"]
    response_cols = ["status", "payload", "error"]
    normalized_requests = requests.fillna({"expand": ""})

    def fetch_and_join() -> DataFrame:
        distinct_requests = stage_once(
            folder / "requests", normalized_requests.select(join_keys).dropna().distinct
        )
        responses = fetch_answers(distinct_requests, api, output, run_id)
        return salted_join(
            normalized_requests,
            responses.select(*join_keys, *response_cols),
            join_keys,
            hint="merge",
        )

    return stage_once(folder / "answered", fetch_and_join).select(
        *requests.columns, *response_cols
    )
