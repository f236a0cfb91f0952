"""A resumable run that checkpoints its requests, responses and outcomes under its run id."""

import itertools
import json
from collections.abc import Callable
from dataclasses import asdict
from datetime import date
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichflow.mapping import STANDARD_MAPPING, ProfileMapping
from enrichflow.operators.balance import repartition_shuffled
from enrichflow.operators.changes import select_highest_priority
from enrichflow.operators.lookups import build_sync_requests
from enrichflow.operators.outcomes import (
    to_error_rows,
    to_history_rows,
    outcome_count_columns,
    to_outcomes,
)
from enrichflow.schemas import ANSWERS_SCHEMA
from enrichflow.sources.api import Api
from enrichflow.sources.folders import Folder, validate_folder_name, stage_once

# Prevents a small run from writing many small files to the tables and exports.
MIN_ROWS_PER_WRITER = 20_000

# Marker files in a job's folder.
STARTED = "started.json"
FINISHED = "finished.json"


def start_job(folder: Folder, **settings: object) -> None:
    """Record a job's settings on first start, and raise if it is resumed with different ones."""
    settings = json.loads(json.dumps(settings, default=str))
    saved_settings = folder.read_note(STARTED)
    if saved_settings is None:
        folder.write_note(STARTED, settings)
    elif changed := [
        name for name in settings if saved_settings.get(name) != settings[name]
    ]:
        raise ValueError(
            f"{folder} was started with other settings: {', '.join(changed)}"
        )


def mark_job_complete(folder: Folder, **summary: object) -> None:
    """Write the job's completion marker, unless an earlier attempt already did."""
    if folder.read_note(FINISHED) is None:
        folder.write_note(FINISHED, summary)


def next_job_id(runs: Folder, name: str) -> str:
    """Return the first of ``name``, ``name.2``, ``name.3``, ... that is unfinished or unused."""
    candidate_ids = itertools.chain(
        [name], (f"{name}.{suffix}" for suffix in itertools.count(2))
    )
    return next(
        job_id
        for job_id in candidate_ids
        if (runs / job_id).read_note(FINISHED) is None
    )


class RunCounts(NamedTuple):
    """A run's request counts by outcome."""

    synced: int
    http_errors: int
    invalid: int

    @property
    def failed(self) -> int:
        return self.http_errors + self.invalid


class Run:
    """Selects, fetches and flattens contacts, executing each step at most once per run id.

    Steps run on first access and are checkpointed to ``runs/<run id>``. Without this, a lazy plan
    would call the API again for each action, and would select different contacts once the run has
    appended to the tables that the selection reads. A restarted run resumes after the last
    completed step.
    """

    def __init__(
        self,
        runs: Folder,
        run_id: str,
        run_date: date,
        select_ids: Callable[[], DataFrame],
        api: Api,
        mapping: ProfileMapping = STANDARD_MAPPING,
        cap: int | None = None,
        selection: str = "",
    ) -> None:
        """Start or resume a run. A run id cannot be reused with different settings.

        ``select_ids`` returns the distinct, non-null ``vanid`` values to request. If ``cap`` is set,
        it must also return their ``last_sync``, and the highest-priority contacts are requested.
        ``selection`` describes any custom selection criteria.
        """
        self.id = validate_folder_name(run_id)
        self.date = run_date
        self.folder = runs / run_id
        self.mapping = mapping
        self.cap = cap
        self._select = select_ids
        self._api = api
        start_job(
            self.folder,
            run_date=run_date,
            cap=cap,
            selection=selection,
            **asdict(mapping),
        )

    @cached_property
    def backlog(self) -> DataFrame:
        """All selected contacts, before the cap is applied."""
        return stage_once(self.folder / "backlog", self._select)

    @cached_property
    def requests(self) -> DataFrame:
        """The API requests to send: ``vanid``, ``path`` and ``expand``."""

        def select_contacts() -> DataFrame:
            return (
                self._select()
                if self.cap is None
                else select_highest_priority(self.backlog, self.cap)
            )

        return stage_once(
            self.folder / "requests", lambda: build_sync_requests(select_contacts())
        )

    @cached_property
    def left_over(self) -> int:
        """Number of selected contacts deferred to later runs by the cap."""
        return self.backlog.count() - self.size if self.size == self.cap else 0

    @cached_property
    def size(self) -> int:
        """Number of contacts that the run requests."""
        return self.requests.count()

    @property
    def answers(self) -> DataFrame:
        """The raw API response to each request: ``vanid``, ``status``, ``payload`` and ``error``."""
        return self._fetched.select("answer.*")

    @property
    def outcomes(self) -> DataFrame:
        """The validated and flattened responses."""
        return self._fetched.drop("answer")

    @property
    def results(self) -> DataFrame:
        """The run's history rows."""
        return to_history_rows(self.outcomes, self.mapping).coalesce(self._writers)

    @property
    def failures(self) -> DataFrame:
        """The run's error rows."""
        return to_error_rows(self.outcomes).coalesce(self._writers)

    @cached_property
    def counts(self) -> RunCounts:
        """Request counts by outcome."""
        return RunCounts(*self.outcomes.agg(*outcome_count_columns()).first())

    @property
    def _writers(self) -> int:
        return self.size // MIN_ROWS_PER_WRITER + 1

    @cached_property
    def _fetched(self) -> DataFrame:
        """Outcomes and raw responses, stored in one columnar table so fetching takes a single pass."""

        def fetch() -> DataFrame:
            responses = self._api.answer_resumably(
                self.requests, self.size, self.folder / "calls"
            )
            responses = repartition_shuffled(responses, "vanid", self.size)
            responses = responses.withColumn("answer", F.struct(*ANSWERS_SCHEMA.names))
            return to_outcomes(
                responses, F.lit(self.date), self.mapping, keep=["answer"]
            )

        return stage_once(self.folder / "outcomes", fetch)
