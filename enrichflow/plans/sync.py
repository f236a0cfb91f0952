"""Incremental sync pipeline. Its history and error tables also hold the state for the next run."""

import itertools
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichflow.functions.nulls import all_not_null
from enrichflow.functions.statuses import is_transient, message_status
from enrichflow.mapping import STANDARD_MAPPING, ProfileMapping
from enrichflow.operators.balance import salted_join
from enrichflow.operators.changes import MAX_CONTACTS_PER_RUN, due_contacts, still_due
from enrichflow.operators.outcomes import is_synced
from enrichflow.plans.run import FINISHED, Run, mark_job_complete
from enrichflow.schemas import ERRORS_SCHEMA
from enrichflow.session import run_concurrently
from enrichflow.sources.api import Api
from enrichflow.sources.files import write_csv
from enrichflow.sources.folders import Folder
from enrichflow.sources.tables import FolderTable, Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SyncPipeline:
    """Sync jobs for one deployment, configured with its tables, API and checkpoint folder.

    If ``errors`` is None, failures are not recorded and do not exclude contacts from later runs.
    Results contain sensitive data (birth dates, race and gender), so they are exported as CSV only
    if ``exports`` is set. Resubmitting an interrupted job with the same id resumes it.
    """

    history: Table
    errors: Table | None
    api: Api
    runs: Folder
    mapping: ProfileMapping = STANDARD_MAPPING
    exports: Folder | None = None

    def run(
        self,
        contacts: DataFrame,
        run_id: str,
        run_date: date,
        cap: int | None = MAX_CONTACTS_PER_RUN,
    ) -> Run:
        """Sync up to ``cap`` due contacts in priority order, or all of them if ``cap`` is None."""
        return self.finish(
            self.start(partial(self.due, contacts), run_id, run_date, cap)
        )

    def create_tables(self) -> None:
        """Create empty history and error tables if they do not exist."""
        self.history.create(self.mapping.schema)
        if self.errors is not None:
            self.errors.create(ERRORS_SCHEMA)

    def due(self, contacts: DataFrame) -> DataFrame:
        """Return the contacts due for a sync. In a new deployment, every contact is due."""
        self.create_tables()
        failed_ids = None if self.errors is None else self.errors.read_ids()
        return due_contacts(
            contacts, self.history.read_stamps("date_updated"), failed_ids
        )

    def start(
        self,
        select_contacts: Callable[[], DataFrame],
        run_id: str,
        run_date: date,
        cap: int | None = None,
        selection: str = "",
    ) -> Run:
        """Create a run for the contacts from ``select_contacts``. See ``Run`` for the arguments."""
        return Run(
            self.runs,
            run_id,
            run_date,
            select_contacts,
            self.api,
            self.mapping,
            cap,
            selection,
        )

    def finish(self, run: Run, finalize: Callable[[], None] = lambda: None) -> Run:
        """Execute a run's remaining steps, append and export its rows, and log its counts."""
        if run.folder.read_note(FINISHED) is not None:
            log.info("Run %s has already finished", run.id)
            return run
        write_tasks = [partial(self.history.append, run.results, run.id)]
        if self.errors is not None:
            write_tasks.append(partial(self.errors.append, run.failures, run.id))
        if self.exports is not None:
            write_tasks.append(
                partial(write_csv, run.results, self.exports / run.id / "results")
            )
            write_tasks.append(
                partial(write_csv, run.failures, self.exports / run.id / "failures")
            )
        count_tasks = (lambda: run.counts, lambda: run.left_over)
        counts, *_ = run_concurrently(self.runs.spark, *count_tasks, *write_tasks)
        finalize()
        mark_job_complete(run.folder, **counts._asdict(), left_over=run.left_over)
        log.info(
            "Run %s synced %d contacts; %d failed", run.id, counts.synced, counts.failed
        )
        if run.left_over:
            log.warning(
                "Its cap of %d has left %d due contacts waiting", run.cap, run.left_over
            )
        return run

    def drain(
        self,
        contacts: DataFrame,
        job_id: str,
        run_date: date,
        cap: int | None = MAX_CONTACTS_PER_RUN,
    ) -> list[Run]:
        """Repeat capped runs until no contacts are left to request.

        A contact can remain due after it is synced, for example if it was edited today, so each id
        is requested only once per job to guarantee termination. Only the first run reads the
        tables; later runs update the previous backlog with the newly appended rows.
        """
        completed_runs: list[Run] = []
        select_contacts = partial(self.due, contacts)
        for run_number in itertools.count(1):
            run = self.start(select_contacts, f"{job_id}-{run_number}", run_date, cap)
            if run.size:
                completed_runs.append(self.finish(run))
            if not run.size or not run.left_over:
                mark_job_complete(self.runs / job_id, runs=len(completed_runs))
                return completed_runs
            select_contacts = partial(still_due, run.backlog, run.requests, run.results)

    def catch_up(
        self,
        contacts: DataFrame,
        start_date: date,
        end_date: date,
        cap: int | None = None,
        start_time: time = time(12),
    ) -> list[Run]:
        """Backfill the daily runs from ``start_date`` to ``end_date``, inclusive.

        Each run reads only the rows loaded by ``start_time`` on its run date.
        """
        runs = []
        for offset in range((end_date - start_date).days + 1):
            day = start_date + timedelta(offset)
            cutoff = F.lit(datetime.combine(day, start_time).isoformat()).cast(
                "timestamp_ntz"
            )
            runs.append(
                self.run(
                    contacts.filter(F.col("loaded_at") <= cutoff), str(day), day, cap
                )
            )
        return runs

    def redrive(self, run_id: str, run_date: date, statuses: Sequence[int] = ()) -> Run:
        """Retry contacts with only transient errors, and clear the errors of those that succeed.

        ``statuses`` lists extra HTTP statuses to treat as transient, such as 401 after a run with
        an invalid API key.
        """
        if not isinstance(self.errors, FolderTable):
            raise TypeError(
                "Redriving needs an error table that can be rewritten atomically"
            )

        def select_retryable_contacts() -> DataFrame:
            status = message_status(F.col("error"))
            all_transient = F.bool_and(
                is_transient(status) | status.isin(*statuses)
            ).alias("transient")
            failures = self.errors.read_by_key().filter(all_not_null("vanid"))
            return failures.groupBy("vanid").agg(all_transient).filter("transient")

        def clear_resolved_errors() -> None:
            synced_ids = run.outcomes.filter(is_synced()).select(
                F.col("requested_id").alias("vanid")
            )
            self.errors.rewrite(
                salted_join(self.errors.read(), synced_ids, ["vanid"], "left_anti")
            )

        selection = f"transient errors and {sorted(statuses)}"
        run = self.start(
            select_retryable_contacts, run_id, run_date, selection=selection
        )
        return self.finish(run, clear_resolved_errors)
