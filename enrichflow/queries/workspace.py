"""Shared setup for queries that write: a scratch folder with copies of the input tables."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from enrichflow.plans.sync import SyncPipeline
from enrichflow.session import run_concurrently
from enrichflow.sources.api import StoredApi
from enrichflow.sources.dataset import Dataset
from enrichflow.sources.folders import create_scratch_folder
from enrichflow.sources.tables import FolderTable

# Date range of the built-in queries: from the first day of activity to the next run.
FIRST_DAY = date(2019, 7, 1)
RUN_DATE = date(2021, 7, 1)
RUN_ID = RUN_DATE.isoformat()


class Workspace(Dataset):
    """The input tables, plus a new scratch folder for query output."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        super().__init__(spark, data_dir)
        self.folder = create_scratch_folder(spark, "workspace")

    def table(self, name: str, initial_df: DataFrame | None = None) -> FolderTable:
        """Return a workspace table, seeded with ``initial_df`` if given, else not yet created."""
        table = FolderTable(self.folder / name)
        if initial_df is not None:
            table.append(initial_df, "initial")
        return table

    def copies(self, *names: str) -> list[FolderTable]:
        """Create writable copies of the named input tables."""
        return run_concurrently(
            self.spark, *(partial(self._copy, name) for name in names)
        )

    def api(self) -> StoredApi:
        """Return an API stub backed by the ``person_api`` table."""
        return StoredApi(self["person_api"])

    def installation(self, **settings: object) -> SyncPipeline:
        """Build a sync pipeline on copies of the history and error tables."""
        history, errors = self.copies("sync_history", "sync_errors")
        return SyncPipeline(
            history, errors, self.api(), self.folder / "runs", **settings
        )

    def _copy(self, name: str) -> FolderTable:
        return self.table(name, self[name])
