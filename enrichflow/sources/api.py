"""The CRM API as a distributed source that maps a DataFrame of requests to responses."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from enrichflow.functions.statuses import fill_missing_as_not_found
from enrichflow.operators.balance import (
    MANY_DOCUMENTS,
    repartition_by_row_count,
    salted_join,
)
from enrichflow.operators.lookups import resolve_paths
from enrichflow.schemas import (
    ANSWERS_SCHEMA,
    ID_TYPE,
    INT_TYPE,
    STRING_TYPE,
    build_schema,
)
from enrichflow.sources import clients
from enrichflow.sources.clients import Client, RateLimiter, RetryPolicy
from enrichflow.sources.folders import Folder, stage_once, stage_partitioned

cloudpickle.register_pickle_by_value(clients)

# Maximum responses per Arrow batch, which bounds each task's memory use.
ANSWERS_PER_BATCH = 500

# Requests per task on the build side of the hash join; stored responses are streamed.
REQUESTS_PER_TASK = 200_000

_ANSWER_SCHEMA = build_schema(
    status=INT_TYPE,
    payload=STRING_TYPE,
    error=STRING_TYPE,
    response_id=ID_TYPE,
    calls=INT_TYPE,
)


class Api(Protocol):
    """Interface for fetching person documents."""

    def answer(self, requests: DataFrame) -> DataFrame:
        """Add ``status``, ``payload`` and ``error`` to each request. Requests must be distinct."""

    def answer_resumably(
        self, requests: DataFrame, num_requests: int, checkpoint_dir: Folder
    ) -> DataFrame:
        """Like ``answer``, but checkpoint any expensive work in ``checkpoint_dir``."""
        return self.answer(requests)


@dataclass(frozen=True)
class StoredApi(Api):
    """Joins requests to stored responses. A missing id is a 404; a duplicate id fails the job."""

    answers: DataFrame

    def answer(self, requests: DataFrame) -> DataFrame:
        return self._joined(requests, requests.count())

    def answer_resumably(
        self, requests: DataFrame, num_requests: int, checkpoint_dir: Folder
    ) -> DataFrame:
        return self._joined(requests, num_requests)

    def _joined(self, requests: DataFrame, row_count: int) -> DataFrame:
        """Join requests to responses, holding only requests and ids in task memory.

        Payloads are never sorted, hashed or broadcast.
        """
        responses = self.answers.select(ANSWERS_SCHEMA.names)
        if row_count <= REQUESTS_PER_TASK:
            # For a small batch, prefilter with a broadcast semi join, which needs no shuffle.
            responses = responses.join(
                F.broadcast(requests.select("vanid")), "vanid", "left_semi"
            )
        else:
            row_count = max(row_count, responses.count())
        requests, ids, responses = (
            repartition_by_row_count(df, ["vanid"], row_count, REQUESTS_PER_TASK)
            for df in (requests, responses.select("vanid"), responses)
        )
        is_duplicate = (
            F.row_number().over(Window.partitionBy("vanid").orderBy("vanid")) > 1
        )
        duplicate_error = F.raise_error(
            F.format_string("Several answers for id %d", "vanid")
        )
        return (
            requests.join(ids.hint("shuffle_hash"), "vanid", "left")
            .withColumn("_repeated", is_duplicate)
            .hint("shuffle_hash")
            .join(responses, "vanid", "left")
            .withColumns(fill_missing_as_not_found())
            .withColumn(
                "status",
                F.when(F.col("_repeated"), duplicate_error).otherwise(F.col("status")),
            )
            .drop("_repeated")
        )


@dataclass(frozen=True)
class ClientApi(Api):
    """Fetches responses by calling a client from ``simultaneous_calls`` parallel tasks.

    Requests need ``path`` and ``expand`` columns; other columns are passed through. ``connect``
    creates one client per task. An HTTP error becomes a row; any other exception fails the job.
    Every action on the result calls the API again, so stage it before reuse. A retried task
    repeats its calls, which is safe because they are read-only.
    """

    connect: Callable[[], Client]
    simultaneous_calls: int
    retries: RetryPolicy = RetryPolicy()
    calls_per_second: float | None = None
    requests_per_chunk: int = 1_000

    def answer(self, requests: DataFrame) -> DataFrame:
        connect = self.connect
        retry_policy = self.retries
        batch_size = ANSWERS_PER_BATCH
        rate_limiter = RateLimiter(self.calls_per_second, self.simultaneous_calls)
        passthrough_schema = requests.drop("recorded", *_ANSWER_SCHEMA.names).schema
        passthrough_cols = passthrough_schema.names
        response_schema = to_arrow_schema(_ANSWER_SCHEMA)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            client = connect()
            throttle = partial(rate_limiter.await_turn, TaskContext.get().partitionId())
            for batch in batches:
                for start in range(0, batch.num_rows, batch_size):
                    request_batch = batch.slice(start, batch_size)
                    rows = []
                    for request in request_batch.to_pylist():
                        response, attempts = retry_policy.ask(client, request, throttle)
                        rows.append({**response._asdict(), "calls": attempts})
                    response_batch = pa.RecordBatch.from_pylist(rows, response_schema)
                    columns = (
                        request_batch.select(passthrough_cols).columns
                        + response_batch.columns
                    )
                    yield pa.record_batch(
                        columns, passthrough_cols + response_schema.names
                    )

        # Partition by a hash: after an upstream shuffle by path, Spark could optimize away a
        # repartition on the same key and choose the task count itself.
        partitioned = requests.repartition(
            self.simultaneous_calls, F.xxhash64("path", "expand")
        )
        return partitioned.mapInArrow(
            fetch_partition, StructType([*passthrough_schema, *_ANSWER_SCHEMA])
        )

    def answer_resumably(
        self, requests: DataFrame, num_requests: int, checkpoint_dir: Folder
    ) -> DataFrame:
        """Fetch chunks of about ``requests_per_chunk`` sequentially, checkpointing each one.

        A failure repeats at most one chunk, and the rate and concurrency limits still hold.
        """
        saved_plan = checkpoint_dir.read_note("chunks.json")
        num_chunks = (
            saved_plan["chunks"]
            if saved_plan
            else math.ceil(num_requests / self.requests_per_chunk)
        )
        if num_chunks <= 1:
            return self.answer(requests)
        if not saved_plan:
            checkpoint_dir.write_note("chunks.json", {"chunks": num_chunks})

        chunked = requests.withColumn(
            "chunk_no", F.pmod(F.hash("path", "expand"), F.lit(num_chunks))
        )
        # The write sorts each task's requests, which may include whole documents. Size tasks by
        # row count, not compressed bytes: each gets a few small chunks or part of a large one.
        num_partitions = num_requests // MANY_DOCUMENTS + 1
        salt = F.pmod(F.xxhash64("path", "expand"), F.lit(num_partitions))
        partition_id = (
            F.col("chunk_no").cast("bigint") * num_partitions + salt
        ) / num_chunks
        chunked = chunked.repartitionById(num_partitions, partition_id.cast("int"))
        staged = stage_partitioned(chunked, "chunk_no", checkpoint_dir / "requests")
        folders = [
            checkpoint_dir / "answers" / str(chunk_no) for chunk_no in range(num_chunks)
        ]
        for chunk_no, folder in enumerate(folders):
            chunk = staged.where(F.col("chunk_no") == chunk_no).drop("chunk_no")
            stage_once(folder, partial(self.answer, chunk))
        return checkpoint_dir.spark.read.parquet(*map(str, folders))


@dataclass(frozen=True)
class StoredLookupApi(Api):
    """Looks up stored responses by ``path``, resolving external ids from a table as the API would.

    A path that does not resolve to exactly one contact is a 404.
    """

    answers: DataFrame
    external_ids: DataFrame

    def answer(self, requests: DataFrame) -> DataFrame:
        resolved = resolve_paths(requests, self.external_ids)
        responses = self.answers.select(ANSWERS_SCHEMA.names).withColumnRenamed(
            "vanid", "resolved_id"
        )
        joined = salted_join(resolved, responses, ["resolved_id"], hint="merge")
        return joined.withColumns(fill_missing_as_not_found()).drop("resolved_id")


@dataclass(frozen=True)
class ReplayedApi(Api):
    """Replays stored responses through a ``ClientApi`` that uses a ``ReplayClient``.

    Each request is joined to its own stored response, so no task loads the whole table.
    """

    calls: ClientApi
    stored: Api

    def answer(self, requests: DataFrame) -> DataFrame:
        return self.calls.answer(
            self._with_recorded(requests, self.stored.answer(requests))
        )

    def answer_resumably(
        self, requests: DataFrame, num_requests: int, checkpoint_dir: Folder
    ) -> DataFrame:
        responses = self.stored.answer_resumably(
            requests, num_requests, checkpoint_dir / "stored"
        )
        return self.calls.answer_resumably(
            self._with_recorded(requests, responses), num_requests, checkpoint_dir
        )

    @staticmethod
    def _with_recorded(requests: DataFrame, responses: DataFrame) -> DataFrame:
        recorded = F.array(F.struct("status", "payload", "error")).alias("recorded")
        return responses.select(*requests.columns, recorded)
