"""Offline tests for fetching through API clients. The URLs and credentials are fake."""

import base64
import io
import json
import re
import time
from collections import Counter
from email.message import Message
from urllib.error import HTTPError

import pytest
from pyspark.sql import functions as F

from enrichflow.operators.documents import list_length_columns, parse_answers
from enrichflow.operators.lookups import lookup_requests, build_sync_requests
from enrichflow.plans.fetching import fetch_answers, fetch_requests
from enrichflow.queries import fetching
from enrichflow.schemas import ANSWERS_SCHEMA
from enrichflow.sources import clients
from enrichflow.sources.api import ClientApi, ReplayedApi, StoredApi
from enrichflow.sources.clients import ApiResponse, HttpClient, RateLimiter, RetryPolicy
from tests.section_replay import SectionReplayClient
from tests.support import (
    to_multiset,
    max_rows_per_task,
    max_rows_written_per_task,
    physical_plan,
)


def make_requests(spark, count):
    return build_sync_requests(spark.range(count).toDF("vanid"))


def make_stub_api(spark, count):
    """Build a stub API that returns the id as the payload for ids 1 to ``count - 1``."""
    responses_df = spark.range(1, count).selectExpr(
        "id", "200", "string(id)", "string(NULL)"
    )
    return StoredApi(responses_df.toDF(*ANSWERS_SCHEMA.names))


def expected_responses(count):
    return [
        (0, 404, None, "404 Not Found"),
        *((n, 200, str(n), None) for n in range(1, count)),
    ]


def test_http_error_is_returned_as_row_regardless_of_parallelism(spark):
    def client(request, call_no):
        if request["vanid"] == 1:
            raise HTTPError(
                request["path"], 403, "Forbidden", Message(), io.BytesIO(b"locked")
            )
        return ApiResponse(200, request["expand"])

    for num_tasks in (1, 5):
        responses_df = ClientApi(lambda: client, num_tasks).answer(
            make_requests(spark, 2)
        )
        assert responses_df.rdd.getNumPartitions() == num_tasks
        assert to_multiset(responses_df.select(ANSWERS_SCHEMA.names)) == to_multiset(
            [
                (0, 200, "reportedDemographics,customFields", None),
                (1, 403, None, "403 Forbidden: locked"),
            ]
        )


def test_task_count_is_respected_after_upstream_shuffle(spark):
    ids_df = spark.range(100).selectExpr("id DIV 2 AS vanid").distinct()
    responses_df = ClientApi(lambda: lambda *_: ApiResponse(200), 8).answer(
        build_sync_requests(ids_df)
    )
    assert responses_df.select(F.spark_partition_id()).distinct().count() == 8


def test_non_http_client_error_fails_the_job(spark):
    def client(request, call_no):
        raise ConnectionError("cable cut")

    with pytest.raises(Exception, match="cable cut"):
        ClientApi(lambda: client, 2).answer(make_requests(spark, 3)).collect()


def test_stored_responses_must_be_unique(spark):
    stored_df = spark.createDataFrame(
        [(1, 200, "a", None), (1, 200, "b", None)], ANSWERS_SCHEMA
    )
    with pytest.raises(Exception, match="Several answers for id 1"):
        StoredApi(stored_df).answer(make_requests(spark, 2)).collect()


@pytest.mark.parametrize("per_task", [100, 10_000])
def test_stored_payloads_are_not_buffered_in_tasks(spark, monkeypatch, per_task):
    monkeypatch.setattr(
        "enrichflow.sources.api.REQUESTS_PER_TASK", per_task, raising=False
    )
    responses_df = make_stub_api(spark, 3000).answer(make_requests(spark, 2000))
    plan_nodes = physical_plan(responses_df).split("\n\n")
    buffering_nodes = [
        node
        for node in plan_nodes
        if re.match(r"\(\d+\) (Sort|Window|BroadcastExchange)", node)
    ]
    assert buffering_nodes and not any("payload" in node for node in buffering_nodes)
    assert max_rows_per_task(responses_df) < 1.5 * per_task
    assert to_multiset(responses_df.select(ANSWERS_SCHEMA.names)) == to_multiset(
        expected_responses(2000)
    )


@pytest.mark.parametrize(
    ("answers", "last_status", "waits"),
    [
        ([ApiResponse(200)], 200, []),
        ([ApiResponse(404), ApiResponse(200)], 404, []),
        (
            [ApiResponse(500), ApiResponse(503), ApiResponse(502), ApiResponse(200)],
            502,
            [2, 4],
        ),
        (
            [
                ApiResponse(429, retry_after=9),
                ApiResponse(429, retry_after=999),
                ApiResponse(200),
            ],
            200,
            [9, 999],
        ),
    ],
)
def test_only_transient_failures_are_retried(monkeypatch, answers, last_status, waits):
    sleep_calls = []
    monkeypatch.setattr(clients.time, "sleep", sleep_calls.append)
    policy = RetryPolicy(max_calls=3, wait_seconds=2, max_wait_seconds=60)
    response, attempts = policy.ask(
        lambda _, call_no: answers[call_no - 1], {}, lambda: None
    )
    assert (response.status, attempts, sleep_calls) == (
        last_status,
        len(waits) + 1,
        waits,
    )


def test_rate_limiter_assigns_distinct_time_slots_to_tasks():
    limiter = RateLimiter(calls_per_second=4, tasks=3)
    assert [limiter.next_turn(task, now=30.1) for task in range(3)] == [
        30.75,
        30.25,
        30.5,
    ]
    assert limiter.next_turn(1, now=30.25) == 31.0


def test_rate_limit_is_enforced_across_tasks(spark):
    def client(request, call_no):
        return ApiResponse(200, repr(time.time()))

    responses_df = ClientApi(lambda: client, 4, calls_per_second=40).answer(
        make_requests(spark, 80)
    )
    call_times = sorted(float(row.payload) for row in responses_df.collect())
    # A task may run late for its time slot, so allow one extra call per task in any one-second window.
    assert all(
        later - earlier > 1 for earlier, later in zip(call_times, call_times[40 + 4 :])
    )


def test_exponential_backoff_is_capped(monkeypatch):
    sleep_calls = []
    monkeypatch.setattr(clients.time, "sleep", sleep_calls.append)
    RetryPolicy(4, wait_seconds=2, max_wait_seconds=5).ask(
        lambda *_: ApiResponse(503), {}, lambda: None
    )
    assert sleep_calls == [2, 4, 5]


def test_rerun_after_failure_refetches_only_the_incomplete_chunk(
    spark, folder, tmp_path
):
    call_log = tmp_path / "calls"
    recovery_marker = tmp_path / "repaired"

    def client(request, call_no):
        if (
            tmp_path / "run/calls/answers/2/_SUCCESS"
        ).exists() and not recovery_marker.exists():
            if request["vanid"] % 10 == 9:
                raise TimeoutError("no answer")
        with call_log.open("a") as log_file:
            log_file.write(f"{request['vanid']}\n")
        return ApiResponse(200)

    api = ClientApi(lambda: client, 2, requests_per_chunk=100)
    with pytest.raises(Exception, match="no answer"):
        fetch_answers(make_requests(spark, 400), api, folder, "run")
    recovery_marker.touch()
    responses_df = fetch_answers(make_requests(spark, 400), api, folder, "run")

    assert to_multiset(responses_df.select("vanid")) == to_multiset(spark.range(400))
    last_chunk_df = spark.read.parquet(f"{folder}/run/calls/answers/3")
    last_chunk_ids = {row.vanid for row in last_chunk_df.collect()}
    refetched_ids = {
        int(vanid)
        for vanid, n in Counter(call_log.read_text().split()).items()
        if n > 1
    }
    assert refetched_ids <= last_chunk_ids and len(last_chunk_ids) < 130


def test_request_chunks_with_payloads_are_written_by_small_tasks(
    spark, folder, monkeypatch
):
    monkeypatch.setattr("enrichflow.sources.api.MANY_DOCUMENTS", 100, raising=False)
    client_api = ClientApi(clients.ReplayClient, 2, requests_per_chunk=700)
    api = ReplayedApi(client_api, make_stub_api(spark, 3000))
    responses_df = fetch_answers(make_requests(spark, 2000), api, folder, "run")
    assert max_rows_written_per_task(folder / "run/calls/requests") < 150
    assert to_multiset(responses_df.select(ANSWERS_SCHEMA.names)) == to_multiset(
        expected_responses(2000)
    )


def test_fetch_requests_deduplicates_calls_by_path_and_sections(
    spark, folder, tmp_path
):
    def client(request, call_no):
        with (tmp_path / "calls").open("a") as log_file:
            log_file.write(f"{json.dumps(request)}\n")
        return ApiResponse(200, f"{request['path']}?{request['expand']}")

    sections = ["codes", "custom_fields"]
    rows = [
        *[("D7", "dwid", 1)] * 2,
        ("D7", "dwid", 0),
        ("5", None, 1),
        (None, None, 1),
    ]
    lookups_df = spark.createDataFrame(
        [(request_id, sections, *row) for request_id, row in enumerate(rows)],
        "request_id bigint, expand_fields array<string>, id string, id_type string, db_code int",
    )
    for _ in range(2):
        api = ClientApi(lambda: client, 2)
        responses_df = fetch_requests(lookup_requests(lookups_df), api, folder, "run")
        assert dict(responses_df.select("request_id", "payload").collect()) == {
            0: "people/dwid:D7?codes,customFields",
            1: "people/dwid:D7?codes,customFields",
            2: "people/dwid:D7?customFields",
            3: "people/5?codes,customFields",
            4: None,
        }
    calls = [json.loads(line) for line in (tmp_path / "calls").read_text().splitlines()]
    assert [list(call) for call in calls] == [["path", "expand"]] * 3


@pytest.mark.parametrize(
    ("stored", "delivered"),
    [
        (
            '{ "a":1.50 , "customFields" : [{}], "customFields":7}',
            '{ "a":1.50 , "customFields" : null, "customFields":null}',
        ),
        ('{"a":{"customFields":1},"selfReportedRaces":[]}', None),
        ('{"customFields":[1],"a":NaN}', None),
        ('{"customFields":[1]', None),
        ('[{"customFields":[1]}]', None),
    ],
)
def test_replay_nullifies_only_top_level_sections_of_valid_json_objects(
    stored, delivered
):
    request = {
        "expand": "reportedDemographics",
        "recorded": [{"status": 200, "payload": stored}],
    }
    assert SectionReplayClient()(request, 1).payload == (delivered or stored)


def test_lookups_replay_full_responses_and_parse_only_requested_sections(
    spark, tmp_path, monkeypatch
):
    # Synthetic payloads; all but the first are deliberately malformed.
    payloads = [
        '{"vanId":0,"selfReportedRaces":[{}],"selfReportedGenders":[],"customFields":[{},{}]}',
        '{"vanId":1,"selfReportedRaces":[{}],"customFields":7}',
        '{"vanId":2,"selfReportedGenders":"x","customFields":[{}]}',
        '{"vanId":3,"customFields":[NaN]}',
        '{"customFields":7}',
    ]
    sections = ["custom_fields", "reported_demographics"]
    expand_options = [None, [], sections[:1], sections[1:], sections]
    lookups = [
        (str(n), "vanid", option, 1)
        for n in range(len(payloads))
        for option in expand_options
    ]
    tables = {
        "person_api": (
            [(n, 200, payload, None) for n, payload in enumerate(payloads)],
            ANSWERS_SCHEMA,
        ),
        "external_ids": ([], "vanid bigint, id_type string, external_id string"),
        "lookup_requests": (
            [(n, *lookup) for n, lookup in enumerate(lookups)],
            "request_id long, id string, id_type string, expand_fields array<string>, db_code int",
        ),
    }
    for name, table in tables.items():
        spark.createDataFrame(*table).write.parquet(str(tmp_path / f"{name}.parquet"))
    fetched_rows = []

    def fetch_requests_spy(*args):
        responses_df = fetch_requests(*args)
        fetched_rows.extend(
            responses_df.select("request_id", "expand", "payload").collect()
        )
        return responses_df

    monkeypatch.setattr(fetching, "fetch_requests", fetch_requests_spy)
    result = fetching.fetch_lookup_requests(spark, str(tmp_path))
    assert len(fetched_rows) == len(lookups) and {
        row.payload for row in fetched_rows
    } == set(payloads)

    def simulate_response(request_id, expand, payload):
        request = {"expand": expand, "recorded": [{"status": 200, "payload": payload}]}
        return request_id, 200, SectionReplayClient()(request, 1).payload

    responses = [simulate_response(*row) for row in fetched_rows]
    expected = (
        parse_answers(
            spark.createDataFrame(
                responses, "request_id long, status int, payload string"
            )
        )
        .select("request_id", "verdict", "document.*")
        .select("request_id", "verdict", "vanid", *list_length_columns())
    )
    assert to_multiset(result.select(expected.columns)) == to_multiset(expected)


class FakeConnection:
    """Fake HTTPS connection that records requests and returns canned responses."""

    def __init__(self, *statuses):
        self.statuses = list(statuses)
        self.sent = []
        self.closed = 0

    def request(self, method, target, headers):
        self.sent.append((target, headers["Authorization"]))

    def getresponse(self):
        response = io.BytesIO('{"name":"é"}'.encode())
        response.status, response.reason = self.statuses.pop(0), "Slow down"
        response.headers = {"Retry-After": "300"}
        if response.status is None:
            raise ConnectionResetError
        return response

    def close(self):
        self.closed += 1


def test_http_client_reuses_connection_and_url_encodes_path(monkeypatch):
    monkeypatch.setenv("CRM_LOGIN", "user:key")
    connection = FakeConnection(200, None, 429, 302)
    connections_by_host = {"crm.invalid": connection}
    client = HttpClient(
        "https://crm.invalid/v1/",
        "CRM_LOGIN",
        connect=lambda host, **_: connections_by_host.pop(host),
    )
    request = {"path": "people/dwid:a/b?", "expand": "codes,notes"}
    assert client(request, 1) == ApiResponse(200, '{"name":"é"}')
    token = base64.b64encode(b"user:key").decode()
    assert connection.sent == [
        ("/v1/people/dwid:a%2Fb%3F?$expand=codes,notes", f"Basic {token}")
    ]

    throttled_response, _ = RetryPolicy().ask(client, request, lambda: None)
    assert (
        throttled_response.status,
        throttled_response.retry_after,
        connection.closed,
    ) == (429, 300, 1)
    with pytest.raises(RuntimeError, match="redirects"):
        client(request, 1)
    with pytest.raises(ValueError, match="https"):
        HttpClient("http://crm.invalid", "CRM_LOGIN")
