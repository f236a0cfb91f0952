"""DuckDB reference SQL for the response and error queries."""

from enrichflow.queries.shared_sql import (
    DISTINCT_RESPONSES,
    RESPONSE_SYNC_DATE,
    due,
    flattened_columns,
    parsed_answers,
)

VERDICTS = f"""
SELECT response_id, requested_id, verdict, vanid, dateofbirth,
    len(selfreportedraces)::INT AS race_count, len(selfreportedgenders)::INT AS gender_count,
    len(customfields)::INT AS field_count,
    CASE WHEN verdict = 'valid' THEN coalesce(
        list_sum([len(entry.customfield.availablevalues) FOR entry IN customfields]), 0
    ) END::INT AS option_count
FROM {parsed_answers(DISTINCT_RESPONSES)}
WHERE status < 400
"""

DEAD_LETTERS = f"""
SELECT response_id, vanid, error[1:999] AS error, coalesce(length(error) > 999, false) AS truncated
FROM {DISTINCT_RESPONSES}
WHERE status >= 400
"""

REBUILT_HISTORY = f"""
SELECT {flattened_columns(RESPONSE_SYNC_DATE)}, response_id
FROM {parsed_answers(DISTINCT_RESPONSES)}
WHERE outcome = 'synced'
QUALIFY row_number() OVER (
    PARTITION BY vanid, fetched_at::DATE ORDER BY fetched_at DESC, response_id DESC
) = 1
"""

DAILY_OUTCOMES = f"""
SELECT fetched_at::DATE AS fetch_date, count(*) AS responses,
    count(*) FILTER (outcome = 'synced') AS synced,
    count(*) FILTER (outcome = 'http_error') AS http_errors,
    count(*) FILTER (outcome = 'invalid') AS invalid,
    count(DISTINCT requested_id) AS contacts
FROM {parsed_answers(DISTINCT_RESPONSES)}
GROUP BY fetch_date
"""

PAYLOAD_FIELDS = f"""
WITH bodies AS (
    SELECT fetched_at, CASE WHEN json_valid(payload) THEN payload END::JSON AS body
    FROM {DISTINCT_RESPONSES} WHERE status < 400
), members AS (
    SELECT fetched_at, body, unnest(list_distinct(json_keys(body))) AS member
    FROM bodies WHERE json_type(body) = 'OBJECT'
), typed AS (SELECT *, lower(json_type(body, '/' || member)) AS kind FROM members)
SELECT member,
    CASE WHEN kind = 'varchar' THEN 'string' WHEN kind IN ('bigint', 'ubigint', 'double')
        THEN 'number' ELSE kind END AS json_type,
    count(*) AS responses, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM typed
GROUP BY ALL
"""

ERRORS_BY_STATUS = f"""
SELECT CASE WHEN regexp_matches(error, '^[0-9]{{3}} ') THEN error[1:3]::INT ELSE 0 END AS status,
    count(*) AS error_rows, count(DISTINCT vanid) AS contacts,
    count(DISTINCT vanid) FILTER (vanid IN (SELECT vanid FROM {due(errors=None)})) AS blocked
FROM sync_errors
GROUP BY status
"""

RESPONSE_STAMPS = f"""
SELECT response_id, vanid, {RESPONSE_SYNC_DATE} AS date_updated FROM {DISTINCT_RESPONSES}
"""

TRUNCATED_ERRORS = (
    "SELECT vanid, error[1:999] AS error FROM person_api WHERE status >= 400"
)
