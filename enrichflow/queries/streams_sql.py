"""DuckDB reference SQL for the streaming jobs' output after all input has been processed."""

from enrichflow.queries.shared_sql import (
    DISTINCT_RESPONSES,
    RESPONSE_SYNC_DATE,
    flattened_columns,
    parsed_answers,
)

LOADED_RESPONSES = f"""
SELECT response_id, requested_id, outcome, CASE WHEN status >= 400 THEN error[1:999] END AS error,
    {flattened_columns(RESPONSE_SYNC_DATE)}
FROM {parsed_answers(DISTINCT_RESPONSES)}
"""

NON_DELETED_PROFILES = f"""
SELECT {flattened_columns(RESPONSE_SYNC_DATE)}, response_id
FROM {parsed_answers(DISTINCT_RESPONSES)}
WHERE outcome = 'synced' OR status = 404
QUALIFY outcome = 'synced' AND row_number() OVER (
    PARTITION BY coalesce(vanid, requested_id) ORDER BY fetched_at DESC, response_id DESC
) = 1
"""

SLIDING_ERROR_RATES = f"""
SELECT time_bucket(INTERVAL 6 HOUR, fetched_at) - to_hours(back) AS window_start,
    count(*) AS responses, count(*) FILTER (status >= 400) AS failures,
    count(*) FILTER (status = 429) AS throttled, failures / responses AS failure_rate
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM {DISTINCT_RESPONSES})
GROUP BY window_start
"""

EDIT_BURSTS = """
WITH gaps AS (
    SELECT vanid, datemodified, datemodified - INTERVAL 30 MINUTE
        > lag(datemodified) OVER (PARTITION BY vanid ORDER BY datemodified) AS after_gap
    FROM contacts WHERE vanid IS NOT NULL AND datemodified IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY vanid ORDER BY datemodified) AS burst
    FROM gaps
)
SELECT vanid, min(datemodified) AS first_edit, max(datemodified) AS last_edit, count(*) AS edit_rows
FROM numbered
GROUP BY vanid, burst
"""

FIRST_FETCHES = """
SELECT edits.vanid, datemodified, min(fetched_at) AS first_fetch, first_fetch IS NULL AS missed
FROM (SELECT DISTINCT vanid, datemodified FROM contacts) edits
LEFT JOIN (FROM person_responses WHERE status < 400) fetches ON fetches.vanid = edits.vanid
    AND fetched_at BETWEEN datemodified AND datemodified + INTERVAL 24 HOUR
WHERE edits.vanid IS NOT NULL AND datemodified IS NOT NULL
GROUP BY edits.vanid, datemodified
"""
