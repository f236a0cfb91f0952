"""DuckDB reference SQL for the history queries."""

from enrichflow.queries.shared_sql import (
    ATTRIBUTES,
    DAILY_ROWS,
    HISTORY_COLUMNS,
    PROFILES,
    flattened_columns,
    parsed_answers,
)

_ATTRIBUTE_NAMES = str(ATTRIBUTES.split(", "))
_REPORTED_DAYS = "generate_series(DATE '2019-07-01', DATE '2021-07-01', INTERVAL 1 DAY)"

CURRENT_PROFILES = f"SELECT {HISTORY_COLUMNS} FROM {PROFILES}"

PROFILE_VERSIONS = f"""
WITH daily AS (FROM {DAILY_ROWS}), starts AS (
    SELECT * FROM daily
    QUALIFY lag([{ATTRIBUTES}]) OVER (PARTITION BY vanid ORDER BY day)
        IS DISTINCT FROM [{ATTRIBUTES}]
), versions AS (
    SELECT *, row_number() OVER by_day AS number, lead(day) OVER by_day AS valid_to
    FROM starts WINDOW by_day AS (PARTITION BY vanid ORDER BY day)
)
SELECT vanid, number::INT AS version_no, day AS valid_from, valid_to, (
        SELECT count(*) FROM daily WHERE daily.vanid = versions.vanid AND daily.day >= versions.day
            AND daily.day < coalesce(valid_to, 'infinity')
    ) AS sync_days, {ATTRIBUTES}
FROM versions
"""

ATTRIBUTE_CHANGES = f"""
WITH steps AS (
    SELECT vanid, day, lag(day) OVER by_day AS previous_sync,
        lag([{ATTRIBUTES}]) OVER by_day AS old_values, [{ATTRIBUTES}] AS new_values
    FROM {DAILY_ROWS} WINDOW by_day AS (PARTITION BY vanid ORDER BY day)
)
SELECT * FROM (
    SELECT vanid, day AS changed_on, unnest({_ATTRIBUTE_NAMES}) AS attribute, previous_sync,
        unnest(old_values) AS old_value, unnest(new_values) AS new_value
    FROM steps WHERE previous_sync IS NOT NULL
)
WHERE old_value IS DISTINCT FROM new_value
"""

ENRICHED_CONTACTS = f"""
SELECT vanid, created, last_modified, day AS last_sync, CASE
        WHEN vanid IN (SELECT vanid FROM sync_errors) THEN 'excluded'
        WHEN day IS NULL THEN 'never_synced'
        WHEN last_modified > day::TIMESTAMP THEN 'stale'
        ELSE 'fresh' END AS sync_state,
    {ATTRIBUTES}
FROM (
    SELECT vanid, min(datecreated) AS created, max(datemodified) AS last_modified
    FROM contacts WHERE vanid IS NOT NULL GROUP BY vanid
)
LEFT JOIN {PROFILES} USING (vanid)
"""

SYNCS_AROUND_EDITS = f"""
SELECT vanid, datemodified,
    max(day) FILTER (day::TIMESTAMP < datemodified) AS previous_sync,
    min(day) FILTER (day::TIMESTAMP >= datemodified) AS next_sync,
    (next_sync - datemodified::DATE)::INT AS lag_days
FROM contacts LEFT JOIN {DAILY_ROWS} USING (vanid)
WHERE vanid IS NOT NULL AND datemodified IS NOT NULL
GROUP BY vanid, datemodified
"""

DAILY_BACKLOG = f"""
WITH edits AS (
    SELECT vanid, datemodified::DATE AS day, max(datemodified) AS edited
    FROM contacts ANTI JOIN sync_errors USING (vanid) WHERE vanid IS NOT NULL GROUP BY ALL
), moments AS (
    SELECT vanid, unnest({_REPORTED_DAYS})::DATE AS day, true AS asked
    FROM (SELECT DISTINCT vanid FROM edits)
    UNION ALL BY NAME FROM edits
    UNION ALL BY NAME SELECT vanid, day, day AS synced FROM {DAILY_ROWS}
), states AS (
    SELECT day, max(edited) OVER earlier AS last_modified, max(synced) OVER earlier AS last_sync
    FROM moments
    WINDOW earlier AS (PARTITION BY vanid ORDER BY day, asked NULLS LAST ROWS UNBOUNDED PRECEDING)
    QUALIFY asked
)
SELECT day AS backlog_date, count(last_modified) FILTER (last_sync IS NULL) AS never_synced,
    count(*) FILTER (last_modified > last_sync::TIMESTAMP) AS stale
FROM (SELECT unnest({_REPORTED_DAYS})::DATE AS day) LEFT JOIN states USING (day)
GROUP BY day
"""

DIFFERENCES_FROM_SOURCE = f"""
WITH stored AS (SELECT vanid, day, [{ATTRIBUTES}] AS stored_values FROM {PROFILES}), source AS (
    SELECT vanid, [{ATTRIBUTES}] AS source_values
    FROM (SELECT {flattened_columns()} FROM {parsed_answers("person_api")} WHERE vanid = requested_id)
), pairs AS (
    SELECT vanid, day, unnest({_ATTRIBUTE_NAMES}) AS attribute,
        unnest(stored_values) AS stored_value, unnest(source_values) AS source_value
    FROM stored JOIN source USING (vanid)
)
SELECT * EXCLUDE (day), NOT EXISTS (
    FROM contacts WHERE contacts.vanid = pairs.vanid AND datemodified > day::TIMESTAMP
) AS unnoticed
FROM pairs
WHERE stored_value IS DISTINCT FROM source_value
"""

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) FILTER ({name} IS NULL) AS null_rows,
        count(*) FILTER ({name} = '') AS empty_rows, count(DISTINCT {name}) AS distinct_values,
        max(length({name}))::INT AS max_chars, max(strlen({name}))::INT AS max_bytes
    FROM sync_history
    """ for name in HISTORY_COLUMNS.split(", ")[1:])

ORPHAN_KEYS = """
SELECT vanid,
    (SELECT count(*) FROM sync_history WHERE sync_history.vanid = orphans.vanid) AS history_rows,
    (SELECT count(*) FROM sync_errors WHERE sync_errors.vanid = orphans.vanid) AS error_rows,
    vanid IN (SELECT vanid FROM person_documents) AS has_document
FROM (
    SELECT vanid FROM sync_history UNION SELECT vanid FROM sync_errors
    UNION SELECT vanid FROM person_documents EXCEPT SELECT vanid FROM contacts
) orphans
WHERE vanid IS NOT NULL
"""
