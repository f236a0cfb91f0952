"""DuckDB reference SQL for table contents after each export, append or rewrite."""

from enrichflow.queries.shared_sql import (
    ATTRIBUTES,
    DAILY_ROWS,
    DISTINCT_RESPONSES,
    HISTORY_COLUMNS,
    decoded,
    flattened_columns,
    parsed_answers,
    parse_sync_date,
    sync_state,
)

FULL_HISTORY = "SELECT * FROM sync_history"

ALL_ERRORS = "SELECT * FROM sync_errors"

HISTORY_WITH_DOCUMENTS = (
    f"{FULL_HISTORY} UNION ALL SELECT {flattened_columns()} FROM person_documents"
)

COMBINED_HISTORY = (
    "SELECT * FROM legacy_history UNION ALL BY NAME SELECT * FROM sync_history"
)

ROWS_PER_CONTACT = f"""
SELECT vanid,
    (SELECT count(*) FROM contacts WHERE contacts.vanid = state.vanid) AS contact_rows,
    (SELECT count(*) FROM sync_history WHERE sync_history.vanid = state.vanid) AS history_rows,
    joined_rows, last_modified, last_sync
FROM {sync_state()} state
JOIN (
    SELECT vanid, sum(coalesce(syncs, 1))::BIGINT AS joined_rows
    FROM contacts
    LEFT JOIN (SELECT vanid, count(*) AS syncs FROM sync_history GROUP BY vanid) USING (vanid)
    GROUP BY vanid
) USING (vanid)
"""

COMPACTED_HISTORY = f"""
SELECT {HISTORY_COLUMNS} FROM {DAILY_ROWS}
WINDOW by_day AS (PARTITION BY vanid ORDER BY day)
QUALIFY lead(day) OVER by_day IS NULL
    OR lag([{ATTRIBUTES}]) OVER by_day IS DISTINCT FROM [{ATTRIBUTES}]
"""

HISTORY_WITH_TRAINING = f"""
WITH archived AS (
    SELECT vanid, fetched_at::DATE AS day, response_id, {decoded(23)} AS training
    FROM {parsed_answers(DISTINCT_RESPONSES)}
    WHERE outcome = 'synced'
    QUALIFY row_number() OVER (
        PARTITION BY vanid, fetched_at::DATE ORDER BY fetched_at DESC, response_id DESC
    ) = 1
), dated AS (SELECT *, {parse_sync_date("date_updated")} AS day FROM sync_history)
SELECT dated.* EXCLUDE (day), training, response_id
FROM dated ASOF LEFT JOIN archived ON dated.vanid = archived.vanid AND dated.day >= archived.day
"""

RELABELLED_HISTORY = """
SELECT * EXCLUDE (relabelled) REPLACE (relabelled AS race),
    relabelled IS DISTINCT FROM terms.race AS changed
FROM (
    SELECT *, array_to_string([
        CASE term  -- The CRM's race names and their house terms.
            WHEN 'Asian' THEN 'Asian/Asian American'
            WHEN 'Black or African American' THEN 'Black/African American'
            WHEN 'Caucasian or White' THEN 'Caucasian/White'
            WHEN 'Hispanic' THEN 'Latino/Latina/Latinx'
            WHEN 'Native American' THEN 'Native American/First Nations/Alaska Native'
            ELSE term END
        FOR term IN string_split(race, ',')
    ], ',') AS relabelled
    FROM sync_history
) terms
"""

PURGED_HISTORY = """
SELECT * FROM sync_history ANTI JOIN (FROM person_api WHERE status = 404) USING (vanid)
"""

WAREHOUSE_TEXT_COLUMNS = f"""
WITH cells AS (
    SELECT 'history' AS table_name, column_name, value
    FROM sync_history UNPIVOT INCLUDE NULLS (value FOR column_name IN ({ATTRIBUTES}, date_updated))
    UNION ALL SELECT 'errors', 'error', error FROM sync_errors
)
SELECT table_name, column_name, count(*) AS stored_rows, count(*) - count(value) AS null_rows,
    coalesce(sum(length(value)), 0)::BIGINT AS total_chars,
    coalesce(max(length(value)), 0)::INT AS max_chars,
    CASE WHEN column_name IN ('dob', 'race', 'active', 'date_updated')
        THEN greatest(256, max(strlen(value))) END::INT AS width
FROM cells GROUP BY table_name, column_name
"""

FOLDERS_WITH_PURGED_CONTACTS = f"""
WITH stored AS (
    SELECT 'staged' AS kind, fetched_at::DATE::VARCHAR AS run_id, [requested_id, vanid] AS ids
    FROM {parsed_answers("(SELECT DISTINCT * FROM person_responses)")}
    UNION ALL
    SELECT 'export', coalesce(({parse_sync_date("date_updated")})::VARCHAR, 'undated'), [vanid]
    FROM sync_history
), held AS (
    SELECT *, list_intersect(ids, (SELECT list(vanid) FROM person_api WHERE status = 404)) AS purged
    FROM stored
)
SELECT kind, run_id, count(*) AS stored_rows, count(*) FILTER (len(purged) > 0) AS purged_rows,
    len(list_distinct(flatten(list(purged)))) AS purged_contacts
FROM held GROUP BY kind, run_id HAVING purged_rows > 0
"""
