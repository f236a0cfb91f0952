"""DuckDB reference SQL for the change detection queries."""

from enrichflow.queries.shared_sql import (
    HIGHEST_PRIORITY_CONTACTS,
    due,
    parse_sync_date,
    sync_state,
)

DUE_CONTACTS = f"""
SELECT *, CASE WHEN last_sync IS NULL THEN 'never_synced' ELSE 'stale' END AS reason FROM {due()}
"""

DUE_BY_STRING_COMPARISON = f"""
SELECT vanid, text_sync, last_sync,
    last_sync IS NOT NULL AND last_modified <= last_sync::TIMESTAMP AS needless
FROM {sync_state()}
LEFT JOIN (
    SELECT vanid, max(date_updated) AS text_sync FROM sync_history
    WHERE {parse_sync_date("date_updated")} IS NOT NULL GROUP BY vanid
) USING (vanid)
ANTI JOIN sync_errors USING (vanid)
WHERE text_sync IS NULL OR last_modified > strptime(text_sync, '%m/%d/%Y')
"""

BATCH_PLAN = f"""
SELECT vanid, last_sync,
    row_number() OVER (ORDER BY last_sync NULLS FIRST, vanid) AS queue_position,
    (queue_position - 1) // 10000 + 1 AS batch_no
FROM {due()}
"""

EDITS_WITH_ID = "SELECT vanid, datemodified FROM contacts WHERE vanid IS NOT NULL"

LATEST_DATES = f"""
SELECT vanid, max(datemodified) AS last_modified, max({parse_sync_date("date_updated")}) AS last_sync
FROM (FROM contacts UNION ALL BY NAME FROM sync_history)
WHERE vanid IS NOT NULL
GROUP BY vanid
"""

SYNC_STATE = f"SELECT * FROM {sync_state()}"

CHANGED_CONTACTS = f"SELECT * FROM {due(errors=None)}"

CONTACTS_WITHOUT_FAILURE = """
SELECT vanid, max(datemodified) AS last_modified FROM contacts ANTI JOIN sync_errors USING (vanid)
WHERE vanid IS NOT NULL
GROUP BY vanid
"""

DUE_IDS = f"SELECT vanid FROM {due()}"

NEXT_BATCH = f"SELECT vanid, last_sync FROM {HIGHEST_PRIORITY_CONTACTS}"
