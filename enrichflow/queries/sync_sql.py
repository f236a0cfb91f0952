"""DuckDB reference SQL for the end-to-end sync queries."""

from enrichflow.queries.shared_sql import (
    ALL_CONTACT_IDS,
    HISTORY_COLUMNS,
    HIGHEST_PRIORITY_CONTACTS,
    PROFILES,
    answers_for_ids,
    decoded,
    due,
    flattened_columns,
    outcomes_for_ids,
    parsed_answers,
    raw,
    parse_sync_date,
    with_label_rules,
)


def _synced_rows_sql(ids: str) -> str:
    return f"SELECT {HISTORY_COLUMNS} FROM {outcomes_for_ids(ids)} WHERE outcome = 'synced'"


def _run_ctes(run_number: int, selection_sql: str, sync_date: str) -> str:
    """Build the CTEs for a run's requests and the resulting table state read by the next run."""
    return f"""
    run_{run_number} AS MATERIALIZED (
        SELECT ids.vanid AS requested_id, answered.vanid, answered.vanid IS NOT NULL AS synced
        FROM {selection_sql} ids LEFT JOIN answered ON answered.requested_id = ids.vanid
    ), history_{run_number} AS MATERIALIZED (
        FROM history_{run_number - 1} UNION ALL SELECT vanid, '{sync_date}' FROM run_{run_number} WHERE synced
    ), errors_{run_number} AS MATERIALIZED (
        FROM errors_{run_number - 1} UNION ALL SELECT requested_id FROM run_{run_number} WHERE NOT synced
    ), requested_{run_number} AS MATERIALIZED (
        FROM requested_{run_number - 1}
        UNION ALL SELECT requested_id, {run_number}, synced FROM run_{run_number}
    )"""


def _next_backlog_quarter_sql(run_number: int) -> str:
    return f"""(
        SELECT vanid FROM {due("contacts", f"history_{run_number - 1}", f"errors_{run_number - 1}")}
        WHERE vanid NOT IN (SELECT requested_id FROM requested_{run_number - 1})
        QUALIFY row_number() OVER (ORDER BY last_sync NULLS FIRST, vanid)
            <= (SELECT ceil(count(*) / 4) FROM {due()})
    )"""


def _due_at_noon_sql(run_number: int, run_date: str) -> str:
    loaded_contacts = (
        f"(FROM contacts WHERE loaded_at <= TIMESTAMP '{run_date} 12:00:00')"
    )
    return due(loaded_contacts, f"history_{run_number - 1}", f"errors_{run_number - 1}")


_INITIAL_STATE_CTES = f"""
    answered AS MATERIALIZED (SELECT requested_id, vanid FROM {parsed_answers("person_api")}),
    history_0 AS (SELECT vanid, date_updated FROM sync_history),
    errors_0 AS (SELECT vanid FROM sync_errors),
    requested_0 AS (SELECT 0::BIGINT AS requested_id, 0 AS run_no, true AS synced WHERE false)"""

SCHEDULED_OUTCOMES = f"SELECT * FROM {outcomes_for_ids(HIGHEST_PRIORITY_CONTACTS)}"

BACKLOG_OUTCOMES = f"SELECT * FROM {outcomes_for_ids(due())}"

FIRST_LOAD_OUTCOMES = f"SELECT * FROM {outcomes_for_ids(ALL_CONTACT_IDS)}"

HISTORY_AFTER_SCHEDULED_RUN = f"SELECT * FROM sync_history UNION ALL {_synced_rows_sql(HIGHEST_PRIORITY_CONTACTS)}"

HISTORY_AFTER_UNCAPPED_RUN = (
    f"SELECT * FROM sync_history UNION ALL {_synced_rows_sql(due())}"
)

WIDENED_LEGACY_HISTORY = f"""
{_synced_rows_sql(due(history="legacy_history", errors=None))}
UNION ALL BY NAME SELECT * FROM legacy_history
"""

CUSTOMISED_RESULTS = f"""
SELECT requested_id, {flattened_columns(by_rules=True)},
    {decoded(21)} AS contact_preference, {decoded(23)} AS training, {raw(25)} AS notes
FROM {with_label_rules(parsed_answers(answers_for_ids(due())))}
WHERE outcome = 'synced'
"""

ROWS_AFTER_ONE_RUN = f"""
WITH run AS (SELECT requested_id, vanid FROM {parsed_answers(answers_for_ids(due()))})
SELECT vanid, count(*) FILTER (synced) AS history_rows, count(*) FILTER (NOT synced) AS error_rows,
    max(day) AS last_sync
FROM (
    SELECT vanid, true AS synced, {parse_sync_date("date_updated")} AS day FROM sync_history
    UNION ALL SELECT vanid, false, NULL FROM sync_errors
    UNION ALL SELECT vanid, true, DATE '2021-07-01' FROM run
    UNION ALL SELECT requested_id, false, NULL FROM run WHERE vanid IS NULL
)
WHERE vanid IS NOT NULL
GROUP BY vanid
"""

DRAINING_REQUESTS = f"""
WITH {_INITIAL_STATE_CTES},
    {", ".join(_run_ctes(run_number, _next_backlog_quarter_sql(run_number), "07/01/2021") for run_number in range(1, 6))}
SELECT * FROM requested_5
"""

_THREE_DAILY_RUNS_CTES = f"""{_INITIAL_STATE_CTES},
    {_run_ctes(1, _due_at_noon_sql(1, "2021-06-29"), "06/29/2021")},
    {_run_ctes(2, _due_at_noon_sql(2, "2021-06-30"), "06/30/2021")},
    {_run_ctes(3, _due_at_noon_sql(3, "2021-07-01"), "07/01/2021")}"""

DAILY_REQUESTS = f"""
WITH {_THREE_DAILY_RUNS_CTES}
SELECT DATE '2021-06-28' + run_no AS run_date, requested_id, synced FROM requested_3
"""

ROWS_AFTER_ROLLBACK = f"""
WITH {_THREE_DAILY_RUNS_CTES},
kept_history AS (FROM history_3 EXCEPT ALL SELECT vanid, '06/29/2021' FROM run_1 WHERE synced),
kept_errors AS (FROM errors_3 EXCEPT ALL SELECT requested_id FROM run_1 WHERE NOT synced)
SELECT vanid,
    count(*) FILTER (synced AND NOT kept) AS removed_history,
    count(*) FILTER (NOT synced AND NOT kept) AS removed_errors,
    count(*) FILTER (synced AND kept) AS history_rows,
    count(*) FILTER (NOT synced AND kept) AS error_rows,
    max(day) AS last_sync,
    vanid IN (SELECT vanid FROM {due("contacts", "kept_history", "kept_errors")}) AS due
FROM (
    SELECT vanid, true AS synced, true AS kept, {parse_sync_date("date_updated")} AS day FROM kept_history
    UNION ALL SELECT vanid, false, true, NULL FROM kept_errors
    UNION ALL SELECT coalesce(vanid, requested_id), synced, false, NULL FROM run_1
)
WHERE vanid IS NOT NULL
GROUP BY vanid
"""

UNKNOWN_RACE_OUTCOMES = f"""
WITH unknown AS (
    SELECT vanid FROM {ALL_CONTACT_IDS} ANTI JOIN (FROM sync_history WHERE race <> '') USING (vanid)
)
SELECT * RENAME (vanid AS contact_id, date_updated AS synced_on) FROM {outcomes_for_ids("unknown")}
"""

REDRIVEN_CONTACTS = f"""
WITH transient AS (
    SELECT vanid FROM sync_errors WHERE vanid IS NOT NULL GROUP BY vanid
    HAVING bool_and(coalesce(regexp_matches(error, '^(429|5[0-9][0-9]) '), false))
), run AS (SELECT requested_id, vanid AS answered_id FROM {parsed_answers(answers_for_ids("transient"))})
SELECT vanid,
    CASE WHEN requested_id IS NULL THEN 'not_retried' WHEN answered_id IS NULL THEN 'failed_again'
        ELSE 'recovered' END AS action,
    CASE action WHEN 'recovered' THEN 0 WHEN 'failed_again' THEN held + 1 ELSE held END
        AS error_rows,
    (SELECT count(*) FROM sync_history WHERE sync_history.vanid = failed.vanid)
        + (SELECT count(*) FROM run added WHERE added.answered_id = failed.vanid) AS history_rows
FROM (SELECT vanid, count(*) AS held FROM sync_errors WHERE vanid IS NOT NULL GROUP BY vanid) failed
LEFT JOIN run ON requested_id = vanid
"""

MERGED_PROFILES = f"""
WITH stored AS (FROM {PROFILES}), batch AS (
    SELECT * FROM {outcomes_for_ids(due())} WHERE outcome = 'synced'
    QUALIFY row_number() OVER (PARTITION BY vanid ORDER BY requested_id <> vanid, requested_id) = 1
)
SELECT {HISTORY_COLUMNS},
    CASE WHEN vanid IN (SELECT vanid FROM stored) THEN 'updated' ELSE 'inserted' END AS action
FROM batch
UNION ALL SELECT {HISTORY_COLUMNS}, 'kept' FROM stored ANTI JOIN batch USING (vanid)
"""
