"""DuckDB reference SQL for the request and fetch queries."""

from enrichflow.queries.shared_sql import (
    ATTRIBUTES,
    DISTINCT_RESPONSES,
    ALL_CONTACT_IDS,
    answers_for_ids,
    due,
    outcomes_for_ids,
    parsed_answers,
)

_IS_NATIVE = "coalesce(id_type, 'vanid') = 'vanid'"
_NATIVE_ID = "CASE WHEN regexp_full_match(id, '[0-9]{1,18}') THEN id::BIGINT END"


def _length_if_requested(section: str, column: str) -> str:
    is_requested = f"expand_fields IS NULL OR list_contains(expand_fields, '{section}')"
    return f"CASE WHEN {is_requested} THEN len({column})::INT END"


REQUESTS = f"""
WITH wanted AS (
    SELECT *, coalesce(expand_fields, [
        'contribution_history', 'addresses', 'phones', 'emails', 'codes', 'custom_fields',
        'external_ids', 'preferences', 'recorded_addresses', 'reported_demographics',
        'suppressions', 'cases', 'custom_properties', 'districts', 'election_records',
        'membership_statuses', 'notes', 'organization_roles', 'disclosure_field_values'
    ]) AS sections  -- The list is the API's default sections.
    FROM lookup_requests
), split AS (
    SELECT *, [
        string_split(section, '_') FOR section IN sections
        IF section IS NOT NULL AND (db_code IS DISTINCT FROM 0
            OR section NOT IN ('codes', 'contribution_history', 'organization_roles'))
    ] AS names
    FROM wanted
)
SELECT request_id,
    'people/' || CASE WHEN {_IS_NATIVE} THEN '' ELSE id_type || ':' END || id AS path,
    coalesce(array_to_string([
        words[1]
            || coalesce(array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN words[2:]], ''), '')
        FOR words IN names
    ], ','), '') AS expand
FROM split
"""

DELIVERED_SECTIONS = f"""
SELECT request_id, vanid, dateofbirth,
    {_length_if_requested("reported_demographics", "selfreportedraces")} AS race_count,
    {_length_if_requested("reported_demographics", "selfreportedgenders")} AS gender_count,
    {_length_if_requested("custom_fields", "customfields")} AS field_count
FROM lookup_requests JOIN person_documents ON vanid = {_NATIVE_ID}
WHERE {_IS_NATIVE}
"""

ALL_ANSWERS = f"""
SELECT vanid, 'people/' || vanid AS path, status, payload, error FROM {answers_for_ids(ALL_CONTACT_IDS)}
"""

BACKLOG_ANSWERS = f"SELECT * FROM {answers_for_ids(due())}"

ANSWERED_REQUESTS = f"""
WITH requests AS (
    SELECT *, path[8:] AS person, strpos(person, ':') AS colon, string_split(expand, ',') AS items
    FROM ({REQUESTS})
), owners AS (
    SELECT id_type, external_id, min(vanid) AS owner FROM external_ids
    GROUP BY ALL HAVING count(DISTINCT vanid) = 1
), resolved AS (
    SELECT requests.*,
        IF(regexp_full_match(person, '[0-9]{{1,18}}'), try_cast(person AS BIGINT), owner) AS vanid
    FROM requests LEFT JOIN owners
        ON colon > 0 AND id_type = left(person, colon - 1) AND external_id = person[colon + 1:]
), delivered AS (
    SELECT request_id, path, expand, vanid,
        IF(path IS NULL, NULL, coalesce(api.status, 404)) AS status,
        IF(path IS NOT NULL AND api.status IS NULL, '404 Not Found', error) AS error,
        CASE WHEN try(json_type(api.payload)) = 'OBJECT' THEN json_merge_patch(
            api.payload,
            IF('reportedDemographics' IN items, '{{}}',
                '{{"selfReportedRaces": null, "selfReportedGenders": null}}'),
            IF('customFields' IN items, '{{}}', '{{"customFields": null}}')
        )::VARCHAR END AS payload
    FROM resolved LEFT JOIN person_api api USING (vanid)
)
SELECT request_id, path, expand, status, error, IF(status < 400, verdict, NULL) AS verdict,
    vanid, dateofbirth, len(selfreportedraces)::INT AS race_count,
    len(selfreportedgenders)::INT AS gender_count, len(customfields)::INT AS field_count
FROM {parsed_answers("delivered")}
"""

LAST_CALLS = f"""
WITH numbered AS (
    SELECT *, status = 429 OR status BETWEEN 500 AND 599 AS transient,
        row_number() OVER (PARTITION BY vanid ORDER BY fetched_at, response_id)::INT AS calls,
        count(*) OVER (PARTITION BY vanid) AS recorded
    FROM {DISTINCT_RESPONSES}
)
SELECT vanid, calls, response_id, status,
    CASE WHEN status < 400 THEN 'fetched' WHEN transient THEN 'gave_up'
        ELSE 'refused' END AS outcome,
    CASE WHEN status >= 400 THEN error[1:999] END AS error
FROM numbered
WHERE NOT transient OR calls IN (3, recorded)
QUALIFY calls = min(calls) OVER (PARTITION BY vanid)
"""

ARCHIVED_ANSWERS = f"""
SELECT vanid, response_id, fetched_at, coalesce(status, 404) AS status, payload,
    CASE WHEN response_id IS NULL THEN '404 Not Found' ELSE error END AS error,
    coalesce(last_modified > fetched_at, false) AS outdated
FROM {due()} LEFT JOIN person_responses USING (vanid)
QUALIFY row_number() OVER (PARTITION BY vanid ORDER BY fetched_at DESC, response_id DESC) = 1
"""

ENRICHED_LOOKUPS = f"""
WITH candidates AS (
    SELECT request_id, CASE WHEN {_IS_NATIVE} THEN [{_NATIVE_ID}] ELSE (
        SELECT list(DISTINCT vanid) FROM external_ids known
        WHERE known.id_type = lookup.id_type AND external_id = lookup.id
    ) END AS found
    FROM lookup_requests lookup
), resolved AS (
    SELECT request_id, coalesce(list_count(found), 0) AS owners,
        CASE WHEN owners = 1 THEN list_max(found) END AS resolved_id
    FROM candidates
), asked AS (SELECT DISTINCT resolved_id AS vanid FROM resolved)
SELECT request_id, resolved_id,
    CASE owners WHEN 0 THEN 'unknown' WHEN 1 THEN outcome ELSE 'ambiguous' END AS outcome,
    vanid, {ATTRIBUTES}
FROM resolved LEFT JOIN {outcomes_for_ids("asked")} ON requested_id = resolved_id
"""
