"""Shared fragments of the DuckDB reference SQL used to validate the Spark queries.

These implement each rule as directly as possible, without optimizing for scale, and share no logic
or constants with the Spark code.
"""

ATTRIBUTES = "dob, race, gender, class, hub, hub_role, secondary_hub_role, active, other_hub_role"

HISTORY_COLUMNS = (
    "vanid, dob, race, gender, class, hub, hub_role, secondary_hub_role, active, date_updated, "
    "other_hub_role"
)

_INTEGER_TYPES = "['NULL', 'BIGINT', 'UBIGINT']"
_TEXT_TYPES = "['NULL', 'VARCHAR', 'BOOLEAN', 'BIGINT', 'UBIGINT', 'DOUBLE']"
_OBJECT_TYPES = "['NULL', 'OBJECT']"
_ARRAY_TYPES = "['NULL', 'ARRAY']"

# Allowed JSON types for each field of a person document.
_JSON_FIELD_TYPES = {
    "vanId": _INTEGER_TYPES,
    "dateOfBirth": _TEXT_TYPES,
    "selfReportedRaces": _ARRAY_TYPES,
    "selfReportedRaces[*]": _OBJECT_TYPES,
    "selfReportedRaces[*].reportedRaceName": _TEXT_TYPES,
    "selfReportedGenders": _ARRAY_TYPES,
    "selfReportedGenders[*]": _OBJECT_TYPES,
    "selfReportedGenders[*].reportedGenderName": _TEXT_TYPES,
    "customFields": _ARRAY_TYPES,
    "customFields[*]": _OBJECT_TYPES,
    "customFields[*].customFieldId": _INTEGER_TYPES,
    "customFields[*].assignedValue": _TEXT_TYPES,
    "customFields[*].customField": _OBJECT_TYPES,
    "customFields[*].customField.availableValues": _ARRAY_TYPES,
    "customFields[*].customField.availableValues[*]": _OBJECT_TYPES,
    "customFields[*].customField.availableValues[*].id": _INTEGER_TYPES,
    "customFields[*].customField.availableValues[*].name": _TEXT_TYPES,
}

_DOCUMENT_SCHEMA = """{
    "vanId": "BIGINT", "dateOfBirth": "VARCHAR",
    "selfReportedRaces": [{"reportedRaceName": "VARCHAR"}],
    "selfReportedGenders": [{"reportedGenderName": "VARCHAR"}],
    "customFields": [{"customFieldId": "BIGINT", "assignedValue": "VARCHAR",
        "customField": {"availableValues": [{"id": "BIGINT", "name": "VARCHAR"}]}}]
}"""


def parse_sync_date(date_expr: str) -> str:
    """Return SQL that parses an MM/DD/YYYY sync date, or yields NULL if it is invalid."""
    return f"""CASE WHEN regexp_full_match({date_expr}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
        AND {date_expr} NOT LIKE '%0000' THEN try_strptime({date_expr}, '%m/%d/%Y')::DATE END"""


def normalize_race(name_expr: str) -> str:
    """Return SQL that applies the five standard label replacements to a race name."""
    return f"""replace(replace(replace(replace(replace({name_expr},
        'Asian', 'Asian/Asian American'),
        'Black or African American', 'Black/African American'),
        'Caucasian or White', 'Caucasian/White'),
        'Hispanic', 'Latino/Latina/Latinx'),
        'Native American', 'Native American/First Nations/Alaska Native')"""


def joined(attribute: str, label_expr: str = "name") -> str:
    """Return SQL that comma-joins ``label_expr`` over each non-null race or gender ``name``."""
    names = f"[item.reported{attribute}name FOR item IN selfreported{attribute}s]"
    return f"coalesce(array_to_string([{label_expr} FOR name IN {names} IF name IS NOT NULL], ','), '')"


def join_labels_with_rules(attribute: str) -> str:
    """Like ``joined``, but apply the attribute's rules added by ``with_label_rules``."""
    name_and_rules = f"list_prepend([name], {attribute}_rules)"
    label_expr = f"list_reduce({name_and_rules}, lambda done, rule: [replace(done[1], rule[1], rule[2])])[1]"
    return joined(attribute, label_expr)


def with_label_rules(source: str) -> str:
    """Add the valid label rules to ``source`` as the lists ``race_rules`` and ``gender_rules``."""
    rule_columns = ", ".join(
        f"""(SELECT list([old_text, new_text] ORDER BY rule_no) FROM label_rules
            WHERE applies_to = '{attribute}' AND old_text <> '' AND new_text IS NOT NULL
        ) AS {attribute}_rules""" for attribute in ("race", "gender")
    )
    return f"(SELECT *, {rule_columns} FROM {source})"


def field_entries(field_id: int | str) -> str:
    """Return SQL that filters ``customfields`` to the entries with the given field ID."""
    return f"[entry FOR entry IN customfields IF entry.customfieldid = {field_id}]"


def code(entry: str) -> str:
    """Return SQL that casts an entry's assigned value to an integer, or NULL if it is invalid."""
    return f"""CASE WHEN regexp_full_match({entry}.assignedvalue, ' *[+-]?[0-9]+ *')
        THEN try_cast(trim({entry}.assignedvalue) AS BIGINT) END"""


def bad_options(entry: str) -> str:
    """Return a predicate that checks whether an entry's option list is null or contains a null."""
    return f"coalesce(len([1 FOR o IN {entry}.customfield.availablevalues IF o IS NULL]) > 0, true)"


def matched_options(field_id: int | str) -> str:
    """Return SQL that lists the options matching a field's assigned codes, in order."""
    entry_matches = f"[o FOR o IN e.customfield.availablevalues IF o.id = {code('e')}]"
    return f"flatten([{entry_matches} FOR e IN {field_entries(field_id)}])"


def any_entry_matches(field_id: int | str, condition: str) -> str:
    """Return a predicate that checks whether any entry ``e`` of a field satisfies ``condition``."""
    return f"len([1 FOR e IN {field_entries(field_id)} IF {condition}]) > 0"


def decoded(field_id: int | str) -> str:
    """Return SQL for a coded field's last matching label, or NULL if any entry is invalid."""
    has_invalid_entry = any_entry_matches(
        field_id, f"{code('e')} IS NULL OR {bad_options('e')}"
    )
    return f"CASE WHEN NOT {has_invalid_entry} THEN ({matched_options(field_id)})[-1].name END"


def raw(field_id: int | str) -> str:
    """Return SQL for a field's first assigned value, without decoding it."""
    return f"({field_entries(field_id)})[1].assignedvalue"


def flattened_columns(
    sync_date_expr: str = "'07/01/2021'", by_rules: bool = False
) -> str:
    """Return a select list of the eleven history columns, all NULL if there is no document."""
    race = (
        join_labels_with_rules("race")
        if by_rules
        else joined("race", normalize_race("name"))
    )
    gender = join_labels_with_rules("gender") if by_rules else joined("gender")
    return f"""vanid, dateofbirth[1:10] AS dob,
        CASE WHEN vanid IS NOT NULL THEN {race} END AS race,
        CASE WHEN vanid IS NOT NULL THEN {gender} END AS gender,
        {decoded(19)} AS class, {decoded(12)} AS hub, {decoded(7)} AS hub_role,
        {decoded(8)} AS secondary_hub_role, {raw(6)} AS active,
        CASE WHEN vanid IS NOT NULL THEN {sync_date_expr} END AS date_updated,
        {decoded(9)} AS other_hub_role"""


def parsed_answers(responses: str) -> str:
    """Return a subquery that validates and parses API responses.

    It adds ``requested_id``, ``verdict``, ``outcome`` and the columns of each valid document.
    """
    type_checks = " AND ".join(
        (
            f"list_has_all({allowed_types}, json_type(body, '$.{path}'))"
            if "*" in path
            else f"list_contains({allowed_types}, coalesce(json_type(body, '$.{path}'), 'NULL'))"
        )
        for path, allowed_types in _JSON_FIELD_TYPES.items()
    )
    return f"""(
        WITH bodies AS (
            SELECT * RENAME (vanid AS requested_id),
                CASE WHEN status < 400 AND json_valid(payload) THEN payload END::JSON AS body
            FROM {responses}
        ), judged AS (
            SELECT *, CASE
                WHEN NOT coalesce(json_type(body) = 'OBJECT' AND {type_checks}, false) THEN 'malformed'
                WHEN json_extract_string(body, '$.vanId') IS NULL THEN 'no_id'
                ELSE 'valid' END AS verdict
            FROM bodies
        ), typed AS MATERIALIZED (
            SELECT * EXCLUDE (body),
                from_json(CASE WHEN verdict = 'valid' THEN body END, '{_DOCUMENT_SCHEMA}') AS doc
            FROM judged
        )
        SELECT * EXCLUDE (doc),
            CASE WHEN status >= 400 THEN 'http_error' WHEN verdict = 'valid' THEN 'synced'
                ELSE 'invalid' END AS outcome,
            doc.vanId AS vanid, doc.dateOfBirth AS dateofbirth,
            doc.selfReportedRaces AS selfreportedraces,
            doc.selfReportedGenders AS selfreportedgenders, doc.customFields AS customfields
        FROM typed
    )"""


def answers_for_ids(ids: str) -> str:
    """Return a subquery with the ``person_api`` response for each ``vanid``, defaulting to 404."""
    return f"""(
        SELECT ids.vanid, coalesce(status, 404) AS status, payload,
            CASE WHEN status IS NULL THEN '404 Not Found' ELSE error END AS error
        FROM {ids} ids LEFT JOIN person_api api ON api.vanid = ids.vanid
    )"""


def outcomes_for_ids(ids: str) -> str:
    """Return a subquery with the outcome of requesting each ``vanid``."""
    return f"""(
        SELECT requested_id, outcome, CASE WHEN status >= 400 THEN error[1:999] END AS error,
            {flattened_columns()}
        FROM {parsed_answers(answers_for_ids(ids))}
    )"""


def sync_state(contacts: str = "contacts", history: str = "sync_history") -> str:
    """Return a subquery with each contact's ``last_modified`` and ``last_sync``."""
    return f"""(
        SELECT vanid, last_modified, last_sync
        FROM (SELECT vanid, max(datemodified) AS last_modified FROM {contacts} GROUP BY vanid)
        LEFT JOIN (
            SELECT vanid, max({parse_sync_date("date_updated")}) AS last_sync FROM {history} GROUP BY vanid
        ) USING (vanid)
        WHERE vanid IS NOT NULL
    )"""


def due(
    contacts: str = "contacts",
    history: str = "sync_history",
    errors: str | None = "sync_errors",
) -> str:
    """Return a subquery with the sync state of the contacts that are due for a sync."""
    anti_join = f"ANTI JOIN {errors} USING (vanid)" if errors else ""
    return f"""(
        SELECT * FROM {sync_state(contacts, history)} {anti_join}
        WHERE last_sync IS NULL OR last_modified > last_sync::TIMESTAMP
    )"""


HIGHEST_PRIORITY_CONTACTS = (
    f"(SELECT * FROM {due()} ORDER BY last_sync NULLS FIRST, vanid LIMIT 10000)"
)

ALL_CONTACT_IDS = "(SELECT DISTINCT vanid FROM contacts WHERE vanid IS NOT NULL)"

DISTINCT_RESPONSES = "(SELECT DISTINCT * FROM person_responses)"

RESPONSE_SYNC_DATE = "strftime(fetched_at, '%m/%d/%Y')"

DAILY_ROWS = f"""(
    SELECT *, {parse_sync_date("date_updated")} AS day FROM sync_history
    WHERE vanid IS NOT NULL AND day IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY vanid, day
        ORDER BY {", ".join(f"{name} DESC NULLS LAST" for name in ATTRIBUTES.split(", "))}
    ) = 1
)"""

PROFILES = (
    f"(SELECT * FROM {DAILY_ROWS} QUALIFY day = max(day) OVER (PARTITION BY vanid))"
)
