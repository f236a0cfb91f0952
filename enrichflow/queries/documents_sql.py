"""DuckDB reference SQL for the document queries."""

from enrichflow.queries.shared_sql import (
    PROFILES,
    any_entry_matches,
    bad_options,
    code,
    decoded,
    field_entries,
    flattened_columns,
    normalize_race,
    join_labels_with_rules,
    matched_options,
    parsed_answers,
    raw,
    with_label_rules,
)


def _option_catalog_sql(documents: str) -> str:
    return f"""
    WITH listed AS (
        SELECT vanid, entry.customfieldid AS field_id, {code("entry")} AS code,
            unnest(entry.customfield.availablevalues) AS choice
        FROM (SELECT vanid, unnest(customfields) AS entry FROM {documents})
    )
    SELECT field_id, choice.id AS option_id, choice.name AS option_name,
        count(DISTINCT vanid) AS offered, count(DISTINCT vanid) FILTER (code = choice.id) AS chosen,
        count(*) OVER (PARTITION BY field_id, choice.id) AS names
    FROM listed
    WHERE field_id IS NOT NULL AND choice.id IS NOT NULL AND choice.name IS NOT NULL
    GROUP BY field_id, choice.id, choice.name
    """


FLAT_DOCUMENTS = f"SELECT {flattened_columns()} FROM person_documents"

BIRTH_DATES = f"SELECT vanid, dob FROM ({FLAT_DOCUMENTS})"

JOINED_RACES = f"SELECT vanid, race FROM ({FLAT_DOCUMENTS})"

JOINED_GENDERS = f"SELECT vanid, gender FROM ({FLAT_DOCUMENTS})"

DECODED_HUBS = f"SELECT vanid, hub FROM ({FLAT_DOCUMENTS})"

ACTIVE_FLAGS = f"SELECT vanid, active FROM ({FLAT_DOCUMENTS})"

FIELD_ROWS = f"""
SELECT vanid, field_id, len({field_entries("field_id")})::INT AS entries,
    {raw("field_id")} AS raw_value, {decoded("field_id")} AS label
FROM (
    SELECT *, unnest(list_distinct([entry.customfieldid FOR entry IN customfields])) AS field_id
    FROM person_documents
)
WHERE field_id IS NOT NULL
"""

FIELD_COLUMNS = f"""
SELECT vanid, {decoded(12)} AS hub, {decoded(21)} AS contact_preference, {decoded(23)} AS training,
    {raw(6)} AS active, {raw(25)} AS notes, {raw(27)} AS shifts
FROM person_documents
"""

RACE_TERMS = f"""
SELECT vanid, ordinal::INT AS ordinal, item.reportedracename AS reported,
    {normalize_race("item.reportedracename")} AS relabelled
FROM (
    SELECT vanid, unnest(selfreportedraces) AS item,
        generate_subscripts(selfreportedraces, 1) AS ordinal
    FROM person_documents
)
WHERE item.reportedracename IS NOT NULL
"""

NAMES_BY_RULES = f"""
SELECT vanid, {join_labels_with_rules("race")} AS race, {join_labels_with_rules("gender")} AS gender
FROM {with_label_rules("person_documents")}
"""

DECODE_FAILURES = f"""
SELECT * FROM (
    SELECT vanid, field_id, CASE
            WHEN coalesce(len({field_entries("field_id")}), 0) = 0 THEN 'absent'
            WHEN {any_entry_matches("field_id", "e.assignedvalue IS NULL")} THEN 'unassigned'
            WHEN {any_entry_matches("field_id", code("e") + " IS NULL")} THEN 'bad_code'
            WHEN {any_entry_matches("field_id", bad_options("e"))} THEN 'bad_options'
            WHEN len({matched_options("field_id")}) = 0 THEN 'unknown_code'
            WHEN ({matched_options("field_id")})[-1].name IS NULL THEN 'unnamed'
        END AS reason,
        coalesce(len({field_entries("field_id")}), 0)::INT AS entries
    FROM (SELECT *, unnest([19, 12, 7, 8, 9])::BIGINT AS field_id FROM person_documents)
)
WHERE reason IS NOT NULL
"""

OPTION_CATALOG = _option_catalog_sql("person_documents")

RENAMED_OPTIONS = f"""
WITH names_now AS (
    SELECT field_id, option_id, first(option_name ORDER BY offered DESC, option_name DESC) AS name
    FROM ({_option_catalog_sql(parsed_answers("person_api"))}) GROUP BY ALL
), held AS (
    UNPIVOT (SELECT class, hub, hub_role, secondary_hub_role, other_hub_role FROM {PROFILES})
    ON COLUMNS(*) INTO NAME held_in VALUE held_name
), renamed AS (
    SELECT CASE field_id WHEN 19 THEN 'class' WHEN 12 THEN 'hub' WHEN 7 THEN 'hub_role'
            WHEN 8 THEN 'secondary_hub_role' WHEN 9 THEN 'other_hub_role' END AS attribute,
        option_id, option_name AS old_name, name AS current_name
    FROM ({OPTION_CATALOG}) JOIN names_now USING (field_id, option_id)
    WHERE option_name <> name AND attribute IS NOT NULL
)
SELECT renamed.*, count(*) AS profiles
FROM renamed JOIN held ON held_in = attribute AND held_name = old_name
GROUP BY ALL
"""

SPELLING_VARIANTS = """
WITH spellings AS (
    SELECT attribute, name, count(*) AS mentions FROM (
        SELECT 'race' AS attribute, unnest(selfreportedraces).reportedracename AS name
        FROM person_documents
        UNION ALL
        SELECT 'gender', unnest(selfreportedgenders).reportedgendername FROM person_documents
    )
    GROUP BY ALL
)
SELECT *, first(name) OVER alike AS usual, first(mentions) OVER alike AS usual_mentions
FROM spellings
WINDOW alike AS (
    PARTITION BY attribute, lower(trim(regexp_replace(name, ' +', ' ', 'g'), ' '))
    ORDER BY mentions DESC, name DESC
)
QUALIFY name <> usual
"""
