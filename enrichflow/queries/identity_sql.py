"""DuckDB reference SQL for the identity resolution queries."""

from enrichflow.queries.shared_sql import DAILY_ROWS, due, parsed_answers

SURVIVORS = f"""
WITH RECURSIVE pointers AS MATERIALIZED (
    SELECT requested_id AS vanid, answered.vanid AS points_to FROM {parsed_answers("person_api")} answered
    WHERE answered.vanid <> requested_id
), finite AS (
    SELECT vanid, points_to AS survivor_id, 1 AS hops FROM pointers
    WHERE points_to NOT IN (SELECT vanid FROM pointers)
    UNION ALL
    SELECT pointers.vanid, survivor_id, hops + 1
    FROM pointers JOIN finite ON points_to = finite.vanid
)
SELECT vanid, points_to, survivor_id, hops, hops IS NULL AS endless
FROM pointers LEFT JOIN finite USING (vanid)
"""

DUE_AFTER_MERGES = f"""
WITH pointers AS (
    SELECT requested_id, vanid AS points_to FROM {parsed_answers("person_api")} WHERE vanid <> requested_id
), credited AS (
    SELECT vanid, last_modified, greatest(last_sync, filed_on) AS last_sync, points_to
    FROM {due()}
    LEFT JOIN pointers ON requested_id = vanid
    LEFT JOIN (
        SELECT vanid AS points_to, max(day) AS filed_on FROM {DAILY_ROWS} GROUP BY vanid
    ) USING (points_to)
)
SELECT * FROM credited WHERE last_sync IS NULL OR last_modified > last_sync::TIMESTAMP
"""

DUPLICATE_GROUPS = """
WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT one.vanid AS a, other.vanid AS b
    FROM external_ids one JOIN external_ids other USING (id_type, external_id)
    WHERE trim(external_id, ' ') <> '' AND external_id <> '0' AND one.vanid <> other.vanid
), reach AS (
    SELECT vanid, vanid AS reached FROM external_ids WHERE vanid IS NOT NULL
    UNION SELECT vanid, b FROM reach JOIN links ON a = reached
)
SELECT vanid, min(reached) AS group_id, count(DISTINCT reached) AS group_size
FROM reach
GROUP BY vanid
"""
