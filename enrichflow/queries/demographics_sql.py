"""DuckDB reference SQL for the demographic reports."""

from enrichflow.queries.shared_sql import DAILY_ROWS, PROFILES


def _terms_sql(attribute: str) -> str:
    return f"""
    SELECT vanid, '{attribute}' AS attribute,
        unnest(CASE WHEN len(pieces) > 0 THEN list_distinct(pieces) ELSE [''] END) AS term
    FROM (
        SELECT vanid, [piece FOR piece IN string_split({attribute}, ',') IF piece <> ''] AS pieces
        FROM profiles
    )
    """


HUB_DEMOGRAPHICS = f"""
WITH profiles AS (FROM {PROFILES}), terms AS (
    {_terms_sql("race")} UNION ALL {_terms_sql("gender")}
    UNION ALL SELECT vanid, 'class', coalesce(class, '') FROM profiles
), members AS (
    SELECT *, count(*) OVER (PARTITION BY all_hubs, hub) AS size FROM (
        SELECT vanid, false AS all_hubs, coalesce(hub, '') AS hub FROM profiles
        UNION ALL SELECT vanid, true, '' FROM profiles
    )
)
SELECT all_hubs, hub, attribute, term, count(*) AS contacts, count(*) / max(size) AS share
FROM members JOIN terms USING (vanid)
GROUP BY all_hubs, hub, attribute, term
"""

AGE_BANDS = f"""
WITH dated AS (
    SELECT hub, active, CASE WHEN regexp_full_match(dob, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        AND dob NOT LIKE '0000%' THEN try_cast(dob AS DATE) END AS born
    FROM {PROFILES}
)
SELECT coalesce(hub, '') AS hub,
    CASE WHEN born <= DATE '2021-07-01'
        THEN (2021 - year(born) - (strftime(born, '%m-%d') > '07-01')::INT) // 5 * 5
        ELSE -1 END::INT AS age_band,
    count(*) AS contacts, count(*) FILTER (lower(active) = 'true') AS active_contacts
FROM dated
GROUP BY ALL
"""

ROLE_REPRESENTATION = f"""
WITH profiles AS (FROM {PROFILES}), terms AS (
    SELECT *, count(*) OVER (PARTITION BY attribute, term) AS with_term
    FROM ({_terms_sql("race")} UNION ALL {_terms_sql("gender")})
), roles AS (
    SELECT *, count(*) OVER (PARTITION BY role_name) AS with_role FROM (
        SELECT DISTINCT vanid, unnest([hub_role, secondary_hub_role, other_hub_role]) AS role_name
        FROM profiles
    )
    WHERE role_name <> ''
)
SELECT role_name, attribute, term, count(*) AS holders, count(*) / max(with_role) AS role_share,
    max(with_term) / (SELECT count(*) FROM profiles) AS overall_share
FROM roles JOIN terms USING (vanid)
GROUP BY role_name, attribute, term
"""

MONTHLY_MEMBERSHIP = f"""
WITH months AS (
    SELECT unnest(generate_series(DATE '2019-06-01', DATE '2021-06-01', INTERVAL 1 MONTH)) AS opens
), members AS (
    SELECT opens, vanid, hub
    FROM months JOIN {DAILY_ROWS} ON day < opens + INTERVAL 1 MONTH
    QUALIFY day = max(day) OVER (PARTITION BY vanid, opens)
        AND hub IS NOT NULL AND lower(active) = 'true'
)
SELECT opens::DATE AS month_start, hub, count(is_member) AS members,
    count(*) FILTER (was_member IS NULL) AS gained, count(*) FILTER (is_member IS NULL) AS lost
FROM (SELECT *, true AS is_member FROM members)
FULL JOIN (SELECT opens + INTERVAL 1 MONTH AS opens, vanid, hub, true AS was_member FROM members)
    USING (opens, vanid, hub)
WHERE opens BETWEEN DATE '2019-07-01' AND DATE '2021-06-01'
GROUP BY ALL
"""

HUB_ACTIVITY = f"""
SELECT date_trunc('month', datemodified)::DATE AS month_start, coalesce(hub, '') AS hub, channel,
    count(*) AS edits, count(DISTINCT edits.vanid) AS contacts
FROM (SELECT DISTINCT vanid, datemodified, channel FROM contacts) edits
ASOF LEFT JOIN {DAILY_ROWS} syncs ON syncs.vanid = edits.vanid AND day::TIMESTAMP <= datemodified
WHERE edits.vanid IS NOT NULL AND datemodified IS NOT NULL
GROUP BY ALL
"""
