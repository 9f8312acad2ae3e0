"""DuckDB reference queries for the viewer jobs."""

from adloom.plans import common_sql as common

_LATEST_VIEWER_CHANGES = """
deciding AS (
    SELECT * FROM viewer_changes
    QUALIFY row_number() OVER (PARTITION BY viewer_id ORDER BY changed_at DESC, change_id DESC) = 1
)"""

VIEWERS_MERGE = f"""
WITH {_LATEST_VIEWER_CHANGES}
SELECT viewer_id, age, gender, location, changed_at FROM deciding WHERE change_type <> 'delete'
UNION ALL
SELECT viewer_id, age, gender, location, NULL FROM viewers ANTI JOIN deciding USING (viewer_id)
"""

VIEWER_PROFILE_HISTORY = """
WITH states AS (
    SELECT viewer_id, changed_at AS valid_from,
           CASE WHEN change_type <> 'delete' THEN struct_pack(age, gender, location) END AS profile
    FROM viewer_changes
    QUALIFY row_number() OVER (PARTITION BY viewer_id, changed_at ORDER BY change_id DESC) = 1
    UNION ALL
    SELECT viewer_id, NULL, struct_pack(age, gender, location) FROM viewers
),
turns AS (
    SELECT * FROM states
    QUALIFY profile IS DISTINCT FROM lag(profile) OVER (
        PARTITION BY viewer_id ORDER BY valid_from NULLS FIRST)
),
periods AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY viewer_id ORDER BY valid_from NULLS FIRST)
        AS valid_to
    FROM turns
)
SELECT viewer_id, valid_from, valid_to, profile.* FROM periods WHERE profile IS NOT NULL
"""

VIEWER_ERASURE = f"""
WITH {_LATEST_VIEWER_CHANGES},
erased AS (SELECT viewer_id FROM deciding WHERE change_type = 'delete'),
marked (table_name, removed) AS (
    SELECT 'viewers', viewer_id IN (FROM erased) FROM viewers
    UNION ALL SELECT 'exposures', viewer_id IN (FROM erased) FROM exposures
    UNION ALL SELECT 'conversions', viewer_id IN (FROM erased) FROM conversions
    UNION ALL
    SELECT 'attributions',
           conversion_id IN (SELECT conversion_id FROM conversions JOIN erased USING (viewer_id))
           OR exposure_id IN (SELECT exposure_id FROM exposures JOIN erased USING (viewer_id))
    FROM attributions
)
SELECT t.table_name, count(m.table_name) AS rows_before, count(*) FILTER (removed) AS rows_removed,
       count(m.table_name) FILTER (removed IS NOT TRUE) AS rows_after
FROM (SELECT unnest(['viewers', 'exposures', 'conversions', 'attributions']) AS table_name) t
LEFT JOIN marked m ON m.table_name = t.table_name GROUP BY t.table_name
"""

RAW_VIEWER_REFRESH = f"""
WITH merged AS ({VIEWERS_MERGE}), viewers AS (FROM merged), {common.FACTS}
SELECT * EXCLUDE (received_at) FROM facts
"""

SHARED_HISTORY_ERASURE = f"""
WITH wanted AS ({common.PUBLISHED_VERSIONS}), {common.VERSIONS},
erased AS (
    WITH {_LATEST_VIEWER_CHANGES} SELECT viewer_id, true AS gone FROM deciding WHERE change_type = 'delete'
)
SELECT version AS commit_version, campaign_id, count(*) AS rows_before,
       count(*) FILTER (gone IS NULL) AS rows_after,
       count(DISTINCT viewer_id) FILTER (gone IS NULL) AS viewers_after
FROM fact_versions LEFT JOIN erased USING (viewer_id)
GROUP BY 1, 2
"""
