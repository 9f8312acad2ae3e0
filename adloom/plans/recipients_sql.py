"""DuckDB reference queries for the recipient jobs and audits."""

from adloom.plans import common_sql as common
from adloom.sources.columns import AD_TABLES

RECIPIENT_ENTITLED_ROWS = f"""
WITH {common.ENTITLED_FACTS}
SELECT recipient_name, exposure_id, campaign_id, exposure_year FROM entitled
"""

_SHOWN_IF_NOT_HIDDEN = ", ".join(
    f"max(f.{name}) FILTER (list_contains(o.hidden_columns, '{name}') IS NOT TRUE) AS {name}"
    for name in ("viewer_id", "age", "gender", "location", "budget")
)

RECIPIENT_COLUMN_PERMISSIONS = f"""
WITH {common.FACTS}, {common.GRANTED_OBJECTS}
SELECT o.recipient_name, f.exposure_id, f.campaign_id, {_SHOWN_IF_NOT_HIDDEN}
FROM facts f JOIN held o ON {common.OBJECT_COVERS_FACT}
WHERE o.removed_at IS NULL GROUP BY 1, 2, 3
"""

RECIPIENT_FILTERED_READ = f"""
WITH {common.ENTITLED_FACTS}
SELECT recipient_name, exposure_id, campaign_id, exposure_timestamp, ad_format, content
FROM entitled
WHERE device_type = 'mobile'
  AND exposure_timestamp >= TIMESTAMP '2024-03-01' AND exposure_timestamp < TIMESTAMP '2024-06-01'
"""

RECIPIENT_CAMPAIGN_KPIS = f"""
WITH {common.ENTITLED_FACTS}
SELECT recipient_name, campaign_id, {common.KPI_TOTALS} FROM entitled GROUP BY 1, 2
"""

RECIPIENT_DOWNLOAD = f"""
WITH {common.ENTITLED_FACTS}
SELECT recipient_name, file_format, count(*) AS row_count,
       count(*) FILTER (content IS NULL) AS null_content,
       count(*) FILTER (content = '') AS empty_content,
       coalesce(sum(length(content)), 0)::BIGINT AS content_chars,
       max(exposure_timestamp) AS last_exposure
FROM (SELECT *, unnest(['csv', 'json']) AS file_format FROM entitled) GROUP BY 1, 2
"""

_WHOLE_SIZES = " UNION ALL ".join(
    f"SELECT '{table}', count(*) FROM {table}" for table in AD_TABLES
)

SHARE_INVENTORY = f"""
WITH {common.FACTS},
live AS (SELECT * FROM share_objects WHERE removed_at IS NULL),
whole (table_name, row_count) AS ({_WHOLE_SIZES})
SELECT object_id, 'campaign_raw' AS table_name, share_name, object_name,
       count(f.exposure_id) AS row_count, count(DISTINCT f.viewer_id) AS viewers,
       min(f.exposure_timestamp) AS first_exposure, max(f.exposure_timestamp) AS last_exposure
FROM live o LEFT JOIN facts f ON {common.OBJECT_COVERS_FACT}
WHERE o.source_table IN ('campaign_raw', '*') GROUP BY object_id, share_name, object_name
UNION ALL
SELECT object_id, 'campaign_kpis', share_name, object_name, count(k.campaign_id), NULL, NULL, NULL
FROM live o LEFT JOIN (SELECT DISTINCT campaign_id FROM facts) k
  ON o.campaign_id IS NULL OR o.campaign_id = k.campaign_id
WHERE o.source_table IN ('campaign_kpis', '*') GROUP BY object_id, share_name, object_name
UNION ALL
SELECT object_id, table_name, share_name, object_name, row_count, NULL, NULL, NULL
FROM live JOIN whole ON source_table IN (table_name, '*')
"""

SHARE_WITHDRAWAL = f"""
WITH {common.FACTS}, {common.GRANTED_OBJECTS},
numbered AS MATERIALIZED (SELECT row_number() OVER () AS fact_number, * FROM facts)
SELECT o.recipient_name, f.campaign_id, f.exposure_year, count(DISTINCT fact_number) AS row_count,
       count(DISTINCT o.object_id) FILTER (o.removed_at IS NOT NULL) AS removed_objects,
       bool_or(o.removed_at IS NULL) AS still_readable
FROM numbered f JOIN held o ON {common.OBJECT_COVERS_FACT}
GROUP BY 1, 2, 3 HAVING removed_objects > 0
"""

SHARE_OVERLAP_AUDIT = f"""
WITH {common.FACTS},
numbered AS MATERIALIZED (SELECT row_number() OVER () AS fact_number, * FROM facts),
covered AS (
    SELECT object_id, share_name, fact_number, count(*) OVER (PARTITION BY object_id) AS size
    FROM numbered f JOIN share_objects o ON {common.OBJECT_COVERS_FACT} WHERE o.removed_at IS NULL
),
pairs AS (
    SELECT a.object_id AS object_a, b.object_id AS object_b, share_name, a.size AS rows_a,
           b.size AS rows_b, count(*) AS common_rows
    FROM covered a JOIN covered b USING (share_name, fact_number)
    WHERE a.object_id < b.object_id GROUP BY ALL
)
SELECT *, CASE WHEN common_rows = rows_a AND common_rows = rows_b THEN 'same'
               WHEN common_rows = rows_a THEN 'a_within_b'
               WHEN common_rows = rows_b THEN 'b_within_a' ELSE 'partial' END AS relation
FROM pairs
"""

VIEWER_DISCLOSURE_REPORT = f"""
WITH {common.FACTS}, {common.GRANTED_OBJECTS},
disclosed AS (
    SELECT f.viewer_id, o.recipient_name, f.exposure_id, f.campaign_id
    FROM facts f JOIN held o ON {common.OBJECT_COVERS_FACT}
    WHERE o.removed_at IS NULL AND list_contains(o.hidden_columns, 'viewer_id') IS NOT TRUE
)
SELECT viewer_id, list_sort(list_distinct(list(recipient_name))) AS recipients,
       count(DISTINCT exposure_id) AS disclosed_exposures,
       count(DISTINCT campaign_id) AS disclosed_campaigns
FROM viewers LEFT JOIN disclosed USING (viewer_id) GROUP BY viewer_id
"""

REQUEST_ACCESS_CHECK = """
WITH checked AS (
    SELECT r.request_id, o.share_name, min(g.grant_id) AS grant_id,
           bool_or(o.added_at <= r.requested_at
                   AND r.requested_at < coalesce(o.removed_at, 'infinity')) AS in_force,
           bool_or(r.as_of_version IS NOT NULL AND NOT o.with_history) AS lacks_history
    FROM share_requests r
    LEFT JOIN share_objects o ON o.object_id = r.object_id
    LEFT JOIN share_grants g
      ON g.share_name = o.share_name AND g.recipient_name = r.recipient_name
     AND g.granted_at <= r.requested_at AND r.requested_at < coalesce(g.revoked_at, 'infinity')
    GROUP BY 1, 2
)
SELECT request_id,
       CASE WHEN in_force IS NOT TRUE THEN 'no_object' WHEN grant_id IS NULL THEN 'no_grant'
            WHEN lacks_history THEN 'no_history' ELSE 'allowed' END AS outcome,
       share_name, CASE WHEN outcome = 'allowed' THEN grant_id END AS grant_id
FROM checked
"""

REQUEST_TRANSFER_SIZE = f"""
WITH requests AS (
    SELECT *, coalesce(as_of_version, {common.LATEST_VERSION}) AS version FROM share_requests
),
wanted AS (SELECT DISTINCT version FROM requests), {common.VERSIONS},
sizes AS (SELECT version, campaign_id, exposure_year, count(*) AS n FROM fact_versions GROUP BY ALL)
SELECT r.request_id, coalesce(sum(f.n) FILTER (
           {common.OBJECT_COVERS_FACT}
           AND (r.filter_campaign_id IS NULL OR r.filter_campaign_id = f.campaign_id)
           AND (r.filter_year IS NULL OR r.filter_year = f.exposure_year)), 0)::BIGINT AS row_count
FROM requests r JOIN share_objects o USING (object_id) LEFT JOIN sizes f USING (version)
WHERE o.source_table IN ('campaign_raw', '*') GROUP BY r.request_id
"""

SHARE_USAGE_REPORT = f"""
SELECT recipient_name, share_name, count(*) AS requests,
       count(*) FILTER (outcome <> 'allowed') AS refused,
       count(as_of_version) FILTER (outcome = 'allowed') AS history_reads,
       coalesce(sum(row_count) FILTER (outcome = 'allowed'), 0)::BIGINT AS fact_rows_served,
       max(requested_at) FILTER (outcome = 'allowed') AS last_read
FROM share_requests
JOIN ({REQUEST_ACCESS_CHECK}) USING (request_id)
LEFT JOIN ({REQUEST_TRANSFER_SIZE}) USING (request_id)
GROUP BY recipient_name, share_name
"""
