"""Expected results of the history jobs, in DuckDB SQL that builds a full snapshot per version."""

from adloom.plans import common_sql as common

_PRE_POST_COMMIT_VERSIONS = """
commits AS (SELECT DISTINCT commit_version FROM exposure_changes),
wanted AS (
    SELECT commit_version AS version FROM commits UNION SELECT commit_version - 1 FROM commits
)"""

# Before and after images of the rows each commit changes in the caller's `compared` CTE.
_CHANGE_IMAGES = """
payloads AS (
    SELECT version, exposure_id, struct_pack(
        ad_id, viewer_id, exposure_timestamp, device_type, content) AS payload
    FROM compared
),
steps AS (
    SELECT commit_version, exposure_id, earlier, later
    FROM (SELECT version + 1 AS commit_version, exposure_id, payload AS earlier FROM payloads)
    FULL JOIN (SELECT version AS commit_version, exposure_id, payload AS later FROM payloads)
        USING (commit_version, exposure_id)
    WHERE commit_version IN (SELECT commit_version FROM commits) AND earlier IS DISTINCT FROM later
)"""

EXPOSURES_MERGE = f"""
WITH wanted AS (SELECT {common.LATEST_VERSION} AS version), {common.VERSIONS}
SELECT exposure_id, ad_id, viewer_id, timestamp AS exposure_timestamp, device_type, content,
       last_version
FROM versions
"""

RAW_AS_OF_VERSION = f"""
WITH wanted AS (SELECT 4 AS version), {common.VERSIONS}
SELECT * EXCLUDE (version) FROM fact_versions
"""

KPIS_AS_OF_TIME = f"""
WITH wanted AS (
    SELECT coalesce(max(commit_version), 0) AS version FROM exposure_changes
    WHERE committed_at <= TIMESTAMP '2024-09-16 02:00:00'
), {common.VERSIONS}
SELECT campaign_id, version AS as_of_version, {common.KPI_TOTALS} FROM fact_versions GROUP BY 1, 2
"""

RAW_CHANGES_BETWEEN = f"""
WITH wanted AS (SELECT unnest([2, 6]) AS version), {common.VERSIONS},
compared AS (
    SELECT exposure_id,
           CASE WHEN a.version IS NULL THEN 'insert' WHEN b.version IS NULL THEN 'delete'
                ELSE 'update' END AS change_kind,
           list_filter([
               CASE WHEN a.ad_id <> b.ad_id THEN 'ad_id' END,
               CASE WHEN a.viewer_id <> b.viewer_id THEN 'viewer_id' END,
               CASE WHEN a.exposure_timestamp IS DISTINCT FROM b.exposure_timestamp
                    THEN 'timestamp' END,
               CASE WHEN a.device_type IS DISTINCT FROM b.device_type THEN 'device_type' END,
               CASE WHEN a.content IS DISTINCT FROM b.content THEN 'content' END
           ], lambda name: name IS NOT NULL AND a.version < b.version) AS changed_columns,
           a.campaign_id AS old_campaign_id, b.campaign_id AS new_campaign_id
    FROM (SELECT * FROM fact_versions WHERE version = 2) a
    FULL JOIN (SELECT * FROM fact_versions WHERE version = 6) b USING (exposure_id)
)
SELECT * FROM compared WHERE change_kind <> 'update' OR len(changed_columns) > 0
"""

_KPI_METRICS = ("total_viewers", "total_exposures", "total_budget", "avg_age")
_CHANGED_METRIC_EXPRS = ", ".join(
    f"CASE WHEN a.{name} IS DISTINCT FROM b.{name} THEN '{name}' END"
    for name in _KPI_METRICS
)
_OLD_NEW_COLUMNS = ", ".join(
    f"a.{name} AS old_{name}, b.{name} AS new_{name}" for name in _KPI_METRICS
)

KPIS_RESTATEMENT = f"""
WITH wanted AS (SELECT unnest([2, 6]) AS version), {common.VERSIONS},
kpis AS (SELECT version, campaign_id, {common.KPI_TOTALS} FROM fact_versions GROUP BY 1, 2)
SELECT campaign_id,
       CASE WHEN a.version IS NULL THEN 'insert' WHEN b.version IS NULL THEN 'delete'
            ELSE 'update' END AS change_kind,
       list_filter([{_CHANGED_METRIC_EXPRS}], lambda name: name IS NOT NULL AND a.version < b.version)
           AS changed_columns,
       {_OLD_NEW_COLUMNS}
FROM (SELECT * FROM kpis WHERE version = 2) a
FULL JOIN (SELECT * FROM kpis WHERE version = 6) b USING (campaign_id)
WHERE change_kind <> 'update' OR len(changed_columns) > 0
"""

SLICE_CHANGE_FEED = f"""
WITH {_PRE_POST_COMMIT_VERSIONS}, {common.VERSIONS},
compared AS (SELECT * FROM fact_versions WHERE campaign_id = 'CAMP032'), {_CHANGE_IMAGES}
SELECT commit_version, exposure_id,
       CASE WHEN later IS NULL THEN 'delete' ELSE 'update_before' END AS change_kind, earlier.*
FROM steps WHERE earlier IS NOT NULL
UNION ALL
SELECT commit_version, exposure_id,
       CASE WHEN earlier IS NULL THEN 'insert' ELSE 'update_after' END, later.*
FROM steps WHERE later IS NOT NULL
"""

VERSION_HISTORY = f"""
WITH {_PRE_POST_COMMIT_VERSIONS}, {common.VERSIONS},
compared AS (SELECT *, timestamp AS exposure_timestamp FROM versions), {_CHANGE_IMAGES},
logged AS (
    SELECT commit_version, max(committed_at) AS committed_at, count(DISTINCT change_id) AS changes,
           (SELECT count(*) FROM versions WHERE version = c.commit_version) AS row_count
    FROM exposure_changes c GROUP BY commit_version
)
SELECT commit_version, committed_at, changes, row_count,
       count(exposure_id) FILTER (earlier IS NULL) AS inserted,
       count(exposure_id) FILTER (earlier IS NOT NULL AND later IS NOT NULL) AS updated,
       count(exposure_id) FILTER (later IS NULL) AS deleted
FROM logged LEFT JOIN steps USING (commit_version) GROUP BY 1, 2, 3, 4
"""

KPIS_INCREMENTAL_REFRESH = f"""
WITH wanted AS ({common.PUBLISHED_VERSIONS}), {common.VERSIONS}
SELECT version AS commit_version, campaign_id, {common.KPI_TOTALS} FROM fact_versions GROUP BY 1, 2
"""

HISTORY_EXPIRY = f"""
WITH published AS ({common.PUBLISHED_VERSIONS}),
wanted AS (SELECT version FROM published ORDER BY version DESC LIMIT 3), {common.VERSIONS},
kept AS (
    SELECT version, count(exposure_id) AS row_count, count(DISTINCT viewer_id) AS viewers
    FROM wanted LEFT JOIN versions USING (version) GROUP BY version
)
SELECT version AS commit_version, row_count IS NOT NULL AS readable, row_count, viewers
FROM published LEFT JOIN kept USING (version)
"""
