"""DuckDB SQL fragments shared by the expected-result queries."""

_FACT_COLUMNS = """
    campaign_id, ad_id, viewer_id, exposure_id, timestamp AS exposure_timestamp, device_type,
    content, age, gender, location, ad_format, ad_duration, advertiser,
    start_date AS campaign_start_date, end_date AS campaign_end_date, budget,
    year(timestamp)::INTEGER AS exposure_year
"""

STAR_JOINS = """
JOIN viewers USING (viewer_id) JOIN ads USING (ad_id) JOIN campaigns USING (campaign_id)
"""

FACTS = f"facts AS (SELECT {_FACT_COLUMNS}, received_at FROM exposures {STAR_JOINS})"

DISTINCT_FACTS = f"""
facts AS (SELECT DISTINCT {_FACT_COLUMNS}, received_at FROM exposures {STAR_JOINS})"""

KPI_TOTALS = """
    count(DISTINCT viewer_id) AS total_viewers, count(*) AS total_exposures,
    max(budget) AS total_budget, avg(age) AS avg_age
"""

# Predicate that is true when share object `o` covers fact row `f`.
OBJECT_COVERS_FACT = """
    o.source_table IN ('campaign_raw', '*')
    AND (o.campaign_id IS NULL OR o.campaign_id = f.campaign_id)
    AND (o.year_like IS NULL OR f.exposure_year::VARCHAR LIKE o.year_like)
"""

GRANTED_OBJECTS = """
held AS (
    SELECT DISTINCT g.recipient_name, o.*
    FROM share_objects o JOIN share_grants g USING (share_name)
    WHERE g.revoked_at IS NULL
)"""

ENTITLED_FACTS = f"""
{FACTS}, {GRANTED_OBJECTS},
numbered AS MATERIALIZED (SELECT row_number() OVER () AS fact_number, * FROM facts),
entitled AS (
    SELECT DISTINCT o.recipient_name, f.*
    FROM numbered f JOIN held o ON {OBJECT_COVERS_FACT}
    WHERE o.removed_at IS NULL
)"""

TOUCHES = """
converted AS (SELECT DISTINCT * FROM conversions),
touches AS (
    SELECT c.conversion_id, e.exposure_id, c.viewer_id, a.campaign_id, a.ad_format,
           c.conversion_type, coalesce(c.value, 0) AS value,
           epoch_us(c.timestamp) - epoch_us(e.timestamp) AS lag,
           row_number() OVER (PARTITION BY c.conversion_id ORDER BY e.timestamp, e.exposure_id)
               AS touch_number,
           count(*) OVER (PARTITION BY c.conversion_id) AS touch_count
    FROM converted c
    JOIN (SELECT DISTINCT * FROM exposures) e
      ON e.viewer_id = c.viewer_id
     AND e.timestamp BETWEEN c.timestamp - INTERVAL 7 DAY AND c.timestamp
    JOIN ads a ON a.ad_id = e.ad_id AND a.campaign_id IS NOT NULL
),
weights AS (
    SELECT *, 'first_touch' AS model, 1::DOUBLE AS weight FROM touches WHERE touch_number = 1
    UNION ALL SELECT *, 'last_touch', 1 FROM touches WHERE touch_number = touch_count
    UNION ALL SELECT *, 'linear', 1 / touch_count FROM touches
    UNION ALL
    SELECT *, 'time_decay',
           pow(2, -lag / 86400e6) / sum(pow(2, -lag / 86400e6)) OVER (PARTITION BY conversion_id)
    FROM touches
)"""

# Full snapshots of the exposure and fact tables at each version in the caller's `wanted` CTE.
VERSIONS = f"""
deciding AS (
    SELECT w.version, c.*
    FROM wanted w JOIN exposure_changes c ON c.commit_version <= w.version
    QUALIFY row_number() OVER (
        PARTITION BY w.version, c.exposure_id ORDER BY c.commit_version DESC, c.change_id DESC) = 1
),
versions AS (
    SELECT DISTINCT w.version, exposure_id, ad_id, viewer_id, timestamp, device_type, content,
           0::BIGINT AS last_version
    FROM wanted w, exposures e
    WHERE NOT EXISTS (
        SELECT 1 FROM deciding d WHERE d.version = w.version AND d.exposure_id = e.exposure_id)
    UNION ALL
    SELECT version, exposure_id, ad_id, viewer_id, timestamp, device_type, content, commit_version
    FROM deciding WHERE change_type <> 'delete'
),
fact_versions AS (SELECT version, {_FACT_COLUMNS} FROM versions {STAR_JOINS})"""

LATEST_VERSION = "9223372036854775807"
PUBLISHED_VERSIONS = (
    "SELECT 0::BIGINT AS version UNION SELECT commit_version FROM exposure_changes"
)
