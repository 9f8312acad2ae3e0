"""DuckDB reference queries for the streaming jobs' output tables, computed over the full input."""

from adloom.plans import common_sql as common

_ON_TIME_EVENTS = """
shown AS (
    SELECT DISTINCT * FROM exposures
    WHERE timestamp BETWEEN received_at - INTERVAL 24 HOUR AND received_at + INTERVAL 24 HOUR
),
converted AS (
    SELECT DISTINCT * FROM conversions
    WHERE timestamp BETWEEN received_at - INTERVAL 24 HOUR AND received_at + INTERVAL 24 HOUR
)"""

_LOOKBACK_JOIN_CONDITION = """
e.viewer_id = c.viewer_id AND e.timestamp BETWEEN c.timestamp - INTERVAL 7 DAY AND c.timestamp
"""

STREAM_TAIL_SLICE = f"""
WITH {common.FACTS}
SELECT exposure_id, ad_id, viewer_id, exposure_timestamp, device_type, content, age
FROM facts WHERE campaign_id = 'CAMP032' AND exposure_year = 2024
"""

STREAM_HOURLY_DELIVERY = f"""
WITH {_ON_TIME_EVENTS}
SELECT campaign_id, date_trunc('hour', timestamp) AS hour_start, count(*) AS exposures,
       count(DISTINCT viewer_id) AS viewers, coalesce(sum(ad_duration), 0)::BIGINT AS ad_seconds
FROM shown {common.STAR_JOINS} GROUP BY 1, 2
"""

STREAM_RAW_INGEST = f"""
WITH {common.DISTINCT_FACTS}
SELECT 'campaign_raw' AS destination, campaign_id, exposure_year, count(*) AS row_count
FROM facts GROUP BY 2, 3
UNION ALL
SELECT 'quarantine', NULL, year(timestamp)::INTEGER, count(DISTINCT exposure_id)
FROM exposures ANTI JOIN facts USING (exposure_id) GROUP BY 3
"""

STREAM_REPLICA_MERGE = f"""
WITH wanted AS (SELECT {common.LATEST_VERSION} AS version), {common.VERSIONS}
SELECT exposure_id, campaign_id, ad_id, viewer_id, exposure_timestamp, device_type, content, age
FROM fact_versions
"""

STREAM_RECIPIENT_FANOUT = f"""
WITH {common.ENTITLED_FACTS}
SELECT recipient_name, campaign_id, count(*) AS row_count,
       count(DISTINCT exposure_id) AS distinct_exposures, max(exposure_timestamp) AS last_exposure
FROM entitled GROUP BY 1, 2
"""

STREAM_TOUCH_MATCH = f"""
WITH {_ON_TIME_EVENTS}
SELECT conversion_id, exposure_id, c.viewer_id, ad_id,
       (epoch_us(c.timestamp) - epoch_us(e.timestamp)) // 1000000 AS seconds_before
FROM converted c JOIN shown e ON {_LOOKBACK_JOIN_CONDITION}
"""

STREAM_LAST_TOUCH = f"""
WITH {_ON_TIME_EVENTS},
eligible AS (SELECT * FROM shown JOIN ads USING (ad_id) WHERE campaign_id IS NOT NULL)
SELECT conversion_id, exposure_id, campaign_id, value AS conversion_value
FROM converted c LEFT JOIN eligible e ON {_LOOKBACK_JOIN_CONDITION}
QUALIFY row_number() OVER (
    PARTITION BY conversion_id ORDER BY e.timestamp DESC, exposure_id DESC) = 1
"""

SHARE_HISTORY_FOLLOW = f"""
WITH wanted (version, read_name) AS (
    VALUES (0, 'version_0'), (4, 'version_4'), ({common.LATEST_VERSION}, 'stream')
), {common.VERSIONS}
SELECT read_name, exposure_id, ad_id, viewer_id, exposure_timestamp, device_type, content, age
FROM fact_versions JOIN wanted USING (version)
WHERE campaign_id = 'CAMP032' AND exposure_year = 2024
"""
