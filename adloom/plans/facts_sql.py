"""Expected results of the fact-table jobs, in DuckDB SQL."""

from adloom.plans import common_sql as common

CAMPAIGN_RAW_BUILD = (
    f"WITH {common.FACTS} SELECT * EXCLUDE (exposure_year, received_at) FROM facts"
)

CAMPAIGN_RAW_REPARTITION = f"""
WITH {common.FACTS}
SELECT campaign_id, exposure_year, count(*) AS row_count, count(DISTINCT viewer_id) AS viewers,
       min(exposure_timestamp) AS first_exposure, max(exposure_timestamp) AS last_exposure
FROM facts GROUP BY ALL
"""

RAW_LATE_ARRIVAL_APPEND = f"""
WITH {common.FACTS}
SELECT date_trunc('month', received_at)::DATE AS batch_month, exposure_year,
       count(*) AS row_count, count(DISTINCT campaign_id) AS campaigns,
       count(*) FILTER (exposure_timestamp < date_trunc('month', received_at)) AS late_rows
FROM facts GROUP BY 1, 2
"""

LOAD_TO_SHARE_RESTART = f"""
WITH {common.FACTS}
SELECT campaign_id, 1::BIGINT AS published_version, count(*) AS raw_rows, {common.KPI_TOTALS}
FROM facts GROUP BY campaign_id
"""

# Expected compaction statistics. File counts are excluded because they depend on the task layout.
MONTHLY_PARTITIONS = f"""
WITH {common.FACTS}
SELECT campaign_id, exposure_year, count(*) AS row_count,
       count(DISTINCT exposure_id) AS distinct_exposures,
       count(DISTINCT date_trunc('month', received_at)) AS batches,
       coalesce(sum(length(content)), 0)::BIGINT AS content_chars,
       max(exposure_timestamp) AS last_exposure
FROM facts GROUP BY 1, 2
"""
