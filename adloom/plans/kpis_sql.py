"""DuckDB reference queries for the KPI jobs."""

from adloom.plans import common_sql as common

CAMPAIGN_KPIS = f"""
WITH {common.FACTS}
SELECT campaign_id, {common.KPI_TOTALS}, quantile_disc(age, 0.5) AS median_age,
       quantile_disc(age, [0.25, 0.75]) AS age_quartiles
FROM facts GROUP BY campaign_id
"""

CAMPAIGN_KPIS_REPARTITION = CAMPAIGN_KPIS

CAMPAIGN_KPIS_EXACT = f"""
WITH {common.DISTINCT_FACTS},
by_exposure AS (
    SELECT campaign_id, {common.KPI_TOTALS}, quantile_disc(age, 0.25) AS age_q25,
           quantile_disc(age, 0.5) AS median_age, quantile_disc(age, 0.75) AS age_q75
    FROM facts GROUP BY campaign_id
),
by_viewer AS (
    SELECT campaign_id, avg(age) AS viewer_avg_age, quantile_disc(age, 0.5) AS viewer_median_age
    FROM (SELECT DISTINCT campaign_id, viewer_id, age FROM facts) GROUP BY campaign_id
)
SELECT * FROM by_exposure JOIN by_viewer USING (campaign_id)
"""

CAMPAIGN_KPI_ROLLUP = f"""
WITH {common.FACTS},
marked AS (SELECT *, row_number() OVER (PARTITION BY campaign_id) = 1 AS pays FROM facts)
SELECT CASE grouping(advertiser, campaign_id, ad_id)
           WHEN 0 THEN 'ad' WHEN 1 THEN 'campaign' WHEN 3 THEN 'advertiser' ELSE 'total'
       END AS rollup_level,
       advertiser, campaign_id, ad_id,
       count(DISTINCT viewer_id) AS total_viewers, count(*) AS total_exposures,
       CASE WHEN grouping(ad_id) = 1 THEN sum(budget) FILTER (pays) END::BIGINT AS total_budget,
       avg(age) AS avg_age
FROM marked GROUP BY ROLLUP (advertiser, campaign_id, ad_id) HAVING count(*) > 0
"""

KPIS_AGE_AT_EXPOSURE = """
WITH edits AS (
    SELECT * FROM viewer_changes
    QUALIFY row_number() OVER (PARTITION BY viewer_id, changed_at ORDER BY change_id DESC) = 1
),
shown AS (
    SELECT campaign_id, viewer_id, timestamp
    FROM exposures JOIN ads USING (ad_id) JOIN campaigns USING (campaign_id)
    WHERE timestamp IS NOT NULL
)
SELECT s.campaign_id, count(DISTINCT s.viewer_id) AS total_viewers, count(*) AS total_exposures,
       avg(CASE WHEN c.change_id IS NULL THEN v.age ELSE c.age END) AS avg_age,
       count(c.change_id) AS edited_exposures
FROM shown s
ASOF LEFT JOIN edits c ON c.viewer_id = s.viewer_id AND s.timestamp >= c.changed_at
LEFT JOIN viewers v ON v.viewer_id = s.viewer_id
WHERE coalesce(c.change_type <> 'delete', v.viewer_id IS NOT NULL)
GROUP BY s.campaign_id
"""
