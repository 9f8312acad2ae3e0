"""Expected results of the attribution jobs, in DuckDB SQL."""

from adloom.plans import common_sql as common

ATTRIBUTION_CHAIN = """
SELECT attribution_id, conversion_id, exposure_id, ad_id, campaign_id, advertiser, conversion_type,
       attribution_model, attribution_weight, value AS conversion_value,
       value * attribution_weight AS attributed_value
FROM attributions
JOIN (SELECT DISTINCT * FROM conversions) USING (conversion_id)
JOIN (SELECT DISTINCT * FROM exposures) USING (exposure_id)
JOIN ads USING (ad_id) JOIN campaigns USING (campaign_id)
"""

ATTRIBUTION_STORED_VALUE = f"""
SELECT campaign_id, attribution_model, count(*) AS attributions,
       count(DISTINCT conversion_id) AS conversions,
       coalesce(sum(attributed_value), 0) AS attributed_value
FROM ({ATTRIBUTION_CHAIN}) GROUP BY campaign_id, attribution_model
"""

ATTRIBUTION_STORED_AUDIT = """
WITH claims AS (
    SELECT *, coalesce(sum(attribution_weight) OVER (
        PARTITION BY conversion_id, attribution_model), 0) AS weight_sum
    FROM attributions
)
SELECT attribution_id,
       CASE WHEN c.conversion_id IS NULL THEN 'no_conversion'
            WHEN e.exposure_id IS NULL THEN 'no_exposure'
            WHEN (c.viewer_id = e.viewer_id) IS NOT TRUE THEN 'other_viewer'
            WHEN c.timestamp IS NULL OR e.timestamp IS NULL THEN 'no_time'
            WHEN e.timestamp > c.timestamp THEN 'after_conversion'
            WHEN e.timestamp < c.timestamp - INTERVAL 7 DAY THEN 'outside_lookback'
            ELSE 'plausible' END AS verdict,
       weight_sum,
       (attribution_weight BETWEEN 0 AND 1 AND abs(weight_sum - 1) <= 1e-9) IS TRUE AS weight_ok
FROM claims a
LEFT JOIN (SELECT DISTINCT * FROM conversions) c ON c.conversion_id = a.conversion_id
LEFT JOIN (SELECT DISTINCT * FROM exposures) e ON e.exposure_id = a.exposure_id
"""

CONVERSION_TOUCHES = f"""
WITH {common.TOUCHES}
SELECT conversion_id, exposure_id, viewer_id, campaign_id, lag // 1000000 AS seconds_before,
       touch_number, touch_count
FROM touches
"""

_CAMPAIGN_CREDIT_TEMPLATE = f"""
WITH {common.TOUCHES}
SELECT campaign_id, sum(weight) AS credited_conversions, sum(weight * value) AS credited_value
FROM weights WHERE model = '{{model}}' GROUP BY campaign_id
"""

ATTRIBUTION_FIRST_TOUCH = _CAMPAIGN_CREDIT_TEMPLATE.format(model="first_touch")
ATTRIBUTION_LAST_TOUCH = _CAMPAIGN_CREDIT_TEMPLATE.format(model="last_touch")
ATTRIBUTION_LINEAR = _CAMPAIGN_CREDIT_TEMPLATE.format(model="linear")
ATTRIBUTION_TIME_DECAY = _CAMPAIGN_CREDIT_TEMPLATE.format(model="time_decay")

ATTRIBUTION_REBUILD = f"""
WITH {common.TOUCHES}
SELECT concat_ws('-', 'ATTR', model, length(conversion_id), conversion_id, exposure_id)
           AS attribution_id,
       conversion_id, exposure_id, model AS attribution_model, weight AS attribution_weight
FROM weights
"""

ATTRIBUTION_LOOKBACK_SENSITIVITY = """
WITH asked AS (
    SELECT *, unnest([1, 7, 14, 30]) AS lookback_days FROM (SELECT DISTINCT * FROM conversions)
),
shown AS (SELECT * FROM exposures JOIN ads USING (ad_id) WHERE campaign_id IS NOT NULL),
decided AS (
    SELECT lookback_days, campaign_id, value
    FROM asked c LEFT JOIN shown e
      ON e.viewer_id = c.viewer_id
     AND e.timestamp BETWEEN c.timestamp - to_days(lookback_days) AND c.timestamp
    QUALIFY row_number() OVER (
        PARTITION BY lookback_days, conversion_id ORDER BY e.timestamp DESC, exposure_id DESC) = 1
)
SELECT lookback_days, campaign_id, count(*) AS conversions,
       coalesce(sum(value), 0) AS credited_value
FROM decided GROUP BY lookback_days, campaign_id
"""

CAMPAIGN_RETURN_ON_BUDGET = f"""
WITH delivered AS (
    SELECT campaign_id, count(DISTINCT exposure_id) AS shown
    FROM exposures JOIN ads USING (ad_id) GROUP BY ALL
),
figures AS (
    SELECT campaign_id, budget, coalesce(shown, 0) AS exposures,
           coalesce(credited_conversions, 0) AS credited_conversions,
           coalesce(credited_value, 0) AS credited_value
    FROM campaigns LEFT JOIN delivered USING (campaign_id)
    LEFT JOIN ({ATTRIBUTION_LINEAR}) USING (campaign_id)
)
SELECT *, 1e3 * budget / nullif(exposures, 0) AS cost_per_thousand,
       budget / nullif(credited_conversions, 0) AS cost_per_conversion,
       credited_value / nullif(budget, 0) AS return_on_budget
FROM figures
"""

CONVERSION_PATHS = f"""
WITH {common.TOUCHES},
named AS (SELECT *, coalesce(ad_format, 'unknown') AS format FROM touches),
turns AS (
    SELECT * FROM named
    QUALIFY format IS DISTINCT FROM lag(format) OVER (
        PARTITION BY conversion_id ORDER BY touch_number)
),
paths AS (
    SELECT conversion_id, touch_count, string_agg(format, '>' ORDER BY touch_number) AS path
    FROM turns GROUP BY conversion_id, touch_count
)
SELECT coalesce(path, '') AS format_path, count(*) AS conversions,
       coalesce(sum(value), 0) AS total_value, avg(coalesce(touch_count, 0)) AS avg_touches
FROM converted LEFT JOIN paths USING (conversion_id) GROUP BY 1
"""

CONVERSION_LAG = f"""
WITH {common.TOUCHES},
lags AS (
    SELECT campaign_id, conversion_type, count(*) AS n, list(lag // 1000000 ORDER BY lag) AS sorted
    FROM touches WHERE touch_number = touch_count GROUP BY campaign_id, conversion_type
)
SELECT campaign_id, conversion_type, n AS conversions, list_avg(sorted) AS avg_lag_seconds,
       sorted[(n + 1) // 2] AS median_lag_seconds, sorted[(9 * n + 9) // 10] AS p90_lag_seconds
FROM lags
"""
