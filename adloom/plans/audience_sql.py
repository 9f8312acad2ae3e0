"""Expected results of the audience jobs, in DuckDB SQL.

Constants ending in ``_TRUTH`` compute the exact reference values for the approximate jobs.
"""

from adloom.plans import common_sql as common

CAMPAIGN_DAILY_REACH = f"""
WITH {common.DISTINCT_FACTS},
seen AS (
    SELECT campaign_id, viewer_id, exposure_timestamp::DATE AS day, count(*) AS exposures
    FROM facts WHERE exposure_timestamp IS NOT NULL GROUP BY ALL
)
SELECT d.campaign_id, d.day AS exposure_date,
       sum(s.exposures) FILTER (s.day = d.day)::BIGINT AS exposures,
       count(*) FILTER (s.day = d.day) AS viewers,
       count(DISTINCT s.viewer_id) - count(DISTINCT s.viewer_id) FILTER (s.day < d.day)
           AS new_viewers,
       count(DISTINCT s.viewer_id) FILTER (s.day > d.day - 7) AS viewers_7d,
       count(DISTINCT s.viewer_id) AS cumulative_viewers
FROM (SELECT DISTINCT campaign_id, day FROM seen) d
JOIN seen s ON s.campaign_id = d.campaign_id AND s.day <= d.day
GROUP BY d.campaign_id, d.day
"""

CAMPAIGN_FREQUENCY_RESPONSE = f"""
WITH {common.DISTINCT_FACTS},
followed AS (
    SELECT campaign_id, viewer_id, EXISTS (
        SELECT 1 FROM conversions c
        WHERE c.viewer_id = f.viewer_id
          AND c.timestamp BETWEEN f.exposure_timestamp AND f.exposure_timestamp + INTERVAL 7 DAY
    ) AS converted
    FROM facts f
),
audience AS (
    SELECT campaign_id, least(count(*), 10)::INTEGER AS frequency, count(*) AS shown,
           bool_or(converted) AS converted
    FROM followed GROUP BY campaign_id, viewer_id
)
SELECT campaign_id, frequency, count(*) AS viewers, sum(shown)::BIGINT AS exposures,
       (sum(count(*)) OVER (PARTITION BY campaign_id ORDER BY frequency DESC))::BIGINT
           AS viewers_at_least,
       count(*) FILTER (converted) AS converters,
       count(*) FILTER (converted) / count(*) AS conversion_rate
FROM audience GROUP BY campaign_id, frequency
"""

_AUDIENCE_PAIRS = f"""
{common.FACTS},
members AS (SELECT DISTINCT campaign_id, viewer_id FROM facts),
sizes AS (SELECT campaign_id, count(*) AS viewers FROM members GROUP BY ALL),
shared AS (
    SELECT a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, count(*) AS viewers
    FROM members a JOIN members b USING (viewer_id) GROUP BY ALL
),
pairs AS (
    SELECT a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, a.viewers AS viewers_a,
           b.viewers AS viewers_b, coalesce(s.viewers, 0) AS common_viewers
    FROM sizes a JOIN sizes b ON a.campaign_id < b.campaign_id
    LEFT JOIN shared s ON s.campaign_a = a.campaign_id AND s.campaign_b = b.campaign_id
)"""

CAMPAIGN_AUDIENCE_OVERLAP = f"""
WITH {_AUDIENCE_PAIRS}
SELECT *, common_viewers / (viewers_a + viewers_b - common_viewers) AS jaccard
FROM pairs WHERE common_viewers > 0
"""

AUDIENCE_OVERLAP_TRUTH = f"""
WITH {_AUDIENCE_PAIRS}
SELECT campaign_a, campaign_b, viewers_a + viewers_b - common_viewers AS either, common_viewers
FROM pairs
"""

CAMPAIGN_FLIGHT_DELIVERY = f"""
WITH {common.DISTINCT_FACTS}
SELECT c.campaign_id,
       CASE WHEN start_date <= end_date THEN 'valid' WHEN start_date > end_date THEN 'inverted'
            ELSE 'undated' END AS flight_status,
       count(exposure_id) AS exposures,
       count(exposure_id) FILTER (exposure_timestamp IS NULL) AS untimed,
       CASE WHEN start_date <= end_date
            THEN count(*) FILTER (exposure_timestamp < start_date) END AS before_flight,
       CASE WHEN start_date <= end_date
            THEN count(*) FILTER (exposure_timestamp BETWEEN start_date AND end_date)
       END AS in_flight,
       CASE WHEN start_date <= end_date
            THEN count(*) FILTER (exposure_timestamp > end_date) END AS after_flight
FROM campaigns c LEFT JOIN facts f USING (campaign_id)
GROUP BY c.campaign_id, start_date, end_date
"""

CAMPAIGN_TOP_CONTENT = f"""
WITH {common.DISTINCT_FACTS},
titles AS (
    SELECT campaign_id, lower(trim(content, ' ')) AS title, count(*) AS exposures,
           count(DISTINCT viewer_id) AS viewers
    FROM facts WHERE trim(content, ' ') <> '' GROUP BY ALL
)
SELECT campaign_id,
       row_number() OVER (PARTITION BY campaign_id ORDER BY exposures DESC, title)::INTEGER
           AS title_rank,
       title, exposures, viewers,
       exposures / sum(exposures) OVER (PARTITION BY campaign_id) AS exposure_share
FROM titles QUALIFY title_rank <= 5
"""

AUDIENCE_DEMOGRAPHICS = f"""
WITH {common.DISTINCT_FACTS},
banded AS (
    SELECT viewer_id, gender,
           CASE WHEN age BETWEEN 18 AND 29 THEN '18-29' WHEN age BETWEEN 30 AND 44 THEN '30-44'
                WHEN age BETWEEN 45 AND 59 THEN '45-59' WHEN age BETWEEN 60 AND 80 THEN '60-80'
                ELSE 'unknown' END AS age_band
    FROM viewers
),
people AS (
    SELECT *, count(*) OVER (PARTITION BY age_band, gender) / count(*) OVER () AS mix FROM banded
),
shares AS (
    SELECT campaign_id, age_band, p.gender, mix, count(DISTINCT viewer_id) AS viewers,
           count(*) AS exposures,
           count(DISTINCT viewer_id)
               / sum(count(DISTINCT viewer_id)) OVER (PARTITION BY campaign_id) AS audience_share
    FROM facts JOIN people p USING (viewer_id) GROUP BY campaign_id, age_band, p.gender, mix
)
SELECT * EXCLUDE (mix), audience_share / mix AS affinity FROM shares
"""

VIEWING_SESSIONS = f"""
WITH {common.DISTINCT_FACTS},
gaps AS (
    SELECT *, exposure_timestamp > INTERVAL 30 MINUTE + lag(exposure_timestamp) OVER (
        PARTITION BY viewer_id ORDER BY exposure_timestamp) AS opens
    FROM facts WHERE exposure_timestamp IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY viewer_id ORDER BY exposure_timestamp)
        AS session
    FROM gaps
)
SELECT viewer_id, min(exposure_timestamp) AS session_start, max(exposure_timestamp) AS session_end,
       count(*) AS exposures, count(DISTINCT campaign_id) AS campaigns,
       coalesce(sum(ad_duration), 0)::BIGINT AS ad_seconds
FROM numbered GROUP BY viewer_id, session
"""

_GREEDY_PICKS = ",".join(f"""
pick_{n} AS MATERIALIZED (
    SELECT {n} AS pick_number, campaign_id, count(*) AS added_viewers FROM unreached_{n - 1}
    GROUP BY campaign_id ORDER BY added_viewers DESC, campaign_id LIMIT 1
),
unreached_{n} AS MATERIALIZED (
    SELECT * FROM unreached_{n - 1}
    WHERE viewer_id NOT IN (SELECT viewer_id FROM unreached_0 JOIN pick_{n} USING (campaign_id))
)""" for n in range(1, 11))

REACH_GREEDY_PLAN = f"""
WITH {common.FACTS},
unreached_0 AS MATERIALIZED (SELECT DISTINCT campaign_id, viewer_id FROM facts),
{_GREEDY_PICKS}
SELECT pick_number, campaign_id, viewers, added_viewers,
       (sum(added_viewers) OVER (ORDER BY pick_number))::BIGINT AS cumulative_viewers
FROM ({" UNION ALL ".join(f"SELECT * FROM pick_{n}" for n in range(1, 11))})
JOIN (SELECT campaign_id, count(*) AS viewers FROM unreached_0 GROUP BY ALL) USING (campaign_id)
"""

REACH_ROLLUP_TRUTH = f"""
WITH {common.FACTS}
SELECT campaign_id, exposure_month, count(*) AS exposures, count(DISTINCT viewer_id) AS viewers
FROM (SELECT *, date_trunc('month', exposure_timestamp)::DATE AS exposure_month FROM facts)
WHERE exposure_month IS NOT NULL
GROUP BY CUBE (campaign_id, exposure_month) HAVING count(*) > 0
"""

VALUE_QUANTILES_TRUTH = """
SELECT conversion_type, date_trunc('month', timestamp)::DATE AS conversion_month,
       count(*) AS conversions,
       coalesce(list(value ORDER BY value) FILTER (value IS NOT NULL), []) AS sorted_values
FROM (SELECT DISTINCT * FROM conversions) GROUP BY 1, 2
"""
