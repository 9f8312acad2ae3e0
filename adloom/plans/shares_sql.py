"""DuckDB reference queries for the data that recipients read in the sharing jobs."""

from adloom.plans import common_sql as common
from adloom.plans import datasets_sql, kpis_sql
from adloom.sources.columns import AD_TABLES, COLUMNS

_INPUT_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{t}', '{t}', count(*) FROM {t}" for t in AD_TABLES
)

SHARE_SETUP = f"""
WITH {common.FACTS},
sizes (object_name, source_table, row_count) AS (
    {_INPUT_ROW_COUNTS}
    UNION ALL SELECT 'campaign_raw', 'campaign_raw', count(*) FROM facts
    UNION ALL SELECT 'campaign_kpis', 'campaign_kpis', count(DISTINCT campaign_id) FROM facts
    UNION ALL SELECT 'campaign_kpis_camp001', 'campaign_kpis', count(DISTINCT campaign_id)
              FROM facts WHERE campaign_id = 'CAMP001'
    UNION ALL SELECT 'campaign_raw_camp032_2024', 'campaign_raw', count(*)
              FROM facts WHERE campaign_id = 'CAMP032' AND exposure_year = 2024
)
SELECT 'recipient_open' AS recipient_name, object_name, 'open' AS share_name, source_table,
       row_count
FROM sizes WHERE object_name IN ('viewers', 'campaign_kpis', 'campaign_raw_camp032_2024')
UNION ALL
SELECT 'recipient_partner', object_name, 'partner', source_table, row_count
FROM sizes WHERE object_name <> 'campaign_raw_camp032_2024'
"""

SHARE_WHOLE_TABLE = (
    "SELECT unnest(['viewers', 'viewers_partner']) AS object_name, * FROM viewers"
)

SHARE_TABLE_ALIASES = f"""
SELECT table_name || '_partner' AS table_name, column_name, column_position, row_count,
       if(column_name IN ('location', 'budget'), row_count, null_count) AS null_count
FROM ({datasets_sql.LOAD_AD_TABLES})
"""

SHARE_CAMPAIGN_SLICE = f"""
WITH {common.FACTS} SELECT * EXCLUDE (received_at) FROM facts WHERE campaign_id = 'CAMP032'
"""

SHARE_CAMPAIGN_YEAR_SLICE = (
    f"SELECT * FROM ({SHARE_CAMPAIGN_SLICE}) WHERE exposure_year = 2024"
)

SHARE_KPI_SLICE = (
    f"SELECT * FROM ({kpis_sql.CAMPAIGN_KPIS}) WHERE campaign_id = 'CAMP001'"
)

SHARE_WHOLE_SCHEMA = " UNION ALL ".join(
    f"""
    SELECT {read_number} AS read_number, '{table}' AS table_name, count(*) AS row_count,
           {len(COLUMNS[table])} AS column_count
    FROM {table}
    """
    for read_number, tables in ((1, ("campaigns", "ads", "viewers")), (2, AD_TABLES))
    for table in tables
)

SHARE_VIEW = f"""
WITH {common.FACTS}
SELECT campaign_id, exposure_timestamp::DATE AS exposure_date, device_type,
       count(*) AS exposures, count(DISTINCT viewer_id) AS viewers
FROM facts GROUP BY ALL
"""

_INPUT_TABLE_STATS = " UNION ALL ".join(
    f"SELECT '{table}', NULL, NULL, count(*), {viewer_count_expr} FROM {table}"
    for table in AD_TABLES
    for viewer_count_expr in [
        "count(DISTINCT viewer_id)" if "viewer_id" in COLUMNS[table] else "NULL"
    ]
)

SHARE_RECORD_AUDIT = f"""
WITH {common.FACTS},
sizes (table_name, campaign_id, year_like, row_count, viewers) AS (
    SELECT 'campaign_raw', 'CAMP032', '2024', count(*), count(DISTINCT viewer_id)
    FROM facts WHERE campaign_id = 'CAMP032' AND exposure_year = 2024
    UNION ALL SELECT 'campaign_raw', NULL, NULL, count(*), count(DISTINCT viewer_id) FROM facts
    UNION ALL SELECT 'campaign_kpis', NULL, NULL, count(DISTINCT campaign_id), NULL FROM facts
    UNION ALL SELECT 'campaign_kpis', 'CAMP001', NULL, count(DISTINCT campaign_id), NULL
              FROM facts WHERE campaign_id = 'CAMP001'
    UNION ALL {_INPUT_TABLE_STATS}
),
entries (share_name, object_name, source_table, slice, with_history, redundant) AS (
    SELECT 'partner', '*', table_name, NULL, NULL, table_name = 'campaign_kpis'
    FROM sizes WHERE campaign_id IS NULL
    UNION ALL VALUES
        ('open', 'viewers', 'viewers', NULL, false, false),
        ('open', 'campaign_kpis', 'campaign_kpis', NULL, false, false),
        ('open', 'campaign_raw_camp032_2024', 'campaign_raw', 'CAMP032', true, false),
        ('partner', 'campaign_kpis', 'campaign_kpis', NULL, false, true),
        ('partner', 'campaign_kpis_camp001', 'campaign_kpis', 'CAMP001', false, true)
)
SELECT share_name, object_name, table_name, campaign_id, year_like, with_history,
       ['recipient_' || share_name] AS recipients, row_count, viewers, redundant
FROM entries JOIN sizes ON table_name = source_table AND campaign_id IS NOT DISTINCT FROM slice
"""

SHARE_EDIT = f"""
SELECT * REPLACE (list_sort(list_distinct(recipients || ['recipient_partner'])) AS recipients)
FROM ({SHARE_RECORD_AUDIT})
"""

SHARE_CHANGE_REPLAY = f"""
WITH {common.FACTS},
pauses (number, moment) AS (
    VALUES (1, DATE '2024-08-27'), (2, DATE '2024-09-01'), (3, DATE '2024-09-15'),
           (4, DATE '2024-10-01')
),
granted AS (
    SELECT DISTINCT number, moment, recipient_name, share_name
    FROM pauses JOIN share_grants ON granted_at <= moment AND (moment >= revoked_at) IS NOT TRUE
),
held AS (
    SELECT number, recipient_name, o.*
    FROM granted JOIN share_objects o USING (share_name)
    WHERE added_at <= moment AND (moment >= removed_at) IS NOT TRUE
),
numbered AS MATERIALIZED (SELECT row_number() OVER () AS fact_number, * FROM facts),
covered AS MATERIALIZED (
    SELECT DISTINCT number, recipient_name, fact_number
    FROM numbered f JOIN held o ON {common.OBJECT_COVERS_FACT}
),
counted AS (
    SELECT number, recipient_name, 'share' AS kind FROM granted
    UNION ALL SELECT number, recipient_name, 'object' FROM held
    UNION ALL SELECT number, recipient_name, 'row' FROM covered
    UNION ALL SELECT number, recipient_name, 'lost' FROM (
        SELECT number + 1 AS number, recipient_name, fact_number FROM covered EXCEPT FROM covered)
)
SELECT moment AS as_of_date, recipient_name,
       count(*) FILTER (kind = 'share') AS shares, count(*) FILTER (kind = 'object') AS objects,
       count(*) FILTER (kind = 'row') AS row_count, count(*) FILTER (kind = 'lost') AS lost_rows
FROM pauses CROSS JOIN (SELECT DISTINCT recipient_name FROM share_grants)
LEFT JOIN counted USING (number, recipient_name)
GROUP BY 1, 2
"""
