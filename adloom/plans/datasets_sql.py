"""Expected results of the dataset jobs, in DuckDB SQL."""

from adloom.sources.columns import AD_TABLES, COLUMNS, REFERENCES, id_column
from adloom.sources.synthetic import ID_FORMATS

GENERATE_AD_DATASET = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS row_count, count(*) AS distinct_ids,
           printf('{prefix}%0{digits}d', nullif(count(*), 0)) AS last_id, 0::BIGINT AS bad_rows
    FROM {"conversions" if table == "attributions" else table}
    """ for table, (prefix, digits) in ID_FORMATS.items())

LOAD_AD_TABLES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {position} AS column_position,
           count(*) AS row_count, count(*) FILTER ("{column}" IS NULL) AS null_count
    FROM {table}
    """
    for table in AD_TABLES
    for position, column in enumerate(COLUMNS[table], start=1)
)

VALIDATE_EXPOSURES = """
WITH checked AS (
    SELECT e.exposure_id, list_filter([
        CASE WHEN e.viewer_id IS NULL THEN 'null_viewer' END,
        CASE WHEN e.viewer_id IS NOT NULL AND v.viewer_id IS NULL THEN 'unknown_viewer' END,
        CASE WHEN e.ad_id IS NULL THEN 'null_ad' END,
        CASE WHEN e.ad_id IS NOT NULL AND a.ad_id IS NULL THEN 'unknown_ad' END,
        CASE WHEN a.ad_id IS NOT NULL AND c.campaign_id IS NULL THEN 'no_campaign' END,
        CASE WHEN e.timestamp IS NULL THEN 'null_timestamp' END
    ], lambda reason: reason IS NOT NULL) AS reasons
    FROM exposures e
    LEFT JOIN viewers v ON v.viewer_id = e.viewer_id
    LEFT JOIN ads a ON a.ad_id = e.ad_id
    LEFT JOIN campaigns c ON c.campaign_id = a.campaign_id
)
SELECT exposure_id, count(*) AS copies, reasons FROM checked WHERE len(reasons) > 0 GROUP BY ALL
"""

KEY_INTEGRITY_REPORT = " UNION ALL ".join(f"""
    SELECT '{child}.{key}' AS reference_name, count(*) AS row_count,
           count(*) - count(DISTINCT c.{id_column(child)}) AS repeated_rows,
           count(*) FILTER (c.{key} IS NULL) AS null_rows,
           count(c.{key}) FILTER (p.{key} IS NULL) AS orphan_rows,
           count(DISTINCT c.{key}) FILTER (p.{key} IS NULL) AS orphan_ids,
           (SELECT count(DISTINCT {key}) FROM {parent} ANTI JOIN {child} USING ({key}))
               AS unused_parents
    FROM {child} c LEFT JOIN (SELECT DISTINCT {key} FROM {parent}) p ON p.{key} = c.{key}
    """ for child, parent in REFERENCES for key in [id_column(parent)])
