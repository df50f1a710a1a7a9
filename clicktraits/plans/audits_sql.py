"""DuckDB SQL equivalents of the ``audits`` queries."""

from clicktraits.plans.audits import AUDITED_COLUMNS
from clicktraits.plans.click_data_sql import render_each

_CELLS = render_each(
    "SELECT '{0}' AS table_name, '{1}' AS column_name, {1}::VARCHAR AS text, typeof({1}) AS kind FROM {0}",
    [
        (table, column)
        for table, columns in AUDITED_COLUMNS.items()
        for column in columns
    ],
    " UNION ALL ",
)

RAW_COLUMN_AUDIT = rf"""
WITH checked AS (
    SELECT *, text IS NULL OR text IN ('', '\N') AS missing, try_cast(text AS BIGINT) AS number,
           CASE WHEN missing THEN NULL
                WHEN kind = 'VARCHAR' AND NOT regexp_full_match(text, '[0-9]{{1,18}}') THEN NULL
                WHEN column_name = 'age' AND number NOT BETWEEN 1 AND 10 THEN NULL
                WHEN column_name = 'gender' AND number NOT BETWEEN 1 AND 2 THEN NULL
                ELSE number END AS value
    FROM ({_CELLS}))
SELECT table_name, column_name, count(*) AS row_count, count(*) FILTER (missing) AS missing_count,
       count(*) FILTER (NOT missing AND value IS NULL) AS invalid_count,
       count(DISTINCT value) AS distinct_count, min(value) AS min_value, max(value) AS max_value
FROM checked GROUP BY ALL
"""

JOIN_COVERAGE_AUDIT = """
WITH marked AS (
    SELECT *, row_number() OVER (PARTITION BY time, user_id, creative_id, click_times ORDER BY event_id) AS copy_no
    FROM click_log)
SELECT c.split, c.delivery, count(*) AS click_count,
       count(*) FILTER (c.user_id IS NULL) AS null_user,
       count(*) FILTER (c.creative_id IS NULL) AS null_creative,
       count(c.user_id) - count(u.user_id) AS unlisted_user,
       count(c.creative_id) - count(a.creative_id) AS unlisted_creative,
       count(*) FILTER (u.split != c.split) AS other_split_user,
       count(*) FILTER (copy_no > 1) AS repeated_rows
FROM marked c
LEFT JOIN users u ON u.user_id = c.user_id
LEFT JOIN (SELECT DISTINCT creative_id FROM ads) a ON a.creative_id = c.creative_id
GROUP BY ALL
"""
