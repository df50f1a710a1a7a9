"""DuckDB SQL reference queries for ``preparation``."""

from clicktraits.plans.click_data_sql import VIEWS, render_each
from clicktraits.schema import AD_ATTRIBUTES, CLASSES, CLICK_FIELDS

CLASS_INDICATORS = render_each("({0} = {1})::SMALLINT AS {0}_{1}", CLASSES)

PARSED_CLICK_LINES = rf"""
WITH texts AS (
    SELECT file_id, line_no, regexp_replace(regexp_replace(line, '^\x{{FEFF}}', ''), '\r$', '') AS text
    FROM click_csv_lines),
split_lines AS (
    SELECT *, [regexp_replace(trim(f, ' '), '(?s)^"(.*)"$', '\1') FOR f IN string_split(text, ',')] AS fields
    FROM texts),
checked AS (
    SELECT body.file_id, body.line_no, body.fields, header.fields AS names,
           CASE WHEN list_sort(header.fields) IS DISTINCT FROM {sorted(CLICK_FIELDS)} THEN 'bad_header'
                WHEN len(body.fields) != 4 THEN 'field_count'
                WHEN len([f FOR f IN body.fields IF NOT regexp_full_match(f, '|\\N|-?[0-9]{{1,18}}')]) > 0
                    THEN 'not_integer'
                ELSE 'ok' END AS status
    FROM split_lines body
    LEFT JOIN (SELECT * FROM split_lines WHERE line_no = 1) header USING (file_id)
    WHERE body.line_no != 1 AND body.text != '')
SELECT file_id, line_no, status, {render_each(
    "CASE WHEN status = 'ok' THEN coalesce(try_cast(fields[list_position(names, '{0}')] AS BIGINT), -1) END AS {0}",
    CLICK_FIELDS,
)}
FROM checked
"""

FIRST_AD_PER_CREATIVE = f"""{VIEWS}
SELECT first_ads.* EXCLUDE (split), listings, versions
FROM first_ads JOIN (
    SELECT creative_id, count(*) AS listings, count(DISTINCT ({render_each("{0}", AD_ATTRIBUTES)})) AS versions
    FROM listings GROUP BY creative_id) USING (creative_id)
"""

USER_LABELS = (
    f"{VIEWS} SELECT user_id, split, age, gender, {CLASS_INDICATORS} FROM people"
)

TIME_ORDERED_LOG = f"""{VIEWS}
SELECT event_id, row_number() OVER (ORDER BY time, event_id) - 1 AS ordinal, {render_each("{0}", CLICK_FIELDS)} FROM clicks
"""

FIRST_CLICK_PER_CREATIVE = f"""{VIEWS}
SELECT user_id, creative_id, event_id, time, click_times,
       count(*) OVER (PARTITION BY user_id, creative_id) - 1 AS dropped_rows
FROM clicks QUALIFY row_number() OVER (PARTITION BY user_id, creative_id ORDER BY time, event_id) = 1
"""
