"""DuckDB SQL equivalents of the queries in ``replays``."""

from clicktraits.plans.click_data_sql import VIEWS, render_each, token_lists
from clicktraits.schema import AD_ATTRIBUTES, SEQUENCE_FEATURES

_BACKFILL_CTES = f"""{VIEWS},
early AS (
    SELECT * FROM listings WHERE split = 'train'
    QUALIFY row_number() OVER (PARTITION BY creative_id ORDER BY line_no) = 1),
backfilled AS (
    SELECT log.* EXCLUDE (delivery) FROM log LEFT JOIN early USING (creative_id)
    WHERE {render_each("log.{0} != coalesce(early.{0}, -1)", AD_ATTRIBUTES, " OR ")})
"""

BACKFILLED_CLICKS = f"{_BACKFILL_CTES} SELECT * FROM backfilled"

REPAIRED_SEGMENTS = f"""{_BACKFILL_CTES},
placed AS (
    SELECT *, ((row_number() OVER (PARTITION BY user_id ORDER BY time, event_id) - 1) // 128)::INT AS segment,
           event_id IN (SELECT event_id FROM backfilled) AS changed
    FROM listed_log),
segments AS (
    SELECT user_id, segment, {token_lists(SEQUENCE_FEATURES)}, count(*) FILTER (changed) AS changed_clicks
    FROM placed GROUP BY user_id, segment)
SELECT segments.*, {render_each("user_id_{0}_unique", ["ad_id", "advertiser_id", "industry", "product_id"])}
FROM segments JOIN profiles USING (user_id)
"""

REFRESHED_PROFILES = f"""{VIEWS}
SELECT *, user_id IN (SELECT user_id FROM clicks WHERE delivery > 11) AS refreshed FROM profiles
"""

EXTENDED_SEQUENCES = f"""{VIEWS},
merged AS (
    SELECT user_id, {token_lists(SEQUENCE_FEATURES)}, count(*) FILTER (delivery > 11) AS added_tokens,
           min([time, event_id]) FILTER (delivery > 11) < max([time, event_id]) FILTER (delivery <= 11) AS reordered
    FROM log GROUP BY user_id)
SELECT * REPLACE (coalesce(added_tokens, 0) AS added_tokens, coalesce(reordered, false) AS reordered)
FROM (SELECT user_id FROM users) LEFT JOIN merged USING (user_id)
"""
