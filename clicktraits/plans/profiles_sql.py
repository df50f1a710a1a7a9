"""DuckDB SQL reference queries for ``profiles``."""

from clicktraits.plans.click_data import PROFILE_COLUMNS
from clicktraits.plans.click_data_sql import VIEWS, render_each

Z_SCORE = "coalesce(({0} - avg({0}) OVER ()) / nullif(stddev_pop({0}) OVER (), 0), 0)"

USER_PROFILE = f"{VIEWS} SELECT * FROM profiles"

STANDARDIZED_PROFILE = f"{VIEWS} SELECT user_id, {render_each(Z_SCORE + ' AS {0}', PROFILE_COLUMNS)} FROM profiles"

_DRIFT_TEMPLATE = """
SELECT '{0}' AS feature,
       avg({0}) FILTER (split = 'train') AS train_mean, stddev_pop({0}) FILTER (split = 'train') AS train_std,
       avg({0}) FILTER (split = 'test') AS test_mean, stddev_pop({0}) FILTER (split = 'test') AS test_std,
       (test_mean - train_mean) / nullif(stddev_pop({0}), 0) AS shift
FROM profiles JOIN users USING (user_id)"""

SPLIT_FEATURE_DRIFT = VIEWS + render_each(
    _DRIFT_TEMPLATE, PROFILE_COLUMNS, " UNION ALL "
)

_SUMMARY_STATS_TEMPLATE = """count({0}) AS user_id_{0}_count, min({0}) AS user_id_{0}_min, max({0}) AS user_id_{0}_max,
    median({0}::DOUBLE) AS user_id_{0}_median"""

USER_CLICK_STATS = f"""
SELECT * FROM (SELECT user_id FROM users) LEFT JOIN (
    SELECT user_id, count(*) AS user_id__size, {render_each(_SUMMARY_STATS_TEMPLATE, ["time", "click_times"])},
           coalesce(sum(click_times), 0)::BIGINT AS user_id_click_times_sum
    FROM click_log GROUP BY user_id) USING (user_id)
"""

USER_CATEGORY_STATS = f"""{VIEWS}
SELECT user_id, product_category, count(*) AS user_id_product_category__size, {render_each(
    "{1} AS user_id_product_category_click_times_{0}",
    [
        ("count", "count(click_times)"),
        ("mean", "avg(click_times)"),
        ("unique", "count(DISTINCT click_times)"),
        ("max", "max(click_times)"),
        ("min", "min(click_times)"),
        ("sum", "sum(click_times)::BIGINT"),
        ("std", "stddev_samp(click_times)"),
        ("median", "median(click_times::DOUBLE)"),
    ],
)}
FROM log GROUP BY ALL
"""

ADVERTISER_DAY_STATS = f"""{VIEWS}
SELECT advertiser_id, time, count(*) AS advertiser_id_time__size,
       count(DISTINCT user_id) AS advertiser_id_time_user_id_unique,
       count(DISTINCT creative_id) AS advertiser_id_time_creative_id_unique,
       sum(click_times)::BIGINT AS advertiser_id_time_click_times_sum
FROM log GROUP BY ALL
"""

CLICKS_WITH_CREATIVE_STATS = """
SELECT * FROM (SELECT event_id, creative_id FROM click_log) LEFT JOIN (
    SELECT creative_id, count(*) AS creative_id__size, count(DISTINCT user_id) AS creative_id_user_id_unique,
           avg(click_times) AS creative_id_click_times_mean, median(time::DOUBLE) AS creative_id_time_median
    FROM click_log GROUP BY creative_id) USING (creative_id)
"""

EVENT_LOG_FEATURES = """
SELECT user_id, count(*) AS user_id__size, count(DISTINCT event_type) AS user_id_event_type_unique,
       coalesce(sum(finite), 0) AS user_id_value_sum, avg(finite) AS user_id_value_mean,
       stddev_samp(finite) AS user_id_value_std,
       list(token ORDER BY ts NULLS FIRST, event_id, token) AS sequence_text_user_id_event_type
FROM (SELECT *, CASE WHEN isfinite(value) THEN value END AS finite, coalesce(event_type, '-1') AS token FROM events)
WHERE user_id IS NOT NULL GROUP BY user_id
"""
