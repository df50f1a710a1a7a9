"""DuckDB SQL reference implementation of ``weekly``. Recomputes every snapshot from the clicks."""

from clicktraits.plans.click_data_sql import VIEWS, render_each
from clicktraits.schema import DISTINCT_COUNT_COLUMNS

PROFILE_SNAPSHOTS = f"""{VIEWS},
dated AS (SELECT *, CASE WHEN time < 1 THEN -1 ELSE (time + 6) // 7 END AS own_week FROM listed_log),
weeks AS (SELECT user_id, own_week AS week, count(*) AS week_clicks FROM dated GROUP BY ALL)
SELECT user_id, week, week_clicks, count(*) AS user_id__size,
       {render_each("count(DISTINCT {0}) AS user_id_{0}_unique", DISTINCT_COUNT_COLUMNS)},
       sum(click_times)::BIGINT AS user_id_click_times_sum, avg(click_times) AS user_id_click_times_mean,
       coalesce(stddev_samp(click_times), -1) AS user_id_click_times_std
FROM weeks JOIN dated USING (user_id) WHERE own_week <= week GROUP BY user_id, week, week_clicks
"""
