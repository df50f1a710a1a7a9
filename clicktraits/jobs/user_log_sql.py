"""DuckDB SQL reference implementation of ``user_log``."""

from clicktraits.plans.click_data_sql import VIEWS

CLICKS_IN_HISTORIES = f"""{VIEWS}
SELECT log.* EXCLUDE (delivery), row_number() OVER (PARTITION BY user_id ORDER BY time, event_id) - 1 AS pos,
       count(*) OVER (PARTITION BY user_id) AS history_length, split AS user_split
FROM log LEFT JOIN users USING (user_id)
"""
