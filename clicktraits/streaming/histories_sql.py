"""DuckDB reference SQL for the final results of ``histories``."""

from clicktraits.jobs.scoring_sql import USER_SCORES
from clicktraits.plans.click_data_sql import VIEWS, render_each
from clicktraits.schema import TARGETS

LABELLED_CLICKS = f"""{VIEWS}
SELECT log.* EXCLUDE (delivery), {render_each("coalesce({0}, -1)::BIGINT AS {0}", TARGETS)}
FROM log LEFT JOIN people USING (user_id)
"""

EARLIEST_CREATIVES = f"""{VIEWS}
SELECT user_id, length AS click_count, list(creative_id::VARCHAR ORDER BY pos) AS tokens
FROM positions JOIN lengths USING (user_id) GROUP BY ALL
"""

ACTIVE_USER_SCORES = (
    f"SELECT * FROM ({USER_SCORES}) WHERE user_id IN (SELECT user_id FROM click_log)"
)
