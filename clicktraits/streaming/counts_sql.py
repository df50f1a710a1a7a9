"""DuckDB reference SQL for the final results of ``counts``."""

from clicktraits.plans.click_data_sql import VIEWS, render_each
from clicktraits.plans.encodings_sql import encoding_views
from clicktraits.plans.preparation_sql import FIRST_CLICK_PER_CREATIVE
from clicktraits.schema import CLASSES

FIRST_CLICKS = f"SELECT * EXCLUDE (dropped_rows), dropped_rows + 1 AS click_count FROM ({FIRST_CLICK_PER_CREATIVE})"

CLASS_COUNTS = f"""{encoding_views()}
SELECT pivot_name, pivot_value, fold, count(*) AS click_count, {render_each("count(*) FILTER ({0} = {1}) AS {0}_{1}", CLASSES)}
FROM visits WHERE split = 'train' GROUP BY ALL
"""

DAILY_COUNTS = f"""{VIEWS}
SELECT time, industry, count(*) AS click_count, sum(click_times)::BIGINT AS click_times_sum,
       count(*) FILTER (time >= 1 AND delivery > ceil(time / 7)) AS late_count, max(delivery) AS last_delivery
FROM log GROUP BY ALL
"""
