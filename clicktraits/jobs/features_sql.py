"""DuckDB SQL reference implementation of ``features``."""

from clicktraits.plans.click_data_sql import render_each, token_lists
from clicktraits.plans.encodings_sql import encoding_views
from clicktraits.schema import PIVOT_COLUMNS, SEQUENCE_FEATURES

USER_FEATURES = f"""{encoding_views()}
SELECT * FROM (SELECT user_id, age, gender FROM people)
JOIN profiles USING (user_id)
LEFT JOIN (SELECT user_id, {token_lists(SEQUENCE_FEATURES)} FROM log GROUP BY user_id) USING (user_id)
JOIN (SELECT user_id, fold, {render_each("{0}_mean", PIVOT_COLUMNS, " || ")} AS encodings FROM encoded) USING (user_id)
"""
