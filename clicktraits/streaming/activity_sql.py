"""DuckDB reference SQL for the final result of ``activity``."""

from clicktraits.plans.click_data_sql import VIEWS

ACTIVE_USER_PROFILES = f"{VIEWS} SELECT * FROM profiles WHERE user_id__size > 0"
