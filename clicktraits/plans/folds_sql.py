"""DuckDB SQL equivalents of the ``folds`` queries that do not depend on a random seed."""

from clicktraits.plans.click_data_sql import VIEWS

ENCODING_FOLDS = f"{VIEWS} SELECT user_id, ordinal, fold FROM people"
