"""DuckDB SQL reference implementation of ``scoring`` (inference only)."""

from clicktraits.plans.click_data_sql import VIEWS
from clicktraits.plans.evaluation_sql import PIVOTED_PREDICTIONS, with_probabilities_sql

_LOGITS = "SELECT user_id, target, list(logit ORDER BY class_index) AS logits FROM class_logits GROUP BY ALL"

USER_SCORES = f"""{VIEWS},
terms AS (SELECT *, unnest(range(48)) AS slot, unnest(weights) AS weight FROM head_weights WHERE fold_index = 0),
class_logits AS (
    SELECT user_id, target, class_index, any_value(bias) + sum(mean_value * weight) AS logit
    FROM pooled JOIN terms ON slot = 8 * channel + dim GROUP BY ALL)
SELECT user_id, {PIVOTED_PREDICTIONS} FROM ({with_probabilities_sql(_LOGITS)}) GROUP BY user_id
"""
