"""DuckDB SQL equivalents of the ``evaluation`` queries."""

from clicktraits.plans.click_data_sql import render_each
from clicktraits.schema import CLASSES, TARGETS


def with_probabilities_sql(logits_sql: str) -> str:
    """Wrap a query that returns ``logits`` to add the ``predicted`` class and softmax probabilities ``p``."""
    return f"""
    SELECT *, list_position(logits, list_max(logits))::INT AS predicted, [x / list_sum(e) FOR x IN e] AS p
    FROM (SELECT *, [exp(x - list_max(logits)) FOR x IN logits] AS e FROM ({logits_sql}))"""


PIVOTED_PREDICTIONS = f"""{render_each("max(predicted) FILTER (target = '{0}') AS predict_{0}", TARGETS)},
    {render_each("max(p[{1} + 1]) FILTER (target = '{0}') AS {0}_{1}", CLASSES)}"""

_UNPIVOTED_LOGITS = render_each(
    "SELECT user_id, fold_index, step, '{0}' AS target, {0}_logits AS logits FROM checkpoint_logits",
    TARGETS,
    " UNION ALL ",
)

_VIEWS = f"""
WITH scores AS (
    SELECT *, [round_even(x * 10000, 0) / 10000 FOR x IN p] AS exported FROM ({with_probabilities_sql(_UNPIVOTED_LOGITS)})),
dev AS (
    SELECT *, CASE target WHEN 'age' THEN age ELSE gender END::INT AS label FROM scores JOIN users USING (user_id)
    WHERE split = 'train' AND age BETWEEN 1 AND 10 AND gender BETWEEN 1 AND 2),
history AS (
    SELECT fold_index, step, target, count(*) AS dev_users, count(*) FILTER (predicted = label) / count(*) AS accuracy,
           avg(-ln(least(greatest(p[label], 1e-15), 1 - 1e-15))) AS log_loss
    FROM dev GROUP BY ALL),
best AS (
    SELECT fold_index, target, step, accuracy, dev_users FROM history WHERE accuracy > 0
    QUALIFY row_number() OVER (PARTITION BY fold_index, target ORDER BY accuracy DESC, step) = 1),
best_dev AS (SELECT * FROM dev JOIN best USING (fold_index, target, step)),
best_test AS (
    SELECT * FROM scores JOIN best USING (fold_index, target, step)
    WHERE user_id IN (SELECT user_id FROM users WHERE split = 'test'))
"""

CLASS_PROBABILITIES = f"{_VIEWS} SELECT user_id, fold_index, step, {PIVOTED_PREDICTIONS} FROM scores GROUP BY ALL"

VALIDATION_HISTORY = f"{_VIEWS} SELECT * FROM history"

BEST_CHECKPOINTS = f"""{_VIEWS}
SELECT * FROM best JOIN (
    SELECT fold_index, target, count(*) AS times_saved FROM history h
    WHERE accuracy > 0 AND NOT EXISTS (
        SELECT 1 FROM history e
        WHERE e.fold_index = h.fold_index AND e.target = h.target AND e.step < h.step AND e.accuracy >= h.accuracy)
    GROUP BY ALL) USING (fold_index, target)
"""

JOINT_SCORE = f"""{_VIEWS}
SELECT *, best_age_accuracy + best_gender_accuracy AS joint_accuracy FROM (
    SELECT fold_index, step, a.log_loss + g.log_loss AS joint_loss,
           max(a.accuracy) OVER so_far AS best_age_accuracy, max(g.accuracy) OVER so_far AS best_gender_accuracy
    FROM history a JOIN history g USING (fold_index, step) WHERE a.target = 'age' AND g.target = 'gender'
    WINDOW so_far AS (PARTITION BY fold_index ORDER BY step))
"""

DEV_PROBABILITIES = f"""{_VIEWS}
SELECT fold_index, user_id, (age - 1)::SMALLINT AS age, (gender - 1)::SMALLINT AS gender,
       {render_each("max(exported[{1} + 1]) FILTER (target = '{0}') AS {0}_{1}", CLASSES)}
FROM best_dev GROUP BY ALL
"""

MEAN_TEST_DISTRIBUTION = f"""{_VIEWS}
SELECT fold_index, target, class_index::INT AS class_index, count(*) AS test_users, avg(share) AS mean_probability
FROM (SELECT fold_index, target, unnest(range(len(p))) AS class_index, unnest(p) AS share FROM best_test) GROUP BY ALL
"""

CONFUSION_MATRIX = f"""{_VIEWS},
grid AS (
    SELECT target, true_label, unnest(range(1, classes + 1))::INT AS predicted FROM (
        SELECT *, unnest(range(1, classes + 1))::INT AS true_label
        FROM (VALUES ('age', 10), ('gender', 2)) sizes(target, classes)))
SELECT *, row_count / nullif(sum(row_count) OVER (PARTITION BY target, true_label), 0) AS label_share FROM (
    SELECT target, true_label, predicted, count(user_id) AS row_count
    FROM grid LEFT JOIN (SELECT *, label AS true_label FROM best_dev) USING (target, true_label, predicted)
    GROUP BY ALL)
"""

CONFIDENCE_CALIBRATION = f"""{_VIEWS}
SELECT target, least(floor(list_max(exported)::DECIMAL(5, 4) * 10), 9)::INT AS confidence_bin, count(*) AS row_count,
       avg(list_max(exported)) AS mean_confidence, avg((predicted = label)::INT) AS accuracy
FROM best_dev GROUP BY ALL
"""

ACCURACY_BY_HISTORY_LENGTH = f"""{_VIEWS},
lengths AS (SELECT user_id, count(event_id) AS length FROM users LEFT JOIN click_log USING (user_id) GROUP BY user_id)
SELECT target, CASE {render_each("WHEN length >= {0} THEN {0}", [129, 64, 32, 16, 1, 0], " ")} END AS min_clicks,
       count(*) AS row_count, avg((predicted = label)::INT) AS accuracy
FROM best_dev JOIN lengths USING (user_id) GROUP BY ALL
"""

BEST_TEST_PREDICTIONS = f"""{_VIEWS}
SELECT fold_index, target, user_id, step, accuracy AS dev_accuracy, (-1)::SMALLINT AS age, (-1)::SMALLINT AS gender,
       predicted, exported AS probabilities
FROM best_test
"""

ENSEMBLED_PREDICTIONS = f"""{_VIEWS},
totals AS (
    SELECT user_id, target, label::INT AS label, count(*) AS run_count, sum(share::DECIMAL(5, 4)) AS total
    FROM (SELECT user_id, target, unnest(range(1, len(p) + 1)) AS label, unnest(exported) AS share FROM best_test)
    GROUP BY ALL)
SELECT user_id, target, run_count, label AS predicted, total::DOUBLE / run_count AS probability FROM totals
QUALIFY row_number() OVER (PARTITION BY user_id, target ORDER BY total DESC, label) = 1
"""
