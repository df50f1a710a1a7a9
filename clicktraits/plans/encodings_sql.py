"""DuckDB SQL equivalents of the ``encodings`` queries. Each fold's shares use a separate filtered scan of the clicks."""

from clicktraits.plans.click_data_sql import VIEWS, render_each
from clicktraits.schema import CLASS_COLUMNS, CLASSES, PIVOT_COLUMNS

_SHARES = render_each("avg(coalesce({0} = {1}, false)::INT) AS {0}_{1}", CLASSES)


def encoding_views(
    clicks: str = "log", members: str = "people", also_evidence: str = "false"
) -> str:
    """Return a WITH clause that extends the shared CTEs with ``shares`` and ``encoded``."""
    fold_shares_template = f"""
        SELECT pivot_name, pivot_value, {{0}} AS fold, count(*) AS evidence_count, {_SHARES}
        FROM visits WHERE (visits.fold != {{0}} AND visits.fold != 5) OR {also_evidence}
        GROUP BY pivot_name, pivot_value"""
    means_template = render_each(
        "coalesce(avg({0}) FILTER (pivot_name = '{{0}}'), -1)", CLASS_COLUMNS
    )
    return f"""{VIEWS},
members AS (SELECT * FROM {members}),
tagged AS (SELECT * FROM {clicks} LEFT JOIN members USING (user_id)),
visits AS ({render_each("SELECT *, '{0}' AS pivot_name, {0} AS pivot_value FROM tagged", PIVOT_COLUMNS, " UNION ALL ")}),
shares AS ({render_each(fold_shares_template, range(6), " UNION ALL ")}),
encoded AS (
    SELECT user_id, members.fold, {render_each("[" + means_template + "] AS {0}_mean", PIVOT_COLUMNS)}
    FROM members LEFT JOIN (SELECT * FROM visits JOIN shares USING (pivot_name, pivot_value, fold)) USING (user_id)
    GROUP BY user_id, members.fold)
"""


CLASS_SHARES = f"{encoding_views()} SELECT * FROM shares"

CLICK_ENCODING = f"""{encoding_views()}
SELECT event_id, user_id, creative_id, fold, {render_each("{0}", CLASS_COLUMNS)}
FROM visits LEFT JOIN shares USING (pivot_name, pivot_value, fold) WHERE pivot_name = 'creative_id'
"""

USER_ENCODING = f"{encoding_views()} SELECT * FROM encoded"

_FIRST_CLICKS = """
(SELECT * FROM log QUALIFY row_number() OVER (PARTITION BY user_id, creative_id ORDER BY time, event_id) = 1)"""

FIRST_CLICK_ENCODING = f"{encoding_views(clicks=_FIRST_CLICKS)} SELECT * FROM encoded"

ENCODING_WITH_UNKNOWN_USERS = (
    f"{encoding_views(also_evidence='visits.fold IS NULL')} SELECT * FROM encoded"
)

_DEV_USERS_HELD_OUT = """
(SELECT * REPLACE (CASE WHEN is_dev THEN 5 ELSE fold END AS fold) FROM (
    SELECT *, split = 'train' AND user_id IN (SELECT user_id FROM checkpoint_logits WHERE fold_index = 0) AS is_dev
    FROM people))"""

HOLDOUT_SAFE_ENCODING = f"""{encoding_views(members=_DEV_USERS_HELD_OUT)}
SELECT user_id, fold, is_dev, {render_each("{0}_mean", PIVOT_COLUMNS)} FROM encoded JOIN members USING (user_id, fold)
"""
