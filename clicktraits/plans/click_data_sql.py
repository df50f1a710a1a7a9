"""DuckDB SQL equivalents of the cleaned ``click_data`` views, as CTEs shared by the other queries."""

from collections.abc import Iterable

from clicktraits.schema import (
    AD_ATTRIBUTES,
    EMBEDDING_CHANNELS,
    CLICK_FIELDS,
    DISTINCT_COUNT_COLUMNS,
)


def render_each(template: str, values: Iterable, separator: str = ", ") -> str:
    """Format ``template`` with each scalar or tuple in ``values`` and join the results with ``separator``."""
    return separator.join(
        template.format(*(v if isinstance(v, tuple) else (v,))) for v in values
    )


_PARSE_BIGINT = "CASE WHEN regexp_full_match({0}, '[0-9]{{1,18}}') THEN {0}::BIGINT ELSE -1 END AS {0}"

VIEWS = f"""
WITH clicks AS (SELECT event_id, {render_each("coalesce({0}, -1) AS {0}", CLICK_FIELDS)}, delivery FROM click_log),
listings AS (
    SELECT creative_id, line_no, coalesce(ad_id, -1) AS ad_id, {_PARSE_BIGINT.format("product_id")},
           coalesce(product_category, -1) AS product_category, coalesce(advertiser_id, -1) AS advertiser_id,
           {_PARSE_BIGINT.format("industry")}, split
    FROM ads),
first_ads AS (SELECT * FROM listings QUALIFY row_number() OVER (PARTITION BY creative_id ORDER BY line_no) = 1),
log AS (
    SELECT clicks.*, {render_each("coalesce({0}, -1) AS {0}", AD_ATTRIBUTES)}
    FROM clicks LEFT JOIN first_ads USING (creative_id)),
people AS (
    SELECT user_id, split,
           {render_each("coalesce(CASE WHEN split = 'train' THEN {0} - 1 END, -1)::SMALLINT AS {0}", ["age", "gender"])},
           CASE WHEN split = 'train' THEN row_number() OVER (PARTITION BY split ORDER BY line_no) - 1 END AS ordinal,
           coalesce(ordinal % 5, 5)::INT AS fold
    FROM users),
listed_log AS (SELECT * FROM log WHERE user_id IN (SELECT user_id FROM users)),
lengths AS (SELECT user_id, count(event_id) AS length FROM users LEFT JOIN clicks USING (user_id) GROUP BY user_id),
positions AS (
    SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY time, event_id) - 1)::INT AS pos
    FROM listed_log QUALIFY pos < 128),
cells AS ({render_each(
    "SELECT user_id, pos, {0} AS channel, '{1}' AS feature, {1}::VARCHAR AS token FROM positions",
    enumerate(EMBEDDING_CHANNELS),
    " UNION ALL ",
)}),
embedded AS (
    SELECT cells.*, vector IS NOT NULL AS known, coalesce(vector, repeat([0::FLOAT], 8)) AS vector
    FROM cells LEFT JOIN token_vectors USING (feature, token)),
pooled AS (
    SELECT user_id, channel, feature, dim::INT AS dim,
           coalesce(avg(vector[dim + 1]::DOUBLE), 0) AS mean_value,
           coalesce(max(vector[dim + 1]::DOUBLE), 0) AS max_value
    FROM (SELECT *, unnest(range(8)) AS dim
          FROM (SELECT user_id, unnest(range(6)) AS channel, unnest({list(EMBEDDING_CHANNELS)}) AS feature FROM users))
    LEFT JOIN embedded USING (user_id, channel, feature)
    GROUP BY ALL),
profiles AS (
    SELECT user_id, coalesce(nullif(count(event_id), 0), -1) AS user_id__size,
           {render_each("coalesce(nullif(count(DISTINCT {0}), 0), -1) AS user_id_{0}_unique", DISTINCT_COUNT_COLUMNS)},
           coalesce(sum(click_times), -1)::BIGINT AS user_id_click_times_sum,
           coalesce(avg(click_times), -1) AS user_id_click_times_mean,
           coalesce(stddev_samp(click_times), -1) AS user_id_click_times_std
    FROM users LEFT JOIN log USING (user_id) GROUP BY user_id)
"""


def token_lists(features: Iterable[str]) -> str:
    """Return SQL aggregate expressions that collect a user's tokens in click order."""
    return render_each(
        "list({0}::VARCHAR ORDER BY time, event_id) AS sequence_text_user_id_{0}",
        features,
    )
