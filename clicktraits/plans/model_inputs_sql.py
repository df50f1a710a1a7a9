"""DuckDB SQL reference queries for ``model_inputs``."""

from clicktraits.plans.click_data_sql import VIEWS, render_each
from clicktraits.schema import EMBEDDING_CHANNELS

_TOKEN_COUNT_VIEWS = f"""{VIEWS},
counted AS ({render_each(
    "SELECT {0} AS channel, '{1}' AS feature, {1}::VARCHAR AS token, count(*) AS clicks FROM listed_log GROUP BY {1}",
    enumerate(EMBEDDING_CHANNELS),
    " UNION ALL ",
)})
"""


def pad_matrix_sql(matrix: str, pad_value: str, width: int) -> str:
    return f"[coalesce({matrix}[p + 1], repeat([{pad_value}], {width})) FOR p IN range(128)]"


TOKEN_VOCABULARY = f"""{_TOKEN_COUNT_VIEWS}
SELECT feature, token, row_number() OVER (PARTITION BY feature ORDER BY clicks DESC, token) - 1 AS idx,
       3 * clicks AS freq
FROM counted WHERE 3 * clicks >= 5
"""

MIN_COUNT_REPORT = f"""{_TOKEN_COUNT_VIEWS}
SELECT feature, min_count, count(*) FILTER (3 * clicks >= min_count) AS kept_tokens,
       count(*) - kept_tokens AS dropped_tokens,
       coalesce(sum(clicks) FILTER (3 * clicks < min_count), 0) / sum(clicks) AS unknown_click_share
FROM (SELECT *, unnest([1, 5, 10, 20, 50, 100]) AS min_count FROM counted) GROUP BY feature, min_count
"""

TOKEN_ID_MATRIX = f"""{_TOKEN_COUNT_VIEWS},
numbered AS (
    SELECT *, row_number() OVER (ORDER BY channel, clicks DESC, token) + 1 AS id FROM counted WHERE clicks >= 2),
id_rows AS (
    SELECT user_id, pos, list(coalesce(id, 1) ORDER BY channel) AS ids
    FROM cells LEFT JOIN numbered USING (channel, token) GROUP BY ALL)
SELECT user_id, {pad_matrix_sql("id_matrix", "0::BIGINT", 6)} AS token_ids
FROM users LEFT JOIN (SELECT user_id, list(ids ORDER BY pos) AS id_matrix FROM id_rows GROUP BY ALL) USING (user_id)
"""

PUBLISHED_VECTORS = f"""{_TOKEN_COUNT_VIEWS}
SELECT feature, token, row_number() OVER (PARTITION BY feature ORDER BY coalesce(clicks, 0) DESC, token) - 1 AS idx,
       3 * coalesce(clicks, 0) AS freq, vector
FROM token_vectors LEFT JOIN counted USING (feature, token) WHERE feature IN {EMBEDDING_CHANNELS}
"""

CREATIVE_VECTORS_BY_POSITION = f"""{VIEWS}
SELECT user_id, pos, token, known, vector FROM embedded WHERE feature = 'creative_id'
"""

EMBEDDING_COVERAGE = f"""{VIEWS}
SELECT feature, split, count(*) AS positions, count(*) FILTER (NOT known) AS unknown_positions,
       count(DISTINCT token) AS distinct_tokens, count(DISTINCT token) FILTER (NOT known) AS unknown_tokens,
       count(DISTINCT user_id) - count(DISTINCT user_id) FILTER (known) AS blind_users
FROM embedded JOIN users USING (user_id) GROUP BY ALL
"""

VALUE_CHANNEL_MATRIX = f"""{VIEWS},
filled AS (
    SELECT user_id, list(vector || [time::FLOAT, click_times::FLOAT] ORDER BY pos) AS real_rows
    FROM embedded JOIN positions USING (user_id, pos) WHERE feature = 'product_category' GROUP BY ALL)
SELECT user_id, {pad_matrix_sql("real_rows", "0::FLOAT", 10)} AS matrix, [(p < length)::INT FOR p IN range(128)] AS mask
FROM lengths LEFT JOIN filled USING (user_id)
"""

POOLED_USER_VECTORS = (
    f"{VIEWS} SELECT user_id, feature, dim, mean_value, max_value FROM pooled"
)
