"""DuckDB SQL reference queries for ``sequences``."""

from clicktraits.plans.click_data_sql import VIEWS, token_lists
from clicktraits.schema import NUMERIC_FEATURES, SEQUENCE_FEATURES

ID_SEQUENCES = f"""{VIEWS}
SELECT * FROM (SELECT user_id FROM users)
LEFT JOIN (SELECT user_id, {token_lists(SEQUENCE_FEATURES)} FROM log GROUP BY user_id) USING (user_id)
"""

NUMERIC_SEQUENCES = f"""{VIEWS}
SELECT * FROM (SELECT user_id FROM users)
LEFT JOIN (SELECT user_id, {token_lists(NUMERIC_FEATURES)} FROM clicks GROUP BY user_id) USING (user_id)
"""

SEQUENCE_SEGMENTS = f"""{VIEWS}
SELECT user_id, segment, {token_lists(SEQUENCE_FEATURES)}
FROM (SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY time, event_id) - 1) // 128 AS segment
      FROM listed_log)
GROUP BY user_id, segment
"""

TRUNCATED_SEQUENCES = f"""{VIEWS}
SELECT * EXCLUDE (length), greatest(length - 128, 0) AS dropped_tokens, [(p < length)::INT FOR p IN range(128)] AS mask
FROM lengths
LEFT JOIN (SELECT user_id, {token_lists(SEQUENCE_FEATURES)} FROM positions GROUP BY user_id) USING (user_id)
"""

SPLIT_TEXTS = r"""
SELECT doc_id, len(tokens) AS token_count, tokens[1:128] AS tokens
FROM (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x09-\x0D\x1C-\x1F\x85\pZ]+') AS tokens FROM documents)
"""

SEQUENCE_LENGTH_REPORT = f"""{VIEWS}
SELECT split, max_len, count(*) AS user_count, count(*) FILTER (length = 0) AS empty_users,
       count(*) FILTER (length > max_len) AS cut_users, sum(least(length, max_len))::BIGINT AS kept_tokens,
       (sum(length) - kept_tokens)::BIGINT AS dropped_tokens, user_count * max_len - kept_tokens AS padding_slots
FROM (SELECT split, length, unnest([16, 32, 64, 128, 256, 512]) AS max_len FROM users JOIN lengths USING (user_id))
GROUP BY split, max_len
"""
