"""DuckDB SQL reference implementations of the exact ``queries``, written directly from their definitions."""

TOP_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents),
split AS (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words, unnest(range(1, 6)) AS size FROM pieces),
occurrences AS (
    SELECT lang, size, unnest([array_to_string(words[i : i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)])
        AS phrase
    FROM split),
totals AS (SELECT lang, count(*) AS n FROM occurrences WHERE size = 1 GROUP BY lang),
frequent AS (
    SELECT lang, size, phrase, string_split(phrase, ' ') AS words, count(*) AS f
    FROM occurrences GROUP BY ALL HAVING f >= 100),
cuts AS (
    SELECT whole.lang, whole.phrase, whole.f AS a, head.f AS l, rest.f AS r, n,
           (1000::HUGEINT * whole.f * n // (head.f::HUGEINT * rest.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, size)) AS k FROM frequent) whole
    JOIN frequent head ON head.lang = whole.lang AND head.words = whole.words[: k]
    JOIN frequent rest ON rest.lang = whole.lang AND rest.words = whole.words[k + 1 :]
    JOIN totals ON totals.lang = whole.lang
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.phrase ORDER BY score, k) = 1),
inner_phrases AS (
    SELECT lang, f, array_to_string(words[i : j], ' ') AS phrase
    FROM frequent, range(1, 6) firsts(i), range(1, 6) lasts(j) WHERE i < j AND j <= size AND j - i + 1 < size)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM cuts WHERE NOT EXISTS (FROM inner_phrases own WHERE own.lang = cuts.lang AND own.phrase = cuts.phrase AND f >= a)
QUALIFY rank <= 2000
"""

_ASSIGNMENT_CTE = """
assigned{0} AS (
    SELECT vec_id, part, entry, sum((value - centre) * (value - centre)) AS error
    FROM components JOIN codebooks{0} USING (part, place) GROUP BY vec_id, part, entry
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY error, entry) = 1),"""

_CODEBOOK_UPDATE_CTE = """
codebooks{1} AS (
    SELECT part, entry, place, coalesce(mean, centre) AS centre
    FROM codebooks{0} LEFT JOIN (
        SELECT part, entry, place, floor(sum(value) / count(*))::BIGINT AS mean
        FROM components JOIN assigned{0} USING (vec_id, part) GROUP BY ALL) USING (part, entry, place)),"""

EMBEDDING_CODES = f"""
WITH kept AS (FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
components AS (
    SELECT vec_id, i // (len(embedding) // 16) AS part, i AS place,
           floor(256 * embedding[i + 1]::DOUBLE)::BIGINT AS value
    FROM (SELECT *, unnest(range(len(embedding))) AS i FROM kept)),
codebooks0 AS (
    SELECT part, dense_rank() OVER (ORDER BY vec_id) - 1 AS entry, place, value AS centre
    FROM components QUALIFY entry < 64),
{_ASSIGNMENT_CTE.format(0)}{_CODEBOOK_UPDATE_CTE.format(0, 1)}{_ASSIGNMENT_CTE.format(1)}{_CODEBOOK_UPDATE_CTE.format(1, 2)}{_ASSIGNMENT_CTE.format(2)}
codes AS (
    SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(error)::BIGINT AS error
    FROM assigned2 GROUP BY vec_id)
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
       (SELECT sha256(string_agg(centre::VARCHAR, ',' ORDER BY part, entry, place)) FROM codebooks2) AS codebooks_sha256
FROM codes JOIN kept USING (vec_id)
"""
