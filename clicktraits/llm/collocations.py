"""Collocation mining: find phrases whose two parts co-occur far more often than chance at every split point.

The approach follows language-model estimation on sorted streams (Heafield et al., 2013). Frequent phrases are sorted
twice, in prefix order and in suffix order. In prefix order, a phrase's prefixes are the closest preceding phrases of
each shorter length, and its one-word extensions follow it. A scan that tracks the latest phrase of each length can
therefore join them without a hash table. The same scan in suffix order finds the suffixes and left extensions, and a
sorted merge combines the two results.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, explode, sequence

from clicktraits.functions.sql import to_columns
from clicktraits.learning.shards import matrix_to_list_array
from clicktraits.llm.phrase_counts import (
    SAMPLES_PER_RANGE,
    count_phrases,
    compute_range_bounds,
)
from clicktraits.operators.ordering import first_n_per_key
from clicktraits.sources.scratch import materialize


@dataclass(frozen=True)
class CollocationSettings:
    """Candidates have 2 to ``longest`` words and at least ``min_count`` occurrences. ``top`` is the per-language limit.

    A candidate is dropped if a longer one containing it accounts for at least ``absorbing_percent`` percent of its
    occurrences. Each task scans about ``range_phrases`` phrases.
    """

    longest: int = 5
    min_count: int = 100
    absorbing_percent: int = 100
    top: int = 2000
    range_phrases: int = 500_000

    def __post_init__(self) -> None:
        if (
            self.longest < 2
            or min(self.min_count, self.absorbing_percent, self.top, self.range_phrases)
            < 1
        ):
            raise ValueError(f"collocation settings out of range: {self}")


def _scan_sorted_range(table: pa.Table, max_length: int) -> pa.Table:
    """Return a range's candidates with subphrase counts by length (``parts``) and the highest ``extension`` count."""
    table = table.sort_by("key")
    lengths = table["length"].to_numpy()
    counts = table["count"].to_numpy()
    subphrase_counts = np.zeros((len(counts), max_length), np.int64)
    extension_counts = np.zeros_like(counts)
    for length in range(max_length):
        latest_idx = np.maximum.accumulate(
            np.where(lengths == length, np.arange(len(counts)), 0)
        )
        subphrase_counts[:, length] = counts[latest_idx] * (lengths > length)
        np.maximum.at(extension_counts, latest_idx, counts * (lengths == length + 1))
    phrases = table.select(["lang", "phrase", "length", "count"]).append_column(
        "extension", [extension_counts]
    )
    return phrases.append_column(
        "parts", matrix_to_list_array(subphrase_counts)
    ).filter(lengths > 1)


def _scan_sorted_phrases(
    counts_df: DataFrame,
    words_expr: str,
    num_ranges: int,
    settings: CollocationSettings,
) -> DataFrame:
    """Range-partition phrases by the SQL array ``words_expr`` and apply ``_scan_sorted_range`` to each range.

    Each phrase is replicated to every range containing a longer phrase that starts with it. This adds a few rows to
    the start of each range so it can be scanned independently, even when a frequent first word spans many ranges.
    """
    keyed_df = counts_df.selectExpr(
        "lang",
        "concat_ws(' ', words) AS phrase",
        "size(words) AS length",
        "count",
        f"concat_ws(' ', url_encode(lang), {words_expr}) AS stem",
    ).selectExpr(
        "* EXCEPT (stem)",
        "binary(stem || ' ') AS key",
        "binary(stem || '!') AS after_extensions",
    )
    bounds = compute_range_bounds(
        keyed_df.sample(min(SAMPLES_PER_RANGE / settings.range_phrases, 1.0), seed=0),
        num_ranges,
    )

    @arrow_udf("INT")
    def get_range_id(keys: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(bounds, keys.to_numpy(zero_copy_only=False)), pa.int32()
        )

    replicated_df = keyed_df.withColumn(
        "range",
        explode(sequence(get_range_id("key"), get_range_id("after_extensions"))),
    )
    by_range = (
        replicated_df.drop("after_extensions")
        .repartitionById(num_ranges, "range")
        .groupBy("range")
    )
    schema = "lang STRING, phrase STRING, length INT, count BIGINT, extension BIGINT, parts ARRAY<BIGINT>"
    return by_range.applyInArrow(
        lambda table: _scan_sorted_range(table, settings.longest), schema
    )


def with_subphrase_counts(
    counts_df: DataFrame, settings: CollocationSettings
) -> DataFrame:
    """Return each multi-word ``phrase`` from ``count_phrases`` with its ``length``, ``count`` and subphrase counts.

    ``lefts[k]`` and ``rights[k]`` are the counts of its k-word prefix and suffix. ``extension`` is the highest count
    among frequent phrases that extend it by one word on either side.
    """
    num_ranges = math.ceil((1 + counts_df.count()) / settings.range_phrases)
    prefix_df = _scan_sorted_phrases(
        counts_df, "words", num_ranges, settings
    ).withColumnRenamed("parts", "lefts")
    suffix_df = _scan_sorted_phrases(
        counts_df, "reverse(words)", num_ranges, settings
    ).withColumnRenamed("parts", "rights")
    combined_df = prefix_df.unionByName(suffix_df, allowMissingColumns=True)
    grouped = combined_df.repartitionByRange(num_ranges, "lang", "phrase").groupBy(
        "lang", "phrase", "length", "count"
    )
    return grouped.agg(
        *to_columns(
            *(f"max({name}) AS {name}" for name in ("lefts", "rights", "extension"))
        )
    )


def find_weakest_splits(phrases_df: DataFrame) -> DataFrame:
    """Find the lowest-scoring split of each phrase from ``with_subphrase_counts``.

    ``score`` is exactly floor(1000 * a * n / (l * r)), where ``a`` is the phrase count, ``n`` the total word count, and
    ``l`` and ``r`` the counts of the left and right parts. Ties go to the earliest split.
    """
    score_expr = "CAST(count AS DECIMAL(38)) * lefts[0] * 1000 DIV (CAST(lefts[k] AS DECIMAL(38)) * rights[length - k])"
    split_expr = (
        f"({score_expr} AS score, k AS k, lefts[k] AS l, rights[length - k] AS r)"
    )
    scored_df = phrases_df.selectExpr(
        "*", f"array_min(transform(sequence(1, length - 1), k -> {split_expr})) AS cut"
    )
    return scored_df.selectExpr(
        "lang", "phrase", "count AS a", "cut.l", "cut.r", "lefts[0] AS n", "cut.score"
    )


def mine_collocations(
    docs_df: DataFrame, settings: CollocationSettings | None = None
) -> DataFrame:
    """Return the top phrases per ``lang`` by ``find_weakest_splits`` score, with a 1-based ``rank``.

    Ties are broken by descending count, then by phrase. Only ``lang`` and ``text`` are read; see ``count_phrases``.
    Null text is treated as empty, text is never truncated, and a language or table with no frequent phrases produces
    no rows.
    """
    settings = settings or CollocationSettings()
    phrases_df = with_subphrase_counts(
        count_phrases(docs_df, settings.longest, settings.min_count), settings
    )
    # A phrase is never more frequent than its subphrases, so one-word extensions suffice to detect subsumed phrases.
    candidates_df = materialize(
        find_weakest_splits(
            phrases_df.where(f"100 * extension < {settings.absorbing_percent} * count")
        )
    )
    ranked_df = first_n_per_key(
        candidates_df, ["lang"], ["score DESC", "a DESC", "phrase"], settings.top
    )
    return ranked_df.selectExpr("lang", "pos + 1L AS rank", "* EXCEPT (lang, pos)")
