"""Bloom filter pruning of a large table before a join, to avoid shuffling unmatched rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from clicktraits.functions.sql import listed

# Size of one filter word in a broadcast table: its index plus its 64 bits.
BYTES_PER_WORD = 16

_BITS_PER_KEY = 4


def _build_bloom_filter(
    others: DataFrame, keys: Sequence[str], words: int
) -> tuple[DataFrame, Column]:
    """Return the broadcast filter table and a join condition that holds when all of a key's bits are set."""
    word_index = f"pmod(xxhash64({listed(keys)}), {words}L)"
    bit_hash = f"hash({listed(keys)})"
    mask = " | ".join(
        f"shiftleft(1L, shiftright({bit_hash}, {6 * n}) & 63)"
        for n in range(_BITS_PER_KEY)
    )
    bloom = others.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({mask}) AS _bits")
    )
    return broadcast(bloom), expr(f"{word_index} = _word AND (({mask}) & ~_bits) = 0")


def bloom_semi_join(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], words: int
) -> DataFrame:
    """Return the ``rows`` whose ``keys`` occur in ``others``, plus some false positives, without shuffling ``rows``.

    The join keys must have the same types on both sides. The blocked Bloom filter is a table of at most ``words``
    rows, with all of a key's bits in one word (Putze et al., 2007). The false positive rate is 3% at eight distinct
    keys per word and approaches 100% as the filter saturates.
    """
    return rows.join(*_build_bloom_filter(others, keys, words), "left_semi")


def split_by_partners(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], words: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into probable matches (see ``bloom_semi_join``) and definite non-matches.

    Each output scans ``rows`` once.
    """
    bloom = _build_bloom_filter(others, keys, words)
    return rows.join(*bloom, "left_semi"), rows.join(*bloom, "left_anti")
