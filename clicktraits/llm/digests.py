"""Similarity digests from statistically improbable features (Roussev, 2010).

Every byte window has an entropy class, and classes are ranked by their rarity in a corpus. Each run of consecutive
windows votes for its rarest window, and windows with enough votes become features. Because voting is local, a passage
yields the same features regardless of its position. The digest is a chain of small Bloom filters holding the features.

Similarity cannot be estimated from only a few features, so a text below the minimum is supplemented with its rarest
*narrow* windows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from clicktraits.llm.batches import (
    SLICE_BYTES,
    from_byte_buffer,
    lengths_to_offsets,
    to_byte_buffer,
    splitmix64,
    iter_chunk_ranges,
)
from clicktraits.llm.documents import select_id_and_text

ENTROPY_CLASSES = 1001
FILTER_BYTES = 256
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5
MIN_FEATURES = 16
NARROW_WINDOW = 8

_FILTER_BITS = 8 * FILTER_BYTES
_POSITION_BITS = _FILTER_BITS.bit_length() - 1

# Minimum overlap that scores, as a fraction of the range from the overlap of unrelated filters to the maximum.
_OVERLAP_CUTOFF = 0.3

# The cutoff is raised until the false positive probability, across all candidate positions, is at most this value.
_CHANCE_MATCH_PROBABILITY = 1e-3
_PAIRS_AT_ONCE = 2048

# Arrays of about this many windows stay in the CPU cache across repeated passes.
_SLICE_BYTES = 1 << 16
_FIXED_POINT_SCALE = 1 << 12


def compute_entropy_classes(data: np.ndarray, window: int) -> np.ndarray:
    """Return each sliding window's entropy, from 0 to 1000. Fixed-point sums keep it independent of earlier bytes."""
    equal_before = np.zeros(len(data), np.uint8)
    equal_after = np.zeros(len(data), np.uint8)
    for distance in range(1, window):
        is_equal = (data[distance:] == data[:-distance]).view(np.uint8)
        equal_before[distance:] += is_equal
        equal_after[:-distance] += is_equal
    counts = np.arange(window + 1)
    entropy_terms = np.rint(
        counts
        * np.log2(counts.clip(1))
        / (window * math.log2(window))
        * 1000
        * _FIXED_POINT_SCALE
    )
    increments = np.diff(entropy_terms).astype(np.int32)
    deltas = increments.take(equal_before)
    deltas[window:] -= increments.take(equal_after[:-window])
    return (
        ENTROPY_CLASSES
        - 1
        - np.cumsum(deltas, dtype=np.int32)[window - 1 :] // _FIXED_POINT_SCALE
    )


def _iter_padded_texts(
    texts: pa.Array, window: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (bytes, text start offsets, window classes) per chunk, padding non-empty texts to at least one window.

    Gaps separate the texts by one run of windows. Windows overlapping a gap get the sentinel class ``ENTROPY_CLASSES``.
    """
    data, offsets = to_byte_buffer(texts)
    gap = bytes(window)
    for chunk_start, chunk_stop in iter_chunk_ranges(
        offsets + 2 * window * np.arange(len(offsets)), _SLICE_BYTES
    ):
        parts = [
            data[offsets[text_idx] : offsets[text_idx + 1]].tobytes()
            for text_idx in range(chunk_start, chunk_stop)
        ]
        parts = [part and part.ljust(window, b"\0") for part in parts]
        joined = np.frombuffer(gap.join([b"", *parts, b""]), np.uint8)
        starts = lengths_to_offsets([len(part) + window for part in parts]) + window
        classes = np.full(len(joined) - window + 1, ENTROPY_CLASSES, np.int32)
        raw_classes = compute_entropy_classes(joined, window)
        for start, part in zip(starts, parts):
            text_windows = slice(start, start + len(part) - window + 1)
            classes[text_windows] = raw_classes[text_windows]
        yield joined, starts, classes


def _find_popular_positions(ranks: np.ndarray, run: int, votes: int) -> np.ndarray:
    """Return the positions holding the leftmost minimum rank in at least ``votes`` sliding runs of length ``run``."""
    minima = ranks.astype(np.int64) << 32 | np.arange(len(ranks))
    span = 1
    while span < run:
        step = min(span, run - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    group_starts = np.flatnonzero(np.diff(minima, prepend=-1))
    return (
        minima[group_starts[np.diff(group_starts, append=len(minima)) >= votes]]
        & 0xFFFFFFFF
    )


class _Features(NamedTuple):
    """Distinct windows in order of occurrence, as parallel arrays of ``text`` index, ``rank`` and ``hash``."""

    text: np.ndarray
    rank: np.ndarray
    hash: np.ndarray


def _select_features(
    texts: pa.Array, window: int, ranks: tuple[int, ...], run: int, votes: int
) -> _Features:
    rank_by_class = np.array([*ranks, ENTROPY_CLASSES], np.int16)
    text_offset = 0
    feature_chunks = [[np.empty(0, dtype) for dtype in (np.int64, np.int16, np.uint64)]]
    for data, starts, classes in _iter_padded_texts(texts, window):
        positions = _find_popular_positions(rank_by_class.take(classes), run, votes)
        positions = positions[classes[positions] < ENTROPY_CLASSES]
        text_idx = text_offset + np.searchsorted(starts, positions, "right") - 1
        hashes = np.zeros(len(positions), np.uint64)
        for word in sliding_window_view(data, window)[positions].view("<u8").T:
            hashes = splitmix64(hashes + word + np.uint64(1))
        unique_idx = np.sort(
            np.unique(hashes + text_idx.astype(np.uint64), return_index=True)[1]
        )
        feature_chunks.append(
            [
                text_idx[unique_idx],
                rank_by_class[classes[positions[unique_idx]]],
                hashes[unique_idx],
            ]
        )
        text_offset += len(starts) - 1
    return _Features(*map(np.concatenate, zip(*feature_chunks, strict=True)))


@dataclass(frozen=True)
class Digester:
    """Computes digests. Only digests from the same ``Digester`` are comparable, so store it alongside them.

    ``ranks`` and ``narrow_ranks`` hold the precedence of each entropy class, rarest first. A 32-byte window suits
    prose, where documents are short; 64 is typical for binary files.
    """

    ranks: tuple[int, ...]
    narrow_ranks: tuple[int, ...]
    window: int = 32

    @classmethod
    def fit(cls, docs: DataFrame, window: int = 32) -> "Digester":
        """Rank the entropy classes by frequency over all windows of ``docs``, with higher entropy first on ties."""
        if window % 8 or not 8 <= window <= 256:
            raise ValueError("window must be a multiple of 8, from 8 to 256")

        def count_classes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros((2, ENTROPY_CLASSES), np.int64)
            for batch in batches:
                for histogram, width in zip(
                    totals, (window, NARROW_WINDOW), strict=True
                ):
                    for _, _, classes in _iter_padded_texts(batch["text"], width):
                        histogram += np.bincount(
                            classes, minlength=ENTROPY_CLASSES + 1
                        )[:-1]
            nonzero_cells = np.flatnonzero(totals)
            yield pa.record_batch(
                {"cell": nonzero_cells, "windows": totals.flat[nonzero_cells]}
            )

        partial_counts = (
            select_id_and_text(docs)
            .select("text")
            .mapInArrow(count_classes, "cell BIGINT, windows BIGINT")
        )
        counts = np.zeros((2, ENTROPY_CLASSES), np.int64)
        for cell, window_count in (
            partial_counts.groupBy("cell").sum("windows").collect()
        ):
            counts.flat[cell] = window_count
        orders = (
            np.lexsort((-np.arange(ENTROPY_CLASSES), histogram)) for histogram in counts
        )
        return cls(*(tuple(np.argsort(order).tolist()) for order in orders), window)

    def _digest_slice(self, texts: pa.Array) -> pa.Array:
        features = _select_features(
            texts, self.window, self.ranks, self.window, self.window // 4
        )
        num_missing = MIN_FEATURES - np.bincount(features.text, minlength=len(texts))
        short_idx = np.flatnonzero(num_missing > 0)
        narrow = _select_features(
            texts.take(short_idx), NARROW_WINDOW, self.narrow_ranks, run=1, votes=1
        )
        # Break ties by hash rather than position, so that two texts select consistently among their shared windows.
        order = np.lexsort((narrow.hash, narrow.rank, narrow.text))
        rank_in_text = np.arange(len(order)) - np.searchsorted(narrow.text, narrow.text)
        extra_idx = order[rank_in_text < num_missing[short_idx[narrow.text]]]
        text_idx = np.append(features.text, short_idx[narrow.text[extra_idx]])
        hashes = np.append(features.hash, narrow.hash[extra_idx])
        return _build_bloom_filters(
            hashes[np.argsort(text_idx, kind="stable")],
            np.bincount(text_idx, minlength=len(texts)),
        )

    def digest_all(self, texts: pa.Array) -> pa.Array:
        chunks = (
            texts[start:stop]
            for start, stop in iter_chunk_ranges(to_byte_buffer(texts)[1], SLICE_BYTES)
        )
        return pa.concat_arrays(
            [pa.array([], pa.binary()), *map(self._digest_slice, chunks)]
        )

    def digest(self, text: Column | str) -> Column:
        """Return each full text's binary digest: empty for null or empty text, otherwise with at least one feature."""

        def compute_digests(texts: pa.Array) -> pa.Array:
            return self.digest_all(texts.fill_null(""))

        return arrow_udf(compute_digests, "BINARY")(text)


def _build_bloom_filters(hashes: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Distribute each text's ``counts`` features evenly, in order, across the fewest Bloom filters that hold them."""
    text_idx = np.repeat(np.arange(len(counts)), counts)
    num_filters = -(-counts // FEATURES_PER_FILTER)
    filter_offsets = lengths_to_offsets(num_filters)
    filter_idx = (
        filter_offsets[text_idx]
        + (np.arange(len(text_idx)) - lengths_to_offsets(counts)[text_idx])
        * num_filters[text_idx]
        // counts[text_idx]
    )
    bits = np.zeros((filter_offsets[-1], _FILTER_BITS), bool)
    for hash_idx in range(BITS_PER_FEATURE):
        bits[filter_idx, (hashes >> hash_idx * _POSITION_BITS) % _FILTER_BITS] = True
    return from_byte_buffer(np.packbits(bits), filter_offsets * FILTER_BYTES)


def _count_set_bits(filters: np.ndarray) -> np.ndarray:
    return np.bitwise_count(filters).sum(axis=1, dtype=np.int64)


def _concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each pair of ``starts`` and ``counts``."""
    return np.repeat(starts - lengths_to_offsets(counts)[:-1], counts) + np.arange(
        counts.sum()
    )


def compute_overlaps(digests: pa.Array, others: pa.Array) -> np.ndarray:
    """Return the containment (0 to 1) of each pair's smaller digest in the larger. Equal digests score 1, even if empty.

    Each filter of the smaller digest is scored against the best pair of adjacent filters in the larger, because shifted
    features span two filters. Shared bits only count above a cutoff that exceeds the expected overlap of unrelated
    filters of the same density. By Hoeffding's inequality, the cutoff is higher for filters with few set bits or many
    candidates. Short texts are therefore comparable, but one under about ten windows is not detected in a long text.
    """
    data, offsets = to_byte_buffer(pa.concat_arrays([digests, others]))
    filters = data.view(np.uint64).reshape(-1, FILTER_BYTES // 8)
    filter_offsets = offsets // FILTER_BYTES
    bit_counts = _count_set_bits(filters)
    num_filters = np.diff(filter_offsets)
    pair_idx = np.arange(len(digests))
    left_bits, right_bits = np.diff(
        lengths_to_offsets(bit_counts)[filter_offsets]
    ).reshape(2, -1)
    is_swapped = np.where(
        left_bits == right_bits,
        np.asarray(pc.greater(digests, others)),
        left_bits > right_bits,
    )
    is_equal = np.asarray(pc.equal(digests, others))
    smaller_idx = pair_idx + len(pair_idx) * is_swapped
    larger_idx = pair_idx + len(pair_idx) * ~is_swapped

    num_probes = num_filters[smaller_idx] * ~is_equal
    probes = _concat_ranges(filter_offsets[smaller_idx], num_probes)
    target_digests = np.repeat(larger_idx, num_probes)
    num_candidates = np.maximum(num_filters[target_digests] - 1, 1)
    best_scores = np.zeros(len(probes))
    margins = np.sqrt(
        np.log(num_candidates / _CHANCE_MATCH_PROBABILITY) / (2 * bit_counts[probes])
    )
    for start, stop in iter_chunk_ranges(
        lengths_to_offsets(num_candidates), _PAIRS_AT_ONCE
    ):
        probe_idx = np.repeat(np.arange(start, stop), num_candidates[start:stop])
        positions = _concat_ranges(
            filter_offsets[target_digests[start:stop]], num_candidates[start:stop]
        )
        targets = (
            filters[positions]
            | filters[positions + (num_filters[target_digests[probe_idx]] > 1)]
        )
        expected_overlap = _count_set_bits(targets) / _FILTER_BITS
        cutoffs = expected_overlap + np.maximum(
            _OVERLAP_CUTOFF * (1 - expected_overlap), margins[probe_idx]
        )
        excess = (
            _count_set_bits(targets & filters[probes[probe_idx]])
            / bit_counts[probes[probe_idx]]
            - cutoffs
        )
        scores = np.divide(
            excess, 1 - cutoffs, out=np.zeros(len(probe_idx)), where=excess > 0
        )
        best_scores[start:stop] = np.maximum.reduceat(
            scores, lengths_to_offsets(num_candidates[start:stop])[:-1]
        )
    weighted_scores = np.bincount(
        np.repeat(pair_idx, num_probes), best_scores * bit_counts[probes], len(pair_idx)
    )
    return np.where(
        is_equal, 1.0, weighted_scores / np.minimum(left_bits, right_bits).clip(1)
    )


def compute_overlap(left: bytes, right: bytes) -> float:
    """Return the ``compute_overlaps`` score for a single pair of digests."""
    return float(compute_overlaps(pa.array([left]), pa.array([right]))[0])


def digest_similarity(left: Column | str, right: Column | str) -> Column:
    """Apply ``compute_overlaps`` to two digest columns. Null digests are treated as empty."""

    def compare(left_digests: pa.Array, others: pa.Array) -> pa.Array:
        return pa.array(
            compute_overlaps(left_digests.fill_null(b""), others.fill_null(b""))
        )

    return arrow_udf(compare, "DOUBLE")(left, right)


def digest_documents(docs: DataFrame, digester: Digester) -> DataFrame:
    """Return ``doc_id`` and ``digest`` for every row, without a shuffle. Identical texts have identical digests."""
    return select_id_and_text(docs).select(
        "doc_id", digester.digest("text").alias("digest")
    )
