"""Exact counts of all frequent phrases using a single sort (Berberich and Bedathur, 2013).

Each word starts an n-gram made of that word and the next few words in its text segment. Sorting makes n-grams with a
common prefix adjacent, so a single pass counts phrases of every length. An n-gram is encoded as a *key*: its language
and its words, each followed by a space.

Shuffling one row per n-gram would cost many times the payload size. Each batch of text is therefore sorted map-side,
and adjacent n-grams are shuffled together in *packs*, which are merged within each range partition.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktraits.llm.batches import (
    SLICE_BYTES,
    from_byte_buffer,
    lengths_to_offsets,
    to_byte_buffer,
    slice_batches,
)
from clicktraits.llm.documents import TEXT
from clicktraits.operators.sizing import partition_count, repartition_small_scan
from clicktraits.sources.scratch import materialize

LANG = "make_valid_utf8(coalesce(CAST(lang AS STRING), 'und'))"

# Byte lookup tables for delimiters. Every segment delimiter also ends a word.
_IS_SEGMENT_DELIMITER = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
_IS_WORD_DELIMITER = _IS_SEGMENT_DELIMITER | np.isin(np.arange(256), list(b" \t"))

_TEXT_BYTES_PER_RANGE = 4 << 20
_MAX_RANGES = 100_000
SAMPLES_PER_RANGE = 20

# Any byte string is a valid range bound, so bounds are truncated to keep the list small.
_BOUND_BYTES = 100

# A merge buffers at most one unfinished pack per text batch. Packs are sized so those total this many n-grams.
_OPEN_RUNS = 1_000_000
_MERGED_BYTES = 32 << 20
_COUNTED_RUNS = 100_000

_PACK_SCHEMA = "range INT, first BINARY, keys BINARY, counts BINARY"


def _concat_words(
    words: pa.Array, indices: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Concatenate the ``words`` selected by the first ``lengths`` entries of each row of ``indices``."""
    data, offsets = to_byte_buffer(
        words.take(indices[np.arange(indices.shape[1]) < lengths[:, None]])
    )
    return from_byte_buffer(data, offsets[lengths_to_offsets(lengths)])


def _build_ngram_keys(texts: pa.Array, langs: pa.Array, longest: int) -> pa.Array:
    """Build a key of up to ``longest`` words at each word position. Each text must end with a segment delimiter."""
    data, offsets = to_byte_buffer(pc.ascii_lower(texts))
    word_mask = ~_IS_WORD_DELIMITER[data]
    starts, ends = np.flatnonzero(np.diff(word_mask, prepend=False)).reshape(-1, 2).T
    segment_ids = np.searchsorted(np.flatnonzero(_IS_SEGMENT_DELIMITER[data]), starts)
    word_idx = np.arange(len(starts))
    lengths = np.minimum(
        np.cumsum(np.bincount(segment_ids))[segment_ids] - word_idx, longest
    )

    delimited = data.copy()
    delimited[ends], word_mask[ends] = ord(" "), True
    words = pa.concat_arrays(
        [
            from_byte_buffer(
                delimited[word_mask], lengths_to_offsets(ends + 1 - starts)
            ),
            langs.cast(pa.binary()),
        ]
    )
    lang_idx = len(starts) + np.searchsorted(offsets, starts, "right") - 1
    return _concat_words(
        words,
        np.column_stack([lang_idx, word_idx[:, None] + np.arange(longest)]),
        lengths + 1,
    )


def compute_range_bounds(sample: DataFrame, num_ranges: int) -> np.ndarray:
    """Return sorted bounds that split a ``sample`` of binary keys into at most ``num_ranges`` equal-sized ranges."""
    keys = sample.selectExpr(f"substring(key, 1, {_BOUND_BYTES})").toArrow()[0].sort()
    return keys.take(
        np.arange(1, num_ranges if len(keys) else 1) * len(keys) // num_ranges
    ).to_numpy()


def _pack_ngram_counts(
    ngrams: pa.Array, bounds: np.ndarray, size: int
) -> pa.RecordBatch:
    """Count and sort distinct ``ngrams``, then group them into packs of at most ``size``, each within one range."""
    keys, counts = (
        pa.RecordBatch.from_struct_array(ngrams.value_counts())
        .sort_by("values")
        .columns
    )
    split_points = np.searchsorted(keys.to_numpy(zero_copy_only=False), bounds)
    offsets = np.unique(np.r_[0 : len(keys) : size, split_points, len(keys)])
    return pa.record_batch(
        {
            "range": np.searchsorted(split_points, offsets[:-1], "right").astype(
                np.int32
            ),
            "first": keys.take(offsets[:-1]),
            "keys": pc.binary_join(
                pa.ListArray.from_arrays(offsets.astype(np.int32), keys), b"\n"
            ),
            "counts": from_byte_buffer(counts.to_numpy(), offsets),
        }
    )


def _merge_sorted_packs(packs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge ``packs`` into sorted batches of n-grams.

    Packs arrive sorted by their first key, so all keys up to the latest first key are safe to emit.
    """
    buffer = pa.table(
        {"key": pa.array([], pa.binary()), "count": pa.array([], pa.int64())}
    )
    for batch in slice_batches(packs, "keys", _MERGED_BYTES):
        keys = pc.split_pattern(batch["keys"], b"\n").flatten()
        counts = to_byte_buffer(batch["counts"])[0].view(np.int64)
        buffer = (
            pa.concat_tables([buffer, pa.table({"key": keys, "count": counts})])
            .combine_chunks()
            .sort_by("key")
        )
        num_ready = pc.sum(pc.less_equal(buffer["key"], batch["first"][-1])).as_py()
        yield from buffer[:num_ready].to_batches(_COUNTED_RUNS)
        buffer = buffer[num_ready:]
    yield from filter(len, buffer.to_batches(_COUNTED_RUNS))


def _count_prefixes(
    ngrams: pa.RecordBatch, longest: int, min_count: int
) -> Iterator[pa.RecordBatch]:
    """Count the prefixes of sorted ``ngrams``, including the empty prefix of each language.

    Prefixes below ``min_count`` are dropped, except at batch boundaries, where their counts may be partial.
    """
    (data, offsets), counts = to_byte_buffer(ngrams["key"]), ngrams["count"].to_numpy()
    word_offsets = np.concatenate([[0], np.flatnonzero(data == ord(" ")) + 1])
    words = from_byte_buffer(data, word_offsets)
    key_offsets = np.searchsorted(word_offsets, offsets)
    lengths = np.diff(key_offsets)
    same_prefix_rows = np.arange(1, len(counts))
    for pos in range(longest + 1):
        rows = same_prefix_rows[
            np.minimum(lengths[same_prefix_rows], lengths[same_prefix_rows - 1]) > pos
        ]
        same_word = pc.equal(
            words.take(key_offsets[rows] + pos), words.take(key_offsets[rows - 1] + pos)
        )
        same_prefix_rows = rows[same_word.to_numpy(zero_copy_only=False)]
        starts = np.delete(np.arange(len(counts)), same_prefix_rows)
        totals = np.add.reduceat(counts, starts)
        mask = totals >= min_count
        mask[[0, -1]] = True
        mask &= lengths[starts] > pos
        indices = key_offsets[starts[mask], None] + np.arange(pos + 1)
        yield pa.record_batch(
            {
                "key": _concat_words(words, indices, np.full(len(indices), pos + 1)),
                "count": totals[mask],
            }
        )


def count_phrases(docs: DataFrame, longest: int, min_count: int) -> DataFrame:
    """Return ``lang``, ``words`` and ``count`` for phrases of up to ``longest`` words seen at least ``min_count`` times.

    ASCII letters are lowercased. Text is split into segments on punctuation and line breaks, then into words on
    spaces and tabs. Overlapping occurrences and duplicate rows are all counted. The empty phrase holds the total
    word count of its language, and a null ``lang`` becomes "und".

    Identical n-grams are aggregated map-side, and range partitioning spreads even the most frequent word across many
    tasks. Range bounds come from a sample of the texts and do not affect the counts.
    """
    texts = docs.selectExpr(
        f"url_encode({LANG}) || ' ' AS lang", f"{TEXT} || '.' AS text"
    )
    total_bytes = texts.selectExpr("coalesce(sum(octet_length(text)), 1)").first()[0]
    num_ranges = min(
        max(partition_count(texts), math.ceil(total_bytes / _TEXT_BYTES_PER_RANGE)),
        _MAX_RANGES,
    )
    fraction = min(0.01 + _TEXT_BYTES_PER_RANGE / total_bytes, 1.0)
    pack_size = math.ceil(_OPEN_RUNS / math.ceil(total_bytes / SLICE_BYTES))

    def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            ngrams = _build_ngram_keys(batch["text"], batch["lang"], longest)
            batch_bytes = batch["text"].nbytes
            rng = np.random.default_rng(batch_bytes)
            num_samples = rng.poisson(
                SAMPLES_PER_RANGE * num_ranges * batch_bytes / (fraction * total_bytes)
            )
            yield pa.record_batch(
                {"key": ngrams.take(rng.permutation(len(ngrams))[:num_samples])}
            )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            yield _pack_ngram_counts(
                _build_ngram_keys(batch["text"], batch["lang"], longest),
                bounds,
                pack_size,
            )

    def count_partition(packs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ngrams in _merge_sorted_packs(packs):
            yield pa.concat_batches(list(_count_prefixes(ngrams, longest, min_count)))

    bounds = compute_range_bounds(
        texts.sample(fraction, seed=0).mapInArrow(sample_keys, "key BINARY"), num_ranges
    )
    sorted_packs = (
        repartition_small_scan(texts)
        .mapInArrow(pack_partition, _PACK_SCHEMA)
        .repartitionById(num_ranges, "range")
        .sortWithinPartitions("first")
    )
    partial_counts = sorted_packs.mapInArrow(
        count_partition, "key BINARY, count BIGINT"
    )
    totals = (
        partial_counts.groupBy("key")
        .agg(F.sum("count").alias("count"))
        .where(f"count >= {min_count}")
    )
    key_parts = totals.selectExpr("split(string(key), ' ') AS parts", "count")
    return materialize(
        key_parts.selectExpr(
            "url_decode(parts[0]) AS lang",
            "slice(parts, 2, size(parts) - 2) AS words",
            "count",
        )
    )
