"""Test feature selection against a brute-force reference, and digest similarity for related and unrelated texts."""

import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from clicktraits.llm import digests
from clicktraits.llm.digests import (
    Digester,
    digest_documents,
    compute_entropy_classes,
    digest_similarity,
    compute_overlap,
    compute_overlaps,
)
from tests.comparing import assert_rows_equal, rows_of
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, generate_prose


@pytest.fixture(scope="module")
def digester(spark) -> Digester:
    return Digester.fit(documents(spark, EDGE_CASE_DOCUMENTS))


@pytest.fixture
def compare(digester):
    return lambda left, right: compute_overlap(
        *digester.digest_all(pa.array([left, right])).to_pylist()
    )


@pytest.mark.parametrize("window", [8, 32, 64, 256])
def test_rolling_entropy_matches_per_window_entropy(window):
    data = bytes(300) + generate_prose(0, 100).encode() + bytes(range(256)) * 2
    histograms = (
        Counter(data[start : start + window]).values()
        for start in range(len(data) - window + 1)
    )
    expected = [
        -1000 * sum(n / window * math.log(n / window, window) for n in counts)
        for counts in histograms
    ]
    np.testing.assert_allclose(
        compute_entropy_classes(np.frombuffer(data, np.uint8), window),
        expected,
        atol=1.01,
    )


def test_popular_positions_meet_vote_threshold():
    ranks = np.random.default_rng(0).integers(0, 40, 3000)
    votes = Counter(
        start + ranks[start : start + 24].argmin() for start in range(len(ranks) - 23)
    )
    assert digests._find_popular_positions(ranks, 24, 6).tolist() == sorted(
        pos for pos, count in votes.items() if count >= 6
    )


def test_rarer_entropy_classes_rank_first(digester):
    counts = np.zeros(digests.ENTROPY_CLASSES, int)
    for _, text in EDGE_CASE_DOCUMENTS:
        if text:
            np.add.at(
                counts,
                compute_entropy_classes(
                    np.frombuffer(text.encode().ljust(32, b"\0"), np.uint8), 32
                ),
                1,
            )
    assert counts[np.argsort(digester.ranks)].tolist() == sorted(counts)


def test_digest_is_independent_of_other_rows(spark, digester):
    expected = [
        (doc_id, digester.digest_all(pa.array([text or ""]))[0].as_py())
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert_rows_equal(
        digest_documents(documents(spark, EDGE_CASE_DOCUMENTS), digester), expected
    )
    assert [bool(digest) for _, digest in expected] == [
        bool(text) for _, text in EDGE_CASE_DOCUMENTS
    ]
    bloom_filters = np.frombuffer(dict(expected)[15], np.uint8).reshape(
        -1, digests.FILTER_BYTES
    )
    assert len(bloom_filters) > 20
    assert (
        np.bitwise_count(bloom_filters).sum(axis=1).max()
        <= digests.FEATURES_PER_FILTER * digests.BITS_PER_FEATURE
    )


@pytest.mark.parametrize("words", [150, 20_000])
def test_similarity_increases_with_shared_content(compare, words):
    text = generate_prose(1, words)
    other = generate_prose(2, words)
    prefix_lengths = [len(text) * quarters // 4 for quarters in (3, 2)]
    three_quarters_score, half_score = (
        compare(text, other[length:] + text[:length]) for length in prefix_lengths
    )
    assert (
        compare(text, text)
        == 1
        > three_quarters_score
        > half_score
        > 0.05
        > compare(text, other)
    )
    assert (
        compare(text, other + text + generate_prose(3, words))
        == compare(other + text + generate_prose(3, words), text)
        > 0.8
    )


def reference_windows(
    data: bytes, width: int, ranks: tuple[int, ...]
) -> list[tuple[int, int]]:
    """Return the entropy rank and hash of each sliding window."""
    data, windows = data.ljust(width, b"\0"), []
    for window in (
        data[start : start + width] for start in range(len(data) - width + 1)
    ):
        hash_value = 0
        for offset in range(0, width, 8):
            hash_value = (
                hash_value + int.from_bytes(window[offset : offset + 8], "little") + 1
            ) % 2**64
            for shift, factor in (
                (30, 0xBF58476D1CE4E5B9),
                (27, 0x94D049BB133111EB),
                (31, 1),
            ):
                hash_value = (hash_value ^ hash_value >> shift) * factor % 2**64
        windows.append(
            (
                ranks[
                    compute_entropy_classes(np.frombuffer(window, np.uint8), width)[0]
                ],
                hash_value,
            )
        )
    return windows


def reference_filters(text: str, digester: Digester) -> list[set[int]]:
    if not text:
        return []
    wide_windows = reference_windows(text.encode(), 32, digester.ranks)
    voting_ranges = (
        range(max(start, 0), min(start + 32, len(wide_windows)))
        for start in range(-31, len(wide_windows))
    )
    votes = Counter(
        min(positions, key=lambda pos: wide_windows[pos][0])
        for positions in voting_ranges
    )
    features = list(
        dict.fromkeys(wide_windows[pos][1] for pos in sorted(votes) if votes[pos] >= 8)
    )
    narrow_windows = (
        sorted(set(reference_windows(text.encode(), 8, digester.narrow_ranks)))
        if len(features) < 16
        else []
    )
    features += [hash_value for _, hash_value in narrow_windows[: 16 - len(features)]]
    filters = [set() for _ in range(math.ceil(len(features) / 160))]
    for index, hash_value in enumerate(features):
        filters[index * len(filters) // len(features)] |= {
            (hash_value >> 11 * part) % 2048 for part in range(5)
        }
    return filters


def filters_to_digest(filters: list[set[int]]) -> bytes:
    return b"".join(
        sum(1 << 2047 - bit for bit in bits).to_bytes(256) for bits in filters
    )


def reference_overlap(left: list[set[int]], right: list[set[int]]) -> float:
    if left == right or not left or not right:
        return float(left == right)
    smaller, larger = sorted(
        (left, right),
        key=lambda filters: (sum(map(len, filters)), filters_to_digest(filters)),
    )
    targets = [first | second for first, second in pairwise(larger)] or larger

    def score(bits: set[int], target: set[int]) -> float:
        fill_ratio = len(target) / 2048
        cutoff = max(
            0.3 + 0.7 * fill_ratio,
            fill_ratio + math.sqrt(math.log(1000 * len(targets)) / 2 / len(bits)),
        )
        containment = len(bits & target) / len(bits)
        return (containment - cutoff) / (1 - cutoff) if containment > cutoff else 0

    return sum(
        len(bits) * max(score(bits, target) for target in targets) for bits in smaller
    ) / sum(map(len, smaller))


def test_digests_and_overlaps_match_python_reference(digester, monkeypatch):
    monkeypatch.setattr(digests, "_PAIRS_AT_ONCE", 5)
    long_text = generate_prose(1, 2500)
    texts = [
        "",
        "x",
        "añ🙂b" * 9,
        "z" * 500,
        long_text,
        long_text[3000:] + generate_prose(2, 300),
        generate_prose(3, 400),
    ]
    texts += [long_text[:length] for length in (9, 20, 32, 33, 64, 150, 400)]
    expected = [reference_filters(text, digester) for text in texts]
    actual = digester.digest_all(pa.array(texts))
    assert (
        actual.to_pylist() == list(map(filters_to_digest, expected))
        and max(map(len, expected)) > 2
    )
    left_indices, right_indices = np.divmod(np.arange(len(texts) ** 2), len(texts))
    expected_scores = [
        reference_overlap(left, right) for left in expected for right in expected
    ]
    np.testing.assert_allclose(
        compute_overlaps(actual.take(left_indices), actual.take(right_indices)),
        expected_scores,
    )


def test_short_texts_do_not_match_unrelated_long_text(digester):
    short_digests = digester.digest_all(
        pa.array(
            [generate_prose(seed, 40)[: 1 + seed % 200] for seed in range(10, 510)]
        )
    )
    long_digest = digester.digest_all(pa.array([generate_prose(1, 20_000)]))
    assert (
        compute_overlaps(
            short_digests, long_digest.take([0] * len(short_digests))
        ).max()
        < 0.05
    )


def test_most_short_texts_are_more_similar_to_edited_copy_than_unrelated_text(compare):
    texts = [generate_prose(seed, 20)[: 16 + seed % 49] for seed in range(200)]
    triplets = [
        (text, text[: len(text) * 3 // 4] + other[: len(text) // 4], other)
        for text, other in pairwise(texts)
    ]
    assert (
        np.mean(
            [
                compare(text, edited) > compare(text, other)
                for text, edited, other in triplets
            ]
        )
        > 0.9
    )


def test_digest_covers_suffix_of_long_text(compare):
    assert (
        compare(
            generate_prose(1, 20_000) + " " + generate_prose(2, 200),
            generate_prose(2, 200),
        )
        > 0.8
    )


def test_empty_and_null_texts_match_only_each_other(spark, digester):
    digest = digester.digest("text")
    scores_df = documents(spark, [(1, None), (2, ""), (3, "x")]).select(
        "doc_id",
        digest_similarity(digest, lit(None).cast("binary")),
        digest_similarity(digest, digest),
    )
    assert sorted(rows_of(scores_df)) == [(1, 1, 1), (2, 1, 1), (3, 0, 1)]


def test_empty_input_produces_no_digests(spark):
    empty_df = documents(spark, [])
    assert digest_documents(empty_df, Digester.fit(empty_df)).isEmpty()
