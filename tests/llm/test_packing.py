"""Test multiway Karmarkar-Karp partitioning against a reference, and packed sequences against tokenized documents."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clicktraits.llm import queries
from clicktraits.llm.packing import (
    karmarkar_karp_partition,
    pack_windows,
    pack_documents,
)
from clicktraits.llm.tokenizing import resolve_tokenizer_path
from tests.comparing import run_sql
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, generate_prose


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def pack(docs_df, **options):
    return pack_documents(
        docs_df, resolve_tokenizer_path(queries.PACKING_TOKENIZER), 2, **options
    )


def reference_partition_totals(sizes: list[int], num_bins: int) -> list[int]:
    tuples = [[0] * (num_bins - 1) + [size] for size in sizes]
    while len(tuples) > 1:
        tuples.sort(key=lambda totals: totals[-1] - totals[0])
        tuples.append(
            sorted(
                a + b for a, b in zip(tuples.pop(), reversed(tuples.pop()), strict=True)
            )
        )
    return [total for total in tuples[0] if total]


def test_two_way_karmarkar_karp_matches_known_result():
    assert sorted(
        total for total, _ in karmarkar_karp_partition([8, 7, 6, 5, 4], 2)
    ) == [14, 16]


@pytest.mark.parametrize("count", [1, 3, 8, 50])
def test_karmarkar_karp_matches_reference(count):
    sizes = random.Random(count).sample(range(1, 10**9), 40)
    assert sorted(
        total for total, _ in karmarkar_karp_partition(sizes, count)
    ) == reference_partition_totals(sizes, count)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_each_item_is_packed_once_within_capacity(sizes):
    windows = pack_windows(sizes, 20)
    assert sorted(item for _, items in windows for item in items) == list(
        range(len(sizes))
    )
    assert all(
        total == sum(sizes[item] for item in items) <= 20 for total, items in windows
    )


def test_window_count_increases_until_all_items_fit():
    assert (
        len(pack_windows([5, 5, 5, 5], 10)) == 2 and len(pack_windows([6] * 5, 10)) == 5
    )
    with pytest.raises(ValueError, match="larger than"):
        pack_windows([11], 10)


def test_each_token_of_edge_case_documents_is_packed_exactly_once(spark, ids_of):
    sequences = pack(
        documents(spark, EDGE_CASE_DOCUMENTS), capacity=100, pool_pieces=300
    ).collect()
    actual = Counter()
    for sequence in sequences:
        token_ids, offset = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for piece in sequence.pieces:
            assert piece.offset == offset
            offset += piece.length
            actual[
                piece.doc_id,
                piece.doc_tokens,
                piece.start,
                tuple(token_ids[piece.offset : offset]),
            ] += 1
        assert offset == sequence.n_tokens == len(token_ids) <= 100
    tokenized = [(doc_id, ids_of(text)) for doc_id, text in EDGE_CASE_DOCUMENTS]
    assert actual == Counter(
        (doc_id, len(token_ids), start, tuple(token_ids[start : start + 100]))
        for doc_id, token_ids in tokenized
        for start in range(0, len(token_ids), 100)
    )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)


def test_duplicate_rows_are_distributed_across_pools(spark):
    sequences = pack(documents(spark, [(1, "same")] * 400), pool_pieces=50).collect()
    pieces_per_pool = Counter(
        sequence.sequence_id >> 32 for sequence in sequences for _ in sequence.pieces
    )
    assert pieces_per_pool.total() == 400 and max(pieces_per_pool.values()) < 100


def test_packing_is_independent_of_input_partitioning(spark):
    docs_df = documents(
        spark,
        [(doc_id, generate_prose(doc_id, 5 + doc_id % 3)) for doc_id in range(60)],
    )
    first, second = (
        sorted(pack(df, capacity=64, pool_pieces=25).collect())
        for df in (docs_df, docs_df.repartition(5))
    )
    assert first == second


def test_empty_input_produces_no_sequences(spark):
    assert pack(documents(spark, [])).isEmpty()


def test_packed_pieces_covers_all_documents_with_low_padding(spark, ids_of, small_dir):
    pieces = queries.packed_pieces(spark, small_dir).toPandas()
    texts = run_sql(small_dir, "SELECT doc_id, text FROM documents")
    tokens = {doc_id: np.array(ids_of(text), "<u4") for doc_id, text in texts}
    assert pieces.groupby("doc_id")["length"].sum().to_dict() == {
        doc_id: len(ids) for doc_id, ids in tokens.items()
    }
    for piece in pieces.itertuples():
        assert piece.ids_crc32 == zlib.crc32(
            tokens[piece.doc_id][piece.start : piece.start + piece.length]
        )
    sequence_lengths = pieces.groupby("sequence_id")["length"].sum()
    assert sequence_lengths.max() <= 4096 and sequence_lengths.mean() > 0.97 * 4096
