"""Tests that token ids match the ``tokenizers`` library and round-trip through PFOR encoding and token files."""

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from clicktraits.llm import queries, tokenizing
from clicktraits.llm.batches import lengths_to_offsets
from clicktraits.llm.pfor import BLOCK_SIZE, decode_blocks, encode_blocks
from clicktraits.llm.token_files import TokenFile, read_token_files, write_token_files
from clicktraits.llm.tokenizing import Encoder, resolve_tokenizer_path
from clicktraits.session import session_options
from tests.comparing import assert_rows_equal, run_sql
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, generate_prose

FRAGMENTS = [
    *"aZ09.,'_<|>!Σİé日 \n\t\r\u00a0\u0301\u2003\x1c\x00",
    "'s",
    "'LL",
    "word",
    "  ",
    "\n\n",
    "<|endoftext|>",
]


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def encode_texts(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ((_, ids, offsets),) = encoder.encode([pa.record_batch({"text": texts})])
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(queries.FILE_TOKENIZER))


@pytest.fixture(
    scope="module", params=[queries.FILE_TOKENIZER, queries.PACKING_TOKENIZER]
)
def encoder_and_tokenizer(request) -> tuple[Encoder, Tokenizer]:
    reference = Tokenizer.from_file(resolve_tokenizer_path(request.param))
    return Encoder(reference.to_str(), 2), reference


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder_and_tokenizer, texts):
    encoder, reference = encoder_and_tokenizer
    assert encode_texts(encoder, texts) == [
        reference_token_ids(reference, text) for text in texts
    ]


def test_full_cache_does_not_change_token_ids(encoder_and_tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHED_WORDS", 10)
    encoder, reference = encoder_and_tokenizer
    for seed in range(3):
        assert encode_texts(encoder, [generate_prose(seed, 200)]) == [
            reference_token_ids(reference, generate_prose(seed, 200))
        ]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(tokenizer):
    prefix_tokenizer = Tokenizer.from_str(tokenizer.to_str())
    prefix_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    text = "First line.\nSecond, last"
    assert encode_texts(Encoder(prefix_tokenizer.to_str(), 2), [text, ""]) == [
        reference_token_ids(prefix_tokenizer, text),
        [2],
    ]


@pytest.mark.parametrize("percentile", [0.1, 50, 90, 100])
def test_blocks_round_trip_at_every_bit_width(percentile):
    rng = np.random.default_rng(0)
    blocks = np.array(
        [rng.integers(0, 2**width, BLOCK_SIZE) for width in [*range(33), *range(33)]],
        np.uint32,
    )
    blocks[33:, ::29] = rng.integers(0, 2**32, (33, 9))
    blocks[1] += 2**32 - 2
    data, sizes = encode_blocks(blocks.ravel(), percentile)
    offsets = lengths_to_offsets(sizes)[:-1]
    np.testing.assert_array_equal(decode_blocks(data, offsets), blocks.ravel())
    np.testing.assert_array_equal(
        decode_blocks(data, offsets[[40, 2]]), blocks[[40, 2]].ravel()
    )


def test_outliers_are_stored_as_exceptions_without_increasing_bit_width():
    values = (1_000_000 + np.arange(BLOCK_SIZE) % 8).astype(np.uint32)
    values[[5, 200]] += 2**18
    header_bytes = 7
    packed_bytes = 3 * BLOCK_SIZE // 8
    exception_bytes = 2 * (1 + 2)
    assert encode_blocks(values, 90)[1].tolist() == [
        header_bytes + packed_bytes + exception_bytes
    ]
    assert encode_blocks(np.full(BLOCK_SIZE, 77, np.uint32), 90)[1].tolist() == [
        header_bytes
    ]


def test_edge_case_documents_round_trip_in_doc_id_order(
    spark, tokenizer, tmp_path, as_if_large
):
    output_dir = str(tmp_path / "with space")
    write_token_files(
        documents(spark, EDGE_CASE_DOCUMENTS),
        output_dir,
        resolve_tokenizer_path(queries.FILE_TOKENIZER),
        2,
    )
    rows = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]
    expected = [
        (doc_id, reference_token_ids(tokenizer, text))
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(doc for doc, _ in EDGE_CASE_DOCUMENTS if doc is not None),
    ]
    assert [row.start for row in rows] == list(
        accumulate((len(ids) for _, ids in actual[:-1]), initial=0)
    )


def test_files_roll_over_when_full_and_support_random_access(
    spark, tokenizer, tmp_path
):
    rows = [(doc_id, generate_prose(doc_id, 400)) for doc_id in range(6)]
    options = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.execution.arrow.maxBytesPerBatch": "1",
    }
    with session_options(spark, options):
        path = resolve_tokenizer_path(queries.FILE_TOKENIZER)
        manifest = write_token_files(
            documents(spark, rows), str(tmp_path), path, 2, ids_per_file=1200
        ).collect()
    stream = [
        token for _, text in rows for token in reference_token_ids(tokenizer, text)
    ]
    assert len(manifest) == 3 and sum(entry.n_tokens for entry in manifest) == len(
        stream
    )
    for entry in manifest:
        with pa.OSFile(str(tmp_path / entry.file)) as source:
            assert source.size() == entry.n_bytes
            assert (
                TokenFile(source).ids(250, 700).tolist()
                == stream[entry.start + 250 : entry.start + 700]
            )
            assert TokenFile(source).ids(BLOCK_SIZE, BLOCK_SIZE).tolist() == []
            with pytest.raises(IndexError, match=f"{entry.n_tokens} ids"):
                TokenFile(source).ids(0, entry.n_tokens + 1)
    with pytest.raises(ValueError, match="not a complete"):
        TokenFile(pa.BufferReader(Path(tmp_path / manifest[0].file).read_bytes()[:-3]))
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), str(tmp_path), path, 2)


def test_empty_input_writes_no_files(spark, tmp_path):
    assert write_token_files(
        documents(spark, []),
        str(tmp_path),
        resolve_tokenizer_path(queries.FILE_TOKENIZER),
        2,
    ).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_query_returns_digest_for_every_document(spark, tokenizer, tiny_dir):
    expected, offset = [], 0
    for doc_id, text in run_sql(
        tiny_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id"
    ):
        ids = np.array(reference_token_ids(tokenizer, text), "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert_rows_equal(queries.token_file_digests(spark, tiny_dir), expected)
