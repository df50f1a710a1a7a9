"""Pack documents into training sequences using multiway differencing (Karmarkar and Karp, 1982)."""

import heapq
import math
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from clicktraits.llm.batches import from_byte_buffer, lengths_to_offsets, to_byte_buffer
from clicktraits.llm.documents import select_id_and_text
from clicktraits.llm.tokenizing import Encoder, broadcast_encoder

_PIECE_SCHEMA = "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, repeat BIGINT, ids BINARY"
_SEQUENCE_SCHEMA = (
    "sequence_id BIGINT, n_tokens BIGINT, ids BINARY, "
    "pieces ARRAY<STRUCT<doc_id: BIGINT, start: BIGINT, length: BIGINT, doc_tokens: BIGINT, offset: BIGINT>>"
)

Window = tuple[int, list[int]]


def karmarkar_karp_partition(sizes: Sequence[int], num_windows: int) -> list[Window]:
    """Partition items into at most ``num_windows`` balanced windows, each returned as (total size, item indices).

    Each item starts as its own partial partition. The two most imbalanced partitions are merged, pairing the largest
    windows of one with the smallest of the other, until only one remains. A partition is a heap of its non-empty
    windows, so merge cost scales with the smaller partition rather than with ``num_windows``.
    """
    queue = [
        (-size, index, size, [(size, [index])]) for index, size in enumerate(sizes)
    ]
    heapq.heapify(queue)
    while len(queue) > 1:
        (_, tiebreaker, max_total, target), (_, _, other_max_total, source) = (
            heapq.heappop(queue),
            heapq.heappop(queue),
        )
        if len(target) < len(source):
            target, source = source, target
        overlap = range(len(target) + len(source) - num_windows)
        ascending, descending = [heapq.heappop(target) for _ in overlap], [
            heapq.heappop(source) for _ in overlap
        ][::-1]
        merged = [
            (a + b, a_items + b_items)
            for (a, a_items), (b, b_items) in zip(ascending, descending, strict=True)
        ]
        for window in (*source, *merged):
            heapq.heappush(target, window)
        max_total = max(max_total, other_max_total, *(total for total, _ in merged))
        min_total = target[0][0] if len(target) == num_windows else 0
        heapq.heappush(queue, (min_total - max_total, tiebreaker, max_total, target))
    return queue[0][3] if queue else []


def pack_windows(sizes: Sequence[int], capacity: int) -> list[Window]:
    """Run ``karmarkar_karp_partition`` with the minimum window count, adding windows until none overflows."""
    if max(sizes, default=0) > capacity:
        raise ValueError(f"an item is larger than the capacity {capacity}")
    num_windows, overflow, windows = 0, sum(sizes), []
    while overflow:
        num_windows += math.ceil(overflow / capacity)
        windows = karmarkar_karp_partition(sizes, num_windows)
        overflow = sum(total - capacity for total, _ in windows if total > capacity)
    return windows


def _chunk_documents(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, capacity: int, id_type: type
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents into pieces of at most ``capacity`` ids. ``repeat`` numbers duplicate rows for salting."""
    occurrences = Counter()
    for batch, ids, offsets in encoder.encode(batches):
        salts = []
        for doc_id, doc_start, doc_end in zip(
            batch["doc_id"].to_pylist(), offsets[:-1], offsets[1:], strict=True
        ):
            occurrences[key := (doc_id, zlib.crc32(ids[doc_start:doc_end]))] += 1
            salts.append(occurrences[key])
        doc_tokens = np.diff(offsets)
        piece_counts = -(-doc_tokens // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
        starts = (
            np.arange(len(doc_indices)) - lengths_to_offsets(piece_counts)[doc_indices]
        ) * capacity
        bounds = np.append(offsets[doc_indices] + starts, len(ids))
        columns = {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": starts,
            "length": np.diff(bounds),
            "doc_tokens": doc_tokens[doc_indices],
            "repeat": np.array(salts, np.int64)[doc_indices],
            "ids": from_byte_buffer(ids.astype(id_type), bounds),
        }
        yield pa.record_batch(columns)


def _pack_pool(pool: pa.Table, capacity: int, id_type: type) -> pa.Table:
    pool = pool.sort_by(
        [(name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")]
    )
    windows = pack_windows(pool["length"].to_pylist(), capacity)
    packed = (
        pool.take([item for _, items in windows for item in sorted(items)])
        .combine_chunks()
        .to_batches()[0]
    )
    totals, counts = np.array(
        [(total, len(items)) for total, items in windows], np.int64
    ).T
    window_starts = lengths_to_offsets(totals)
    offsets = lengths_to_offsets(packed["length"].to_numpy())[:-1] - np.repeat(
        window_starts[:-1], counts
    )
    pieces = packed.select(["doc_id", "start", "length", "doc_tokens"]).append_column(
        "offset", pa.array(offsets)
    )
    columns = {
        "sequence_id": (pool["pool"][0].as_py() << 32) + np.arange(len(windows)),
        "n_tokens": totals,
        "ids": from_byte_buffer(
            to_byte_buffer(packed["ids"])[0].view(id_type).astype("<u4"), window_starts
        ),
        "pieces": pa.ListArray.from_arrays(
            lengths_to_offsets(counts).astype(np.int32), pieces.to_struct_array()
        ),
    }
    return pa.table(columns)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = 4096,
    pool_pieces: int = 2048,
) -> DataFrame:
    """Pack documents into unpadded sequences of at most ``capacity`` tokens, returning one row per sequence.

    The columns are a unique ``sequence_id``, ``n_tokens``, ``ids`` as little-endian u32 bytes, and ``pieces``. Each
    piece has a token range (``start``, ``length``), a document (``doc_id``, ``doc_tokens``) and a sequence ``offset``.

    Every document ends with ``eos_id``; null or empty text yields only that token. A document is split only if it
    exceeds ``capacity``. Pieces are hash-partitioned into independently packed pools of about ``pool_pieces``, so long
    documents and duplicate rows, which are all kept, are distributed across pools. Ties are broken by ``doc_id``.
    """
    if capacity < 1 or pool_pieces < 1:
        raise ValueError("capacity and pool_pieces must be positive")
    texts = select_id_and_text(docs)
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path, eos_id)
    id_type = np.uint16 if encoder.value.largest_id < 1 << 16 else np.uint32

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _chunk_documents(batches, encoder.value, capacity, id_type)

    def pack(pool: pa.Table) -> pa.Table:
        return _pack_pool(pool, capacity, id_type)

    # Each token covers at least one byte, so byte length gives an upper bound without tokenizing.
    max_pieces = (
        texts.agg(expr(f"sum(1 + octet_length(text) DIV {capacity})")).first()[0] or 1
    )
    pool_expr = f"pmod(xxhash64(doc_id, start, repeat, ids), {math.ceil(max_pieces / pool_pieces)}) AS pool"
    return (
        texts.mapInArrow(chunk_batches, _PIECE_SCHEMA)
        .selectExpr("*", pool_expr)
        .groupBy("pool")
        .applyInArrow(pack, _SEQUENCE_SCHEMA)
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode the output of ``pack_documents`` into one row per piece, with its ``ids`` and their CRC-32."""
    pieces_expr = "transform(pieces, piece -> (piece, substring(ids, 4 * piece.offset + 1, 4 * piece.length)))"
    pieces = sequences.selectExpr(
        "sequence_id", f"inline({pieces_expr}) AS (piece, ids)"
    )
    metadata_columns = ["piece.doc_tokens", "sequence_id", "piece.offset"]
    return pieces.selectExpr(
        "piece.doc_id",
        "piece.start",
        "piece.length",
        "crc32(ids) AS ids_crc32",
        *metadata_columns,
        "ids",
    )
