"""Store a corpus as compressed token-id files that support random access.

File layout (little-endian)::

    blocks of ids (see ``pfor``), with the last block padded by repeating its final id
    byte offset of each block, plus the end offset of the last, i64
    per document: doc_id i64 | is_null u8 | n_tokens i64
    number of blocks i64 | number of documents i64 | "PFORIDS1"

The ``manifest`` table is written last. It lists each file and its starting token offset in the corpus.
"""

import struct
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from clicktraits.llm.batches import (
    from_byte_buffer,
    lengths_to_offsets,
    iter_chunk_ranges,
)
from clicktraits.llm.documents import select_id_and_text
from clicktraits.llm.pfor import BLOCK_SIZE, decode_blocks, encode_blocks
from clicktraits.llm.task_files import create_file, prepare_output_folder, open_file
from clicktraits.llm.tokenizing import EncodedBatch, broadcast_encoder
from clicktraits.operators.ordering import with_running_total
from clicktraits.sources import files
from clicktraits.sources.scratch import materialize
from clicktraits.sources.tables import read_table, write_table

MANIFEST = "manifest"

_MAGIC = b"PFORIDS1"
_FOOTER = "<qq8s"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<i8")])
_IDS_PER_READ = 1 << 19


class TokenFile:
    """Random-access reader for an open token file. Reads only the blocks that contain the requested ids."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        footer_offset = source.size() - struct.calcsize(_FOOTER)
        if (
            footer_offset < 0
            or source.read_at(len(_MAGIC), source.size() - len(_MAGIC)) != _MAGIC
        ):
            raise ValueError("not a complete token file")
        n_blocks, n_documents, _ = struct.unpack(
            _FOOTER, source.read_at(struct.calcsize(_FOOTER), footer_offset)
        )
        index_bytes = 8 * (n_blocks + 1)
        table_bytes = n_documents * _DOCUMENT_DTYPE.itemsize
        self.block_starts = np.frombuffer(
            source.read_at(index_bytes, footer_offset - table_bytes - index_bytes),
            "<i8",
        )
        self.documents = np.frombuffer(
            source.read_at(table_bytes, footer_offset - table_bytes), _DOCUMENT_DTYPE
        )
        self.n_tokens = int(self.documents["n_tokens"].sum())

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the ids at positions ``[start, stop)`` in this file. Padding in the last block is out of range."""
        if not 0 <= start <= stop <= self.n_tokens:
            raise IndexError(
                f"{start} to {stop} is not a range of the file's {self.n_tokens} ids"
            )
        if start == stop:
            return np.empty(0, np.uint32)
        first_block = start // BLOCK_SIZE
        bounds = self.block_starts[first_block : (stop - 1) // BLOCK_SIZE + 2]
        data = np.frombuffer(
            self._source.read_at(bounds[-1] - bounds[0], bounds[0]), np.uint8
        )
        return decode_blocks(data, bounds[:-1] - bounds[0])[
            start - first_block * BLOCK_SIZE : stop - first_block * BLOCK_SIZE
        ]


def _write_file(
    stream: pa.NativeFile,
    batches: Iterable[EncodedBatch],
    percentile: float,
    ids_per_file: int,
) -> dict:
    """Write batches until ``ids_per_file`` is reached, and return the document, token and byte counts."""
    block_sizes, document_tables = [], []
    pending, n_tokens = np.empty(0, np.uint32), 0

    def write_blocks(ids: np.ndarray) -> None:
        if len(ids):
            data, sizes = encode_blocks(ids, percentile)
            stream.write(data)
            block_sizes.append(sizes)

    for batch, ids, offsets in batches:
        columns = [
            batch["doc_id"].fill_null(0),
            batch["doc_id"].is_null(),
            np.diff(offsets),
        ]
        document_tables.append(
            np.rec.fromarrays(
                [np.asarray(column) for column in columns], dtype=_DOCUMENT_DTYPE
            )
        )
        pending = np.concatenate([pending, ids])
        full_blocks, pending = np.split(
            pending, [len(pending) // BLOCK_SIZE * BLOCK_SIZE]
        )
        write_blocks(full_blocks)
        n_tokens += len(ids)
        if n_tokens >= ids_per_file:
            break
    write_blocks(np.pad(pending, (0, -len(pending) % BLOCK_SIZE), "edge"))

    block_offsets = lengths_to_offsets(np.concatenate(block_sizes)).astype("<i8")
    documents = np.concatenate(document_tables)
    stream.write(
        block_offsets.tobytes()
        + documents.tobytes()
        + struct.pack(_FOOTER, len(block_offsets) - 1, len(documents), _MAGIC)
    )
    return {
        "n_documents": len(documents),
        "n_tokens": n_tokens,
        "n_bytes": stream.tell(),
    }


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    percentile: float = 90.0,
    ids_per_file: int = 1 << 26,
) -> DataFrame:
    """Write each document's token ids and ``end_id`` to a new ``folder`` by ascending ``doc_id``; return the manifest.

    Each task writes its own range of documents, so text is shuffled once and token ids are never shuffled. Null or
    empty text produces only ``end_id``. Documents are never split across files, regardless of length. Null ``doc_id``
    values sort first, ties are ordered by text hash, and duplicate rows are kept. Empty input gives an empty manifest.
    """
    if not 0 < percentile <= 100:
        raise ValueError("percentile must be above 0 and at most 100")
    output_uri = prepare_output_folder(docs.sparkSession, folder)
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path, end_id)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_batches = encoder.value.encode(batches)
        for file_index, first_batch in enumerate(encoded_batches):
            file_name = (
                f"part-{TaskContext.get().partitionId():07d}-{file_index:05d}.pfor"
            )
            with create_file(files.join(output_uri, file_name)) as stream:
                counts = _write_file(
                    stream,
                    chain([first_batch], encoded_batches),
                    percentile,
                    ids_per_file,
                )
            yield pa.RecordBatch.from_pylist([{"file": file_name, **counts}])

    sort_keys = ["doc_id", xxhash64("text")]
    sorted_df = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    file_stats_df = sorted_df.mapInArrow(
        write_partition,
        "file STRING, n_documents BIGINT, n_tokens BIGINT, n_bytes BIGINT",
    )
    totals_df = with_running_total(materialize(file_stats_df), "n_tokens", ["file"])
    manifest_df = totals_df.selectExpr(
        *file_stats_df.columns, "running_total - n_tokens AS start"
    )
    return write_table(manifest_df, folder, MANIFEST, overwrite=False)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (token offset), ``n_tokens`` and ``ids`` (little-endian u32 bytes)."""
    input_uri = files.to_uri(spark, folder)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(files.join(input_uri, entry["file"])) as stream:
                token_file = TokenFile(stream)
                offsets = lengths_to_offsets(token_file.documents["n_tokens"])
                for start, stop in iter_chunk_ranges(offsets, _IDS_PER_READ):
                    documents, bounds = (
                        token_file.documents[start:stop],
                        offsets[start : stop + 1],
                    )
                    columns = {
                        "doc_id": pa.array(
                            documents["doc_id"].copy(), mask=documents["is_null"].copy()
                        ),
                        "start": entry["start"] + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids": from_byte_buffer(
                            token_file.ids(bounds[0], bounds[-1]), bounds - bounds[0]
                        ),
                    }
                    yield pa.record_batch(columns)

    manifest_df = read_table(spark, folder, MANIFEST).select("file", "start")
    repartitioned_df = manifest_df.repartition(max(1, manifest_df.count()))
    return repartitioned_df.mapInArrow(
        read_files, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
    )
