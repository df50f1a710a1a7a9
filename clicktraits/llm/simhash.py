"""SimHash fingerprinting (Charikar, 2002) and near-duplicate grouping using anchor points (Afrati et al., 2014).

A covering code over all 64 bits would replicate each fingerprint tens of thousands of times. Instead, the bits are
split into segments such that the sum of (threshold + 1) exceeds the maximum Hamming distance, so any matching pair is
within the threshold of at least one segment. Each segment's anchors are the codewords of a Hamming code with covering
radius 1. A fingerprint is replicated to every anchor within radius + threshold; the nearest is its *home* anchor.
Two fingerprints within the threshold therefore reach each other's home anchor, where all 64 bits are compared.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, combinations
from operator import xor
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, spark_partition_id

from clicktraits.functions.sql import array_of, to_columns, listed
from clicktraits.llm.components import EDGE_SCHEMA, connected_components, contract_edges
from clicktraits.llm.documents import (
    project_with_barrier,
    select_key_and_text,
    select_key_and_row,
)
from clicktraits.operators.bloom import split_by_partners
from clicktraits.operators.joins import lookup_join
from clicktraits.operators.skew import HotKeys
from clicktraits.sources.scratch import materialize

BITS = 64
COVERING_RADIUS = 1

# Skewed anchors are detected by sampling one of this many hash buckets. This affects the plan, not the result.
_SAMPLING_INTERVAL = 32
_FINGERPRINTS_PER_TASK = 40_000


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return ``row_key``, ``fingerprint`` and ``copies``, the number of identical rows within a partition."""
    normalized_sql = f"translate(text, '{ascii_uppercase}\\t\\n\\u000B\\u000C\\r', '{ascii_lowercase}     ')"
    words_df = project_with_barrier(
        select_key_and_text(docs),
        ["row_key"],
        words=f"array_remove(split({normalized_sql}, ' '), '')",
    )
    positions_df = words_df.selectExpr(
        "*",
        f"explode(sequence(0, greatest(size(words) - {shingle_words}, 0))) AS place",
    )
    shingle_sql = f"concat_ws(' ', {listed(f'get(words, place + {offset})' for offset in range(shingle_words))})"
    hashes_df = positions_df.selectExpr(
        "row_key", "place", f"if(size(words) = 0, 0L, xxhash64({shingle_sql})) AS hash"
    )

    # Each sum packs two bit counters into one long. Summing a row's duplicates across partitions could overflow them.
    half = BITS // 2
    sum_exprs = [
        f"sum(shiftrightunsigned(hash, {bit}) & {1 << half | 1}L) AS ones_{bit}"
        for bit in range(half)
    ]
    grouped = hashes_df.groupBy("row_key", spark_partition_id())
    counts_df = grouped.agg(
        *to_columns("count(1) AS shingles", "count_if(place = 0) AS copies", *sum_exprs)
    )
    bit_count_exprs = (
        f"shiftright(ones_{bit % half}, {bit // half * half}) & {(1 << half) - 1}L"
        for bit in range(BITS)
    )
    bits_sql = f"transform({array_of(bit_count_exprs)}, (ones, bit) -> if(2 * ones > shingles, shiftleft(1L, bit), 0L))"
    return counts_df.selectExpr(
        "row_key",
        f"aggregate({bits_sql}, 0L, (a, b) -> a | b) AS fingerprint",
        "copies",
    )


@dataclass(frozen=True)
class Segment:
    """A contiguous bit range of a fingerprint, with a Hamming code lengthened by repeating parity-check columns."""

    first_bit: int
    width: int
    threshold: int

    @property
    def check_bits(self) -> int:
        return (self.width + 1).bit_length() - 1

    def check_column(self, bit: int) -> int:
        return bit % ((1 << self.check_bits) - 1) + 1

    def steps_to_anchors(self) -> list[list[int]]:
        """Return, per syndrome, the XOR masks that yield a codeword within radius + threshold, nearest first."""
        masks = [[] for _ in range(1 << self.check_bits)]
        for distance in range(COVERING_RADIUS + self.threshold + 1):
            for bits in combinations(range(self.width), distance):
                masks[reduce(xor, map(self.check_column, bits), 0)].append(
                    sum(1 << bit for bit in bits)
                )
        return masks

    def visits(self, fingerprint_col: str) -> str:
        """Build SQL for the segment's value, tagged with its bit offset, and the XOR masks that yield its anchors."""
        value_sql = f"(shiftrightunsigned({fingerprint_col}, {self.first_bit}) & {(1 << self.width) - 1}L)"
        parity_exprs = []
        for check_bit in range(self.check_bits):
            parity_mask = sum(
                1 << bit
                for bit in range(self.width)
                if self.check_column(bit) >> check_bit & 1
            )
            parity_exprs.append(
                f"bit_count({value_sql} & {parity_mask}L) % 2 * {1 << check_bit}"
            )
        mask_table_sql = array_of(
            array_of(f"{mask}L" for mask in masks) for masks in self.steps_to_anchors()
        )
        return f"struct({value_sql} | {self.first_bit << BITS // 2}L AS value, {mask_table_sql}[{' + '.join(parity_exprs)}] AS steps)"


def build_segments(count: int, max_distance: int) -> list[Segment]:
    """Build near-equal segments such that any pair within ``max_distance`` is within some segment's threshold."""
    if not 2 <= count <= BITS or not 0 <= max_distance < BITS:
        raise ValueError(
            f"segments must be 2 to {BITS}, and max_distance 0 to {BITS - 1}"
        )
    widths, distance_budgets = (
        [len(range(index, total, count)) for index in range(count)]
        for total in (BITS, max_distance + 1)
    )
    first_bits = list(accumulate(widths, initial=0))
    return [
        Segment(first_bits[index], widths[index], distance_budgets[index] - 1)
        for index in range(count)
        if distance_budgets[index]
    ]


def replicate_to_anchors(fingerprints: DataFrame, segments: list[Segment]) -> DataFrame:
    """Return one row per ``fingerprint`` and nearby ``anchor``; ``home`` flags the nearest anchor in each segment."""
    segments_sql = array_of(segment.visits("fingerprint") for segment in segments)
    values_df = fingerprints.selectExpr("fingerprint", f"inline({segments_sql})")
    masks_df = values_df.selectExpr(
        "fingerprint", "value", "posexplode(steps) AS (rank, step)"
    )
    return masks_df.selectExpr(
        "fingerprint", "value ^ step AS anchor", "rank = 0 AS home"
    )


def _assign_grid_cells(
    fingerprints: DataFrame, segments: list[Segment], cell_size: int
) -> DataFrame:
    """Assign replicas to cells, splitting anchors with over ``cell_size`` replicas into a host-by-guest grid.

    An anchor's hosts are the fingerprints for which it is the home anchor; its guests are all of its replicas.
    """
    sample_df = replicate_to_anchors(
        fingerprints.where(f"pmod(hash(fingerprint), {_SAMPLING_INTERVAL}) = 0"),
        segments,
    )
    size_template = "CAST(greatest(1, ceil({} * {} / {})) AS INT) AS {}"
    size_exprs = [
        size_template.format(
            "count_if(home)", _SAMPLING_INTERVAL, cell_size, "host_parts"
        )
    ]
    size_exprs.append(
        size_template.format("count(1)", _SAMPLING_INTERVAL, cell_size, "guest_parts")
    )
    skewed_anchors_df = materialize(
        sample_df.groupBy("anchor")
        .agg(*to_columns(*size_exprs))
        .where("guest_parts > 1")
    )

    hot_keys = HotKeys(
        fingerprints, ["anchor"], lambda df: replicate_to_anchors(df, segments)
    )
    replicas_df = lookup_join(
        replicate_to_anchors(fingerprints, segments),
        skewed_anchors_df,
        ["anchor"],
        ["fingerprint"],
        hot_keys,
    )
    replicas_df = replicas_df.fillna(1, ["host_parts", "guest_parts"])
    # Emit each replica as a guest down its grid column. Home replicas are also emitted as hosts across their grid row.
    exploded_df = replicas_df.selectExpr(
        "*", "explode(sequence(-host_parts, if(home, guest_parts, 0) - 1)) AS turn"
    )
    grid_row_sql, grid_column_sql = (
        f"int(pmod(xxhash64(fingerprint), {side}_parts))" for side in ("host", "guest")
    )
    cell_sql = f"if(turn >= 0, xxhash64(anchor, {grid_row_sql}, turn), xxhash64(anchor, -1 - turn, {grid_column_sql}))"
    return exploded_df.selectExpr(
        f"{cell_sql} AS cell", "turn >= 0 AS host", "fingerprint"
    )


def _iter_complete_cells(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the guests and hosts of each cell that has both. Input must be sorted by ``cell`` and ``host``."""

    def split_cells(
        cell_ids: np.ndarray, is_host: np.ndarray, fingerprints: np.ndarray
    ) -> Iterator[tuple]:
        host_starts = (
            np.flatnonzero(
                ~is_host[:-1] & is_host[1:] & (cell_ids[:-1] == cell_ids[1:])
            )
            + 1
        )
        starts, stops = (
            np.searchsorted(cell_ids, cell_ids[host_starts], side).tolist()
            for side in ("left", "right")
        )
        for start, host_start, stop in zip(
            starts, host_starts.tolist(), stops, strict=True
        ):
            yield fingerprints[start:host_start], fingerprints[host_start:stop]

    pending = [np.empty(0, dtype) for dtype in (np.int64, bool, np.uint64)]
    for batch in batches:
        columns = [
            np.append(buffered, np.asarray(batch[index]).view(buffered.dtype))
            for index, buffered in enumerate(pending)
        ]
        last_cell_start = np.searchsorted(columns[0], columns[0][-1])
        yield from split_cells(*(column[:last_cell_start] for column in columns))
        pending = [column[last_cell_start:] for column in columns]
    yield from split_cells(*pending)


def _find_close_pairs(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[np.ndarray]:
    for guests, hosts in _iter_complete_cells(batches):
        distances = np.bitwise_count(hosts[:, None] ^ guests)
        # Matching fingerprints are replicated to each other's home anchor, so one direction is enough.
        host_indices, guest_indices = np.nonzero(
            (distances <= max_distance) & (hosts[:, None] < guests)
        )
        if len(host_indices):
            yield np.stack([hosts[host_indices], guests[guest_indices]])


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, segments: int = 3, cell_size: int = 1024
) -> DataFrame:
    """Return edges with the same connected components as the graph of all pairs within ``max_distance``.

    ``fingerprints`` should already be materialized.
    """

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return contract_edges(_find_close_pairs(batches, max_distance))

    # A fingerprint takes eight bytes on disk but expands to dozens of rows, so size partitions by row count.
    repartitioned_df = fingerprints.repartition(
        1 + fingerprints.count() // _FINGERPRINTS_PER_TASK, "fingerprint"
    )
    cells_df = _assign_grid_cells(
        repartitioned_df, build_segments(segments, max_distance), cell_size
    )
    return (
        cells_df.repartition("cell")
        .sortWithinPartitions("cell", "host")
        .mapInArrow(find_partition_edges, EDGE_SCHEMA)
    )


def _with_component_roots(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    segments: int,
    cell_size: int,
) -> DataFrame:
    """Return the output of ``_compute_fingerprints`` plus ``root``, the component's representative fingerprint."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    fingerprints_df = materialize(_compute_fingerprints(docs, shingle_words))
    distinct_df = materialize(fingerprints_df.select("fingerprint").distinct())
    roots_df = connected_components(
        find_spanning_edges(distinct_df, max_distance, segments, cell_size)
    )
    joined_df = lookup_join(
        fingerprints_df,
        roots_df.toDF("fingerprint", "root"),
        ["fingerprint"],
        ["row_key"],
    )
    return materialize(joined_df.withColumn("root", coalesce("root", "fingerprint")))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    segments: int = 3,
    cell_size: int = 1024,
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id`` (its connected component's minimum id).

    Text is split on ASCII whitespace and A-Z is lowercased. A fingerprint bit is set if it is set in more than half of
    the shingles' XXH64 hashes, so ties give 0. A short text forms one shingle; null, empty or blank text has
    fingerprint 0 and is matched like any other. Fingerprints are deduplicated before the search, however often they
    repeat. Rows sharing an id are grouped independently by text. A group with only null ids has a null ``component_id``.

    ``segments`` and ``cell_size`` do not affect the result. At distance 4, three segments produce 32 replicas per
    fingerprint; two produce 188 but need 140 times fewer comparisons, which pays off from about a billion documents.
    """
    components_df = _with_component_roots(
        docs, shingle_words, max_distance, segments, cell_size
    )
    component_ids_df = materialize(
        components_df.groupBy("root").agg(expr("min(row_key.doc_id) AS component_id"))
    )
    labeled_df = lookup_join(components_df, component_ids_df, ["root"], ["row_key"])
    return _repeat_rows(labeled_df, "copies").select(
        "row_key.doc_id", "fingerprint", "component_id"
    )


def _repeat_rows(rows: DataFrame, count_col: str, step: int = 1 << 16) -> DataFrame:
    """Repeat each row by its value in ``count_col``, exploding in chunks of ``step`` to avoid one large array."""
    chunks_df = rows.selectExpr(
        "*", f"explode(sequence(1, {count_col}, {step})) AS _first"
    )
    return chunks_df.selectExpr(
        "*", f"explode(sequence(_first, least(_first + {step - 1}, {count_col})))"
    )


def _find_duplicate_keys(rows: DataFrame) -> DataFrame:
    """Return each ``row_key`` that is repeated or is not its component's representative.

    ``rows`` is the output of ``_with_component_roots``. ``stays`` is true if one row with that key should be kept.
    """
    representatives_df = rows.groupBy("root").agg(
        expr("min(struct(row_key.doc_id IS NULL, row_key)).row_key AS row_key")
    )
    combined_df = rows.selectExpr("row_key", "copies", "false AS stays").union(
        representatives_df.selectExpr("row_key", "0", "true")
    )
    totals_df = combined_df.groupBy("row_key").agg(
        *to_columns("sum(copies) AS copies", "bool_or(stays) AS stays")
    )
    return totals_df.where("copies > 1 OR NOT stays").drop("copies")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    segments: int = 3,
    cell_size: int = 1024,
    filter_words: int = 1 << 19,
) -> DataFrame:
    """Keep the first row of each ``near_duplicate_groups`` group, ordered by ``doc_id`` (nulls last), then text hash.

    A broadcast Bloom filter of at most ``filter_words`` rows lets unique documents skip the shuffle, so only the text
    of possible duplicates is shuffled. It does not affect the result; allow one filter word per eight dropped rows.
    """
    duplicate_keys_df = materialize(
        _find_duplicate_keys(
            _with_component_roots(
                docs, shingle_words, max_distance, segments, cell_size
            )
        )
    )
    candidates_df, unique_df = split_by_partners(
        select_key_and_row(docs), duplicate_keys_df, ["row_key"], filter_words
    )
    # Unlike a join, an aggregation combines identical rows map-side, which avoids hot keys.
    grouped = candidates_df.unionByName(
        duplicate_keys_df, allowMissingColumns=True
    ).groupBy("row_key")
    resolved_df = grouped.agg(
        *to_columns("first(row, true) AS row", "bool_or(stays) AS stays")
    )
    return (
        unique_df.select("row")
        .union(resolved_df.where("stays IS NOT FALSE").select("row"))
        .select("row.*")
    )
