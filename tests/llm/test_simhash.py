"""Check SimHash fingerprints, anchors and near-duplicate groups against brute-force references."""

import random
import re
from collections import Counter
from collections.abc import Iterable
from itertools import combinations, pairwise

import pytest
import xxhash

from clicktraits.llm import queries, simhash
from clicktraits.llm.components import connected_components
from clicktraits.sources.scratch import create_local_table
from tests.comparing import assert_rows_equal, rows_of, run_sql
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    Document,
    documents,
    generate_prose,
    expected_document_rows,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def find_component_roots(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_close_pairs(values: Iterable[int], max_distance: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def expected_groups(rows: list[Document]) -> list[tuple]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    distinct = {value for _, value in fingerprints}
    roots = find_component_roots(distinct, find_close_pairs(distinct, 4))
    doc_groups = [
        (doc_id, roots[value]) for doc_id, value in fingerprints if doc_id is not None
    ]
    min_id_by_group = {
        group: doc_id for doc_id, group in sorted(doc_groups, reverse=True)
    }
    return [
        (doc_id, value, min_id_by_group.get(roots[value]))
        for doc_id, value in fingerprints
    ]


def flip_random_bits(rng: random.Random, value: int, num_bits: int) -> int:
    return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))


@pytest.mark.parametrize(("width", "threshold"), [(7, 0), (7, 1), (9, 2)])
def test_replicates_to_every_codeword_within_radius_plus_threshold(
    spark, width, threshold
):
    fingerprints_df = spark.range(1 << width).selectExpr(
        "shiftleft(id, 3) AS fingerprint"
    )
    replicated_df = simhash.replicate_to_anchors(
        fingerprints_df, [simhash.Segment(3, width, threshold)]
    )
    actual = [
        (value >> 3, anchor % (1 << width), is_home)
        for value, anchor, is_home in rows_of(replicated_df)
    ]
    home_anchors = {value: anchor for value, anchor, is_home in actual if is_home}
    codewords = set(home_anchors.values())
    assert len(home_anchors) == 1 << width and len(codewords) == 1 << width - 3
    assert all(
        (value ^ anchor).bit_count() <= simhash.COVERING_RADIUS
        for value, anchor in home_anchors.items()
    )
    expected = [
        (value, cw)
        for value in home_anchors
        for cw in codewords
        if (value ^ cw).bit_count() <= 1 + threshold
    ]
    assert sorted(row[:2] for row in actual) == sorted(expected)


@pytest.mark.parametrize(
    ("segments", "distance"), [(3, 4), (2, 4), (5, 4), (3, 1), (4, 7)]
)
def test_connects_pairs_at_but_not_beyond_hamming_threshold(spark, segments, distance):
    rng = random.Random(segments)
    centres = [rng.getrandbits(64) for _ in range(400)]
    values = [
        *centres,
        *(
            flip_random_bits(rng, centre, distance + index % 4 // 3)
            for index, centre in enumerate(centres)
        ),
    ]
    values = [to_signed_int64(value) for value in values]
    df = create_local_table(spark, [(value,) for value in values], "fingerprint BIGINT")
    edges = rows_of(simhash.find_spanning_edges(df, distance, segments))
    assert set(map(frozenset, edges)) == set(
        map(frozenset, find_close_pairs(values, distance))
    )


def test_dense_cluster_is_split_into_cells_and_yields_few_edges(spark, both_plans):
    rng = random.Random(0)
    cluster = {
        to_signed_int64(flip_random_bits(rng, 2**63 + 12345, rng.randint(1, 5)))
        for _ in range(1500)
    }
    df = create_local_table(
        spark, [(value,) for value in cluster], "fingerprint BIGINT"
    )
    sizes = Counter(
        cell
        for cell, _, _ in rows_of(
            simhash._assign_grid_cells(df, simhash.build_segments(3, 4), 64)
        )
    )
    assert max(sizes.values()) < len(cluster) / 4

    edges = rows_of(simhash.find_spanning_edges(df, 4, cell_size=64))
    pairs = find_close_pairs(cluster, 4)
    assert (
        find_component_roots(cluster, edges) == find_component_roots(cluster, pairs)
        and len(edges) < len(pairs) / 5
    )


def test_connected_components_of_chain_star_and_cycle_graphs(
    spark, both_plans, monkeypatch
):
    monkeypatch.setattr("clicktraits.llm.components._LINKS_IN_MEMORY", 10)
    chain = random.Random(1).sample(range(-20, 20), 40)
    edges = [
        *pairwise(chain),
        *((500, leaf) for leaf in range(100, 200)),
        (901, 902),
        (902, 900),
        (900, 901),
        (7, 7),
    ]
    expected = find_component_roots({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        create_local_table(spark, edges + edges[:5], "a BIGINT, b BIGINT").repartition(
            8
        )
    )
    assert_rows_equal(
        actual, [(node, root) for node, root in expected.items() if node != root]
    )


def test_groups_edge_case_documents_and_near_duplicates(spark, both_plans):
    base = generate_prose(9, 3000)
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (101, base),
        (100, base.upper() + " tail"),
        *[(102, "head " + base)] * 45,
    ]
    expected = [
        (doc_id, to_signed_int64(value), group)
        for doc_id, value, group in expected_groups(rows)
    ]
    assert {group for doc_id, _, group in expected if doc_id in (100, 101, 102)} == {
        100
    }
    assert_rows_equal(simhash.near_duplicate_groups(documents(spark, rows)), expected)


def test_duplicate_rows_are_counted_per_partition(spark):
    duplicates_df = spark.range(0, 12, numPartitions=3).selectExpr(
        "1 AS doc_id", "'one text in every row' AS text"
    )
    counts = rows_of(
        simhash._compute_fingerprints(duplicates_df, 4).select("fingerprint", "copies")
    )
    assert counts == [(counts[0][0], 4)] * 3


def test_deduplication_keeps_one_full_row_per_group(spark):
    duplicates = [
        (7, generate_prose(1, 80)),
        (None, None),
        (12, ""),
        (13, " \t\n\x0b\x0c\r "),
    ]
    expected = [row for row in EDGE_CASE_DOCUMENTS if row not in duplicates]
    assert_rows_equal(
        simhash.drop_near_duplicates(documents(spark, EDGE_CASE_DOCUMENTS * 2)),
        expected_document_rows(expected),
    )


@pytest.mark.parametrize("filter_words", [1, 1 << 19])
def test_shuffles_only_duplicate_candidates_and_tolerates_saturated_filter(
    spark, monkeypatch, filter_words
):
    original_split = simhash.split_by_partners
    splits = []
    monkeypatch.setattr(
        simhash,
        "split_by_partners",
        lambda *args: splits.extend(original_split(*args)) or splits,
    )
    unique_rows = [(seed, generate_prose(seed, 30)) for seed in range(200)]
    duplicates = [(1000 + seed, text) for seed, text in unique_rows[:40]] + unique_rows[
        -1:
    ] * 3
    result = simhash.drop_near_duplicates(
        documents(spark, duplicates + unique_rows), filter_words=filter_words
    )
    assert_rows_equal(result, expected_document_rows(unique_rows))
    assert (
        splits[0].count() > 100
        if filter_words == 1
        else splits[0].count() == len(duplicates) + 1
    )


def test_empty_input_returns_no_groups(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, tiny_dir):
    expected = expected_groups(run_sql(tiny_dir, "SELECT doc_id, text FROM documents"))
    expected_hex = [
        (doc_id, f"{value:016x}", group) for doc_id, value, group in expected
    ]
    assert_rows_equal(queries.near_duplicate_components(spark, tiny_dir), expected_hex)


def test_query_returns_same_rows_with_two_segments(spark, tiny_dir):
    baseline_df = queries.near_duplicate_components(spark, tiny_dir)
    assert_rows_equal(
        queries.near_duplicate_components(spark, tiny_dir, segments=2), baseline_df
    )
