"""Test the generic operators against plain Python references, on both the regular and the hot-key paths."""

import math
import random
import statistics
from collections import Counter, defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clicktraits.operators import embedding
from clicktraits.operators.aggregates import AGGREGATES, aggregate
from clicktraits.operators.embedding import (
    Channels,
    build_embedding_matrices,
    with_pooled_embeddings,
)
from clicktraits.operators.folds import (
    sample_keys,
    assign_stratified_folds,
    train_dev_split,
)
from clicktraits.operators.joins import attach_features, lookup_join
from clicktraits.operators.ordering import (
    first_n_per_key,
    first_per_key,
    ordinal_scope,
    with_ordinal,
    with_position,
)
from clicktraits.operators.scaling import standardize
from clicktraits.operators.sequences import sequence_segments, collect_full_sequences
from clicktraits.operators.skew import HotKeys
from clicktraits.plans.click_data import ClickData
from clicktraits.schema import TABLE_SCHEMAS
from clicktraits.sources.scratch import create_local_table
from tests.comparing import assert_rows_equal, rows_of

VECTOR_SCHEMA = "feature STRING, token STRING, vector ARRAY<FLOAT>"


@pytest.fixture(scope="module")
def facts() -> list[tuple]:
    """Return ``(id, key, day, value)`` rows skewed towards key 0, the null key and day 3. Key 98 has only null values."""
    rng = random.Random(1)
    rows = [
        (
            rng.choice([0, 0, None, rng.randrange(1, 30)]),
            rng.choice([3, rng.randrange(9)]),
            rng.choice([None, 1, rng.randrange(200)]),
        )
        for _ in range(600)
    ]
    rows += [(98, 1, None)] * 50 + [(99, 1, 7)]
    return [
        (row_id, *row)
        for row_id, row in zip(rng.sample(range(10**6), len(rows)), rows, strict=True)
    ]


@pytest.fixture
def table(spark, facts):
    return create_local_table(
        spark, facts, "id BIGINT, key BIGINT, day BIGINT, value BIGINT"
    )


def histories(facts: list[tuple]) -> dict[int | None, list[tuple]]:
    rows_by_key = defaultdict(list)
    for row in sorted(facts, key=lambda row: (row[2], row[0])):
        rows_by_key[row[1]].append(row)
    return rows_by_key


def reference_aggregates(values: list) -> tuple:
    valid_values = [
        value for value in values if value is not None and not math.isnan(value)
    ]
    results = {
        "size": len(values),
        "count": len(valid_values),
        "mean": statistics.fmean(valid_values) if valid_values else None,
        "max": max(valid_values, default=None),
        "min": min(valid_values, default=None),
        "sum": sum(valid_values),
        "std": statistics.stdev(valid_values) if len(valid_values) > 1 else None,
        "unique": len(set(valid_values)),
        "median": statistics.median(valid_values) if valid_values else None,
    }
    return tuple(results[agg] for agg in AGGREGATES)


def test_hot_keys_are_detected_and_split(table, as_if_large):
    regular_df, hot_df = HotKeys(table, ["key"]).split(table)
    assert {row.key for row in hot_df.collect()} == {0, None, 98}
    assert regular_df.count() + hot_df.count() == table.count()


def test_hot_keys_beyond_inline_limit_are_still_split(
    table, facts, as_if_large, monkeypatch
):
    monkeypatch.setattr("clicktraits.operators.skew._NAMED_KEYS", 1)
    regular_df, hot_df = HotKeys(table, ["key"]).split(table)
    assert {row.key for row in hot_df.collect()} == {0, None, 98}
    assert_rows_equal(regular_df.union(hot_df), facts)
    values_by_key = {
        key: [row[3] for row in rows]
        for key, rows in histories(facts).items()
        if key is not None
    }
    expected = [
        (key, *reference_aggregates(values_by_key[key])) for key in values_by_key
    ]
    assert_rows_equal(
        aggregate(table, ["key"], [("value", agg) for agg in AGGREGATES]), expected
    )


def test_small_table_has_no_hot_keys(table):
    assert HotKeys(table, ["key"]).split(table) == (table, None)


@pytest.mark.parametrize("keys", [["key"], ["key", "day"]])
def test_all_aggregates_match_reference(table, facts, both_plans, keys):
    groups = defaultdict(list)
    for _, key, day, value in facts:
        if key is not None:
            groups[(key, day)[: len(keys)]].append(value)
    result_df = aggregate(table, keys, [("value", agg) for agg in AGGREGATES])
    assert result_df.columns == [
        *keys,
        *(f"{'_'.join(keys)}_value_{agg}" for agg in AGGREGATES),
    ]
    assert_rows_equal(
        result_df,
        [(*key, *reference_aggregates(values)) for key, values in groups.items()],
    )


def test_aggregates_skip_nan(spark):
    values = [1.0, float("nan"), None, 4.0]
    df = create_local_table(
        spark, [(1, value) for value in values], "key INT, value DOUBLE"
    )
    assert_rows_equal(
        aggregate(df, ["key"], [("value", agg) for agg in AGGREGATES]),
        [(1, *reference_aggregates(values))],
    )


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(st.lists(st.integers(-5, 5), min_size=40, max_size=61))
def test_hot_key_median_matches_reference(spark, as_if_large, values):
    df = create_local_table(
        spark, [(1, value) for value in values], "key INT, value INT"
    )
    assert_rows_equal(
        aggregate(df, ["key"], [("value", "median")]), [(1, statistics.median(values))]
    )


def test_unknown_aggregate_raises_before_accessing_dataframe():
    with pytest.raises(ValueError, match="mode.*median"):
        aggregate(None, ["key"], [("value", "mode")])


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, table, both_plans, how):
    lookup_df = create_local_table(
        spark, [(key, f"key {key}") for key in range(0, 40, 2)], "key INT, name STRING"
    )
    assert_rows_equal(
        lookup_join(table, lookup_df, ["key"], ["id"], how=how),
        table.join(lookup_df, "key", how),
    )


def test_lookup_join_distributes_hot_key_across_partitions(spark, table, as_if_large):
    lookup_df = create_local_table(spark, [(0, "hot")], "key BIGINT, name STRING")
    joined_df = lookup_join(table, lookup_df, ["key"], ["id"]).selectExpr(
        "key", "spark_partition_id()"
    )
    partition_sizes = Counter(
        partition_id for key, partition_id in rows_of(joined_df) if key == 0
    )
    assert max(partition_sizes.values()) < partition_sizes.total() / 2


def test_lookup_join_distributes_hot_keys_beyond_inline_limit(
    spark, table, as_if_large, monkeypatch
):
    monkeypatch.setattr("clicktraits.operators.skew._NAMED_KEYS", 1)
    lookup_df = create_local_table(
        spark, [(0, "hot"), (98, "less hot"), (99, "cold")], "key BIGINT, name STRING"
    )
    joined_df = lookup_join(table, lookup_df, ["key"], ["id"])
    hot_keys = HotKeys(table, ["key"])
    assert_rows_equal(joined_df, table.join(lookup_df, "key", "left"))
    for df in (hot_keys.with_parts(table, ["id"]), joined_df):
        key_partitions = rows_of(df.selectExpr("key", "spark_partition_id()"))
        for hot_key in (0, None, 98):
            partition_sizes = Counter(
                partition_id for key, partition_id in key_partitions if key == hot_key
            )
            assert max(partition_sizes.values()) < partition_sizes.total() / 2


def test_attach_features_overwrites_existing_columns(table):
    sizes_df = aggregate(table, ["key"], [("", "size")])
    first_df = attach_features(table, sizes_df, ["key"], ["id"])
    second_df = attach_features(
        first_df.selectExpr("* EXCEPT (key__size)", "'stale' AS key__size"),
        sizes_df,
        ["key"],
        ["id"],
    )
    assert second_df.columns == first_df.columns == [*table.columns, "key__size"]
    assert_rows_equal(second_df, first_df)


def test_first_per_key_returns_entire_first_row(table, facts):
    result_df = first_per_key(table, ["key"], ["day", "id"], rows_seen="count(1)")
    expected = [
        (key, rows[0][2], rows[0][0], rows[0][3], len(rows))
        for key, rows in histories(facts).items()
    ]
    assert_rows_equal(result_df, expected)


def test_first_n_per_key_returns_earliest_rows(table, facts, both_plans):
    expected = [
        (*row, pos)
        for rows in histories(facts).values()
        for pos, row in enumerate(rows[:4])
    ]
    assert_rows_equal(first_n_per_key(table, ["key"], ["day", "id"], 4), expected)


def test_with_position_adds_position_and_group_size(table, facts, both_plans):
    expected = [
        (*row, pos, len(rows))
        for rows in histories(facts).values()
        for pos, row in enumerate(rows)
    ]
    assert_rows_equal(with_position(table, ["key"], ["day", "id"]), expected)


@pytest.mark.parametrize("partitions", [1, 7])
def test_ordinals_have_no_gaps(table, facts, as_if_large, partitions):
    ranked = enumerate(sorted(facts, key=lambda row: (-row[2], row[0])))
    assert_rows_equal(
        with_ordinal(table.repartition(partitions), ["-day", "id"], "rank"),
        [(*row, i) for i, row in ranked],
    )


def test_ordinals_are_stable_after_full_cache_eviction(spark, as_if_large):
    df = spark.range(0, 50_000, 1, 4).selectExpr("id * 7919 % 50000 AS key")
    with ordinal_scope(df, ["key"], "rank") as ranked_df:
        cached_rdds = list(spark.sparkContext._jsc.getPersistentRDDs().values())
        for rdd in cached_rdds:
            rdd.unpersist(True)
        assert cached_rdds and ranked_df.selectExpr(
            "count(1)", "count_if(rank = key)"
        ).first() == (50_000, 50_000)


def test_sequences_stay_aligned_with_null_values(table, facts, both_plans):
    expected = [
        (key, [row[0] for row in rows], [row[3] for row in rows])
        for key, rows in histories(facts).items()
    ]
    assert_rows_equal(
        collect_full_sequences(table, ["key"], ["id", "value"], ["day", "id"]), expected
    )


def test_sequence_exceeding_row_size_limit_fails_fast(table, as_if_large, monkeypatch):
    monkeypatch.setattr("clicktraits.operators.sequences.MOST_VALUES_IN_A_ROW", 100)
    with pytest.raises(ValueError, match="sequence_segments"):
        collect_full_sequences(table, ["key"], ["id"], ["id"])


@pytest.mark.parametrize("named_keys", [1, 100])
def test_dropped_events_do_not_count_towards_row_size_limit(
    spark, as_if_large, monkeypatch, named_keys
):
    monkeypatch.setattr("clicktraits.operators.sequences.MOST_VALUES_IN_A_ROW", 100)
    monkeypatch.setattr("clicktraits.operators.skew._NAMED_KEYS", named_keys)
    clicks = [
        (event_id, 1, user_id, 5, 1, "train", 1)
        for event_id, user_id in enumerate([None] * 300 + [77] * 200 + [1])
    ]
    data = ClickData.of(
        click_log=create_local_table(spark, clicks, TABLE_SCHEMAS["click_log"]),
        users=create_local_table(
            spark, [(1, 1, 1, "train", 1)], TABLE_SCHEMAS["users"]
        ),
    )
    events_df = data.events(["creative_id"])
    assert_rows_equal(
        collect_full_sequences(
            events_df, ["user_id"], ["creative_id"], ["event_id"], data.hot_users
        ),
        [(1, [5])],
    )


def test_sequence_segments_splits_histories_in_order(table, facts, both_plans):
    expected = [
        (key, start // 5, [row[0] for row in rows[start : start + 5]])
        for key, rows in histories(facts).items()
        for start in range(0, len(rows), 5)
    ]
    assert_rows_equal(
        sequence_segments(table, ["key"], ["id"], ["day", "id"], 5), expected
    )


def test_standardize_uses_population_stddev(spark):
    df = create_local_table(
        spark,
        [(1, -3, 0.1), (2, -1, 0.1), (3, -1, 0.1), (4, -3, 0.1)],
        "id INT, x INT, same DOUBLE",
    )
    assert_rows_equal(
        standardize(df, ["x", "same"]), [(1, -1, 0), (2, 1, 0), (3, 1, 0), (4, -1, 0)]
    )


def test_stratified_folds_are_balanced_seeded_and_complete(table):
    def get_folds_by_id(df, seed):
        return {
            row.id: row.cv_fold
            for row in assign_stratified_folds(df, "id", "day", 20, seed).collect()
        }

    folds_df = assign_stratified_folds(table, "id", "day", 20, 2020)
    rows = folds_df.collect()
    for day in [None, *range(9)]:
        fold_sizes = Counter(row.cv_fold for row in rows if day in (None, row.day))
        assert (
            max(fold_sizes[fold] for fold in range(20))
            - min(fold_sizes[fold] for fold in range(20))
            <= 1
        )
    assert (
        get_folds_by_id(table.repartition(5), 2020)
        == {row.id: row.cv_fold for row in rows}
        != get_folds_by_id(table, 1)
    )

    train_ids, dev_ids = (
        {row.id for row in split_df.collect()}
        for split_df in train_dev_split(folds_df, 3)
    )
    assert dev_ids and not train_ids & dev_ids and len(train_ids | dev_ids) == len(rows)


def test_key_sampling_depends_only_on_key(spark):
    small_sample, large_sample = (
        {row.id for row in sample_keys(spark.range(n), "id", 0.1, 2020).collect()}
        for n in (2000, 10_000)
    )
    assert small_sample == {key for key in large_sample if key < 2000}
    assert abs(len(large_sample) - 1000) < 150


@pytest.mark.parametrize("width", [2, 20, 32])
def test_pooling_counts_unknown_tokens_as_zeros_and_ignores_padding(spark, width):
    vector = [float(-1 - dim) for dim in range(width)]
    vectors_df = create_local_table(
        spark, [("item", "10", vector), ("other", "11", [9.0])], VECTOR_SCHEMA
    )
    positions_df = create_local_table(
        spark,
        [(1, 0, 11), (1, 1, 10), (1, 2, 10), (2, 0, 10)],
        "user INT, pos INT, item INT",
    )
    users_df = create_local_table(spark, [(1,), (2,), (3,)], "user INT")
    channels = Channels.of_vectors(vectors_df, ["item"], width)
    zeros = [0.0] * width
    assert_rows_equal(
        with_pooled_embeddings(users_df, positions_df, "user", channels),
        [
            (1, [2 * value / 3 for value in vector], zeros),
            (2, vector, vector),
            (3, zeros, zeros),
        ],
    )
    assert_rows_equal(
        build_embedding_matrices(positions_df, "user", channels),
        [(1, [zeros, vector, vector]), (2, [vector])],
    )


def test_channels_support_different_embedding_dimensions(spark):
    wide_vector = [float(dim) for dim in range(20)]
    vectors_df = create_local_table(
        spark, [("item", "1", wide_vector), ("kind", "1", [-2.0])], VECTOR_SCHEMA
    )
    positions_df = create_local_table(
        spark, [(1, 0, 1, 2), (1, 1, 2, 1)], "user INT, pos INT, item INT, kind INT"
    )
    channels = Channels.of_vectors(vectors_df, ["kind", "item"], [1, 20])
    assert_rows_equal(
        build_embedding_matrices(positions_df, "user", channels),
        [(1, [[0, *wide_vector], [-2] + [0] * 20])],
    )
    pooled_df = with_pooled_embeddings(
        positions_df.select("user").distinct(), positions_df, "user", channels
    )
    assert_rows_equal(
        pooled_df, [(1, [-1, *(value / 2 for value in wide_vector)], [0, *wide_vector])]
    )


def test_batched_pooling_of_wide_vectors_preserves_all_rows(
    spark, as_if_large, monkeypatch
):
    vector = [float(dim) for dim in range(17)]
    zeros = [0.0] * 17
    positions_df = create_local_table(
        spark, [(1, 5), (1, 6), (2, 5), (9, 5)], "user INT, item INT"
    )
    users_df = create_local_table(spark, [(1,), (2,), (2,), (3,), (None,)], "user INT")
    channels = Channels.of_vectors(
        create_local_table(spark, [("item", "5", vector)], VECTOR_SCHEMA), ["item"], 17
    )
    monkeypatch.setattr(embedding, "_VALUES_PER_WAVE", 2 * 17)
    pooled_df = embedding.materialize_pooled_embeddings(
        users_df, positions_df, "user", channels, ["mean"]
    )
    assert_rows_equal(
        pooled_df,
        [
            (1, [value / 2 for value in vector]),
            (2, vector),
            (2, vector),
            (3, zeros),
            (None, zeros),
        ],
    )
    assert len({path.rpartition("/")[0] for path in pooled_df.inputFiles()}) == 2


def test_embedding_dimension_mismatch_raises(spark):
    vectors_df = create_local_table(spark, [("item", "1", [1.0, 2.0])], VECTOR_SCHEMA)
    with pytest.raises(ValueError, match="has 2 values, not 3"):
        Channels.of_vectors(vectors_df, ["item"], 3)
