"""Tests for batch query outputs, and invariants of queries that have no reference SQL."""

import csv
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from clicktraits.operators.sketches import merge_distinct_sketches
from clicktraits.plans import (
    encodings,
    estimates,
    evaluation,
    folds,
    model_inputs,
    preparation,
    sequences,
)
from clicktraits.plans.click_data import ClickData
from clicktraits.plans.click_data_sql import VIEWS
from clicktraits.plans.profiles_sql import USER_PROFILE
from clicktraits.plans.sequences_sql import ID_SEQUENCES
from clicktraits.schema import EMBEDDING_CHANNELS, SEQUENCE_FEATURES
from clicktraits.session import session_options
from clicktraits.settings import EmbeddingSettings
from clicktraits.sources.tables import read_table
from tests.comparing import assert_rows_equal, rows_of, run_sql
from tests.large_tables import LARGE_TABLE_OPTIONS


def read_csv_rows(folder: Path) -> list[dict[str, str]]:
    return [
        row
        for part in sorted(folder.glob("part-*"))
        for row in csv.DictReader(part.read_text().splitlines())
    ]


def assert_close_counts(pairs: list[tuple[int, int]]) -> None:
    assert all(
        abs(estimate - exact) <= max(5, 0.2 * exact) for estimate, exact in pairs
    )
    assert sum(
        abs(estimate - exact) <= max(2, 0.05 * exact) for estimate, exact in pairs
    ) >= 0.99 * len(pairs)


def test_malformed_lines_are_quarantined_with_raw_text(spark, odd_dir, tmp_path):
    statuses = {
        (row[0], row[1]): row[2]
        for row in rows_of(preparation.load_click_csv(spark, odd_dir, str(tmp_path)))
    }
    lines = run_sql(odd_dir, "SELECT * FROM click_csv_lines")
    expected = [
        (*line, statuses[line[:2]])
        for line in lines
        if statuses.get(line[:2], "ok") != "ok"
    ]
    assert set(statuses.values()) == {"ok", "bad_header", "field_count", "not_integer"}
    assert_rows_equal(read_table(spark, str(tmp_path), "quarantined_lines"), expected)


def test_ordered_log_is_sorted_across_part_files(
    spark, tiny_dir, tmp_path, as_if_large
):
    preparation.time_ordered_log(spark, tiny_dir, str(tmp_path))
    parts = sorted((tmp_path / "ordered_log.parquet").glob("part-*"))
    ordinals = [
        ordinal
        for part in parts
        for ordinal in pq.read_table(part)["ordinal"].to_pylist()
    ]
    assert len(parts) > 1 and ordinals == list(range(len(ordinals)))


def test_dev_sample_includes_full_histories_and_referenced_ads(
    spark, small_dir, tmp_path
):
    report_df = preparation.dev_data_sample(spark, small_dir, str(tmp_path))
    sampled_ids = tuple(row[0] for row in rows_of(report_df))
    clicks_sql = f"SELECT * FROM click_log WHERE user_id IN {sampled_ids}"
    queries = {
        "users": f"SELECT * FROM users WHERE user_id IN {sampled_ids}",
        "click_log": clicks_sql,
        "ads": f"SELECT * FROM ads WHERE creative_id IN (SELECT creative_id FROM ({clicks_sql}))",
    }
    for table_name, query in queries.items():
        assert_rows_equal(
            read_table(spark, str(tmp_path), table_name), run_sql(small_dir, query)
        )
    counts_sql = f"""
        SELECT user_id, users.split, count(event_id), count(DISTINCT listed.creative_id)
        FROM users LEFT JOIN click_log USING (user_id)
        LEFT JOIN (SELECT DISTINCT creative_id FROM ads) listed USING (creative_id)
        WHERE user_id IN {sampled_ids} GROUP BY ALL"""
    assert_rows_equal(report_df, run_sql(small_dir, counts_sql))
    split_counts_sql = f"SELECT count(*), count(*) FILTER (user_id IN {sampled_ids}) FROM users GROUP BY split"
    for total, sample_size in run_sql(small_dir, split_counts_sql):
        assert abs(sample_size - total / 10) <= 1.5 * total**0.5 + 1


def test_only_users_with_valid_labels_get_a_validation_fold(spark, data_dir):
    rows = rows_of(folds.stratified_folds(spark, data_dir))
    valid_sql = "SELECT user_id, age - 1 FROM users WHERE split = 'train' AND age BETWEEN 1 AND 10 AND gender IN (1, 2)"
    assert_rows_equal([row[:2] for row in rows], run_sql(data_dir, valid_sql))
    assert all(is_dev == (fold == 0) for _, _, fold, is_dev in rows)


def test_target_encoding_does_not_leak_labels_within_fold(spark, tiny_dir):
    data = ClickData.load(spark, tiny_dir)
    relabelled_df = data.folded_users.selectExpr(
        "user_id", "fold", "IF(fold = 2, 9S, age) AS age", "gender"
    )
    before, after = (
        {
            row.user_id: (row.fold, row.ad_id_mean)
            for row in encodings.encode_users(data, users_df).collect()
        }
        for users_df in (data.folded_users, relabelled_df)
    )
    changed_folds = {
        fold
        for user, (fold, means) in before.items()
        if after[user][1] != pytest.approx(means)
    }
    assert changed_folds == {0, 1, 3, 4, 5}


def test_shuffled_copies_are_permutations_of_the_history(spark, data_dir):
    originals = {
        (feature, user): tokens
        for user, *token_lists in run_sql(data_dir, ID_SEQUENCES)
        for feature, tokens in zip(SEQUENCE_FEATURES, token_lists, strict=True)
        if tokens
    }
    copies = defaultdict(dict)
    for feature, user, copy_no, token_count, tokens in rows_of(
        sequences.shuffled_corpus(spark, data_dir)
    ):
        assert token_count == len(tokens) and Counter(tokens) == Counter(
            originals[feature, user]
        )
        copies[feature, user][copy_no] = tuple(tokens)
    assert copies.keys() == originals.keys()
    for key, permutations in copies.items():
        assert (
            permutations.keys() == {0, 1, 2} and list(permutations[0]) == originals[key]
        )
        assert len(set(permutations.values())) == 3 or len(set(permutations[0])) < 20


def test_shuffled_corpus_depends_on_seed_but_not_query_plan(spark, odd_dir):
    baseline = sorted(rows_of(sequences.shuffled_corpus(spark, odd_dir)))
    with session_options(
        spark, LARGE_TABLE_OPTIONS | {"spark.sql.shuffle.partitions": "3"}
    ):
        assert sorted(rows_of(sequences.shuffled_corpus(spark, odd_dir))) == baseline
    assert (
        sorted(
            rows_of(
                sequences.shuffled_corpus(spark, odd_dir, EmbeddingSettings(seed=1))
            )
        )
        != baseline
    )


def test_tokenization_matches_python_split(spark, odd_dir):
    docs = [
        (doc_id, (text or "").split())
        for doc_id, text in run_sql(odd_dir, "SELECT * FROM documents")
    ]
    assert_rows_equal(
        sequences.split_sequence_text(spark, odd_dir),
        [(doc_id, len(tokens), tokens[:128]) for doc_id, tokens in docs],
    )


def test_writes_vocabulary_with_consecutive_token_ids(spark, tiny_dir, tmp_path):
    model_inputs.token_id_matrix(spark, tiny_dir, str(tmp_path))
    token_ids = sorted(
        row.token_id
        for row in read_table(spark, str(tmp_path), "numbered_vocabulary").collect()
    )
    assert token_ids and token_ids == list(range(2, len(token_ids) + 2))


def test_exported_files_match_returned_rows(spark, tiny_dir, tmp_path):
    expected = defaultdict(list)
    for row in evaluation.export_best_predictions(
        spark, tiny_dir, str(tmp_path)
    ).collect():
        columns = {
            "user_id": row.user_id,
            "age": -1,
            "gender": -1,
            f"predict_{row.target}": row.predicted,
        }
        columns |= {
            f"{row.target}_{index}": probability
            for index, probability in enumerate(row.probabilities)
        }
        expected[
            f"submission_test_{row.target}_{row.fold_index}_{row.dev_accuracy:.5f}"
        ].append(list(columns.items()))
    assert {path.name for path in tmp_path.iterdir()} == set(expected)
    for name, rows in expected.items():
        written = [
            [(column, float(text)) for column, text in row.items()]
            for row in read_csv_rows(tmp_path / name)
        ]
        assert sorted(written) == sorted(rows)


def test_ensemble_submission_has_one_row_per_user(spark, tiny_dir, tmp_path):
    expected = defaultdict(dict)
    for row in evaluation.ensemble_fold_exports(
        spark, tiny_dir, str(tmp_path)
    ).collect():
        expected[str(row.user_id)][f"predicted_{row.target}"] = str(row.predicted)
    assert {
        row.pop("user_id"): row for row in read_csv_rows(tmp_path / "submission")
    } == expected


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact = {row[0]: row[1:8] for row in run_sql(data_dir, USER_PROFILE)}
    estimated = {
        row[0]: row[1:]
        for row in rows_of(estimates.approx_user_distincts(spark, data_dir))
    }
    assert {user: row[0] for user, row in estimated.items()} == {
        user: row[0] for user, row in exact.items()
    }
    assert all(estimated[user] == row for user, row in exact.items() if row[0] == -1)
    for column in range(1, 7):
        assert_close_counts(
            [(estimated[user][column], row[column]) for user, row in exact.items()]
        )


def test_approx_reach_is_within_tolerance(spark, data_dir):
    query = f"""{VIEWS}
        SELECT advertiser_id, week, count(*), count(DISTINCT user_id)
        FROM (SELECT *, unnest([0, CASE WHEN time >= 1 THEN ceil(time / 7)::INT ELSE -1 END]) AS week FROM log)
        GROUP BY ALL ORDER BY ALL"""
    exact = run_sql(data_dir, query)
    estimated = sorted(rows_of(estimates.approx_advertiser_reach(spark, data_dir)))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert_close_counts(
        [
            (actual[3], expected[3])
            for actual, expected in zip(estimated, exact, strict=True)
        ]
    )


def test_merged_reach_sketches_match_full_recompute(spark, tiny_dir):
    log_df = ClickData.load(spark, tiny_dir).log
    even_df, odd_df = (
        estimates.weekly_audiences(log_df.where(f"event_id % 2 = {parity}"))
        for parity in (0, 1)
    )
    merged_df = merge_distinct_sketches(
        even_df.union(odd_df), ["advertiser_id", "week"]
    )
    assert_rows_equal(
        estimates.reach_report(merged_df),
        estimates.reach_report(estimates.weekly_audiences(log_df)),
    )


def test_approx_medians_are_within_rank_tolerance(spark, data_dir):
    query = "SELECT creative_id, list(time), list(click_times) FROM click_log WHERE creative_id NOT NULL GROUP BY 1"
    values_by_creative = {
        creative: columns for creative, *columns in run_sql(data_dir, query)
    }
    rows = rows_of(estimates.approx_creative_medians(spark, data_dir))
    assert sorted(row[0] for row in rows) == sorted(values_by_creative)
    for creative, click_count, *medians in rows:
        for median, values in zip(medians, values_by_creative[creative], strict=True):
            non_null = [value for value in values if value is not None]
            assert click_count == len(values) and median in (non_null or [None])
            assert max(
                sum(v < median for v in non_null), sum(v > median for v in non_null)
            ) <= 0.51 * len(non_null)


def test_approx_frequent_tokens_finds_heavy_hitters(spark, data_dir):
    total = run_sql(data_dir, "SELECT count(*) FROM click_log")[0][0]
    exact = {
        (feature, token): count
        for feature in EMBEDDING_CHANNELS
        for token, count in run_sql(
            data_dir, f"{VIEWS} SELECT {feature}::VARCHAR, count(*) FROM log GROUP BY 1"
        )
    }
    rows = rows_of(estimates.approx_frequent_tokens(spark, data_dir))
    assert len({row[:2] for row in rows}) == len(rows)
    assert {key for key, count in exact.items() if count >= 0.01 * total} <= {
        row[:2] for row in rows
    }
    for feature, token, estimate, total_clicks in rows:
        assert (
            total_clicks == total
            and abs(estimate - exact[feature, token])
            <= 0.005 * total
            <= exact[feature, token]
        )
