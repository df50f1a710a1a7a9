"""Test that histories packed into arrays give the same results as exploded ones, without shuffling a row per token."""

import re

import numpy as np
import pytest

from clicktraits.jobs import examples, scoring
from clicktraits.jobs.features import write_features
from clicktraits.operators import blocks
from clicktraits.operators.embedding import Channels, with_pooled_embeddings
from clicktraits.operators.sequences import unnest
from clicktraits.plans.click_data import ClickData
from clicktraits.plans.model_inputs import load_pretrained_channels
from clicktraits.session import session_options
from clicktraits.settings import TrainingSettings
from clicktraits.sources.scratch import create_local_table
from tests.comparing import assert_rows_equal, rows_of
from tests.event_log import capture_event_log

FAST_TRAINING_SETTINGS = TrainingSettings(folds=3, epochs=1)


@pytest.fixture
def data(spark, tiny_dir):
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield ClickData.load(spark, tiny_dir)


def explodes_tokens(plans: list[str]) -> bool:
    return any(
        "Generate stack" in plan or "Generate posexplode" in plan for plan in plans
    )


def test_pooling_packed_histories_matches_exploded_histories(
    spark, both_plans, monkeypatch
):
    monkeypatch.setattr(blocks, "_VALUES_AT_ONCE", 1)
    vectors = [
        ("item", "1", [-1.5, None]),
        ("item", "2", [-4.0, -3.0]),
        ("kind", "1", [7.0, 0.5]),
    ]
    vectors = create_local_table(
        spark, vectors, "feature STRING, token STRING, vector ARRAY<FLOAT>"
    )
    channels = Channels.of_vectors(vectors, ["item", "kind"], 2)
    rows = [
        (1, [1, 2, 2], ["1", None, "01"]),
        (2, [1], ["2"]),
        (3, [], []),
        (4, None, None),
        (5, [None], ["1"]),
    ]
    rows += [
        (user_id, [user_id % 4, 2], ["1", str(user_id % 3)]) for user_id in range(6, 40)
    ]
    packed_df = create_local_table(
        spark, rows, "user INT, item ARRAY<BIGINT>, kind ARRAY<STRING>"
    )
    positions_df = unnest(
        packed_df, ["user"], {"item": "CAST(item AS ARRAY<STRING>)", "kind": "kind"}
    )
    expected = rows_of(
        with_pooled_embeddings(
            packed_df.select("user"), positions_df, "user", channels, count_unknown=True
        )
    )
    assert_rows_equal(
        with_pooled_embeddings(packed_df, None, "user", channels, count_unknown=True),
        expected,
    )
    assert_rows_equal(
        with_pooled_embeddings(
            packed_df.where("user = 4"), None, "user", channels, ["max"]
        ),
        [(4, [0.0] * 4)],
    )
    assert with_pooled_embeddings(packed_df.limit(0), None, "user", channels).isEmpty()


def test_pooled_examples_do_not_explode_tokens(spark, data, tmp_path):
    with capture_event_log(spark, tmp_path / "log") as log:
        examples.build_pooled_examples(
            data, load_pretrained_channels(data), FAST_TRAINING_SETTINGS
        )
    assert not explodes_tokens(log.plans)


def test_sequence_examples_do_not_explode_tokens(spark, data, tmp_path):
    with capture_event_log(spark, tmp_path / "log") as log:
        examples_df = examples.build_sequence_examples(
            data, load_pretrained_channels(data), FAST_TRAINING_SETTINGS
        ).stored
    assert not explodes_tokens(log.plans)
    lengths_df = data.history_lengths(data.users).selectExpr(
        "user_id", f"greatest(least(length, {FAST_TRAINING_SETTINGS.max_len}), 1)"
    )
    assert_rows_equal(
        examples_df.selectExpr("user_id", "size(matrix)"), rows_of(lengths_df)
    )


def test_examples_are_padded_after_sort_and_zstd_compressed(spark, data, tmp_path):
    with capture_event_log(spark, tmp_path / "log") as log:
        examples_df = examples.assemble(
            data, str(tmp_path), load_pretrained_channels(data, ["industry"])
        )
    (plan,) = (plan for plan in log.plans if "CoGroups" in plan)
    assert plan.index("array_repeat") < plan.index("\nSort")
    assert all(path.endswith(".zstd.parquet") for path in examples_df.inputFiles())


def test_hot_users_do_not_cause_a_second_shuffle_of_all_histories(
    spark, tiny_dir, as_if_large
):
    data = ClickData.load(spark, tiny_dir)
    plan = (
        data.profiles_and_beginnings(["industry"], 8)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert data.hot_users and not re.search(r"Exchange.*\n[ :+-]*Union", plan)


def test_head_examples_do_not_explode_tokens(spark, data, tmp_path):
    channels = load_pretrained_channels(data, ["ad_id", "industry"])
    with capture_event_log(spark, tmp_path / "log") as log:
        examples_df = scoring.build_head_examples(
            data, channels, FAST_TRAINING_SETTINGS
        )
    assert not explodes_tokens(log.plans)
    expected_df = with_pooled_embeddings(
        examples_df.select("user_id"),
        data.positions(channels.features),
        "user_id",
        channels,
        ["mean"],
    )
    assert_rows_equal(examples_df.select("user_id", "inputs"), rows_of(expected_df))


def test_user_summaries_keep_integer_ids_and_reuse_feature_files(data, tmp_path):
    stored_features = write_features(data, str(tmp_path), groups=["dense"])
    summaries_df = examples.build_user_summaries(stored_features, ["ad_id"], 5)
    assert sorted(summaries_df.inputFiles()) == sorted(
        stored_features.table.inputFiles()
    )
    assert_rows_equal(
        summaries_df.select("user_id", "ad_id"),
        rows_of(data.beginnings(["ad_id"], 5).select("user_id", "ad_id")),
    )
