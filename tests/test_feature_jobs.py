"""Tests for data preparation and feature extraction from raw files, including job restarts."""

import logging
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from clicktraits.jobs import features
from clicktraits.jobs.features import extract, write_features
from clicktraits.plans.click_data import ClickData
from clicktraits.plans.sequences_sql import ID_SEQUENCES
from tests.comparing import assert_rows_equal, rows_of, run_sql
from tests.odd_tables import ROBOT


class SimulatedFailure(Exception):
    pass


def stop():
    raise SimulatedFailure


def test_hot_key_sequences_are_complete_when_read_with_pyarrow(
    spark, odd_dir, tmp_path
):
    data = ClickData.load(spark, odd_dir)
    columns = (
        "id AS event_id",
        "-id DIV 2000 + 70 AS time",
        f"{ROBOT}L AS user_id",
        "id AS creative_id",
    )
    clicks_df = spark.range(130_000).selectExpr(*columns, "1L AS click_times")
    write_features(
        ClickData.of(click_log=clicks_df, ads=data.raw("ads"), users=data.raw("users")),
        str(tmp_path),
        ["dense"],
    )
    (row,) = pq.read_table(
        tmp_path / "user_features.parquet", filters=[("user_id", "=", ROBOT)]
    ).to_pylist()
    expected_ids = sorted(range(130_000), key=lambda event_id: -(event_id // 2000))
    assert row["user_id__size"] == 130_000 and row[
        "sequence_text_user_id_creative_id"
    ] == list(map(str, expected_ids))


def test_hot_key_threshold_does_not_affect_stored_rows(
    spark, odd_dir, tmp_path, both_plans
):
    stored = write_features(ClickData.load(spark, odd_dir), str(tmp_path), groups=[])
    assert_rows_equal(
        stored.table.drop("split", "age", "gender"), run_sql(odd_dir, ID_SEQUENCES)
    )
    assert stored.long_histories.isEmpty()
