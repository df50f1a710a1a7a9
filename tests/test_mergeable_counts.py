"""Tests that merged bitmaps and weekly summaries exactly match aggregates over the raw clicks."""

import random

import pytest

from clicktraits.cli import main
from clicktraits.jobs import weekly
from clicktraits.jobs.weekly_sql import PROFILE_SNAPSHOTS
from clicktraits.operators.aggregates import aggregate
from clicktraits.operators.bitmaps import (
    unpivot_columns,
    bitmap_cardinalities,
    merge_bitmaps,
    to_bitmaps,
)
from clicktraits.plans.click_data import ClickData
from clicktraits.plans.profiles_sql import USER_PROFILE
from clicktraits.sources import files
from clicktraits.sources.scratch import create_local_table
from clicktraits.sources.tables import read_table, write_table
from tests.comparing import assert_matches_sql, assert_rows_equal, rows_of
from tests.odd_tables import ROBOT

BOUNDARY_VALUES = [
    None,
    -(2**63),
    -65,
    -64,
    -1,
    0,
    1,
    63,
    64,
    127,
    10**18 - 1,
    10**18 - 65,
    2**63 - 1,
]


def test_hot_key_distinct_counts_are_exact_without_expand(spark, as_if_large):
    rng = random.Random(0)
    rows = [
        (key, rng.choice(BOUNDARY_VALUES), rng.randrange(-200, 200), None)
        for key in [1] * 400 + [2] * 90 + [3] * 5
    ]
    df = create_local_table(
        spark, rows, "key INT, wide BIGINT, narrow SMALLINT, absent INT"
    ).repartition(4)
    counts_df = aggregate(df, ["key"], [(name, "unique") for name in df.columns[1:]])
    plan = counts_df._jdf.queryExecution().executedPlan().toString()
    assert "bit_or" in plan and "Expand" not in plan
    columns_by_key = {
        key: list(zip(*(row[1:] for row in rows if row[0] == key))) for key in (1, 2, 3)
    }
    assert_rows_equal(
        counts_df,
        [
            (key, *(len(set(values) - {None}) for values in columns))
            for key, columns in columns_by_key.items()
        ],
    )


def test_merging_overlapping_bitmaps_deduplicates_values(spark):
    def build_bitmaps(start, stop):
        values_df = unpivot_columns(
            spark.range(start, stop).selectExpr("1 AS key", "id"), ["key"], ["id"]
        )
        return merge_bitmaps(to_bitmaps(values_df, ["key"]), ["key"])

    assert build_bitmaps(-6400, 6400).count() == 200
    assert_rows_equal(
        bitmap_cardinalities(
            build_bitmaps(-700, 300).union(build_bitmaps(100, 999)), ["key"], ["ids"]
        ),
        [(1, 1699)],
    )


def test_merged_delivery_summaries_match_full_recompute(spark, odd_dir, as_if_large):
    data = ClickData.load(spark, odd_dir)
    early_df, late_df = (
        weekly.summarize_weeks(data.where(click_log=f"delivery {op} 8"))
        for op in ("<=", ">")
    )
    assert early_df.where(f"user_id = {ROBOT} AND week = 1").count() > 1
    assert_matches_sql(
        weekly.build_cumulative_snapshots(early_df.union(late_df)),
        odd_dir,
        PROFILE_SNAPSHOTS,
    )


@pytest.mark.parametrize(("first", "last"), [(-1, 12), (2, 11)])
def test_week_range_profiles_match_profiles_from_raw_clicks(
    spark, odd_dir, tmp_path, as_if_large, first, last
):
    weekly.weekly_profile_snapshots(spark, odd_dir, str(tmp_path))
    main(f"week-profiles --folder {tmp_path} --first {first} --last {last}".split())
    from_clause = f"FROM click_log WHERE coalesce(time, -1) BETWEEN {7 * first - 6} AND {7 * last})"
    expected_sql = (
        USER_PROFILE.replace("FROM click_log)", from_clause)
        + " WHERE user_id__size > 0"
    )
    assert_matches_sql(
        read_table(spark, str(tmp_path), f"profiles_of_weeks_{first}_to_{last}"),
        odd_dir,
        expected_sql,
    )


def test_appending_deliveries_is_idempotent_and_preserves_existing_files(
    spark, odd_dir, tmp_path, both_plans
):
    data = ClickData.load(spark, odd_dir)
    folder = tmp_path / "weekly"
    weekly.write_summaries(data.where(click_log="delivery <= 8"), str(folder))
    mtimes = {path: path.stat().st_mtime_ns for path in folder.rglob("part-*")}
    for delivery_id, predicate in enumerate(
        ["delivery BETWEEN 9 AND 10", "delivery > 10", "false"]
    ):
        write_table(
            data.raw("click_log").where(predicate),
            str(tmp_path / str(delivery_id)),
            "click_log",
        )
    for delivery_id in 1, 0, 1, 2:
        main(
            f"add-weeks --folder {folder} --data {odd_dir} --delivery {tmp_path}/{delivery_id} --number {delivery_id}".split()
        )
    assert_matches_sql(
        weekly.build_cumulative_snapshots(weekly.read_summaries(spark, str(folder))),
        odd_dir,
        PROFILE_SNAPSHOTS,
    )
    assert mtimes and mtimes == {path: path.stat().st_mtime_ns for path in mtimes}


def test_delivery_is_visible_from_commit_until_next_rebuild(
    spark, odd_dir, tmp_path, monkeypatch
):
    def count_clicks() -> int:
        return rows_of(weekly.read_summaries(spark, folder).selectExpr("sum(clicks)"))[
            0
        ][0]

    def interrupt_commit_marker_write(
        session, path, content, *args, original_write=files.write_bytes
    ):
        if "_added" not in path:
            return original_write(session, path, content, *args)
        original_write(session, path, content[:9], *args)
        raise InterruptedError

    data = ClickData.load(spark, odd_dir)
    folder = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        weekly.append_delivery(data, folder, 1)
    weekly.write_summaries(data, folder)
    initial_count = count_clicks()
    weekly.append_delivery(data, folder, 1)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_bytes", interrupt_commit_marker_write)
        weekly.append_delivery(data, folder, 2)
    assert count_clicks() == 2 * initial_count
    weekly.append_delivery(data, folder, 2)
    assert count_clicks() == 3 * initial_count
    weekly.write_summaries(data, folder)
    assert count_clicks() == initial_count


def test_summaries_exclude_hot_key_missing_from_users_table(
    spark, odd_dir, as_if_large
):
    summaries_df = weekly.summarize_weeks(
        ClickData.load(spark, odd_dir).where(users=f"user_id != {ROBOT}")
    )
    assert summaries_df.where(f"user_id = {ROBOT}").isEmpty()
