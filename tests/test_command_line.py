"""Tests for running jobs through the CLI."""

import pytest

from clicktraits.cli import main, get_named_queries
from clicktraits.plans.profiles_sql import USER_PROFILE
from clicktraits.sources.tables import read_table
from clicktraits.streaming.counts_sql import FIRST_CLICKS
from tests.comparing import assert_matches_sql

SMALL_EMBEDDING_ARGS = (
    "--embedding-dimensions 4 --embedding-epochs 1 --embedding-min-count 1"
)
SMALL_MODEL_ARGS = f"{SMALL_EMBEDDING_ARGS} --folds 2 --epochs 2"


def run(command: str) -> None:
    main(command.split())


def test_query_writes_table_with_same_name(spark, tiny_dir, tmp_path):
    run(f"query user_profile --data {tiny_dir} --folder {tmp_path}")
    assert_matches_sql(
        read_table(spark, str(tmp_path), "user_profile"), tiny_dir, USER_PROFILE
    )


def test_every_query_has_a_docstring():
    assert [
        name for name, query in get_named_queries().items() if not query.__doc__
    ] == []
