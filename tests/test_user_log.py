"""Test that the log clustered by user gives the same per-user tables as the plain log, without reshuffling non-hot users."""

import logging
import re
import shutil

import pyarrow.parquet as pq
import pytest
from clicktraits.jobs import features
from clicktraits.plans.profiles_sql import USER_PROFILE
from clicktraits.plans.sequences_sql import SEQUENCE_SEGMENTS
from clicktraits.sources.tables import read_table, read_table_stats, write_table
from tests.comparing import rows_of
from tests.event_log import capture_event_log

UNTRUNCATED_PATH_OPTIONS = {"spark.sql.maxMetadataStringLength": "1000"}


@pytest.mark.parametrize("count", [0, 1000])
def test_write_table_collects_stats_without_extra_query(spark, tmp_path, caplog, count):
    df = (
        spark.range(count)
        .selectExpr("id", "id % 3 AS part")
        .repartitionByRange(4, "id")
    )
    with caplog.at_level(logging.INFO, "clicktraits"), capture_event_log(
        spark, tmp_path / "log"
    ) as log:
        write_table(
            df,
            str(tmp_path),
            "numbers",
            ["part"],
            measures=["count_if(id % 2 = 0) AS even"],
        )
        stats = read_table_stats(spark, str(tmp_path), "numbers")
    assert (
        stats == {"rows": count, "even": count // 2, "columns": 2}
        and len(log.plans) == 1
    )
    assert re.search(f"wrote numbers.*'rows': {count}", caplog.text)
