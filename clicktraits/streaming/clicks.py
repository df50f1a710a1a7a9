"""The streaming source for click files, and helpers for starting jobs that consume it."""

import re
from collections.abc import Callable
from contextvars import Context
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clicktraits.plans.click_data import ClickData, build_ad_dimension, clean_clicks
from clicktraits.schema import TABLE_SCHEMAS
from clicktraits.session import cached, session_options
from clicktraits.sources import files
from clicktraits.sources.keyed_table import BatchId, KeyedTable
from clicktraits.sources.scratch import materialize, materialize_summary, scratch_scope
from clicktraits.sources.tables import read_table, table_path

# State grows with the number of keys, so store it in RocksDB rather than on the heap unless the session overrides this.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class ClickStream(ClickData):
    """``ClickData`` that streams clicks from the Parquet files in ``inbox``. The other tables are static."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        inbox: str | None = None,
        files_per_batch: int = 1000,
    ):
        super().__init__(partial(read_table, spark, data_dir))
        self.spark = spark
        self._inbox = inbox or table_path(data_dir, "click_log")
        self._files_per_batch = files_per_batch

    @cached_property
    def clicks(self) -> DataFrame:
        # The file source requires a directory or glob, so convert a single file path to a glob matching only that file.
        source_path = (
            re.sub(r"[^/]+$", r"{\g<0>}", self._inbox)
            if files.is_file(self.spark, self._inbox)
            else self._inbox
        )
        # The default maxFileAge would skip files more than a week older than the newest file.
        options = {"maxFilesPerTrigger": self._files_per_batch, "maxFileAge": "36500d"}
        raw_df = (
            self.spark.readStream.schema(TABLE_SCHEMAS["click_log"])
            .options(**options)
            .parquet(source_path)
        )
        return clean_clicks(raw_df, keep=["delivery"])

    @cached_property
    def ads(self) -> DataFrame:
        # Use a new context so this table is not deleted with the scratch scope of the first micro-batch to access it.
        return Context().run(materialize, build_ad_dimension(self.raw("ads")))

    @cached_property
    def folded_users(self) -> DataFrame:
        return Context().run(ClickData.folded_users.func, self)


class MicroBatch(ClickData):
    """``ClickData`` views over one micro-batch. The stream's static tables are reused rather than rebuilt.

    Hot keys are detected per micro-batch, so skew handling applies as soon as a key becomes hot.
    """

    def __init__(self, stream: ClickStream, clicks: DataFrame):
        super().__init__(stream.raw)
        self.clicks = clicks
        self._stream = stream

    @cached_property
    def ads(self) -> DataFrame:
        return self._stream.ads

    @cached_property
    def folded_users(self) -> DataFrame:
        return self._stream.folded_users

    @cached_property
    def active_users(self) -> DataFrame:
        """The distinct ``user_id`` values in this batch, used as lookup keys for existing rows."""
        return materialize_summary(self.clicks.select("user_id").distinct())


@dataclass(frozen=True)
class RunningJob:
    """A running streaming query and its output table."""

    query: StreamingQuery
    table: KeyedTable

    def wait(self) -> None:
        try:
            self.query.awaitTermination()
        finally:
            self.query.stop()

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then return its output table without the internal ``_*`` state columns."""
        self.wait()
        df = self.table.read()
        return df.selectExpr(*(name for name in df.columns if not name.startswith("_")))


def _get_state_store_options(spark: SparkSession) -> dict[str, str]:
    """Return the state store defaults that the session has not overridden."""
    defaults = dict(_STATE_STORE_DEFAULTS)
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        # Stateful partitions are never coalesced, and the default of 200 state stores is excessive in local mode.
        defaults["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }


def start(
    stream_df: DataFrame,
    table: KeyedTable,
    write_batch: Callable[[DataFrame, BatchId], None],
    folder: str,
    interval: str | None = None,
) -> RunningJob:
    """Start a query that calls ``write_batch`` once per micro-batch of new or updated rows in ``stream_df``.

    ``write_batch`` must commit the batch to ``table``. ``interval`` is the processing-time trigger, such as
    "1 minute". If it is omitted, the query processes all available files and then stops.
    """
    spark = stream_df.sparkSession
    checkpoint_dir = files.join(folder, "progress")

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        batch_id = BatchId(
            files.read_json(spark, files.join(checkpoint_dir, "metadata"))["id"],
            batch_number,
        )
        if table.has(batch_id):
            # The batch is already committed, but a stateful query saves its state only if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            with scratch_scope(), cached(batch_df):
                write_batch(batch_df, batch_id)

    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(process_batch)
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with session_options(spark, _get_state_store_options(spark)):
        return RunningJob(writer.start(), table)
