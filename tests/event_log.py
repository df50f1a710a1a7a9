"""Capture Spark execution events for a code block, including jobs that materialize intermediate tables."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


class EventLog:
    """Captured Spark events, populated when the ``capture_event_log`` context exits."""

    def __init__(self):
        self.events: list[dict] = []

    @property
    def _plan_trees(self) -> list[dict]:
        return [
            event["sparkPlanInfo"]
            for event in self.events
            if event["Event"].endswith("SQLExecutionStart")
        ]

    def exchanges_after(self, table: str) -> list[list[str]]:
        """Return the downstream exchanges, in execution order, for each scan whose path contains ``table``."""

        def iter_scan_exchanges(
            node: dict, downstream: list[str]
        ) -> Iterator[list[str]]:
            if node["nodeName"].startswith("Scan") and table in node["simpleString"]:
                yield downstream
            for child in node["children"]:
                yield from iter_scan_exchanges(
                    child,
                    [node["simpleString"]] * node["nodeName"].endswith("Exchange")
                    + downstream,
                )

        return [
            exchanges
            for tree in self._plan_trees
            for exchanges in iter_scan_exchanges(tree, [])
        ]

    @property
    def plans(self) -> list[str]:
        """The initial physical plan of each query, one operator per line."""

        def iter_plan_lines(node: dict) -> Iterator[str]:
            yield node["simpleString"]
            for child in node["children"]:
                yield from iter_plan_lines(child)

        return ["\n".join(iter_plan_lines(tree)) for tree in self._plan_trees]

    @property
    def shuffled_rows(self) -> int:
        task_metrics = (
            event["Task Metrics"] for event in self.events if "Task Metrics" in event
        )
        return sum(
            metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
            for metrics in task_metrics
        )

    def shuffled_bytes(self, operator: str = "") -> list[int]:
        """Return the shuffle bytes written by each stage that runs ``operator``."""
        submitted_stages = (
            event["Stage Info"]
            for event in self.events
            if event["Event"].endswith("StageSubmitted")
        )
        stage_bytes = {
            stage["Stage ID"]: 0
            for stage in submitted_stages
            if operator in str(stage["RDD Info"])
        }
        for event in (
            event
            for event in self.events
            if "Task Metrics" in event and event["Stage ID"] in stage_bytes
        ):
            stage_bytes[event["Stage ID"]] += event["Task Metrics"][
                "Shuffle Write Metrics"
            ]["Shuffle Bytes Written"]
        return list(stage_bytes.values())


@contextmanager
def capture_event_log(spark: SparkSession, folder: Path) -> Iterator[EventLog]:
    """Create ``folder`` and write Spark's event log to it while the context is active."""
    folder.mkdir()
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    log = EventLog()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield log
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    log.events = [
        json.loads(line) for line in (folder / "events").read_text().splitlines()
    ]
