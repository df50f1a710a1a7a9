"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table truncates lineage, survives executor loss, and provides size statistics for join planning.
"""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clicktraits.sources import files
from clicktraits.sources.tables import write_table

_MAX_SUMMARY_ROWS = 10_000

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, or else Hadoop's scratch folder on the default file system.

    That default is refused where it would not be shared: on the local disks of more than one machine.
    """
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root
    default_root = files.default_scratch_uri(spark)
    if default_root.startswith("file:") and not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return default_root


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared directory, deleted when the enclosing ``scratch_scope`` or the application exits."""
    temp_folder = files.TemporaryFolder(spark, get_checkpoint_root(spark))
    if scope := _scope.get():
        scope.callback(temp_folder.discard)
    return temp_folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories created in the block, so long-running jobs do not leak them."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(
    rows: DataFrame, partition_by: Sequence[str] = (), values_per_row: int = 0
) -> DataFrame:
    """Compute ``rows`` once by writing them to a scratch table with ``write_table`` and reading them back."""
    folder = create_scratch_folder(rows.sparkSession)
    return write_table(
        rows,
        folder,
        "rows",
        partition_by,
        overwrite=False,
        values_per_row=values_per_row,
    )


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a local relation from a few rows. It has exact size statistics and needs no tasks to read."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def materialize_summary(rows: DataFrame) -> DataFrame:
    """Collect a small result into a local relation, falling back to ``materialize`` above ``_MAX_SUMMARY_ROWS``."""
    head = rows.limit(_MAX_SUMMARY_ROWS + 1).collect()
    return (
        create_local_table(rows.sparkSession, head, rows.schema)
        if len(head) <= _MAX_SUMMARY_ROWS
        else materialize(rows)
    )
