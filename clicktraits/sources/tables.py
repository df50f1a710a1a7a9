"""Read and write Parquet tables stored as ``<folder>/<table>.parquet``."""

import logging
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from clicktraits.functions.sql import to_columns, listed, literal, quote_identifier
from clicktraits.schema import SPLITS, TABLE_SCHEMAS
from clicktraits.sources import files

logger = logging.getLogger(__name__)

# Sidecar file, needed because an empty partitioned table has no Parquet footer to infer the schema from. It also
# stores the table's bucket spec and statistics.
_SCHEMA_FILE = "_schema.json"

_VALUES_PER_ROW_GROUP = 2_000_000

SPLIT_COUNT_EXPRS = tuple(
    f"count_if(split = '{split}') AS {split}_rows" for split in SPLITS
)


class BucketSpec(NamedTuple):
    """Bucketing layout: rows are hashed on ``key`` into ``count`` buckets, each sorted by the ``order`` columns."""

    count: int
    key: str
    order: Sequence[str]


def table_path(folder: str, name: str) -> str:
    return files.join(folder, f"{name}.parquet")


def completion_marker_paths(folder: str, *names: str) -> list[str]:
    """Return the path of each table's completion marker, the file that ``write_table`` writes last."""
    return [files.join(table_path(folder, name), _SCHEMA_FILE) for name in names]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, using the declared schema for input tables and the stored schema otherwise."""
    path = table_path(folder, name)
    if name in TABLE_SCHEMAS:
        return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
    metadata = files.read_json(spark, files.join(path, _SCHEMA_FILE))
    return (
        _read_stored_table(spark, path, metadata)
        if metadata
        else spark.read.parquet(path)
    )


def read_table_stats(
    spark: SparkSession, folder: str, name: str
) -> dict[str, int] | None:
    """Return the ``rows``, ``columns`` and other metrics recorded at write time, or None if none were collected."""
    return (
        files.read_json(spark, files.join(table_path(folder, name), _SCHEMA_FILE)) or {}
    ).get("size")


def read_split(spark: SparkSession, folder: str, name: str, split: str) -> DataFrame:
    """Read one split of a table partitioned by ``split``. Other partitions are pruned."""
    return (
        read_table(spark, folder, name).where(f"split = {literal(split)}").drop("split")
    )


def write_table(
    df: DataFrame,
    folder: str,
    name: str,
    partition_by: Sequence[str] = (),
    overwrite: bool = True,
    values_per_row: int = 0,
    buckets: BucketSpec | None = None,
    measures: Sequence[str] | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Write ``df`` as a Parquet table, overwriting by default, and return a DataFrame that reads it back.

    Set ``values_per_row`` if rows contain long arrays. Readers and writers buffer thousands of rows at a time, so
    the row group size must be capped to bound memory use.

    With ``buckets``, later sessions can group and join on the bucket key without a shuffle. ``df`` should be
    partitioned the same way, or every task writes a file to every bucket.

    With ``measures``, even if empty, the row count and the given named aggregates are observed during the write.
    The metrics are logged and saved for ``read_table_stats``. Retried tasks are counted only once.

    ``compression`` overrides the session's Parquet codec.
    """
    spark = df.sparkSession
    path = table_path(folder, name)
    metadata = df.schema.jsonValue()
    if measures is not None:
        df = df.observe(
            observation := Observation(), *to_columns("count(1) AS rows", *measures)
        )
    writer = df.write.option("partitionOverwriteMode", "static").mode(
        "overwrite" if overwrite else "errorifexists"
    )
    if compression:
        writer = writer.option("compression", compression)
    if values_per_row:
        writer = writer.option(
            "parquet.block.row.count.limit",
            max(1, _VALUES_PER_ROW_GROUP // values_per_row),
        )
    if buckets:
        if partition_by:
            raise ValueError("a table is either bucketed or partitioned")
        metadata["buckets"], writer = buckets, writer.bucketBy(
            buckets.count, buckets.key
        ).sortBy(*buckets.order)
        with _temp_catalog_table(spark) as temp_table:
            writer.saveAsTable(
                temp_table, "parquet", path=files.qualify_path(spark, path)
            )
    else:
        writer.parquet(path, partitionBy=list(partition_by) or None)
    if measures is not None:
        metadata["size"] = observation.get | {"columns": len(df.columns)}
        logger.info("wrote %s: %s", name, metadata["size"])
    files.write_json(spark, files.join(path, _SCHEMA_FILE), metadata)
    return _read_stored_table(spark, path, metadata)


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary name for an external table, and drop the table on exit.

    Spark tracks bucketing only through the catalog. Dropping the table leaves its data files in place.
    """
    temp_table = f"clicktraits_{uuid.uuid4().hex}"
    try:
        yield temp_table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {temp_table}")


def _read_stored_table(spark: SparkSession, path: str, metadata: dict) -> DataFrame:
    schema = StructType.fromJson(metadata)
    if "buckets" not in metadata:
        return (
            spark.read.schema(schema)
            .parquet(path)
            .select(*map(quote_identifier, schema.names))
        )
    num_buckets, bucket_key, sort_cols = metadata["buckets"]
    with _temp_catalog_table(spark) as temp_table:
        spark.sql(
            f"CREATE TABLE {temp_table} ({schema.toNullable().toDDL()}) USING parquet CLUSTERED BY ({bucket_key}) "
            f"SORTED BY ({listed(sort_cols)}) INTO {num_buckets} BUCKETS LOCATION {literal(files.qualify_path(spark, path))}"
        )
        return spark.table(temp_table)
