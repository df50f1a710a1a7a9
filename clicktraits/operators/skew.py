"""Data skew handling: detect hot keys, which have too many rows for a single task."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from clicktraits.functions.sql import listed, quote_identifier
from clicktraits.operators.sizing import repartition_by_key
from clicktraits.session import get_shuffle_partitions
from clicktraits.sources.scratch import materialize

HOT_KEY_ROWS_OPTION = "spark.clicktraits.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

# Expected number of sampled rows for a key exactly at the threshold. Determines the sampling fraction.
_HITS_AT_THRESHOLD = 50

# Maximum number of hot keys inlined as literals in query plans, most frequent first. Any remaining hot keys, each
# with under 0.01% of the rows, are stored in a lookup table.
_NAMED_KEYS = 10_000


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the minimum row count for a key to be considered hot in this session."""
    return int(spark.conf.get(HOT_KEY_ROWS_OPTION, str(DEFAULT_HOT_KEY_ROWS)))


class HotKeySample:
    """A sample of ``rows`` for hot key detection. The ``keep`` callback can persist it for reuse across estimates."""

    def __init__(
        self, rows: DataFrame, keep: Callable[[DataFrame], DataFrame] | None = None
    ):
        self._all_rows = rows
        self._keep = keep or (lambda sample: sample)
        self.spark = rows.sparkSession

    @cached_property
    def fraction(self) -> float:
        return min(1.0, _HITS_AT_THRESHOLD / get_hot_key_threshold(self.spark))

    @cached_property
    def rows(self) -> DataFrame:
        return self._keep(self._all_rows.sample(self.fraction, seed=0))


class HotKeys:
    """The values of ``keys`` whose row count reaches ``spark.clicktraits.hotKeyRows``, estimated from a sample.

    Operators process hot keys on a separate code path that distributes their rows across tasks. Both paths are
    exact, so the estimate only affects performance. It is computed lazily and cached, so an instance built from a
    cheap scan can be reused for every DataFrame derived from that scan.

    Keys are tracked by hash, which handles both composite and null keys.
    """

    def __init__(
        self,
        rows: DataFrame | HotKeySample,
        keys: Sequence[str],
        enrich: Callable[[DataFrame], DataFrame] | None = None,
    ):
        """If ``keys`` are added to ``rows`` by a join, pass that join as ``enrich`` so only the sample is joined."""
        self._sample = (
            rows
            if isinstance(rows, HotKeySample)
            else HotKeySample(rows if enrich else rows.select(*keys))
        )
        self._enrich = enrich or (lambda sample: sample)
        self._spark = self._sample.spark
        self._keys = tuple(keys)
        self._hash = f"xxhash64({listed(keys)})"

    @classmethod
    def none(cls, rows: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Create an instance with no hot keys, skipping sampling. Use when ``keys`` are known not to be skewed."""
        instance = cls(rows, keys)
        instance._hits = {}
        return instance

    def _sampled_counts(self) -> DataFrame:
        counts = (
            self._enrich(self._sample.rows)
            .groupBy(expr(f"{self._hash} AS _hot_hash"))
            .count()
        )
        return counts.where(
            f"count >= {get_hot_key_threshold(self._spark) * self._sample.fraction}"
        )

    @cached_property
    def _hits(self) -> dict[int, int]:
        return dict(
            self._sampled_counts().orderBy(expr("-count")).limit(_NAMED_KEYS).collect()
        )

    @cached_property
    def _unnamed(self) -> DataFrame:
        inlined_hashes = listed(f"{key_hash}L" for key_hash in self._hits)
        return materialize(
            self._sampled_counts()
            .where(f"_hot_hash NOT IN ({inlined_hashes})")
            .select("_hot_hash")
        )

    def _among(self, hashes: Iterable[int]) -> str:
        return f"{self._hash} IN ({listed(f'{key_hash}L' for key_hash in hashes)})"

    def __bool__(self) -> bool:
        return bool(self._hits)

    @property
    def all_named(self) -> bool:
        """Whether there are few enough hot keys to inline them all in a query plan."""
        return len(self._hits) < _NAMED_KEYS

    @property
    def most_rows(self) -> float:
        """The estimated row count of the most frequent hot key, or 0 if there are no hot keys."""
        return max(self._hits.values(), default=0) / self._sample.fraction

    @property
    def tasks(self) -> int:
        """The number of tasks needed to keep hot key rows per task at about half the threshold."""
        num_tasks = 1 + 2 * sum(self._hits.values()) // _HITS_AT_THRESHOLD
        return (
            num_tasks
            if self.all_named
            else num_tasks + get_shuffle_partitions(self._spark)
        )

    @cached_property
    def _tiers(self) -> dict[int, list[int]]:
        """Inlined key hashes grouped by salt bucket count. More frequent keys get more buckets."""
        max_buckets = 4 * get_shuffle_partitions(self._spark)
        tiers = defaultdict(list)
        for key_hash, sample_count in self._hits.items():
            tiers[min(1 << sample_count.bit_length(), max_buckets)].append(key_hash)
        return tiers

    def with_parts(self, rows: DataFrame, salt_by: Sequence[str]) -> DataFrame:
        """Add ``_parts``, the number of salt buckets for each row's key (1 for non-hot keys).

        Hot keys that are not inlined in the plan come from a lookup table. That join is itself salted by ``salt_by``.
        """
        when_clauses = " ".join(
            f"WHEN {self._among(hashes)} THEN {num_buckets}"
            for num_buckets, hashes in self._tiers.items()
        )
        annotated = rows.selectExpr(
            "*",
            (
                f"CASE {when_clauses} ELSE 1 END AS _parts"
                if when_clauses
                else "1 AS _parts"
            ),
        )
        if self.all_named:
            return annotated
        num_buckets = min(self._tiers)
        lookup_table = self._unnamed.selectExpr(
            "*", f"explode(sequence(0L, {num_buckets - 1})) AS _hot_part"
        )
        salted = annotated.selectExpr(
            "*",
            f"pmod(xxhash64({listed(salt_by)}), greatest(_parts, {num_buckets})) AS _probe",
        )
        joined = salted.join(
            lookup_table,
            expr(f"{self._hash} = _hot_hash AND _probe = _hot_part"),
            "left",
        )
        return joined.selectExpr(
            *map(quote_identifier, rows.columns),
            f"IF(_hot_hash IS NULL, _parts, {num_buckets}) AS _parts",
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split ``rows`` by key into ``(regular_rows, hot_rows)``. ``hot_rows`` is None if there are no hot keys."""
        if not self:
            return rows, None
        if self.all_named:
            return rows.where(f"NOT {self._among(self._hits)}"), rows.where(
                self._among(self._hits)
            )
        annotated = self.with_parts(
            rows.selectExpr("*", "spark_partition_id() AS _task"), ["_task"]
        ).drop("_task")
        return annotated.where("_parts = 1").drop("_parts"), annotated.where(
            "_parts > 1"
        ).drop("_parts")

    def reduce(
        self, rows: DataFrame, aggregate_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``aggregate_fn``, which must group by the keys or a superset of them, with minimal shuffling.

        A non-hot key has few rows, typically in different files, so partial aggregation gains nothing and they are
        shuffled directly. Hot keys are aggregated map-side, and only the partial results are shuffled.
        """
        regular_rows, hot_rows = self.split(rows)
        aggregated = aggregate_fn(repartition_by_key(regular_rows, *self._keys))
        return (
            aggregated
            if hot_rows is None
            else aggregated.unionByName(aggregate_fn(hot_rows))
        )

    def drop_unmatched(self, rows: DataFrame, other: DataFrame) -> DataFrame:
        """Drop rows whose inlined hot key is missing from ``other``, to avoid wasted work before joining to it."""
        if not self:
            return rows
        matched = (
            other.where(self._among(self._hits))
            .selectExpr(self._hash)
            .distinct()
            .collect()
        )
        unmatched_hashes = self._hits.keys() - {row[0] for row in matched}
        return (
            rows.where(f"NOT {self._among(unmatched_hashes)}")
            if unmatched_hashes
            else rows
        )
