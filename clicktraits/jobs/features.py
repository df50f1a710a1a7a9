"""Feature extraction: build one row per user of aggregates, sequences and target encodings from the prepared log."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from clicktraits.functions.sql import array_of, to_columns, literal
from clicktraits.jobs.prepare import LOG_TABLE, USER_TABLE, PreparedData, store_prepared
from clicktraits.jobs.user_log import UserLog
from clicktraits.operators.encoding import (
    target_encode_partitioned,
    encoding_columns,
    encoding_names,
)
from clicktraits.operators.joins import join_grouped_features
from clicktraits.operators.sequences import (
    MOST_VALUES_IN_A_ROW,
    sequence_name,
    token_columns,
    unnest,
)
from clicktraits.operators.sizing import repartition_by_key
from clicktraits.plans.click_data import PROFILE_COLUMNS, USER_KEY, ClickData
from clicktraits.schema import (
    EMBEDDING_CHANNELS,
    PIVOT_COLUMNS,
    SEQUENCE_FEATURES,
    SPLITS,
    TARGETS,
)
from clicktraits.settings import ENCODING_FOLDS, MAX_LEN
from clicktraits.sources.scratch import create_scratch_folder
from clicktraits.sources.tables import (
    SPLIT_COUNT_EXPRS,
    read_split,
    read_table,
    read_table_stats,
    write_table,
)

logger = logging.getLogger(__name__)

FEATURE_TABLE = "user_features"
LONG_HISTORY_TABLE = "long_histories"
FEATURE_GROUPS = ("dense", "encodings")

MAX_CLICKS_PER_ROW = MOST_VALUES_IN_A_ROW // len(SEQUENCE_FEATURES)
SEGMENT_LENGTH = 10_000

# Sentinel stored as the only element of each sequence column when a user's history is too long for one row.
LONG_HISTORY_MARKER = f"<see {LONG_HISTORY_TABLE}>"

_USER_COLUMNS = ("user_id", "split", *TARGETS)
_SEQUENCE_COLUMNS = {
    feature: sequence_name("user_id", feature) for feature in SEQUENCE_FEATURES
}


def _is_long_history(feature: str) -> str:
    return f"get({_SEQUENCE_COLUMNS[feature]}, 0) <=> {literal(LONG_HISTORY_MARKER)}"


def explode_sequences(sequences: DataFrame, features: Sequence[str]) -> DataFrame:
    """Explode per-user feature arrays into rows of ``user_id``, ``pos`` and ``features``."""
    # Repartitioning before the explode is cheap, and saves downstream per-user operations another shuffle.
    partitioned = repartition_by_key(sequences.select("user_id", *features), "user_id")
    return unnest(partitioned, USER_KEY, {name: name for name in features})


class StoredFeatures:
    """A persisted feature ``table`` that exposes the same model input views as ``ClickData``.

    Sequences are stored untruncated. A history too long for a Spark row is replaced by ``LONG_HISTORY_MARKER`` and
    stored in full in ``long_histories``, as segments with their ``start`` offset and the history's total ``length``.
    """

    def __init__(self, table: DataFrame, long_histories: DataFrame):
        self.table = table
        self.long_histories = long_histories
        self.users = table.selectExpr(*_USER_COLUMNS)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "StoredFeatures":
        return cls(
            read_table(spark, folder, FEATURE_TABLE),
            read_table(spark, folder, LONG_HISTORY_TABLE),
        )

    def _with_beginnings(
        self, keep: Sequence[str], features: Sequence[str], max_len: int
    ) -> DataFrame:
        df, arrays = self.table, {name: _SEQUENCE_COLUMNS[name] for name in features}
        if features and not self.long_histories.isEmpty():
            segments = self.long_histories.where(f"start < {max_len}").select(
                "user_id", "start", *arrays.values()
            )
            grouped = segments.groupBy("user_id").agg(
                *to_columns("sort_array(collect_list(struct(*))) AS segments")
            )
            df = join_grouped_features(df, grouped, "user_id")
            arrays = {
                name: f"coalesce(flatten(segments.{column}), {column})"
                for name, column in arrays.items()
            }
        return df.selectExpr(
            *keep,
            *(
                f"slice({tokens}, 1, {max_len}) AS {name}"
                for name, tokens in arrays.items()
            ),
        )

    def _with_first_ids(
        self, keep: Sequence[str], features: Sequence[str], max_len: int
    ) -> DataFrame:
        """Return the truncated sequences with their tokens cast back to integer ids, which reduces shuffle size."""
        id_exprs = (f"CAST({name} AS ARRAY<BIGINT>) AS {name}" for name in features)
        return self._with_beginnings(keep, features, max_len).selectExpr(
            *keep, *id_exprs
        )

    def profiles_and_beginnings(
        self, features: Sequence[str], max_len: int
    ) -> DataFrame:
        return self._with_first_ids(
            [*_USER_COLUMNS, *PROFILE_COLUMNS], features, max_len
        )

    def beginnings(self, features: Sequence[str], max_len: int) -> DataFrame:
        return self._with_first_ids(_USER_COLUMNS, features, max_len)

    def positions(
        self, features: Sequence[str] = EMBEDDING_CHANNELS, max_len: int = MAX_LEN
    ) -> DataFrame:
        return explode_sequences(
            self._with_beginnings(USER_KEY, features, max_len), features
        )

    def all_positions(self, features: Sequence[str]) -> DataFrame:
        arrays = {name: _SEQUENCE_COLUMNS[name] for name in features}
        inline_histories = self.table.where(
            f"NOT {_is_long_history(features[0])}"
        ).selectExpr(
            "user_id",
            "0L AS start",
            f"bigint(size({arrays[features[0]]})) AS length",
            *arrays.values(),
        )
        segments = inline_histories.union(
            self.long_histories.select(*inline_histories.columns)
        )
        exploded = unnest(segments, ["user_id", "start", "length"], arrays)
        return exploded.selectExpr("user_id", "start + pos AS pos", "length", *features)


Histories = ClickData | StoredFeatures


def _with_sequences(users: DataFrame, log: UserLog) -> tuple[DataFrame, DataFrame]:
    """Return ``users`` with their token sequences, and the segments of histories longer than ``MAX_CLICKS_PER_ROW``."""
    tokens = token_columns("user_id", SEQUENCE_FEATURES)
    known_user_log = log.where("user_split IS NOT NULL")
    has_long_history = log.longest > MAX_CLICKS_PER_ROW
    long_log = known_user_log.where(
        f"{has_long_history} AND history_length > {MAX_CLICKS_PER_ROW}"
    )
    segments = long_log.segments(
        SEQUENCE_FEATURES, SEGMENT_LENGTH, ["user_split", "history_length"]
    ).selectExpr(
        "user_id",
        "user_split AS split",
        "history_length AS length",
        f"segment * {SEGMENT_LENGTH} AS start",
        *tokens,
    )
    inline_log = known_user_log.where(f"history_length <= {MAX_CLICKS_PER_ROW}")
    table = inline_log.sequences(users, SEQUENCE_FEATURES).selectExpr(
        *users.columns, *tokens
    )
    if has_long_history:
        markers = long_log.clicks.where("pos = 0").selectExpr(
            "user_id", f"array({literal(LONG_HISTORY_MARKER)}) AS mark"
        )
        sequence_exprs = (
            f"coalesce(mark, {name}) AS {name}" for name in _SEQUENCE_COLUMNS.values()
        )
        table = join_grouped_features(table, markers, "user_id").selectExpr(
            *users.columns, *sequence_exprs
        )
    return table, segments


def write_features(
    data: ClickData,
    folder: str,
    groups: Sequence[str] = FEATURE_GROUPS,
    log: UserLog | None = None,
) -> StoredFeatures:
    """Write each user's id sequences and the feature ``groups``, partitioned by split (80 columns with all groups).

    All features share a single shuffle of the clicks by user. Passing a stored ``log`` avoids that shuffle too.
    """
    if unknown := set(groups) - set(FEATURE_GROUPS):
        raise ValueError(
            f"unknown feature groups {sorted(unknown)}; choose from {FEATURE_GROUPS}"
        )
    users = data.users.drop("line_no")
    log = log or UserLog.store(data, create_scratch_folder(data.users.sparkSession))
    table, long_histories = _with_sequences(
        log.profiles(users) if "dense" in groups else users, log
    )
    if "encodings" in groups:
        encoded = target_encode_partitioned(
            log.ordinary,
            log.hot,
            data.folded_users,
            "user_id",
            PIVOT_COLUMNS,
            ENCODING_FOLDS,
        )
        table = join_grouped_features(
            table,
            encoded.selectExpr("user_id", "fold", *encoding_columns(PIVOT_COLUMNS)),
            "user_id",
        )
    logger.info("features: %s", ", ".join(table.columns[len(_USER_COLUMNS) :]))
    return StoredFeatures(
        write_table(
            table, folder, FEATURE_TABLE, ["split"], measures=SPLIT_COUNT_EXPRS
        ),
        write_table(
            long_histories,
            folder,
            LONG_HISTORY_TABLE,
            ["split"],
            values_per_row=SEGMENT_LENGTH,
            measures=(),
        ),
    )


def table_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``table_name, row_count, click_count`` for the log and for each split of the user and feature tables."""

    def select_counts(
        name: str, table: DataFrame, rows_expr: str, clicks_expr: str
    ) -> DataFrame:
        return table.selectExpr(
            f"{literal(name)} AS table_name",
            f"{rows_expr} AS row_count",
            f"{clicks_expr} AS click_count",
        )

    length_expr = f"IF({_is_long_history('creative_id')}, 0, array_size({_SEQUENCE_COLUMNS['creative_id']}))"
    sizes = [
        select_counts(
            LOG_TABLE, read_table(spark, folder, LOG_TABLE), "count(1)", "count(1)"
        )
    ]
    for split in SPLITS:
        users, features, long_histories = (
            read_split(spark, folder, name, split)
            for name in (USER_TABLE, FEATURE_TABLE, LONG_HISTORY_TABLE)
        )
        segments = features.unionByName(long_histories, allowMissingColumns=True)
        sizes.append(select_counts(split, users, "count(1)", "NULL"))
        sizes.append(
            select_counts(
                f"{split}_user",
                segments,
                "count_if(start IS NULL)",
                f"coalesce(sum({length_expr}), 0)",
            )
        )
    return reduce(DataFrame.union, sizes)


def extract(spark: SparkSession, folder: str) -> StoredFeatures:
    """Read the prepared tables in ``folder`` and write the full feature table to the same folder."""
    for name in (LOG_TABLE, USER_TABLE):
        logger.info("reading %s: %s", name, read_table_stats(spark, folder, name))
    return write_features(PreparedData.load(spark, folder), folder)


def extract_user_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prepare the input tables, extract all features, and return them with the 60 encodings in one array column."""
    folder = output_dir or create_scratch_folder(spark)
    store_prepared(ClickData.load(spark, data_dir), folder)
    table = extract(spark, folder).table
    encodings = encoding_names(PIVOT_COLUMNS)
    return table.selectExpr(
        *table.drop("split", *encodings).columns, f"{array_of(encodings)} AS encodings"
    )
