"""Cleaned click log, ad and user tables shared by all queries and jobs."""

from collections.abc import Callable, Sequence
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from clicktraits.functions.cleaning import (
    clean_integer_columns,
    parse_integer_column,
    fill_missing,
)
from clicktraits.functions.labels import zero_based_label
from clicktraits.functions.sql import to_columns
from clicktraits.operators.aggregates import (
    aggregate,
    aggregate_hot_keys,
    feature_names,
    in_memory_aggregate_exprs,
)
from clicktraits.operators.folds import assign_round_robin_folds
from clicktraits.operators.joins import lookup_join, join_grouped_features
from clicktraits.operators.ordering import first_n_per_key, first_per_key, with_position
from clicktraits.operators.sequences import beginnings
from clicktraits.operators.sizing import repartition_by_key, materialize_for_reuse
from clicktraits.operators.skew import HotKeys, HotKeySample
from clicktraits.schema import (
    AD_ATTRIBUTES,
    EMBEDDING_CHANNELS,
    CLICK_FIELDS,
    CLICK_ORDER,
    PROFILE_AGG_SPECS,
    TARGETS,
    TRAIN,
)
from clicktraits.settings import ENCODING_FOLDS, MAX_LEN
from clicktraits.sources.tables import read_table

USER_KEY = ("user_id",)
PROFILE_COLUMNS = tuple(feature_names(USER_KEY, PROFILE_AGG_SPECS))


def clean_clicks(raw_clicks: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return ``event_id`` and the four click fields as integers, filling missing values with -1."""
    return raw_clicks.selectExpr(
        "event_id", *clean_integer_columns(raw_clicks, CLICK_FIELDS), *keep
    )


def clean_ads(raw_ads: DataFrame) -> DataFrame:
    """Parse ad attributes as integers and drop rows without a valid ``creative_id``, which identify no creative."""
    creative_id_expr = f"{parse_integer_column(raw_ads, 'creative_id')} AS creative_id"
    return raw_ads.selectExpr(
        creative_id_expr, "line_no", *clean_integer_columns(raw_ads, AD_ATTRIBUTES)
    ).where("creative_id IS NOT NULL")


def build_ad_dimension(raw_ads: DataFrame) -> DataFrame:
    """Deduplicate ads by creative, keeping the lowest ``line_no``. Missing values are not filled from later rows."""
    return first_per_key(clean_ads(raw_ads), ["creative_id"], ["line_no"])


def clean_users(raw_users: DataFrame) -> DataFrame:
    """Return users from both splits with 0-based labels, using -1 for missing labels and non-train users."""
    label_exprs = (
        f"{zero_based_label(parse_integer_column(raw_users, target, signed=True))} AS {target}"
        for target in TARGETS
    )
    user_id_expr = f"{parse_integer_column(raw_users, 'user_id')} AS user_id"
    return raw_users.selectExpr(user_id_expr, "split", *label_exprs, "line_no").where(
        "user_id IS NOT NULL"
    )


def with_ads(clicks: DataFrame, ads: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Join ad attributes onto clicks, using -1 for unmatched creatives."""
    joined = lookup_join(
        clicks,
        ads.select("creative_id", *AD_ATTRIBUTES),
        ["creative_id"],
        ["event_id"],
        hot_keys,
    )
    return joined.selectExpr(
        *clicks.columns, *(f"{fill_missing(name)} AS {name}" for name in AD_ATTRIBUTES)
    )


def with_labels(clicks: DataFrame, users: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Join user labels onto clicks, using -1 for unmatched users."""
    joined = lookup_join(
        clicks, users.select("user_id", *TARGETS), USER_KEY, ["event_id"], hot_keys
    )
    return joined.selectExpr(
        *clicks.columns,
        *(f"bigint({fill_missing(name)}) AS {name}" for name in TARGETS),
    )


def filter_clicks_by_users(
    clicks: DataFrame, users: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Keep only the clicks whose ``user_id`` is in ``users``."""
    return lookup_join(
        clicks,
        users.select("user_id"),
        USER_KEY,
        ["event_id"],
        hot_keys,
        how="left_semi",
    )


def join_and_fill_missing(users: DataFrame, features: DataFrame) -> DataFrame:
    """Join ``features`` onto ``users``, using -1 for null features and unmatched users."""
    fill_exprs = (
        f"{fill_missing(name)} AS {name}"
        for name in features.columns
        if name != "user_id"
    )
    return join_grouped_features(users, features, "user_id").selectExpr(
        *users.columns, *fill_exprs
    )


class ClickData:
    """Lazy, cleaned views of one dataset. Each table is loaded only when a view needs it."""

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self.raw = cache(load_table)

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "ClickData":
        return cls(partial(read_table, spark, data_dir))

    @classmethod
    def of(cls, **tables: DataFrame) -> "ClickData":
        """Create a dataset from DataFrames keyed by input table name (``click_log``, ``ads``, ``users``, etc.)."""
        return cls(tables.__getitem__)

    def where(self, **conditions: str) -> "ClickData":
        """Return a dataset with each named input table filtered by its SQL condition."""
        return ClickData(
            lambda name: self.raw(name).where(conditions.get(name, "true"))
        )

    def restricted_to(self, users: DataFrame) -> "ClickData":
        """Return a dataset filtered to the given users and their clicks."""
        filtered_users = self.raw("users").join(users, "user_id", "left_semi")
        overrides = {
            "users": filtered_users,
            "click_log": filter_clicks_by_users(
                self.raw("click_log"), users, self.hot_users
            ),
        }
        return ClickData(
            lambda name: overrides[name] if name in overrides else self.raw(name)
        )

    @cached_property
    def clicks(self) -> DataFrame:
        return clean_clicks(self.raw("click_log"))

    @cached_property
    def ads(self) -> DataFrame:
        return build_ad_dimension(self.raw("ads"))

    @cached_property
    def users(self) -> DataFrame:
        return clean_users(self.raw("users"))

    @cached_property
    def log(self) -> DataFrame:
        """All clicks enriched with ad attributes."""
        return with_ads(self.clicks, self.ads, self.hot_creatives)

    @cached_property
    def sample(self) -> HotKeySample:
        """A sample of the clicks, shared by all hot key estimates."""
        # Substitute a hash for event_id: it accounts for most of the log's size and is only used here to salt hot keys.
        return HotKeySample(
            self.clicks.withColumn("event_id", xxhash64(*CLICK_FIELDS)),
            keep=materialize_for_reuse,
        )

    @cached_property
    def hot_users(self) -> HotKeys:
        return HotKeys(self.sample, USER_KEY)

    @cached_property
    def hot_creatives(self) -> HotKeys:
        return HotKeys(self.sample, ["creative_id"])

    def having(self, clicks: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return ``clicks``, joining ad attributes only if any of ``columns`` is missing."""
        return (
            clicks
            if set(columns) <= set(clicks.columns)
            else with_ads(clicks, self.ads, self.hot_creatives)
        )

    @cached_property
    def folded_users(self) -> DataFrame:
        """Users with their target-encoding ``fold``, assigned round-robin to train users in source file order."""
        return assign_round_robin_folds(
            self.users, f"split = '{TRAIN}'", ["line_no", "user_id"], ENCODING_FOLDS
        )

    def events(self, features: Sequence[str]) -> DataFrame:
        """Select the user key, ordering columns and ``features`` from the clicks.

        Users absent from the users table are dropped here only if they are hot keys, as the -1 sentinel may be.
        It is cheaper to drop the rest with ``listed`` after the clicks have been grouped by user.
        """
        columns = dict.fromkeys([*USER_KEY, *CLICK_ORDER, *features])
        clicks = self.having(self.clicks, features).selectExpr(*columns)
        hot_users = self.hot_users
        return (
            hot_users.drop_unmatched(clicks, self.users)
            if hot_users.all_named
            else filter_clicks_by_users(clicks, self.users, hot_users)
        )

    def listed(self, df: DataFrame) -> DataFrame:
        """Keep rows whose user is in the users table. Intended for DataFrames with few rows per user."""
        return df.join(self.users, "user_id", "left_semi")

    def listed_events(self, features: Sequence[str]) -> DataFrame:
        """Return ``events`` filtered to users in the users table."""
        return filter_clicks_by_users(self.events(features), self.users, self.hot_users)

    def history_lengths(self, users: DataFrame) -> DataFrame:
        """Add each user's click count to ``users`` as ``length``."""
        click_counts = self.clicks.groupBy("user_id").count()
        return users.join(click_counts, "user_id", "left").selectExpr(
            *users.columns, "coalesce(count, 0) AS length"
        )

    def profiles(self) -> DataFrame:
        """Return the users with their ten dense features."""
        return join_and_fill_missing(
            self.users, aggregate(self.log, USER_KEY, PROFILE_AGG_SPECS, self.hot_users)
        )

    def profiles_and_beginnings(
        self, features: Sequence[str], max_len: int
    ) -> DataFrame:
        """Return ``profiles`` plus an array of each feature's first ``max_len`` values, shuffling the log once."""
        prefix_expr = f"{beginnings(features, CLICK_ORDER, max_len)} AS _first"
        regular_clicks, hot_clicks = self.hot_users.split(self.log)
        user_features = (
            repartition_by_key(regular_clicks, *USER_KEY)
            .groupBy(*USER_KEY)
            .agg(
                *to_columns(
                    *in_memory_aggregate_exprs(USER_KEY, PROFILE_AGG_SPECS), prefix_expr
                )
            )
        )
        if hot_clicks is not None:
            hot_prefixes = (
                first_n_per_key(
                    hot_clicks, USER_KEY, CLICK_ORDER, max_len, self.hot_users
                )
                .groupBy(*USER_KEY)
                .agg(*to_columns(prefix_expr))
            )
            # Co-partition the few hot users with the regular users to avoid reshuffling the latter after the union.
            hot_features = repartition_by_key(
                join_grouped_features(
                    aggregate_hot_keys(hot_clicks, USER_KEY, PROFILE_AGG_SPECS),
                    hot_prefixes,
                    "user_id",
                ),
                *USER_KEY,
                like=regular_clicks,
            )
            user_features = user_features.unionByName(hot_features)
        return join_grouped_features(self.users, user_features, "user_id").selectExpr(
            *self.users.columns,
            *(f"{fill_missing(name)} AS {name}" for name in PROFILE_COLUMNS),
            *(f"_first.{name} AS {name}" for name in features),
        )

    def beginnings(self, features: Sequence[str], max_len: int) -> DataFrame:
        """Return the users with an array of each feature's first ``max_len`` values in click order."""
        return self.profiles_and_beginnings(features, max_len).drop(*PROFILE_COLUMNS)

    def all_positions(self, features: Sequence[str]) -> DataFrame:
        """Return ``user_id``, ``pos``, history ``length`` and ``features`` for every click by a known user."""
        ranked_clicks = with_position(
            self.listed_events(features), USER_KEY, CLICK_ORDER, self.hot_users
        )
        return materialize_for_reuse(
            ranked_clicks.select("user_id", "pos", "length", *features)
        )

    def positions(
        self, features: Sequence[str] = EMBEDDING_CHANNELS, max_len: int = MAX_LEN
    ) -> DataFrame:
        """Return the model input: ``user_id``, ``pos`` and ``features`` for each known user's earliest clicks."""
        earliest_clicks = first_n_per_key(
            self.events(features), USER_KEY, CLICK_ORDER, max_len, self.hot_users
        )
        return self.listed(earliest_clicks).select("user_id", "pos", *features)
