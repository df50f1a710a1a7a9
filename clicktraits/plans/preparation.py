"""Loading, cleaning, ordering and sampling the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from clicktraits.functions.labels import one_hot_label_columns
from clicktraits.functions.sql import to_columns
from clicktraits.operators.folds import sample_keys
from clicktraits.operators.joins import lookup_join
from clicktraits.operators.ordering import first_per_key, ordinal_scope
from clicktraits.operators.skew import HotKeys
from clicktraits.plans.click_data import ClickData, clean_ads, filter_clicks_by_users
from clicktraits.schema import AD_ATTRIBUTES, CLICK_FIELDS, CLICK_ORDER, TARGETS
from clicktraits.session import cached
from clicktraits.settings import SEED
from clicktraits.sources.csv_lines import STATUS_OK, parse_lines
from clicktraits.sources.scratch import create_scratch_folder
from clicktraits.sources.tables import read_table, write_table


def load_click_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw click CSV files using their headers and assign each line a validation status.

    Valid lines are written to the typed ``accepted_clicks`` table. Invalid lines go to ``quarantined_lines`` with
    their raw text and rejection reason, so they can be fixed and re-ingested.
    """
    output_dir = output_dir or create_scratch_folder(spark)
    with cached(
        parse_lines(read_table(spark, data_dir, "click_csv_lines"), CLICK_FIELDS)
    ) as parsed:
        valid = parsed.where(f"status = '{STATUS_OK}'").select(
            "file_id", "line_no", *CLICK_FIELDS
        )
        invalid = parsed.where(f"status != '{STATUS_OK}'").selectExpr(
            "file_id", "line_no", "line", "status AS reason"
        )
        accepted = write_table(valid, output_dir, "accepted_clicks")
        quarantined = write_table(invalid, output_dir, "quarantined_lines")
    return accepted.selectExpr(
        "file_id", "line_no", f"'{STATUS_OK}' AS status", *CLICK_FIELDS
    ).unionByName(
        quarantined.selectExpr("file_id", "line_no", "reason AS status"),
        allowMissingColumns=True,
    )


def first_ad_per_creative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ads to the first row per creative, with counts of source rows and distinct ``versions``."""
    ads = clean_ads(read_table(spark, data_dir, "ads"))
    versions = ads.groupBy("creative_id", *AD_ATTRIBUTES).agg(
        *to_columns("min(line_no) AS line_no", "count(1) AS n")
    )
    return first_per_key(
        versions, ["creative_id"], ["line_no"], listings="sum(n)", versions="count(1)"
    ).drop("n")


def prepare_user_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train and test users with 0-based labels and one-hot class columns. Test users are unlabelled."""
    return ClickData.load(spark, data_dir).users.selectExpr(
        "user_id", "split", *TARGETS, *one_hot_label_columns()
    )


def time_ordered_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the cleaned log in click order with a consecutive ``ordinal``. File names sort in the same order."""
    with ordinal_scope(
        ClickData.load(spark, data_dir).clicks, CLICK_ORDER, "ordinal"
    ) as log:
        ordered = log.select("event_id", "ordinal", *CLICK_FIELDS)
        return write_table(
            ordered, output_dir or create_scratch_folder(spark), "ordered_log"
        )


def first_clicks(clicks: DataFrame) -> DataFrame:
    """Return the earliest click and ``click_count`` per user and creative. Also supports streaming DataFrames."""
    deduplicated = first_per_key(
        clicks, ["user_id", "creative_id"], CLICK_ORDER, click_count="count(1)"
    )
    return deduplicated.select(
        "user_id", "creative_id", "event_id", "time", "click_times", "click_count"
    )


def first_click_per_creative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the log to the first click per user and creative, with the number of duplicates dropped."""
    deduplicated = first_clicks(ClickData.load(spark, data_dir).clicks)
    return deduplicated.selectExpr(
        "* EXCEPT (click_count)", "click_count - 1 AS dropped_rows"
    )


def write_sample(
    data: ClickData, output_dir: str, fraction: float = 0.1, seed: int = SEED
) -> ClickData:
    """Write a dataset with a seeded ``fraction`` of users, all their clicks and all ad rows for the clicked creatives.

    Output tables have the same names as the inputs, so this fails if ``output_dir`` already contains a dataset.
    """

    def save_table(name: str, df: DataFrame) -> DataFrame:
        return write_table(
            df.select(*data.raw(name).columns), output_dir, name, overwrite=False
        )

    users = save_table(
        "users", sample_keys(data.raw("users"), "user_id", fraction, seed)
    )
    sampled_clicks = sample_keys(data.raw("click_log"), "user_id", fraction, seed)
    clicks = save_table(
        "click_log", filter_clicks_by_users(sampled_clicks, users, data.hot_users)
    )

    raw_ads = data.raw("ads")
    creatives = clicks.select("creative_id").distinct()
    hot_keys = HotKeys(raw_ads, ["creative_id"])
    ads = save_table(
        "ads",
        lookup_join(
            raw_ads, creatives, ["creative_id"], ["line_no"], hot_keys, how="left_semi"
        ),
    )
    return ClickData.of(users=users, click_log=clicks, ads=ads)


def dev_data_sample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a development dataset with 10% of users and return each user's click and known creative counts."""
    sample = write_sample(
        ClickData.load(spark, data_dir), output_dir or create_scratch_folder(spark)
    )
    known_creatives = (
        sample.raw("ads").selectExpr("creative_id", "true AS listed").distinct()
    )
    pair_counts = sample.clicks.groupBy("user_id", "creative_id").count()
    user_counts = (
        lookup_join(
            pair_counts,
            known_creatives,
            ["creative_id"],
            ["user_id"],
            sample.hot_creatives,
        )
        .groupBy("user_id")
        .agg(*to_columns("sum(count) AS clicks", "count(listed) AS creatives"))
    )
    return sample.users.join(user_counts, "user_id", "left").selectExpr(
        "user_id",
        "split",
        "coalesce(clicks, 0) AS click_count",
        "coalesce(creatives, 0) AS listed_creatives",
    )
