"""Data-quality reports on the raw tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from clicktraits.functions.cleaning import parse_integer_column, is_missing
from clicktraits.functions.sql import to_columns, literal, stack
from clicktraits.operators.joins import lookup_join
from clicktraits.operators.ordering import first_per_key
from clicktraits.operators.skew import HotKeys
from clicktraits.schema import AD_ATTRIBUTES, CLICK_FIELDS, TARGETS
from clicktraits.sources.scratch import create_local_table
from clicktraits.sources.tables import read_table

AUDITED_COLUMNS = {
    "click_log": CLICK_FIELDS,
    "ads": ("creative_id", *AD_ATTRIBUTES),
    "users": ("user_id", *TARGETS),
}


def _cell_audit_exprs(table: DataFrame, column: str, number: int) -> dict[str, str]:
    """Return SQL expressions for a cell's column index, ``missing`` flag and parsed ``value`` (NULL if invalid)."""
    value = parse_integer_column(table, column)
    if column in TARGETS:
        value = f"IF({value} BETWEEN 1 AND {TARGETS[column]}, {value}, NULL)"
    missing = (
        is_missing(column)
        if dict(table.dtypes)[column] == "string"
        else f"{column} IS NULL"
    )
    return {"column_no": str(number), "missing": missing, "value": value}


def audit_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw column's missing and invalid counts, and the distinct count, min and max of its valid values."""
    table_columns = [
        (name, column)
        for name, columns in AUDITED_COLUMNS.items()
        for column in columns
    ]
    # Add a zero-count placeholder row per column so that columns of empty tables still appear in the report.
    placeholder_rows = [
        (column_no, True, None, 0) for column_no in range(len(table_columns))
    ]
    cell_dfs = [
        create_local_table(
            spark,
            placeholder_rows,
            "column_no INT, missing BOOLEAN, value BIGINT, cells INT",
        )
    ]
    for name, columns in AUDITED_COLUMNS.items():
        table = read_table(spark, data_dir, name)
        cell_dfs.append(
            table.selectExpr(
                stack(
                    _cell_audit_exprs(table, c, table_columns.index((name, c)))
                    for c in columns
                ),
                "1 AS cells",
            )
        )

    value_counts = (
        reduce(DataFrame.union, cell_dfs)
        .groupBy("column_no", "missing", "value")
        .agg(*to_columns("sum(cells) AS cells"))
    )
    report = value_counts.groupBy("column_no").agg(
        *to_columns(
            "sum(cells) AS row_count",
            "sum(IF(missing, cells, 0)) AS missing_count",
            "sum(IF(NOT missing AND value IS NULL, cells, 0)) AS invalid_count",
            "count(value) AS distinct_count",
            "min(value) AS min_value",
            "max(value) AS max_value",
        )
    )
    tables, columns = zip(*table_columns, strict=True)
    return report.selectExpr(
        f"{literal(tables)}[column_no] AS table_name",
        f"{literal(columns)}[column_no] AS column_name",
        "* EXCEPT (column_no)",
    )


def audit_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate clicks and clicks with no matching ad or user, per split and delivery."""
    clicks = read_table(spark, data_dir, "click_log")
    users = read_table(spark, data_dir, "users").selectExpr(
        "user_id", "split AS user_split"
    )
    creatives = (
        read_table(spark, data_dir, "ads")
        .selectExpr("creative_id", "true AS listed")
        .distinct()
    )

    joined = lookup_join(
        clicks, users, ["user_id"], ["event_id"], HotKeys(clicks, ["user_id"])
    )
    joined = lookup_join(
        joined,
        creatives,
        ["creative_id"],
        ["event_id"],
        HotKeys(clicks, ["creative_id"]),
    )
    coverage = joined.groupBy("split", "delivery").agg(
        *to_columns(
            "count(1) AS click_count",
            "count_if(user_id IS NULL) AS null_user",
            "count_if(creative_id IS NULL) AS null_creative",
            "count_if(user_id IS NOT NULL AND user_split IS NULL) AS unlisted_user",
            "count_if(creative_id IS NOT NULL AND listed IS NULL) AS unlisted_creative",
            "count_if(user_split != split) AS other_split_user",
        )
    )
    deduplicated_counts = (
        first_per_key(clicks, CLICK_FIELDS, ["event_id"])
        .groupBy("split", "delivery")
        .count()
    )
    return coverage.join(deduplicated_counts, ["split", "delivery"], "left").selectExpr(
        *coverage.columns, "click_count - coalesce(count, 0) AS repeated_rows"
    )
