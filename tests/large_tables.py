"""Session options that force large-table query plans on small test tables."""

from clicktraits.operators.skew import HOT_KEY_ROWS_OPTION

# Disable automatic broadcast joins and lower the hot-key threshold so that many keys are treated as skewed.
LARGE_TABLE_OPTIONS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.maxPartitionBytes": "32k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    HOT_KEY_ROWS_OPTION: "40",
}
