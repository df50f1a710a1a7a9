"""Column names, column orders and class counts shared by every job."""

# Sentinel for missing values after cleaning. It is counted, grouped and tokenized like any other value.
MISSING = -1

TRAIN, TEST = "train", "test"
SPLITS = (TRAIN, TEST)

# Prediction targets and the number of classes in each.
TARGETS = {"age": 10, "gender": 2}
CLASSES = tuple(
    (target, index) for target, count in TARGETS.items() for index in range(count)
)
CLASS_COLUMNS = tuple(f"{target}_{index}" for target, index in CLASSES)

CLICK_FIELDS = ("time", "user_id", "creative_id", "click_times")
AD_ATTRIBUTES = ("ad_id", "product_id", "product_category", "advertiser_id", "industry")
LOG_COLUMNS = ("event_id", *CLICK_FIELDS, *AD_ATTRIBUTES)

# Sort keys that define a total order on a user's history: day, then position in the source files.
CLICK_ORDER = ("time", "event_id")

# Id column order for stored sequences, model input channels and target encodings, respectively.
SEQUENCE_FEATURES = (
    "ad_id",
    "creative_id",
    "advertiser_id",
    "product_id",
    "industry",
    "product_category",
)
EMBEDDING_CHANNELS = (
    "creative_id",
    "ad_id",
    "advertiser_id",
    "product_id",
    "industry",
    "product_category",
)
PIVOT_COLUMNS = ("creative_id", "ad_id", "product_id", "advertiser_id", "industry")

NUMERIC_FEATURES = ("time", "click_times")

# The dense per-user features, as (value column, aggregate) pairs.
DISTINCT_COUNT_COLUMNS = (
    "ad_id",
    "creative_id",
    "advertiser_id",
    "industry",
    "product_id",
    "time",
)
PROFILE_AGG_SPECS = (
    ("", "size"),
    *((column, "unique") for column in DISTINCT_COUNT_COLUMNS),
    ("click_times", "sum"),
    ("click_times", "mean"),
    ("click_times", "std"),
)

TABLE_SCHEMAS = {
    "click_log": (
        "event_id BIGINT, time BIGINT, user_id BIGINT, creative_id BIGINT, click_times BIGINT, "
        "split STRING, delivery INT"
    ),
    "journey_log": "event_id BIGINT, time BIGINT, user_id BIGINT, creative_id BIGINT, click_times BIGINT, split STRING",
    "ads": (
        "line_no BIGINT, creative_id BIGINT, ad_id BIGINT, product_id STRING, product_category BIGINT, "
        "advertiser_id BIGINT, industry STRING, split STRING"
    ),
    "users": "user_id BIGINT, age SMALLINT, gender SMALLINT, split STRING, line_no BIGINT",
    "click_csv_lines": "file_id BIGINT, line_no BIGINT, line STRING",
    "token_vectors": "token STRING, feature STRING, vector ARRAY<FLOAT>",
    "head_weights": "fold_index INT, target STRING, class_index INT, bias DOUBLE, weights ARRAY<DOUBLE>",
    "checkpoint_logits": (
        "user_id BIGINT, fold_index INT, step INT, age_logits ARRAY<DOUBLE>, gender_logits ARRAY<DOUBLE>"
    ),
}
