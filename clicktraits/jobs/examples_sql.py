"""DuckDB SQL equivalents of the queries in ``examples``."""

from clicktraits.plans.click_data import PROFILE_COLUMNS
from clicktraits.plans.click_data_sql import VIEWS, render_each
from clicktraits.plans.model_inputs_sql import pad_matrix_sql
from clicktraits.plans.profiles_sql import Z_SCORE

TRAINING_EXAMPLES = f"""{VIEWS},
click_rows AS (SELECT user_id, pos, flatten(list(vector ORDER BY channel)) AS vectors FROM embedded GROUP BY ALL)
SELECT user_id, age, gender, [{render_each(Z_SCORE, PROFILE_COLUMNS)}] AS dense,
       {pad_matrix_sql("real_rows", "0::FLOAT", 48)} AS matrix
FROM people JOIN profiles USING (user_id)
LEFT JOIN (SELECT user_id, list(vectors ORDER BY pos) AS real_rows FROM click_rows GROUP BY ALL) USING (user_id)
"""


def _build_examples_sql(
    layout_name: str, channels: dict[str, int], dense: list[str]
) -> str:
    vectors_expr = (
        render_each(
            "any_value(vector[1:{1}]) FILTER (feature = '{0}')",
            channels.items(),
            " || ",
        )
        or "NULL"
    )
    return f"""
    SELECT '{layout_name}' AS layout, user_id, age, gender, [{render_each(Z_SCORE, dense)}]::DOUBLE[] AS dense,
           {pad_matrix_sql("real_rows", "0::FLOAT", sum(channels.values())) if channels else "[]::FLOAT[][]"} AS matrix
    FROM people JOIN profiles USING (user_id) LEFT JOIN (
        SELECT user_id, list(vectors ORDER BY pos) AS real_rows
        FROM (SELECT user_id, pos, {vectors_expr} AS vectors FROM embedded GROUP BY user_id, pos) GROUP BY user_id
    ) USING (user_id)"""


CHOSEN_EXAMPLES = VIEWS + " UNION ALL ".join(
    [
        _build_examples_sql(
            "mixed",
            {"industry": 4, "creative_id": 8, "product_category": 2},
            ["user_id_click_times_mean", "user_id__size"],
        ),
        _build_examples_sql("sequence_only", {"advertiser_id": 6, "product_id": 3}, []),
        _build_examples_sql("dense_only", {}, list(PROFILE_COLUMNS)),
    ]
)
