"""Helpers for selecting the document columns that operators use and applying operator results to full rows."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, struct, xxhash64

DOC_ID = "CAST(doc_id AS BIGINT)"
TEXT = "make_valid_utf8(coalesce(CAST(text AS STRING), ''))"

# Join key that distinguishes rows with null or duplicate ids. Joins compare null struct fields as equal.
ROW_KEY = f"named_struct('doc_id', {DOC_ID}, 'text_hash', xxhash64({TEXT}))"


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(f"{DOC_ID} AS doc_id", f"{TEXT} AS text")


def select_key_and_text(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(f"{ROW_KEY} AS row_key", f"{TEXT} AS text")


def project_with_barrier(
    rows: DataFrame, carry: list[str], **columns: str
) -> DataFrame:
    """Select the ``carry`` columns and add expensive ``columns`` behind an optimizer barrier to avoid recomputation.

    The optimizer inlines a projected expression into downstream filters and projections, but not across a generator.
    """
    fields = ", ".join(
        f"{expression} AS {name}" for name, expression in columns.items()
    )
    return rows.selectExpr(*carry, f"inline(array(struct({fields})))")


def filter_by_text(
    docs: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Filter ``docs`` with ``filter_fn``, which receives a DataFrame of ``text`` and the original ``row`` struct."""
    return filter_fn(
        docs.select(struct("*").alias("row"), expr(f"{TEXT} AS text"))
    ).select("row.*")


def select_key_and_row(docs: DataFrame) -> DataFrame:
    """Select ``row_key`` and the full ``row`` struct for joining to operator results. ``row.*`` restores the columns."""
    return docs.select(expr(f"{ROW_KEY} AS row_key"), struct("*").alias("row"))


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_column: str, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and a 0 or 1 ``label`` for up to ``max_examples`` labelled ids, sampled by lowest hash.

    Labels with a null id or any other value are ignored. Duplicates are resolved by majority vote, with ties giving 1.
    The limit allows the labels to be broadcast, which avoids shuffling unlabelled text.
    """
    typed_labels = labels.select(
        expr(DOC_ID).alias("doc_id"), col(label_column).cast("int").alias("label")
    )
    labels_by_doc = typed_labels.where(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    ).groupBy("doc_id")
    majority_labels = labels_by_doc.agg(expr("CAST(avg(label) >= 0.5 AS INT) AS label"))
    return select_id_and_text(docs).join(
        broadcast(majority_labels.orderBy(xxhash64("doc_id")).limit(max_examples)),
        "doc_id",
    )
