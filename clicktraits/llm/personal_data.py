"""Detect personal data (PII) using weak supervision, with no labeled examples.

Candidate spans are extracted and materialized in one pass. Regular expressions, word lists and context rules vote on
each. The votes, weighted by estimated labeler reliability, become soft labels for a logistic regression over a span's
shape, words and context. That classifier makes the final prediction and generalizes to spans that no labeler covers.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clicktraits.functions.sql import array_of, literal, stack
from clicktraits.llm.batches import fast_to_pylist, slice_batches
from clicktraits.llm.documents import select_id_and_text
from clicktraits.llm.span_candidates import KINDS, candidates
from clicktraits.llm.span_labelers import (
    LABELERS,
    REGEX,
    Labeler,
    estimate_reliabilities,
    vote_weights,
)
from clicktraits.operators.sizing import repartition_small_scan
from clicktraits.sources.scratch import materialize

_CANDIDATES_SCHEMA = """doc_id BIGINT, candidates ARRAY<STRUCT<
    kind: STRING, start: BIGINT, end: BIGINT, base: BOOLEAN, checked: BOOLEAN, value: STRING, before: STRING,
    after: STRING>>"""

# Soft label and sample weight when every labeler abstains: the candidate is probably not PII, but the evidence is weak.
_UNVOTED_LABEL, _UNVOTED_WEIGHT = 0.1, 0.1

_SAMPLE_RESOLUTION = 1 << 40


@dataclass(frozen=True)
class SpanSettings:
    """Span model settings. Reliabilities use all candidates; the classifier trains on about ``max_examples`` per kind.

    Features are hashed into ``2 ** hash_bits`` buckets. A candidate is accepted above the probability ``threshold``.
    """

    labelers: Sequence[Labeler] = LABELERS
    max_examples: int = 25_000
    hash_bits: int = 17
    threshold: float = 0.5


class SpanModel(NamedTuple):
    """Estimated reliabilities by labeler name and the fitted ``classifier`` (None if there was no training data)."""

    reliabilities: dict[str, float]
    classifier: PipelineModel | None
    settings: SpanSettings


def find_candidates(docs: DataFrame) -> DataFrame:
    """Materialize each document's ``doc_id``, ``candidates`` and a unique ``row`` key. The text column is dropped."""
    schema = StructType.fromDDL(_CANDIDATES_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def extract_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            yield pa.record_batch(
                [batch["doc_id"], list(map(candidates, fast_to_pylist(batch["text"])))],
                schema=arrow_schema,
            )

    doc_candidates = repartition_small_scan(select_id_and_text(docs)).mapInArrow(
        extract_candidates, schema
    )
    return materialize(doc_candidates.withColumn("row", monotonically_increasing_id()))


def _featurize_candidates(
    doc_candidates: DataFrame, labelers: Sequence[Labeler]
) -> DataFrame:
    """Return one row per candidate, with the labelers' ``votes`` and the classifier's features as ``terms``.

    Only votes on the span's format are used as features. The classifier must learn the word list and context rule
    signals from the words themselves, which lets it generalize to words those labelers do not cover.
    """

    def tokenize(column: str) -> str:
        return rf"regexp_extract_all(lower({column}), r'\p{{L}}+', 0)"

    spans = doc_candidates.selectExpr("row", "doc_id", "inline(candidates)").selectExpr(
        "*",
        f"{tokenize('value')} AS words",
        f"slice(reverse({tokenize('before')}), 1, 3) AS words_before",
        f"slice({tokenize('after')}, 1, 2) AS words_after",
    )
    shape = r"regexp_replace(regexp_replace(regexp_replace(value, r'\p{Ll}+', 'a'), r'\p{Lu}+', 'A'), '[0-9]', '9')"
    regex_labelers = (
        (index, labeler)
        for index, labeler in enumerate(labelers)
        if labeler.family == REGEX
    )
    span_terms = array_of(
        [
            "'any'",
            f"'shape=' || {shape}",
            "'length=' || int(2 * log2(length(value)))",
            "'first=' || try_element_at(words, 1)",
            "'last=' || try_element_at(words, -1)",
            "'previous=' || get(words_before, 0)",
            r"'marks=' || regexp_extract(before, r'[\p{Punct}\s]{0,4}$', 0)",
            *(
                f"'{labeler.name}=' || nullif(votes[{index}], 0)"
                for index, labeler in regex_labelers
            ),
        ]
    )
    context_terms = ", ".join(
        f"transform(words_{side}, word -> '{side}=' || word)"
        for side in ("before", "after")
    )
    with_votes = spans.selectExpr(
        "*", f"{array_of(labeler.vote for labeler in labelers)} AS votes"
    )
    return with_votes.selectExpr(
        "*",
        f"transform(array_compact(concat({span_terms}, {context_terms})), t -> kind || ':' || t) AS terms",
    )


def _fit_classifier(
    examples: DataFrame, weights: np.ndarray, settings: SpanSettings
) -> PipelineModel | None:
    """Fit on soft labels by emitting each example as both a positive and a negative, weighted by class probability."""
    if not (count := examples.count()):
        return None
    log_odds = " + ".join(
        f"votes[{index}] * {literal(weight)}"
        for index, weight in enumerate(weights.tolist())
    )
    soft_labeled = examples.selectExpr(
        "*", "exists(votes, vote -> vote != 0) AS voted"
    ).selectExpr(
        "terms",
        f"IF(voted, 1 / (1 + exp(-({log_odds}))), {literal(_UNVOTED_LABEL)}) AS personal",
        f"IF(voted, 1D, {literal(_UNVOTED_WEIGHT)}) AS worth",
    )
    labels_expr = stack(
        [
            {"label": "1D", "weight": "worth * personal"},
            {"label": "0D", "weight": "worth * (1 - personal)"},
        ]
    )
    hashing_tf = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=1 << settings.hash_bits,
        binary=True,
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=1 / count,
        standardization=False,
        fitIntercept=False,
        maxIter=50,
        tol=1e-4,
    )
    model = Pipeline(stages=[hashing_tf, regression]).fit(
        soft_labeled.selectExpr("terms", labels_expr)
    )
    # Clear the training summary: it references the session, which is not serializable once used for an Observation.
    model.stages[-1]._java_obj.setSummary(
        examples.sparkSession._jvm.scala.Option.empty()
    )
    return model


def fit_span_model(
    doc_candidates: DataFrame, settings: SpanSettings | None = None
) -> SpanModel:
    """Fit a model on ``find_candidates`` output. Only counts of the few distinct vote patterns are collected."""
    settings = settings or SpanSettings()
    spans = _featurize_candidates(doc_candidates, settings.labelers)
    vote_counts = sorted(spans.groupBy("kind", "votes").count().collect())
    votes = np.array([votes for _, votes, _ in vote_counts], float).reshape(
        -1, len(settings.labelers)
    )
    priors = np.array([labeler.trust for labeler in settings.labelers])
    reliabilities = estimate_reliabilities(
        votes, np.array([count for *_, count in vote_counts], float), priors
    )

    kind_counts = [
        sum(count for row_kind, _, count in vote_counts if row_kind == kind)
        for kind in KINDS
    ]
    thresholds = literal(
        _SAMPLE_RESOLUTION * settings.max_examples / max(count, 1)
        for count in kind_counts
    )
    sample_hash = f"pmod(xxhash64(doc_id, start, value), {_SAMPLE_RESOLUTION})"
    sampled = spans.where(
        f"{sample_hash} < element_at({thresholds}, int(array_position({literal(KINDS)}, kind)))"
    )
    examples = materialize(
        sampled.select("terms", "votes").distinct().hint("rebalance")
    )
    classifier = _fit_classifier(examples, vote_weights(reliabilities), settings)
    names = (labeler.name for labeler in settings.labelers)
    return SpanModel(
        dict(zip(names, reliabilities.tolist(), strict=True)), classifier, settings
    )


def accept_spans(doc_candidates: DataFrame, model: SpanModel) -> DataFrame:
    """Return ``doc_id`` and ``spans`` (base spans plus accepted candidates) for each ``find_candidates`` row.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, a ``base`` flag and a
    ``probability``, which is 1 for base spans. Spans are sorted in ``KINDS`` order, then by start.
    """
    spans = _featurize_candidates(doc_candidates, model.settings.labelers)
    accepted = spans.where("base").withColumn("probability", lit(1.0))
    if model.classifier:
        scored = model.classifier.transform(spans.where("NOT base"))
        scored = scored.withColumn(
            "probability", vector_to_array(col("probability"))[1]
        ).select(*accepted.columns)
        accepted = accepted.union(
            scored.where(col("probability") > model.settings.threshold)
        )
    span_expr = f"struct(array_position({literal(KINDS)}, kind), struct(kind, start, end, base, probability) AS span)"
    spans_by_row = accepted.groupBy("row").agg(
        expr(f"sort_array(collect_list({span_expr})).span AS spans")
    )
    return doc_candidates.join(spans_by_row.hint("merge"), "row", "left").selectExpr(
        "doc_id", "coalesce(spans, array()) AS spans"
    )


def find_personal_data(
    docs: DataFrame, settings: SpanSettings | None = None
) -> DataFrame:
    """Fit a span model on ``docs`` and return the ``accept_spans`` result for every row.

    Each text is scanned once, in full, regardless of length. Null or empty texts have no spans, and identical texts
    have identical spans. Rows with null or duplicate ids each get their own result. Other columns are not read, and
    empty input produces empty output.
    """
    doc_candidates = find_candidates(docs)
    return accept_spans(doc_candidates, fit_span_model(doc_candidates, settings))
