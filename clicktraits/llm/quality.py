"""A quality classifier based on a sparse ensemble of interpretable rules (Friedman and Popescu, 2008).

Each path from the root of a shallow tree is a conjunction of conditions on text statistics. A lasso logistic
regression selects a few of these rules, and the resulting model is a single column expression that runs in the JVM.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from clicktraits.functions.sql import array_of, literal
from clicktraits.llm.documents import (
    project_with_barrier,
    select_id_and_text,
    filter_by_text,
    sample_labelled_texts,
)
from clicktraits.session import cached
from clicktraits.sources.scratch import materialize

_EXAMPLES_PER_TASK = 25_000


def _count_chars(char_class: str) -> str:
    return f"length(regexp_replace(marks, {literal(f'[^{char_class}]+')}, ''))"


def _safe_ratio(part: str, total: str) -> str:
    return f"({part}) / greatest({total}, 1)"


# ``marks`` is the text without spaces and lowercase or caseless letters. For prose it is about a tenth of the
# original size, so it is cheap to search.
STATISTICS = {
    "n_words": "CAST(size(words) AS DOUBLE)",
    "chars_per_word": _safe_ratio("n_chars", "size(words)"),
    "distinct_word_share": _safe_ratio("size(array_distinct(words))", "size(words)"),
    "short_word_share": _safe_ratio(
        "size(filter(words, word -> length(word) BETWEEN 2 AND 3))", "size(words)"
    ),
    "stutter_share": _safe_ratio(
        "size(filter(words, (word, at) -> word = get(words, at - 1)))", "size(words)"
    ),
    "lower_case_share": _safe_ratio("n_chars - length(marks)", "n_chars"),
    "upper_case_share": _safe_ratio(_count_chars(r"\p{Lu}"), "n_chars"),
    "digit_share": _safe_ratio(_count_chars(r"\p{N}"), "n_chars"),
    "symbols_per_word": _safe_ratio(_count_chars(r"\p{S}#%&*@_/"), "size(words)"),
    "stops_per_word": _safe_ratio(_count_chars(".!?"), "size(words)"),
    "words_per_line": _safe_ratio("size(words)", "size(lines)"),
    "distinct_line_share": _safe_ratio("size(array_distinct(lines))", "size(lines)"),
}


def _with_statistics(rows: DataFrame, carry: list[str]) -> DataFrame:
    letters_and_spaces = literal(r"[a-z \p{Ll}\p{Lo}\p{M}]+")
    tokenized = project_with_barrier(
        rows,
        carry,
        words=r"array_remove(split(replace(replace(text, '\n', ' '), '\t', ' '), ' '), '')",
        lines=r"array_remove(split(text, '\n'), '')",
        marks=f"regexp_replace(text, {letters_and_spaces}, '')",
        n_chars="length(text)",
    )
    return project_with_barrier(tokenized, carry, **STATISTICS)


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``STATISTICS`` of each full text. All statistics are 0 for null or empty text."""
    return _with_statistics(select_id_and_text(docs), ["doc_id"])


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted SQL predicates. The log-odds of label 1 are ``intercept`` plus the weights of the matching ``rules``."""

    intercept: float
    rules: dict[str, float]

    def score(self) -> Column:
        """Return the probability of label 1 as an expression over the ``STATISTICS`` columns."""
        terms = [literal(self.intercept)]
        terms += [
            f"if({rule}, {literal(weight)}, 0D)" for rule, weight in self.rules.items()
        ]
        # Pairwise summation keeps the expression tree shallow even with many rules.
        while len(terms) > 1:
            terms = [
                f"({' + '.join(terms[start : start + 2])})"
                for start in range(0, len(terms), 2)
            ]
        return expr(f"1 / (1 + exp(-({terms[0]})))")


def _extract_rules(node, bounds: dict[str, float]) -> Iterator[str]:
    """Yield a rule for each descendant of ``node``, keeping only the deepest bound per feature and operator."""
    if node.numDescendants() == 0:
        return
    feature = list(STATISTICS)[node.split().featureIndex()]
    threshold = node.split().threshold()
    for child, comparison in ((node.leftChild(), "<="), (node.rightChild(), ">")):
        child_bounds = {**bounds, f"{feature} {comparison}": threshold}
        yield " AND ".join(
            f"{feature_op} {literal(bound)}"
            for feature_op, bound in sorted(child_bounds.items())
        )
        yield from _extract_rules(child, child_bounds)


def _select_features(examples: DataFrame, expressions: list[str]) -> DataFrame:
    return examples.selectExpr("label", f"{array_of(expressions)} AS features")


def _vectorize_features(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "features", array_to_vector(col("features").cast("ARRAY<DOUBLE>"))
    )


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_examples: int = 200_000,
    trees: int = 24,
    max_depth: int = 3,
    lasso: float = 0.002,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble on the statistics of at most ``max_examples`` texts from ``sample_labelled_texts``.

    Duplicate rows count once. If either class is missing, the model has no rules and predicts the smoothed prior of
    label 1, which is 0.5 when there are no labels.
    """
    labelled = _with_statistics(
        sample_labelled_texts(docs, labels, label_column, max_examples),
        ["doc_id", "label"],
    )
    deduplicated = materialize(labelled.distinct())
    class_counts = dict(deduplicated.groupBy("label").count().collect())
    prior = RuleEnsemble(
        math.log((class_counts.get(1, 0) + 1) / (class_counts.get(0, 0) + 1)), {}
    )
    if len(class_counts) < 2:
        return prior

    # Partitioning and row order depend only on the examples, which makes the random forest reproducible.
    num_partitions = math.ceil(sum(class_counts.values()) / _EXAMPLES_PER_TASK)
    with cached(
        deduplicated.repartition(num_partitions, "doc_id").sortWithinPartitions(
            *deduplicated.columns
        )
    ) as examples:
        forest = RandomForestClassifier(
            numTrees=trees, maxDepth=max_depth, maxBins=128, seed=seed
        )
        fitted_trees = forest.fit(
            _vectorize_features(_select_features(examples, list(STATISTICS)))
        ).trees
        rules = sorted(
            {
                rule
                for tree in fitted_trees
                for rule in _extract_rules(tree._java_obj.rootNode(), {})
            }
        )
        if not rules:
            return prior
        # Aggregate examples with the same label and rule matches into one weighted row to keep solver iterations cheap.
        weighted_examples = materialize(
            _select_features(examples, rules)
            .groupBy("label", "features")
            .count()
            .repartition(num_partitions)
        )
    regression = LogisticRegression(
        regParam=lasso, elasticNetParam=1.0, weightCol="count", maxIter=40, tol=1e-4
    )
    lasso_model = regression.fit(_vectorize_features(weighted_examples))
    weights = zip(rules, lasso_model.coefficients.toArray().tolist(), strict=True)
    return RuleEnsemble(
        lasso_model.intercept, {rule: weight for rule, weight in weights if weight}
    )


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each row.

    Identical texts get the same score, and null text is treated as empty.
    """
    return compute_text_statistics(docs).select("doc_id", model.score().alias("score"))


def filter_by_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``threshold``, without a shuffle."""
    return filter_by_text(
        docs,
        lambda rows: _with_statistics(rows, ["row"]).where(model.score() >= threshold),
    )
