"""Check the quality classifier's rules and lasso weights against a Python reference, using noisy labels."""

import operator
import random
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import RandomForestClassifier

from clicktraits.llm import quality
from clicktraits.sources.scratch import create_local_table
from tests.comparing import rows_of
from tests.llm.corpora import documents, generate_prose

L1_PENALTY = 0.02
COMPARISONS = {"<=": operator.le, ">": operator.gt}

Condition = tuple[str, str, float]


@dataclass(frozen=True)
class FitResult:
    model: quality.RuleEnsemble
    printed_trees: list[str]
    extracted: list[list[str]]
    statistics: pd.DataFrame
    labels: np.ndarray
    scores: np.ndarray

    def holds(self, conditions: list[Condition]) -> np.ndarray:
        return np.all(
            [
                COMPARISONS[op](self.statistics[name], threshold)
                for name, op, threshold in conditions
            ],
            axis=0,
        )


def generate_example(seed: int) -> tuple[str, int]:
    """Generate partly corrupted synthetic text and its label. Long, clean text is positive, with 10% label noise."""
    rng = random.Random(seed)
    length = rng.randint(10, 120)
    corruption_rate = rng.random()
    words = [
        word + "#" * (rng.random() < corruption_rate)
        for word in generate_prose(seed, length).split()
    ]
    return " ".join(words), int(
        (length > 35 and corruption_rate < 0.6) != (rng.random() < 0.1)
    )


@pytest.fixture(scope="module")
def fit(spark) -> FitResult:
    texts, labels = zip(*map(generate_example, range(400)))
    docs = documents(spark, enumerate(texts))
    trees = []
    labels_df = create_local_table(
        spark, enumerate(labels), "doc_id BIGINT, quality INT"
    )

    class RandomForestSpy(RandomForestClassifier):
        def _fit(self, dataset):
            forest = super()._fit(dataset)
            trees.extend(forest.trees)
            return forest

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(quality, "RandomForestClassifier", RandomForestSpy)
        model = quality.fit_rule_ensemble(docs, labels_df, trees=6, lasso=L1_PENALTY)
    return FitResult(
        model,
        [tree.toDebugString for tree in trees],
        [list(quality._extract_rules(tree._java_obj.rootNode(), {})) for tree in trees],
        quality.compute_text_statistics(docs).toPandas().sort_values("doc_id"),
        np.array(labels),
        np.array(
            [score for _, score in sorted(rows_of(quality.score_quality(docs, model)))]
        ),
    )


def parse_conditions(rule: str) -> list[Condition]:
    return [
        (name, op, float(threshold.rstrip("D")))
        for name, op, threshold in map(str.split, rule.split(" AND "))
    ]


def parse_tree_paths(tree: str) -> list[list[Condition]]:
    """Parse the conditions on each root-to-node path from the indented ``If``/``Else`` lines of a tree debug string."""
    paths, path = [], []
    for line in tree.splitlines():
        if line.lstrip().startswith(("If", "Else")):
            _, _, feature, op, threshold = line.rstrip(")").split()
            depth = len(line) - len(line.lstrip()) - 2
            path = [
                *path[:depth],
                (list(quality.STATISTICS)[int(feature)], op, float(threshold)),
            ]
            paths.append(path)
    return paths


def penalised_loss(
    inputs: np.ndarray, labels: np.ndarray, intercept: float, weights: np.ndarray
) -> float:
    """Return the mean cross-entropy plus an L1 penalty on the weights, rescaled as if inputs were standardised."""
    margins = intercept + inputs @ weights
    return np.mean(np.logaddexp(0, margins) - labels * margins) + L1_PENALTY * np.abs(
        weights
    ) @ inputs.std(axis=0, ddof=1)


def min_penalised_loss(inputs: np.ndarray, labels: np.ndarray) -> float:
    """Find the minimum of ``penalised_loss`` using proximal gradient descent."""
    non_constant = inputs[:, inputs.std(axis=0) > 0]
    scaled = (non_constant - non_constant.mean(axis=0)) / non_constant.std(
        axis=0, ddof=1
    )
    step_size = 4 * len(labels) / np.linalg.norm(scaled, 2) ** 2
    intercept = 0.0
    weights = np.zeros(scaled.shape[1])
    for _ in range(10_000):
        errors = 1 / (1 + np.exp(-intercept - scaled @ weights)) - labels
        intercept = intercept - step_size * errors.mean()
        weights = weights - step_size * errors @ scaled / len(labels)
        weights -= weights.clip(-step_size * L1_PENALTY, step_size * L1_PENALTY)
    return penalised_loss(scaled, labels, intercept, weights)


def test_every_tree_path_becomes_an_equivalent_rule(fit):
    assert (
        max(len(path) for tree in fit.printed_trees for path in parse_tree_paths(tree))
        == 3
    )
    for tree, rules in zip(fit.printed_trees, fit.extracted, strict=True):
        for path, rule in zip(
            parse_tree_paths(tree), map(parse_conditions, rules), strict=True
        ):
            assert set(rule) <= set(path) and (fit.holds(rule) == fit.holds(path)).all()


def test_weights_are_sparse_and_minimise_penalised_loss_over_all_paths(fit):
    candidates = np.transpose(
        [
            fit.holds(path)
            for tree in fit.printed_trees
            for path in parse_tree_paths(tree)
        ]
    )
    selected = np.transpose(
        [fit.holds(parse_conditions(rule)) for rule in fit.model.rules]
    )
    actual_loss = penalised_loss(
        selected,
        fit.labels,
        fit.model.intercept,
        np.array(list(fit.model.rules.values())),
    )
    assert 0 < selected.shape[1] < candidates.shape[1] / 2
    assert actual_loss == pytest.approx(
        min_penalised_loss(candidates, fit.labels), rel=0.005
    )


def test_scores_match_python_rule_evaluation(fit):
    terms = (
        weight * fit.holds(parse_conditions(rule))
        for rule, weight in fit.model.rules.items()
    )
    np.testing.assert_allclose(
        fit.scores, 1 / (1 + np.exp(-fit.model.intercept - sum(terms)))
    )
