"""Shared assertions and metrics for the embeddings and predictions produced by any job."""

import numpy as np
import pandas as pd

from clicktraits.plans.click_data_sql import VIEWS
from clicktraits.schema import TARGETS
from tests.comparing import assert_rows_equal, run_sql


def normalize_vectors(vectors: pd.DataFrame, expected_dim: int = 128) -> np.ndarray:
    matrix = np.stack(vectors["vector"]).astype(float)
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    assert (
        matrix.shape[1] == expected_dim
        and np.isfinite(matrix).all()
        and (norms > 0).all()
    )
    return matrix / norms


def advertiser_cosine_gap(creatives: pd.DataFrame, data_dir: str) -> float:
    """Return the mean cosine similarity of same-advertiser creative pairs minus that of cross-advertiser pairs."""
    advertiser_by_creative = dict(
        run_sql(
            data_dir,
            f"{VIEWS} SELECT creative_id::VARCHAR, advertiser_id FROM first_ads",
        )
    )
    advertiser_ids = (
        creatives["token"].map(advertiser_by_creative).fillna(-1).to_numpy()
    )
    unit_vectors, advertiser_ids = (
        normalize_vectors(creatives)[advertiser_ids >= 0],
        advertiser_ids[advertiser_ids >= 0],
    )

    def cosine_sum_and_count(group: np.ndarray) -> np.ndarray:
        return np.array(
            [(group.sum(axis=0) ** 2).sum() - len(group), len(group) * (len(group) - 1)]
        )

    within = sum(
        cosine_sum_and_count(unit_vectors[advertiser_ids == advertiser])
        for advertiser in set(advertiser_ids)
    )
    between = cosine_sum_and_count(unit_vectors) - within
    return within[0] / within[1] - between[0] / between[1]


def load_true_labels(data_dir: str) -> pd.DataFrame:
    """Load the 1-based labels of training users with a valid age and gender."""
    predicate = "split = 'train' AND age BETWEEN 1 AND 10 AND gender BETWEEN 1 AND 2"
    rows = run_sql(
        data_dir, f"SELECT user_id, age, gender FROM users WHERE {predicate}"
    )
    return pd.DataFrame(rows, columns=["user_id", *TARGETS])


def assert_valid_predictions(predictions: pd.DataFrame, data_dir: str) -> None:
    """Assert one row per user, with probabilities rounded to four decimals that sum to 1 and an argmax prediction."""
    assert_rows_equal(
        [(user,) for user in predictions["user_id"]],
        run_sql(data_dir, "SELECT user_id FROM users"),
    )
    for target, num_classes in TARGETS.items():
        probs = predictions[
            [f"{target}_{index}" for index in range(num_classes)]
        ].to_numpy()
        assert (probs >= 0).all() and np.array_equal(probs, probs.round(4))
        assert np.abs(probs.sum(axis=1) - 1).max() <= 0.001
        assert np.array_equal(
            probs[np.arange(len(probs)), predictions[f"predict_{target}"] - 1],
            probs.max(axis=1),
        )


def assert_roles(predictions: pd.DataFrame, data_dir: str) -> None:
    labelled_user_ids = set(load_true_labels(data_dir)["user_id"])
    assert (
        set(predictions.query("role in ('fit', 'dev')")["user_id"]) == labelled_user_ids
    )
    assert set(predictions["role"]) <= {"fit", "dev", "unlabelled"}
    assert abs((predictions["role"] == "dev").sum() - len(labelled_user_ids) / 20) <= 1


def accuracy_gain_over_baseline(
    predictions: pd.DataFrame, data_dir: str
) -> dict[str, float]:
    """Return the accuracy on labelled users minus the majority-class baseline, for each target."""
    labelled = predictions.merge(load_true_labels(data_dir), on="user_id")
    return {
        target: (labelled[f"predict_{target}"] == labelled[target]).mean()
        - labelled[target].value_counts(normalize=True).max()
        for target in TARGETS
    }
