"""Tests for network computations, the distributed trainer and the training jobs."""

from dataclasses import replace
from itertools import islice

import numpy as np
import pytest

from clicktraits.jobs import scoring
from clicktraits.jobs.examples import build_pooled_examples
from clicktraits.learning import trainer
from clicktraits.learning.heads import fit_head, load_heads
from clicktraits.learning.network import Examples, Model, Network
from clicktraits.learning.trainer import score, train
from clicktraits.plans.click_data import ClickData
from clicktraits.plans.click_data_sql import VIEWS
from clicktraits.plans.model_inputs import load_pretrained_channels
from clicktraits.schema import TARGETS
from clicktraits.settings import TrainingSettings
from clicktraits.sources.scratch import create_local_table
from clicktraits.sources.tables import read_table
from tests.comparing import assert_rows_equal, rows_of, run_sql

EXAMPLE_SCHEMA = "user_id BIGINT, split STRING, age SMALLINT, gender SMALLINT, cv_fold INT, inputs ARRAY<FLOAT>"
FAST_TRAINING_SETTINGS = TrainingSettings(folds=3, epochs=2)


def cross_entropy(logits: np.ndarray, labels: np.ndarray) -> float:
    return float(
        (
            np.logaddexp.reduce(logits, axis=1) - logits[np.arange(len(labels)), labels]
        ).mean()
    )


def load_head_inputs(data_dir: str) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return labelled users' mean-pooled embeddings, with a trailing 1 for the bias, and their 0-based labels."""
    rows = run_sql(
        data_dir,
        f"""{VIEWS}
        SELECT list(mean_value ORDER BY channel, dim) || [1], age, gender FROM pooled JOIN people USING (user_id)
        WHERE age BETWEEN 0 AND 9 AND gender IN (0, 1) GROUP BY user_id, age, gender""",
    )
    inputs, *labels = map(np.array, zip(*rows, strict=True))
    return inputs, dict(zip(TARGETS, labels, strict=True))


def build_head_matrix(rows: list) -> np.ndarray:
    return np.array(
        [
            [*row.weights, row.bias]
            for row in sorted(rows, key=lambda row: row.class_index)
        ]
    ).T


@pytest.fixture(scope="module")
def tiny_examples(spark, tiny_dir):
    data = ClickData.load(spark, tiny_dir)
    return build_pooled_examples(
        data, load_pretrained_channels(data), FAST_TRAINING_SETTINGS
    )


@pytest.mark.parametrize(
    "network",
    [
        Network(("gender",), (1, 3)),
        Network(("age",), (0, 3), hidden=(5, 4), dropout=0.3),
        Network(
            ("age", "gender"),
            (0, 2),
            hidden=(4,),
            filter_widths=(1, 3),
            filters=2,
            click_width=2,
        ),
    ],
    ids=["linear", "hidden_layers", "convolutional"],
)
def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(0)
    lengths = np.array([4, 0, 1, 6])
    clicks = rng.normal(size=(11, 2))
    clicks[6:] = clicks[5]
    labels = {"age": np.array([0, 9, 3, 3]), "gender": np.array([1, 0, 0, 1])}
    examples = Examples(
        rng.normal(size=(4, 3)), labels, clicks, np.cumsum(lengths) - lengths, lengths
    )
    parameters = rng.normal(size=network.size)

    def loss(weights: np.ndarray) -> float:
        logits = network.logits(weights, examples, np.random.default_rng(7))
        return sum(
            cross_entropy(logits[:, classes], labels[target])
            for target, classes in network.outputs.items()
        )

    expected = [
        (loss(parameters + delta) - loss(parameters - delta)) / 2e-6
        for delta in 1e-6 * np.eye(network.size)
    ]
    _, gradient = network.losses_and_gradient(
        parameters, examples, np.random.default_rng(7)
    )
    np.testing.assert_allclose(gradient, expected, atol=1e-5)


def test_sliding_windows_match_zero_padded_matrix():
    clicks = np.array([[1.0], [2.0], [3.0]])
    lengths = np.array([2, 0, 1])
    windows, window_counts = Examples(
        np.zeros((3, 0)), {}, clicks, np.array([0, 2, 2]), lengths
    ).windows(2)
    assert windows.tolist() == [
        [1, 2],
        [2, 0],
        [0, 0],
        [3, 0],
    ] and window_counts.tolist() == [2, 1, 1]


def test_training_is_independent_of_partitioning_and_held_out_labels(tiny_examples):
    def fit_parameters(df) -> np.ndarray:
        *_, (model,) = train(
            df,
            [Model.untrained(Network(("age",), tiny_examples.span(), (6,), 0.2), 0, 1)],
            FAST_TRAINING_SETTINGS,
        )
        return model.parameters

    relabelled_df = tiny_examples.rows.selectExpr(
        "* EXCEPT (age)", "IF(cv_fold > 0, age, 4S) AS age"
    )
    np.testing.assert_array_equal(
        fit_parameters(relabelled_df.repartition(5)), fit_parameters(tiny_examples.rows)
    )


@pytest.mark.parametrize(
    "network",
    [Network(("age",), (0, 30)), Network(("age", "gender"), (2, 9), (5,), 0.2)],
)
def test_grouped_training_matches_individual_training(network):
    def run_epoch(models) -> tuple[np.ndarray, np.ndarray]:
        return trainer._run_epoch(
            models, data, np.arange(200), TrainingSettings(), np.random.default_rng(1)
        )

    rng = np.random.default_rng(0)
    labels = {"age": rng.integers(0, 10, 200), "gender": rng.integers(0, 2, 200)}
    data = Examples(
        rng.normal(size=(200, 30)),
        labels,
        np.zeros((0, 0)),
        np.zeros(200),
        np.zeros(200),
    )
    base_model = Model.untrained(network, 0, 1)
    grid = [
        replace(base_model, learning_rate=rate, weight_decay=decay)
        for rate in (None, 0.01)
        for decay in (None, 1.0)
    ]
    assert trainer._group_compatible_models(
        [*grid, replace(base_model, held_out=1)]
    ) == [[0, 1, 2, 3], [4]]
    for model, *grouped in zip(grid, *run_epoch(grid), strict=True):
        np.testing.assert_allclose(
            np.concatenate(grouped),
            np.concatenate(run_epoch(model)),
            rtol=1e-12,
            atol=1e-15,
        )


@pytest.mark.parametrize(("users", "batch_size"), [(30, 16), (30, 512), (1000, 512)])
def test_batch_size_is_respected_for_any_dataset_size(monkeypatch, users, batch_size):
    network, sizes = Network(("gender",), (0, 1)), []
    data = Examples(
        np.ones((users, 1)), {}, np.zeros((0, 0)), np.zeros(users), np.zeros(users)
    )
    monkeypatch.setattr(
        Network,
        "losses_and_gradient",
        lambda _, weights, batch, random: sizes.append(len(batch.inputs))
        or (0, weights + 1),
    )
    settings = TrainingSettings(batch_size=batch_size)
    trainer._run_epoch(
        Model.untrained(network, 0, 1),
        data,
        np.arange(users),
        settings,
        np.random.default_rng(0),
    )
    assert (
        sum(sizes) == users
        and max(sizes) <= batch_size
        and len(sizes) == -(-users // batch_size)
    )


def test_dev_and_test_labels_do_not_leak_into_features(spark, tiny_dir):
    data = ClickData.load(spark, tiny_dir)
    channels = load_pretrained_channels(data)
    before_df = build_pooled_examples(
        data, channels, FAST_TRAINING_SETTINGS, encode_from=data
    ).rows
    dev_ids = tuple(row.user_id for row in before_df.where("cv_fold = 0").collect())
    gender_expr = f"CASE WHEN user_id IN {dev_ids} THEN 3S - gender WHEN split = 'test' THEN 1S ELSE gender END AS gender"
    users_df = data.raw("users").selectExpr("* EXCEPT (gender)", gender_expr)
    relabelled_data = ClickData.of(
        click_log=data.raw("click_log"), ads=data.raw("ads"), users=users_df
    )
    after_df = build_pooled_examples(
        relabelled_data, channels, FAST_TRAINING_SETTINGS, encode_from=relabelled_data
    ).rows
    assert_rows_equal(
        after_df.select("user_id", "inputs"), before_df.select("user_id", "inputs")
    )


@pytest.mark.parametrize("tables", ["tiny_dir", "small_dir", "odd_dir"])
def test_fitted_heads_reach_the_optimum_and_can_be_loaded(
    spark, tmp_path, request, tables
):
    data_dir = request.getfixturevalue(tables)
    fitted_rows = scoring.fit_softmax_heads(spark, data_dir, str(tmp_path)).collect()
    saved_heads = load_heads(read_table(spark, str(tmp_path), "head_weights"), 0, 48)
    inputs, labels = load_head_inputs(data_dir)
    decay = np.append(np.full(48, 1e-4), 0)

    for target, n_classes in TARGETS.items():
        rows = [row for row in fitted_rows if row.target == target]

        def objective(
            weights: np.ndarray, y_true: np.ndarray = labels[target]
        ) -> float:
            return (
                cross_entropy(inputs @ weights, y_true) + (decay @ weights**2).sum() / 2
            )

        # Compute the reference optimum using Newton's method with step halving.
        weights = np.zeros((49, n_classes))
        for _ in range(25):
            probs = np.exp(
                inputs @ weights
                - np.logaddexp.reduce(inputs @ weights, axis=1, keepdims=True)
            )
            gradient = (
                inputs.T @ (probs - np.eye(n_classes)[labels[target]]) / len(inputs)
                + decay[:, None] * weights
            )
            weighted_inputs = (inputs[:, :, None] * probs[:, None, :]).reshape(
                len(inputs), -1
            )
            same_class_term = (
                weighted_inputs.T @ inputs.repeat(n_classes, axis=1)
            ) * np.tile(np.eye(n_classes), (49, 49))
            hessian = (same_class_term - weighted_inputs.T @ weighted_inputs) / len(
                inputs
            ) + np.diag(decay.repeat(n_classes) + 1e-9)
            step = np.linalg.solve(hessian, gradient.ravel()).reshape(weights.shape)
            weights = min(
                (weights - step / 2**halvings for halvings in range(8)), key=objective
            )

        assert {row.labelled_users for row in rows} == {len(inputs)}
        assert rows[0].objective == pytest.approx(objective(build_head_matrix(rows)))
        assert rows[0].objective <= 1.005 * objective(weights) + 0.0005
        np.testing.assert_array_equal(
            saved_heads[target].parameters, build_head_matrix(rows).ravel()
        )


def test_head_fitted_on_single_class_has_finite_weights(spark):
    examples_df = create_local_table(
        spark,
        [(user, "train", 3, 1, 0, [float(user)]) for user in range(3)],
        EXAMPLE_SCHEMA,
    )
    (layer,) = (head := fit_head(examples_df, "age", 1, 1e-4)).network.layers(
        head.parameters
    )
    assert np.isfinite(layer).all() and cross_entropy(layer[-1:], np.array([3])) < 1e-6


def test_load_heads_rejects_missing_classes_and_wrong_input_size(spark, tiny_dir):
    heads_df = read_table(spark, tiny_dir, "head_weights")
    with pytest.raises(ValueError, match="classes 0 to 9"):
        load_heads(heads_df.where("class_index != 4"), 0, 48)
    with pytest.raises(ValueError, match="does not take 40 inputs"):
        load_heads(heads_df, 0, 40)


def test_continued_training_resumes_from_checkpoint(spark, tiny_dir, tmp_path):
    data = ClickData.load(spark, tiny_dir)
    settings = TrainingSettings(epochs=4)
    examples = scoring.build_head_examples(
        data, load_pretrained_channels(data), settings
    )
    heads = load_heads(data.raw("head_weights"), 0, 48)

    def run_training(folder: str, epochs: int | None = None) -> list[Model]:
        states = scoring.continue_training(
            examples, heads, str(tmp_path / folder), settings
        )
        return [
            model for state in islice(states, epochs and epochs + 1) for model in state
        ]

    run_training("stopped", epochs=2)
    mtimes = {
        path: path.stat().st_mtime_ns for path in (tmp_path / "stopped").rglob("*.json")
    }
    resumed = run_training("stopped")
    assert len(mtimes) == 4 and all(
        path.stat().st_mtime_ns == mtime for path, mtime in mtimes.items()
    )
    assert [model.parameters.tolist() for model in resumed] == [
        model.parameters.tolist() for model in run_training("whole")
    ]

    report, (inputs, labels) = scoring.describe_heads(
        examples, resumed
    ).collect(), load_head_inputs(tiny_dir)
    for target in TARGETS:
        initial, final = (
            [row for row in report if (row.target, row.epoch) == (target, epoch)]
            for epoch in (0, 4)
        )
        saved_rows = (
            data.raw("head_weights")
            .where(f"fold_index = 0 AND target = '{target}'")
            .collect()
        )
        np.testing.assert_array_equal(
            build_head_matrix(initial), build_head_matrix(saved_rows)
        )
        assert (
            initial[0].loss
            > final[0].loss
            == pytest.approx(
                cross_entropy(inputs @ build_head_matrix(final), labels[target])
            )
        )


def test_continued_training_starts_from_saved_weights_and_reduces_loss(spark, data_dir):
    checkpoints_df = scoring.continue_head_training(spark, data_dir)
    saved_rows = run_sql(
        data_dir,
        "SELECT target, class_index, bias, weights FROM head_weights WHERE fold_index = 0",
    )
    assert checkpoints_df.count() == 11 * len(saved_rows)
    assert_rows_equal(
        checkpoints_df.where("epoch = 0").select(
            "target", "class_index", "bias", "weights"
        ),
        saved_rows,
    )
    losses = {(row.target, row.epoch): row.loss for row in checkpoints_df.collect()}
    assert (
        losses["age", 10] < losses["age", 0]
        and losses["gender", 10] < losses["gender", 0]
    )
