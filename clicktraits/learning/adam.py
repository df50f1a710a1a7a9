"""Adam optimizer (Kingma and Ba, 2015) for one model, or vectorized over several models of the same network."""

from collections.abc import Sequence

import numpy as np

from clicktraits.learning.network import Examples, Model
from clicktraits.settings import TrainingSettings

_FAST_DECAY, _SLOW_DECAY = 0.9, 0.999


def init_optimizer_state(model: Model) -> np.ndarray:
    """Return the initial optimizer state as three rows: the parameters and zeroed first and second gradient moments."""
    return np.pad(model.parameters[None], [(0, 2), (0, 0)])


class Adam:
    """Updates ``state`` in place. A model's learning rate and weight decay, if set, override those in ``settings``.

    With several ``models``, each of the state's three components has one row per model.
    """

    def __init__(
        self,
        models: Model | Sequence[Model],
        settings: TrainingSettings,
        state: np.ndarray,
    ):
        models, column_shape = models if isinstance(models, Sequence) else [models], (
            *state.shape[1:-1],
            1,
        )
        self.state = state
        self._network = models[0].network
        self._longest_gradient = settings.max_gradient_norm
        rates = [
            model.learning_rate or settings.learning_rate or model.network.learning_rate
            for model in models
        ]
        decays = [
            settings.weight_decay if model.weight_decay is None else model.weight_decay
            for model in models
        ]
        self._first_rate = np.reshape(rates, column_shape)
        self._decay = self._network.weight_mask() * np.reshape(
            decays, column_shape
        ).astype(state.dtype)

    def step(
        self, batch: Examples, timestep: int, progress: float, rng: np.random.Generator
    ) -> np.ndarray:
        """Apply one update, bias-corrected for ``timestep``. The learning rate decays linearly to 0 at ``progress`` 1.

        Returns each target's mean cross-entropy on ``batch`` before the update.
        """
        parameters, first_moment, second_moment = self.state
        losses, gradient = self._network.losses_and_gradient(parameters, batch, rng)
        gradient /= np.fmax(
            1, np.sqrt(np.vecdot(gradient, gradient)) / self._longest_gradient
        )[..., None]
        gradient += self._decay * parameters
        first_moment += (1 - _FAST_DECAY) * (gradient - first_moment)
        second_moment += (1 - _SLOW_DECAY) * (gradient**2 - second_moment)
        # The mean second moment acts as a floor, so classes not yet seen do not take full steps early in training.
        denom = np.sqrt(
            (second_moment + second_moment.mean(axis=-1, keepdims=True))
            / (1 - _SLOW_DECAY**timestep)
        )
        step_size = (
            self._first_rate * (1 - progress) / (1 - _FAST_DECAY**timestep)
        ).astype(first_moment.dtype)
        parameters -= step_size * first_moment / (denom + 1e-8)
        return losses
