"""Default sizes and hyperparameters."""

from dataclasses import astuple, dataclass

SEED = 2020

# Model input is truncated to each user's earliest MAX_LEN clicks.
MAX_LEN = 128

# Embedding dimension of the pretrained ``token_vectors`` table.
PRETRAINED_EMBEDDING_DIM = 8

# Exponent applied to token frequencies for skip-gram negative sampling.
NOISE_POWER = 0.75

# Number of target encoding folds for train users. All other users are assigned the next fold index.
ENCODING_FOLDS = 5


@dataclass(frozen=True)
class EmbeddingSettings:
    """Hyperparameters for training token embeddings, and their location in the embedding store.

    With ``noise="batch"``, training uses in-batch negatives reweighted to corpus frequencies. With ``noise="corpus"``,
    negatives are sampled from the full vocabulary, at about twice the compute cost.
    """

    dataset: str = "data"
    dimensions: int = 128
    window: int = 50
    min_count: int = 5
    shuffles: int = 2
    epochs: int = 10
    negatives: int = 5
    noise: str = "batch"
    seed: int = SEED

    def __post_init__(self) -> None:
        if (
            min(
                self.dimensions,
                self.window,
                self.min_count,
                self.epochs,
                self.negatives,
            )
            < 1
            or self.shuffles < 0
        ):
            raise ValueError(f"embedding settings out of range: {self}")
        if self.noise not in ("batch", "corpus"):
            raise ValueError(f"noise must be 'batch' or 'corpus', got {self.noise!r}")

    @property
    def copies(self) -> int:
        """Number of times each history appears in the corpus."""
        return 1 + self.shuffles

    @property
    def folder_name(self) -> str:
        name = f"embeddings_{self.dataset}_win{self.window}_mincount{self.min_count}_shuffle{self.shuffles}"
        return name if self.noise == "batch" else f"{name}_{self.noise}noise"


@dataclass(frozen=True)
class TrainingSettings:
    """Cross-validation settings and hyperparameters for training classifiers on labelled users.

    ``batch_size`` is per shard. Eight or more shards train in parallel, and their weights are averaged after each
    epoch. If ``learning_rate`` is unset, each network uses an initial rate suited to its architecture.
    """

    folds: int = 20
    fold_index: int = 0
    epochs: int = 10
    max_len: int = MAX_LEN
    batch_size: int = 16
    learning_rate: float | None = None
    weight_decay: float = 1e-4
    max_gradient_norm: float = 1.0
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.folds < 2 or not 0 <= self.fold_index < self.folds:
            raise ValueError(
                f"need two or more folds and an index among them, got {self.fold_index} of {self.folds}"
            )
        if min(self.epochs, self.max_len, self.batch_size) < 1:
            raise ValueError(f"training settings out of range: {self}")


@dataclass(frozen=True)
class StepSettings:
    """Number of users per training step, and the step intervals for merging shards and reporting loss.

    Validation runs after the last step and every ``validation_steps``, or more often to reach ``fewest_validations``.
    Each merge is a Spark job, so scale ``users_per_step`` with the dataset to keep merges in the hundreds per epoch.
    """

    users_per_step: int = 512
    validation_steps: int = 1000
    fewest_validations: int = 4
    merge_steps: int = 100
    report_steps: int = 100

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError(f"step settings must be positive: {self}")
