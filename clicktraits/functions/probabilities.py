"""SQL expressions for computing probabilities, predictions and losses from classifier logits."""

from clicktraits.schema import TARGETS

# Probabilities are clipped to [CLIP, 1 - CLIP] before taking the logarithm.
CLIP = 1e-15

# Exported probabilities have four decimal places.
EXPORT_SCALE = 10_000


def softmax(logits: str) -> str:
    """Convert logits to class probabilities, subtracting the maximum logit first to avoid overflow."""
    softmax_expr = (
        f"aggregate({logits}, 0D, (total, x) -> total + exp(x - top), "
        f"total -> transform({logits}, x -> exp(x - top) / total))"
    )
    return f"transform(array(array_max({logits})), top -> {softmax_expr})[0]"


def predicted_class(scores: str) -> str:
    """Return the 1-based argmax of ``scores``, taking the first position on ties."""
    return f"CAST(array_position({scores}, array_max({scores})) AS INT)"


def clipped_log_loss(probability: str) -> str:
    """Compute log loss from the true label's probability, clipping it so the loss stays finite at 0."""
    return f"-ln(least(greatest({probability}, {CLIP}D), 1D - {CLIP}D))"


def cross_entropy(logits: str, label: str) -> str:
    """Compute unclipped cross-entropy for a 0-based label, using log-sum-exp to stay finite for extreme logits."""
    max_logit = f"array_max({logits})"
    return f"{max_logit} - {logits}[{label}] + ln(aggregate({logits}, 0D, (total, x) -> total + exp(x - {max_logit})))"


def round_probabilities(probabilities: str) -> str:
    """Round each probability in an array to four decimal places, using half-even rounding."""
    return f"transform({probabilities}, p -> rint(p * {EXPORT_SCALE}) / {EXPORT_SCALE})"


def expand_class_columns(target: str, array_expr: str) -> list[str]:
    """Expand an array with one value per class into the columns ``{target}_0``, ``{target}_1``, ..."""
    return [
        f"{array_expr}[{index}] AS {target}_{index}" for index in range(TARGETS[target])
    ]
