"""Input feature layout of a model."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from clicktraits.plans.click_data import PROFILE_COLUMNS
from clicktraits.schema import EMBEDDING_CHANNELS, NUMERIC_FEATURES


@dataclass(frozen=True)
class Layout:
    """The ordered sequence ``channels``, each mapped to its embedding width, and the ordered ``dense`` columns.

    Either may be empty, but not both.
    """

    channels: Mapping[str, int]
    dense: Sequence[str] = PROFILE_COLUMNS

    def __post_init__(self) -> None:
        for selected, known in (
            self.channels,
            (*EMBEDDING_CHANNELS, *NUMERIC_FEATURES),
        ), (self.dense, PROFILE_COLUMNS):
            if unknown := [name for name in selected if name not in known]:
                raise ValueError(f"unknown features {unknown}; choose from {known}")
        if not (self.channels or self.dense) or min(self.widths, default=1) < 1:
            raise ValueError(
                f"need a feature, and a positive width for each channel: {self}"
            )

    @classmethod
    def standard(cls, width: int) -> "Layout":
        """Return a layout with the six id channels at the same width, and all dense columns."""
        return cls(dict.fromkeys(EMBEDDING_CHANNELS, width))

    @property
    def features(self) -> tuple[str, ...]:
        return tuple(self.channels)

    @property
    def widths(self) -> tuple[int, ...]:
        return tuple(self.channels.values())
