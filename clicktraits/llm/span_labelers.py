"""Weak supervision for candidate spans: labeling functions and reliability estimation (Ratner et al., 2016).

There are no ground-truth labels. A labeler's reliability, the probability that its vote is correct, is estimated
from agreement between labelers using expectation-maximisation (Dawid and Skene, 1979).
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from clicktraits.functions.sql import literal
from clicktraits.llm import gazetteers

REGEX = "regex"
GAZETTEER = "gazetteer"
CONTEXT = "context"

# Weight of a labeler's prior, as a pseudo-count of votes. The prior also breaks ties when two labelers always disagree.
_PRIOR_VOTES = 10
_RELIABILITY_RANGE = (0.5, 0.99)
_MOST_ITERATIONS, _CONVERGED = 500, 1e-7


class Labeler(NamedTuple):
    """A labeling function defined by the SQL conditions ``yes`` and ``no``, with prior reliability ``trust``.

    ``no`` takes precedence, and the labeler abstains if neither holds. Conditions can reference a candidate's fields
    and the lowercase arrays ``words`` (its value), ``words_before`` (previous three) and ``words_after`` (next two).
    """

    name: str
    family: str
    trust: float
    yes: str = "false"
    no: str = "false"

    @property
    def vote(self) -> str:
        return f"CASE WHEN {self.no} THEN -1 WHEN {self.yes} THEN 1 ELSE 0 END"


def _regex_condition(kind: str, pattern: str, field: str = "value") -> str:
    return f"kind = '{kind}' AND {field} RLIKE {literal(pattern)}"


def _prefix_condition(kind: str, prefixes: Iterable[str]) -> str:
    return _regex_condition(kind, f"^({'|'.join(prefixes)})")


def _word_in_condition(kind: str, position: int, entries: Iterable[str]) -> str:
    return f"kind = '{kind}' AND array_contains({literal(entries)}, try_element_at(words, {position}))"


_IS_MIXED_ALPHANUMERIC = "regexp_count(value, '[A-Za-z][0-9]') >= 3"
_HAS_STREET_TYPE = (
    f"arrays_overlap(slice(words, 2, 3), {literal(gazetteers.STREET_TYPES)})"
)
_CUES_BY_KIND_SQL = " ".join(
    f"WHEN '{kind}' THEN {literal(cues)}" for kind, cues in gazetteers.CUES.items()
)

LABELERS = (
    Labeler("format_check", REGEX, 0.95, yes="checked", no="NOT checked"),
    Labeler(
        "spelled_out_email", REGEX, 0.8, yes=_regex_condition("email", r"[\[(]dot[\])]")
    ),
    Labeler(
        "phone_layout",
        REGEX,
        0.75,
        yes=_regex_condition("phone", r"^[+(0]|^[2-9]\d\d([.-])\d{3}\1\d{4}$"),
        no=_regex_condition(
            "phone", r"^[1-9]\d{0,2}([ .]\d{3}){2}$|^((19|20)\d\d[ -]?){3}$"
        ),
    ),
    Labeler(
        "random_looking",
        REGEX,
        0.7,
        yes="kind = 'secret'",
        no=f"kind = 'secret' AND NOT {_IS_MIXED_ALPHANUMERIC}",
    ),
    Labeler(
        "placeholder",
        REGEX,
        0.85,
        no=r"value RLIKE r'(\w)\1{7}|123[ .-]?45[ .-]?6[ .-]?789'",
    ),
    Labeler(
        "given_name",
        GAZETTEER,
        0.85,
        yes=_word_in_condition("name", 1, gazetteers.GIVEN_NAMES),
    ),
    Labeler(
        "surname",
        GAZETTEER,
        0.8,
        yes=_word_in_condition("name", -1, gazetteers.SURNAMES),
    ),
    Labeler(
        "impersonal_name",
        GAZETTEER,
        0.9,
        no=f"kind = 'name' AND arrays_overlap(words, {literal(gazetteers.IMPERSONAL_NAME_WORDS)})",
    ),
    Labeler(
        "street_type",
        GAZETTEER,
        0.85,
        yes="kind = 'address'",
        no=f"kind = 'address' AND NOT {_HAS_STREET_TYPE}",
    ),
    Labeler(
        "mail_domain",
        GAZETTEER,
        0.8,
        yes=_word_in_condition("email", -1, gazetteers.TOP_LEVEL_DOMAINS),
    ),
    Labeler(
        "card_network",
        GAZETTEER,
        0.7,
        yes=_prefix_condition("card", gazetteers.CARD_PREFIXES),
    ),
    Labeler(
        "key_prefix",
        GAZETTEER,
        0.9,
        yes=_prefix_condition("secret", gazetteers.KEY_PREFIXES),
    ),
    Labeler(
        "cue",
        CONTEXT,
        0.85,
        yes=f"arrays_overlap(words_before, CASE kind {_CUES_BY_KIND_SQL} END)",
    ),
    Labeler(
        "impersonal_cue",
        CONTEXT,
        0.9,
        no=f"arrays_overlap(words_before, {literal(gazetteers.IMPERSONAL_CUES)})",
    ),
    Labeler(
        "assignment",
        CONTEXT,
        0.7,
        yes=_regex_condition("secret", r"""[=:] *["']?$""", "before"),
    ),
    Labeler(
        "person_verb",
        CONTEXT,
        0.75,
        yes=f"kind = 'name' AND arrays_overlap(words_after, {literal(gazetteers.PERSON_VERBS)})",
    ),
)


def vote_weights(reliabilities: np.ndarray) -> np.ndarray:
    """Return each labeler's weight, added to a span's PII log-odds for a "yes" vote and subtracted for a "no"."""
    return np.log(reliabilities / (1 - reliabilities))


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, priors: np.ndarray
) -> np.ndarray:
    """Estimate labeler reliabilities from the distinct rows of ``votes`` (1, -1, 0 to abstain) and their ``counts``.

    Assumes that labelers make independent errors and are no worse than chance. A labeler that never overlaps with
    another keeps its prior.
    """
    reliabilities = priors
    total_votes = counts @ np.abs(votes)
    for _ in range(_MOST_ITERATIONS):
        pii_probs = 1 / (1 + np.exp(-votes @ vote_weights(reliabilities)))
        expected_correct = (counts * pii_probs) @ (votes > 0) + (
            counts * (1 - pii_probs)
        ) @ (votes < 0)
        previous = reliabilities
        reliabilities = (
            (expected_correct + _PRIOR_VOTES * priors) / (total_votes + _PRIOR_VOTES)
        ).clip(*_RELIABILITY_RANGE)
        if np.abs(reliabilities - previous).max() < _CONVERGED:
            break
    return reliabilities
