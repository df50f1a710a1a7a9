"""Find candidate PII spans in text. Every search runs in time linear in the text length.

*Base* spans match a strict format, pass its validation and are always reported. *Proposals* match a looser pattern
and are left to a classifier.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from string import ascii_letters, digits
from typing import NamedTuple

from clicktraits.llm.gazetteers import CUES, SENTENCE_OPENERS

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "secret", "account", "national_id", "address", "name")

_BEFORE, _AFTER = 40, 20

_EMAIL_LOCAL_PART_CHARS = ascii_letters + digits + "._%+-"
_EMAIL_DOMAIN = re.compile(r"@(?:[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_DIGIT = re.compile("[0-9]")

_CAPITALISED_WORD = r"[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,24}"
_NAME_STOPWORDS = "|".join(
    word.capitalize() for word in (*CUES["name"], *SENTENCE_OPENERS)
)
_PATTERNS_BY_KIND = {
    "email": r"[\w.+-]{1,64} ?[\[(]at[\])] ?[\w-]{1,63}(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]{1,63}){1,8}",
    "national_id": r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "phone": r"(?<![0-9][ .])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-])[0-9]{3,4}[ .-][0-9]{3,5}(?![ .][0-9])",
    "account": r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
    "secret": r"(?=[A-Za-z_-]*[0-9])(?=[0-9_-]*[A-Za-z])[A-Za-z0-9_-]{20,}",
    "address": rf"[0-9]{{1,5}}(?: {_CAPITALISED_WORD}){{2,4}}",
    "name": rf"(?=[A-ZÀ-Þ])(?!(?:{_NAME_STOPWORDS}) ){_CAPITALISED_WORD}(?: [A-Z]\.)?(?: {_CAPITALISED_WORD}){{1,2}}",
}
_COMBINED_PATTERN = "|".join(
    f"(?P<{kind}>{pattern})" for kind, pattern in _PATTERNS_BY_KIND.items()
)
_CANDIDATE_REGEX = re.compile(rf"(?<![\w+-])(?:{_COMBINED_PATTERN})(?![\w-])")


class Candidate(NamedTuple):
    """A span with code point offsets. ``checked`` is the validation result, or None if the kind has no validator."""

    kind: str
    start: int
    end: int
    base: bool
    checked: bool | None
    value: str
    before: str
    after: str


def _is_ip(value: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in value.split(".")
    )


def _is_card(value: str) -> bool:
    """Return whether ``value`` has 16 to 19 digits and passes the Luhn check."""
    number = value.replace(" ", "").replace("-", "")
    terms = (
        sum(divmod(int(digit) << index % 2, 10))
        for index, digit in enumerate(reversed(number))
    )
    return 16 <= len(number) <= 19 and sum(terms) % 10 == 0


def _is_phone(value: str) -> bool:
    return 8 <= sum(map(str.isdigit, value)) <= 15


def _is_iban(value: str) -> bool:
    iban = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


def _is_social_security_number(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


_BASE_NUMERIC_RULES = {
    "ip": (re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}"), _is_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card),
    "phone": (re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}
_VALIDATORS = {"account": _is_iban, "national_id": _is_social_security_number}


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield the leftmost non-overlapping email spans, searching backwards from each ``@`` to avoid rescanning."""
    scan_start = 0
    for match in _EMAIL_DOMAIN.finditer(text):
        at_index, end = match.span()
        start = scan_start + len(
            text[scan_start:at_index].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        scan_start = at_index + 1
        if start < at_index < end - 1:
            yield start, end
            scan_start = end


def find_base_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield ``(kind, start, end)`` for each base span. Invalid matches are dropped without retrying substrings."""
    yield from (("email", *span) for span in _find_email_spans(text))
    if first_digit := _DIGIT.search(text):
        for kind, (pattern, validator) in _BASE_NUMERIC_RULES.items():
            matches = pattern.finditer(text, max(first_digit.start() - 1, 0))
            yield from (
                (kind, *match.span()) for match in matches if validator(match[0])
            )


def candidates(text: str) -> list[Candidate]:
    """Return the base spans in ``text``, plus any proposals that do not overlap them."""

    def build_candidate(
        kind: str, start: int, end: int, base: bool, checked: bool | None
    ) -> Candidate:
        context = text[max(start - _BEFORE, 0) : start], text[end : end + _AFTER]
        return Candidate(kind, start, end, base, checked, text[start:end], *context)

    spans = sorted(
        (build_candidate(*span, True, True) for span in find_base_spans(text)),
        key=lambda span: span.start,
    )
    starts = [span.start for span in spans]
    running_max_ends = list(accumulate((span.end for span in spans), max, initial=0))
    for match in _CANDIDATE_REGEX.finditer(text):
        if running_max_ends[bisect_left(starts, match.end())] <= match.start():
            validator = _VALIDATORS.get(match.lastgroup)
            spans.append(
                build_candidate(
                    match.lastgroup,
                    *match.span(),
                    False,
                    validator and validator(match[0]),
                )
            )
    return spans
