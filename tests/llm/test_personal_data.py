"""Test that base PII spans match reference regexes and that the trained model detects additional spans.

All names, addresses, numbers and credentials in this file are synthetic.
"""

import hashlib
import random
import re
import time
from string import ascii_lowercase

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clicktraits.llm import gazetteers, queries
from clicktraits.llm.personal_data import (
    SpanSettings,
    accept_spans,
    find_candidates,
    find_personal_data,
    fit_span_model,
)
from clicktraits.llm.span_candidates import BASE_KINDS, find_base_spans, candidates
from clicktraits.llm.span_labelers import (
    CONTEXT,
    LABELERS,
    Labeler,
    estimate_reliabilities,
)
from clicktraits.sources.tables import write_table
from tests.comparing import assert_rows_equal, run_sql
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, generate_prose

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@@..+- ()_a0٣é🙂\n",
    "a@b.c",
    "1.",
    "255.",
    "256",
    "0007",
    "4111 1111 1111 1111",
    "+49 30 ",
    "1234",
]


def reference_base_spans(text):
    def is_valid(kind, value):
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        luhn = sum(digits[-1::-2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        return {
            "card": 16 <= len(digits) <= 19 and luhn % 10 == 0,
            "phone": 8 <= len(digits) <= 15,
        }.get(kind, True)

    matches = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def generate_examples(seed, num_examples):
    """Generate ``(text, kind, value)`` examples with one span each. ``kind`` is None for hard negatives (not PII)."""
    rng = random.Random(seed)

    def random_word():
        return "".join(rng.choices(ascii_lowercase, k=7)).capitalize()

    def random_name():
        return " ".join(
            rng.choice(gazetteer).capitalize() if rng.random() < 0.5 else random_word()
            for gazetteer in (gazetteers.GIVEN_NAMES, gazetteers.SURNAMES)
        )

    def random_number(mask):
        return re.sub("9", lambda _: str(rng.randint(2, 8)), mask)

    templates = [
        ("name", "It was signed by {} today.", random_name),
        ("name", "Dear {}, welcome.", random_name),
        (
            None,
            "We sailed to {} in May.",
            lambda: f"{random_word()} {rng.choice([random_word(), 'City'])}",
        ),
        ("secret", 'Set password = "{}" there.', lambda: rng.randbytes(20).hex()),
        (
            None,
            "See the file {} for more.",
            lambda: f"{random_word()}_{random_word()}_draft_{rng.randint(1, 9)}".lower(),
        ),
        (
            "phone",
            "Do call {} soon.",
            lambda: random_number(
                rng.choice(["(999) 999-9999", "999-999-9999", "099 9999 9999"])
            ),
        ),
        (None, "A total of {} was paid.", lambda: random_number("999 999 999")),
        ("national_id", "The ssn is {} now.", lambda: random_number("599-99-9999")),
        (
            "address",
            "She lives at {} alone.",
            lambda: f"{random_number('99')} {random_word()} {rng.choice(['Street', 'Road'])}",
        ),
        (
            None,
            "They own {} each.",
            lambda: f"{random_number('99')} {random_word()} {random_word()}",
        ),
        (
            "email",
            "Write to {} today.",
            lambda: f"{random_word()} [at] {random_word()} [dot] org".lower(),
        ),
    ]
    samples = (
        (kind, template, make_value())
        for kind, template, make_value in rng.choices(templates, k=num_examples)
    )
    return [
        (f"{generate_prose(rng.random(), 5)} {template.format(value)}", kind, value)
        for kind, template, value in samples
    ]


def make_examples_df(spark, examples):
    return documents(
        spark, [(index, text) for index, (text, *_) in enumerate(examples)]
    )


@pytest.fixture(scope="module")
def model(spark):
    random_labeler = Labeler(
        "coin", CONTEXT, 0.8, yes="hash(value) % 2 = 0", no="hash(value) % 2 != 0"
    )
    candidates_df = find_candidates(make_examples_df(spark, generate_examples(0, 3000)))
    return fit_span_model(
        candidates_df,
        SpanSettings(labelers=(*LABELERS, random_labeler), max_examples=500),
    )


@settings(max_examples=2000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_base_spans_match_reference_regexes(text):
    assert list(find_base_spans(text)) == reference_base_spans(text)


@pytest.mark.parametrize(
    "unit",
    ["a", "7", "0.", "a@", "@a", "a.", "+1", "+1 (", "1 ", "Aa ", "a-", "a1", "a(at)"],
)
def test_repetitive_text_takes_linear_time(unit):
    start = time.process_time()
    candidates("1.1.1." + unit * 100_000)
    assert time.process_time() - start < 3


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.85, 0.7, 0.6, 0.55])
    labels = rng.choice([-1, 1], (200_000, 1))
    votes = (
        labels
        * np.where(rng.random((len(labels), 5)) < true_reliabilities, 1, -1)
        * (rng.random((len(labels), 5)) < 0.6)
    )
    estimated = estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True), np.full(5, 0.7)
    )
    assert np.abs(estimated - true_reliabilities).max() < 0.015


def test_random_labeler_is_downweighted(model):
    assert model.reliabilities["coin"] < 0.55 and model.reliabilities["cue"] > 0.9


def test_held_out_spans_are_detected_even_when_labelers_abstain(spark):
    examples = generate_examples(1, 1000)
    model = fit_span_model(
        find_candidates(make_examples_df(spark, generate_examples(0, 3000)))
    )
    spans_by_doc = dict(
        accept_spans(
            find_candidates(make_examples_df(spark, examples)), model
        ).collect()
    )
    is_correct = [
        [(span.kind, text[span.start : span.end]) for span in spans_by_doc[index]]
        == ([(kind, value)] if kind else [])
        for index, (text, kind, value) in enumerate(examples)
    ]
    known_names = {*gazetteers.GIVEN_NAMES, *gazetteers.SURNAMES}
    abstained = [
        "signed by" in text and not known_names & set(value.lower().split())
        for text, _, value in examples
    ]
    assert (
        np.mean(is_correct) > 0.98
        and sum(abstained) > 10
        and np.mean(is_correct, where=abstained) > 0.9
    )


def test_base_spans_are_preserved_for_edge_case_rows(spark):
    text = "🙂 version 10.0.0.1, a@b.example, 4111 1111 1111 1111, 4111 1111 1111 1112 or +1 (202) 555-0147."
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (7, text),
        (None, text),
        (None, text),
        (20, f"{generate_prose(5, 40_000)} {text}"),
    ]
    actual = find_personal_data(documents(spark, rows)).collect()
    assert_rows_equal(
        [(doc_id, str([span[:3] for span in spans])) for doc_id, spans in actual],
        [(doc_id, str(reference_base_spans(text or ""))) for doc_id, text in rows],
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "nothing to see")]], ids=["empty", "no_candidates"]
)
def test_corpus_without_candidates_has_no_spans(spark, rows):
    assert_rows_equal(
        find_personal_data(documents(spark, rows)), [(doc_id, []) for doc_id, _ in rows]
    )


def test_spans_are_detected_after_session_collects_write_metrics(spark, tmp_path):
    examples = generate_examples(2, 200)
    docs_df = write_table(
        make_examples_df(spark, examples).select("doc_id", "text"),
        str(tmp_path),
        "documents",
        measures=(),
    )
    spans_by_doc = dict(find_personal_data(docs_df).collect())
    assert all(
        spans_by_doc[index]
        for index, (_, kind, _) in enumerate(examples)
        if kind == "secret"
    )


def test_personal_data_spans_reports_base_spans_and_secrets(spark, small_dir):
    texts = dict(run_sql(small_dir, "SELECT doc_id, text FROM documents"))
    secret_spans = set()
    extra_spans = set()
    report = queries.personal_data_spans(spark, small_dir).collect()
    assert sorted(row.doc_id for row in report) == sorted(texts)
    for doc_id, *counts, checksum, spans in report:
        base_spans = [
            ":".join(map(str, span)) for span in reference_base_spans(texts[doc_id])
        ]
        assert counts == [
            sum(span.startswith(kind) for span in base_spans) for kind in BASE_KINDS
        ]
        assert checksum == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        assert [span for span in spans.split(",") if span in base_spans] == base_spans
        extra_spans |= {
            (doc_id, span)
            for span in spans.split(",")
            if span and span not in base_spans
        }
        token_matches = re.finditer('(?<=token = ")[0-9a-f]{40}', texts[doc_id])
        secret_spans |= {
            (doc_id, f"secret:{match.start()}:{match.end()}") for match in token_matches
        }
    assert (
        secret_spans
        and secret_spans <= extra_spans
        and len(extra_spans - secret_spans) <= len(texts) / 100
    )
