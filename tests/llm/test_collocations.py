"""Test phrase counts and collocations against a brute-force reference. All text is synthetic."""

import random
import re
from collections import Counter
from dataclasses import replace

import pytest

from clicktraits.llm import phrase_counts, queries
from clicktraits.llm.collocations import (
    CollocationSettings,
    mine_collocations,
    find_weakest_splits,
    with_subphrase_counts,
)
from clicktraits.llm.phrase_counts import count_phrases
from clicktraits.llm.queries_sql import TOP_COLLOCATIONS
from clicktraits.session import session_options
from clicktraits.sources.scratch import create_local_table
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.event_log import capture_event_log
from tests.llm.corpora import CLASHING_COLUMNS, EDGE_CASE_DOCUMENTS

SMALL_SETTINGS = CollocationSettings(min_count=3, top=10_000)

# Words that are prefixes of others, or contain characters that sort before a space or between a space and a letter.
WORDS = [
    "a",
    "A",
    "ab",
    "a\x00",
    "a\x1f",
    'a"',
    "É",
    "é",
    "a b",
    "日本",
    "🙂",
    "￮",
    "b",
]
LANGS = [None, "und", "en", "en US", "", "e", "%20+"]


def make_corpus_df(spark, rows):
    df = create_local_table(spark, rows, "lang STRING, text STRING").repartition(3)
    return df.selectExpr(
        "*",
        *(
            f"'extra' AS `{name}`"
            for name in (*CLASHING_COLUMNS, "key", "phrase", "range")
        ),
    )


@pytest.fixture(scope="module")
def awkward_rows():
    rng = random.Random(0)
    separators = [" "] * 30 + ["  ", "\t", *".,;:!?\n\v\f\r"]
    texts = (
        "".join(
            word + rng.choice(separators)
            for word in rng.choices(
                WORDS, range(len(WORDS), 0, -1), k=rng.randrange(60)
            )
        )
        for _ in range(400)
    )
    fixed_rows = [("en", "kept as one whole phrase here. so so so so so so so")] * 4 + [
        ("xx", "alone")
    ]
    return [
        *((rng.choice(LANGS), text) for text in texts),
        *fixed_rows,
        *(("odd", text) for _, text in EDGE_CASE_DOCUMENTS),
    ]


def reference_counts(rows, max_length):
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            "[.,;:!?\n-\r]", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        ):
            words = tuple(re.findall("[^ \t]+", segment))
            spans = (
                (i, j)
                for i in range(len(words))
                for j in range(i, min(i + max_length, len(words)) + 1)
            )
            counts.update(
                ("und" if lang is None else lang, words[i:j]) for i, j in spans
            )
    return counts


def reference_collocations(rows, settings):
    counts = reference_counts(rows, settings.longest)
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= settings.min_count
    }
    subsumed = {
        (lang, words[i:j])
        for (lang, words), count in candidates.items()
        for i in range(len(words))
        for j in range(i, len(words) + 1)
        if j - i < len(words)
        and 100 * count >= settings.absorbing_percent * counts[lang, words[i:j]]
    }
    scored = []
    for lang, words in candidates.keys() - subsumed:
        a, n = counts[lang, words], counts[lang, ()]
        split_counts = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        left, right = min(
            split_counts, key=lambda split: 1000 * a * n // (split[0] * split[1])
        )
        scored.append(
            (lang, " ".join(words), a, left, right, n, 1000 * a * n // (left * right))
        )
    scored.sort(key=lambda row: (-row[6], -row[2], row[1].encode()))
    top_by_lang = (
        [row for row in scored if row[0] == lang][: settings.top]
        for lang in {row[0] for row in scored}
    )
    return [
        (row[0], rank, *row[1:])
        for lang_rows in top_by_lang
        for rank, row in enumerate(lang_rows, 1)
    ]


def test_counts_are_exact_across_batch_and_range_boundaries(
    spark, awkward_rows, monkeypatch
):
    for name, value in {
        "_OPEN_RUNS": 7,
        "_MERGED_BYTES": 3000,
        "_COUNTED_RUNS": 50,
    }.items():
        monkeypatch.setattr(phrase_counts, name, value)
    with session_options(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        actual = count_phrases(make_corpus_df(spark, awkward_rows), 5, 3).collect()
    expected = {
        key: count
        for key, count in reference_counts(awkward_rows, 5).items()
        if count >= 3
    }
    assert (
        len(actual) == len(expected)
        and {(lang, tuple(words)): n for lang, words, n in actual} == expected
    )


@pytest.mark.parametrize(
    "settings",
    [
        SMALL_SETTINGS,
        replace(SMALL_SETTINGS, range_phrases=150, top=40),
        replace(SMALL_SETTINGS, longest=3, absorbing_percent=40, range_phrases=400),
    ],
    ids=["one_range", "many_ranges", "other_rules"],
)
def test_collocations_match_brute_force(spark, awkward_rows, as_if_large, settings):
    expected = reference_collocations(awkward_rows, settings)
    assert len(expected) > 200
    assert_rows_equal(
        mine_collocations(make_corpus_df(spark, awkward_rows), settings), expected
    )


def test_subsumed_subphrases_are_excluded(spark):
    result_df = mine_collocations(
        make_corpus_df(spark, [("en", "Once upon a time, a time")] * 3), SMALL_SETTINGS
    )
    assert_rows_equal(
        result_df,
        [
            ("en", 1, "a time", 6, 6, 6, 18, 3000),
            ("en", 2, "once upon a time", 3, 3, 6, 18, 3000),
        ],
    )


def test_scores_are_exact_beyond_64_bits(spark):
    a = 10**13 + 1
    n = 9 * 10**14 + 7
    left = 3 * 10**13 + 3
    right = 3 * 10**14 + 3
    schema = "lang STRING, phrase STRING, length INT, count BIGINT, lefts ARRAY<BIGINT>, rights ARRAY<BIGINT>"
    phrases_df = create_local_table(
        spark, [("en", "a b", 2, a, [n, left], [n, right])], schema
    )
    assert (
        find_weakest_splits(phrases_df).first().score
        == 1000 * a * n // (left * right)
        == 999
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(None, None), ("en", ""), ("en", " ., ")], [("en", "all words differ")]],
)
def test_result_is_empty_without_frequent_phrases(spark, rows):
    result_df = mine_collocations(make_corpus_df(spark, rows), SMALL_SETTINGS)
    assert (
        result_df.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        and result_df.isEmpty()
    )


def test_subphrase_count_plan_has_no_hash_join_or_broadcast_operators(
    spark, awkward_rows
):
    joined_df = with_subphrase_counts(
        count_phrases(make_corpus_df(spark, awkward_rows), 5, 3),
        replace(SMALL_SETTINGS, range_phrases=500),
    )
    assert not re.findall(
        "(?i)hash|join|broadcast",
        joined_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_skewed_bigram_is_distributed_across_tasks(spark, tmp_path):
    rows = [
        ("en", ". ".join(f"of the w{row}x{word}" for word in range(100)))
        for row in range(200)
    ]
    with capture_event_log(spark, tmp_path / "log") as log:
        assert (
            count_phrases(make_corpus_df(spark, rows), 5, 3)
            .where("words = array('of', 'the')")
            .first()["count"]
            == 20_000
        )
    tasks = (event["Task Metrics"] for event in log.events if "Task Metrics" in event)
    bytes_read = [
        task["Shuffle Read Metrics"]["Local Bytes Read"]
        for task in tasks
        if task["Peak Execution Memory"]
    ]
    assert max(bytes_read) < sum(bytes_read) / 3


def test_top_collocations_matches_reference_sql(spark, small_dir):
    assert_matches_sql(
        queries.top_collocations(spark, small_dir), small_dir, TOP_COLLOCATIONS
    )
