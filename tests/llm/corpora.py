"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from clicktraits.sources.scratch import create_local_table

Document = tuple[int | None, str | None]

# Column names that collide with those the operators use internally.
CLASHING_COLUMNS = (
    "row",
    "row_key",
    "words",
    "score",
    "label",
    "fingerprint",
    "hash",
    "ids",
    "start",
    "length",
    "count",
    "_salt",
    "a.b c",
)

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va".split()
_SHORT_WORDS = "the of and to in is it on".split()


def generate_prose(seed: int, num_words: int) -> str:
    """Generate sentences of random pseudowords mixed with stop words."""
    rng, sentences = random.Random(seed), []
    for start in range(0, num_words, 9):
        sentence = (
            (
                rng.choice(_SHORT_WORDS)
                if rng.random() < 0.35
                else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
            )
            for _ in range(min(9, num_words - start))
        )
        sentences.append(" ".join(sentence).capitalize() + ".")
    return " ".join(sentences)


EDGE_CASE_DOCUMENTS: list[Document] = [
    (7, generate_prose(1, 80)),
    (7, generate_prose(1, 80)),
    (7, generate_prose(2, 30)),
    (3, generate_prose(1, 80)),
    (None, generate_prose(3, 50)),
    (None, None),
    (11, None),
    (12, ""),
    (13, " \t\n\x0b\x0c\r "),
    (-5, "One"),
    (14, "Two  WORDS\n"),
    (
        2**62,
        "ÀÉÎ ünï\u00a0çödé — 日本語のテキスト 🙂 it's 1,234.50\x00 <|endoftext|>\n\n\nend",
    ),
    (15, generate_prose(4, 40_000)),
    (16, "x" * 20_000),
]


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a three-partition DataFrame of documents, with extra columns to test for name collisions."""
    df = create_local_table(spark, rows, "doc_id BIGINT, text STRING").coalesce(3)
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CLASHING_COLUMNS))


def expected_document_rows(rows: Iterable[Document]) -> list[tuple]:
    """Return the tuples that ``documents`` produces for ``rows``, including the extra columns."""
    return [(*row, *["extra"] * len(CLASHING_COLUMNS)) for row in rows]
