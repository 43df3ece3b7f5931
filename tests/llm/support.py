"""Test data builders for the corpus tests. All generated text is synthetic."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from hireledger.runtime.literals import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
# Names that collide with the operators' temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "doc",
    "draw",
    "node",
    "seq",
    "size",
    "count",
    "hit",
    "_range",
    "_salt",
    "a.b",
)
LONG_TEXT = " ".join(f"w{i % 50_021}" for i in range(150_000))
# Null and duplicate IDs, duplicate rows, null and blank texts, a very long text and a very long word.
EDGE_CASE_ROWS = [
    (1, "One two three four five six.", "web"),
    (1, "One two three four five six.", "web"),
    (1, "Another text under the same id", "books"),
    (None, "one  TWO three four five six.", None),
    (None, None, None),
    (2, None, "web"),
    (3, "", "web"),
    (4, " \t\n ", "empty"),
    (5, LONG_TEXT, "books"),
    (6, "é" * 30_000 + " 日本語 😀", None),
]


def generate_text(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def apply_random_edits(
    rng: random.Random, text: str, n_edits: int, vocabulary: int = 5000
) -> str:
    """Return `text` with random word substitutions, insertions and deletions."""
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        new_words = generate_text(rng, rng.randint(0, 1), vocabulary).split()
        words[position : position + rng.randint(0, 1)] = new_words
    return " ".join(words)


def make_documents(spark, texts, source="web"):
    """Create a DataFrame with one document per text and sequential IDs starting at 0."""
    return create_local_df(
        spark,
        [(doc_id, text, source) for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )


def make_edge_case_documents(spark):
    return with_conflicting_columns(
        create_local_df(spark, EDGE_CASE_ROWS, DOCUMENT_SCHEMA)
    )


def with_conflicting_columns(df):
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(records):
    assert records and all(
        record[name] == name for record in records for name in CONFLICTING_COLUMNS
    )


def passes_luhn(value):
    digits = [int(char) for char in reversed(value) if char.isdigit()]
    return (
        sum(
            map(
                int,
                "".join(
                    str(digit * (1 + position % 2))
                    for position, digit in enumerate(digits)
                ),
            )
        )
        % 10
        == 0
    )
