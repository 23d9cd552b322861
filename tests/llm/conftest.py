"""Small corpora that the tests make up, and the odd rows every operator must take."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, words string, host string, spans int, row int"


def made_up_text(rng: random.Random, words: int, vocabulary: int = 4000) -> str:
    """Invented words in lines of about ten."""
    tokens = [f"w{rng.randrange(vocabulary)}x" for _ in range(words)]
    return "\n".join(" ".join(tokens[k:k + 10]) for k in range(0, words, 10))


@pytest.fixture(scope="session")
def make_docs(spark):
    """A documents table with columns whose names clash with those the operators use."""

    def make(texts):
        rows = texts.items() if isinstance(texts, dict) else texts
        return spark.createDataFrame([(k, t, "en", "a", len(t or ""), "x", "h", 1, 2) for k, t in rows], DOCS)

    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, blank, one-word, very long and repeated texts."""
    rng = random.Random(5)
    long = made_up_text(rng, 30_000)
    return [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, long), (6, "ünï ☃ 漢字 " * 30), (7, "same row"), (7, "same row")]
