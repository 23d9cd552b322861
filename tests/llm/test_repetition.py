"""Shared lines and back-to-back repetitions against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from dispatchlens.llm import queries
from dispatchlens.llm.lines import drop_common_lines
from dispatchlens.llm.periods import collapse_runs

SPACE = " \t\n\x0b\x0c\r"


def line_key(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


@pytest.mark.parametrize(("min_documents", "min_chars"), [(3, 1), (2, 0), (4, 6)])
def test_common_lines_match_brute_force(make_docs, odd_texts, min_documents, min_chars):
    rng = random.Random(9)
    pool = ["Menu", " menu\t", "MENU\r", "Ärger", "ärger", "", "  ", *(f"line {k}" for k in range(30))]
    rows = [(100 + k, "\n".join(rng.choice(pool) for _ in range(rng.randrange(1, 12)))) for k in range(40)]
    rows += [(None, "menu\nno id"), (None, "menu\nno id"), *odd_texts]
    documents = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            documents[line_key(line)].add(text if doc_id is None else doc_id)
    expected = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(line_key(line)) < min_chars or len(documents[line_key(line)]) < min_documents]
        expected.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    found = [tuple(r) for r in drop_common_lines(make_docs(rows), min_documents, min_chars).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert drop_common_lines(make_docs([])).count() == 0


def runs_by_hand(words: list[str], min_length: int, min_repeats: int) -> list[tuple[int, int, int]]:
    runs = []
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            stretch = words[start:start + length]
            if length >= max(min_length, min_repeats * period) and not any(stretch[k:] == stretch[:-k] for k in range(1, period)):
                runs.append((start, length, period))
            start = end + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def repetitive_texts(rng: random.Random) -> dict[int, str]:
    texts = {}
    for k in range(60):
        words: list[str] = []
        while len(words) < rng.randrange(250):
            root = [f"w{rng.randrange(rng.choice([2, 3, 60]))}" for _ in range(rng.randrange(1, 40))]
            words += (root * 12)[:rng.randrange(1, 12 * len(root))]
        texts[1000 + k] = rng.choice([" ", "\n", " \t"]).join(words)
    return texts


@pytest.mark.parametrize(("min_length", "min_repeats"), [(24, 3), (6, 3), (10, 5)])
def test_runs_match_brute_force(make_docs, odd_texts, min_length, min_repeats):
    rows = [*repetitive_texts(random.Random(10)).items(), *odd_texts, (None, "again " * 50)]
    found = collapse_runs(make_docs(rows), min_length, min_repeats).collect()
    expected, total = [], 0
    for doc_id, text in rows:
        words = [word.decode() for word in (text or "").encode().split()]
        runs = runs_by_hand(words, min_length, min_repeats) if len(words) < 10_000 else []
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        expected.append((doc_id, runs, " ".join(word for k, word in enumerate(words) if k not in gone)))
        total += len(runs)
    assert total > 50
    assert sorted(((r["doc_id"], [tuple(x) for x in r["runs"]], r["kept"]) for r in found), key=str) == sorted(expected, key=str)
    assert collapse_runs(make_docs([])).count() == 0


def test_run_report_names_the_run_repeated_most(make_docs):
    texts = {1: "a b c " * 8 + "x " * 30, 2: "p q " * 15 + "z " + "r s " * 15, 3: "no runs here"}
    found = {r["doc_id"]: r for r in queries.word_runs(make_docs(texts)).collect()}
    assert tuple(found[1])[1:6] == (2, 24, 30, 1, 30000)
    assert tuple(found[2])[1:6] == (2, 0, 30, 2, 15000)
    assert found[2]["runs_sha256"] == hashlib.sha256(b"0,30,2\n31,30,2\n").hexdigest()
    assert found[2]["collapsed_sha256"] == hashlib.sha256(b"p q z r s").hexdigest()
    assert tuple(found[3])[1:6] == (0, None, None, None, None)
    with pytest.raises(ValueError, match="three repeats"):
        collapse_runs(make_docs(texts), min_repeats=2)
