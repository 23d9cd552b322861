"""The corpus queries with their production parameters, against plain statements of their rules."""

from __future__ import annotations

import os
import re
from collections import defaultdict

import pytest

from dispatchlens.llm import queries

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
RULES = {
    ("com", "/"): "allow", ("example.com", "/en/"): "block", ("www.example.com", "/en/"): "allow", ("net", "/es/"): "block", ("net", "/fr/"): "block",
}


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def test_license_phrases(spark, folder):
    found = {r["doc_id"]: r for r in queries.license_mentions(spark, folder).collect()}
    mentions = 0
    for row in spark.read.parquet(f"{folder}/documents.parquet").collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(row["text"] or ""))
        places = [
            (k, label) for phrase, label in PHRASES.items() for k in range(len(words)) if words[k:k + len(phrase.split())] == phrase.split()
        ]
        mentions += len(places)
        starts = [k for k, _ in places]
        r = found[row["doc_id"]]
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"]) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None)
        )
        assert r["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert set(r["base_labels"].split(",")) - {""} <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1
    assert mentions


def test_host_rules(spark, folder):
    found = {r["page_id"]: r for r in queries.url_verdicts(spark, folder).collect()}
    for row in spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url").collect():
        parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", row["url"] or "")
        host, path = (lower(parts[1]), parts[2]) if parts else ("", "")
        fitting = [
            (len(name) + len(start), name + start) for name, start in RULES
            if (host == name or host.endswith("." + name)) and (path.startswith(start) or start == "/")
        ]
        r = found[row["page_id"]]
        assert (r["host"], r["path"], r["rule"]) == (host, path, max(fitting)[1] if fitting else None)
        if fitting:
            name = max(fitting)[1]
            assert r["verdict"] == RULES[name.split("/", 1)[0], "/" + name.split("/", 1)[1]]


def test_sequences_are_full_and_gapless(spark, folder):
    sequences = defaultdict(list)
    for r in queries.packed_sequences(spark, folder).collect():
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    tokens = 0
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 1024
        tokens += end
    assert len(sequences) <= 1.01 * tokens / 1024 + 1


def test_folds_and_threshold(spark, folder):
    scored = queries.toxicity_scores(spark, folder)
    assert scored.filter("held_out != (crc32(CAST(doc_id AS string)) % 3 = 1) OR predicted != CAST(score >= 0.7 AS int)").count() == 0
    assert scored.filter("score BETWEEN 0 AND 1").count() == spark.read.parquet(f"{folder}/documents.parquet").count()
