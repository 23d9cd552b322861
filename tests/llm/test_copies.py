"""Near-duplicate groups, repeated passages and connected components against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest

from dispatchlens.llm import repeats, similarity_join
from dispatchlens.llm.components import connected_components
from dispatchlens.llm.repeats import remove_repeats
from dispatchlens.llm.similarity_join import bucket_bits, join_similar
from dispatchlens.llm.transform_merge import repeat_groups
from tests.llm.conftest import made_up_text


def components_by_hand(links, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_connected_components(spark):
    rng = random.Random(4)
    links = [(rng.randrange(90) - 30, rng.randrange(90) - 30) for _ in range(50)] + [(k, k + 1) for k in range(100, 160)]
    nodes = {x for a, b in links if a != b for x in (a, b)}
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted((r["node"], r["component"]) for r in found) == sorted(components_by_hand(links, nodes).items())


def near_copies(rng: random.Random) -> dict[int, str | None]:
    texts: dict[int, str | None] = {}
    for family in range(12):
        base = made_up_text(rng, rng.choice([4, 9, 30, 120, 400])).split(" ")
        for copy in range(rng.randrange(1, 9)):
            words = list(base)
            for _ in range(rng.randrange(1 + len(words) // 40)):
                words[rng.randrange(len(words))] = f"edit{rng.random()}"
            texts[100 * family + copy] = " ".join(words)
    return texts


@pytest.mark.parametrize("room,bits", [(1, 10), (32, 10), (3, 1)])
def test_similar_documents_match_brute_force(make_docs, odd_texts, monkeypatch, room, bits):
    """With room 1 every shared signature counts as crowded, so the blocks find all links.

    With two buckets of few signatures, these are thinned out again and again.
    """
    monkeypatch.setattr(similarity_join, "bucket_bits", lambda summary: bits)
    monkeypatch.setattr(similarity_join, "BUCKET_SIGNATURES", 250_000 if bits > 1 else 20)
    monkeypatch.setattr(similarity_join, "ROOM", room)
    monkeypatch.setattr(similarity_join, "BLOCK_SHINGLES", 2_000_000 if room > 1 else 500)
    rows = [*((k + 1000, t) for k, t in near_copies(random.Random(6)).items()), *odd_texts]
    sets = {}
    for k, text in rows:
        words = (text or "").lower().split()
        sets[k] = {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}
    links = [
        (a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    expected = components_by_hand(links, sets)
    found = join_similar(make_docs(rows)).collect()
    assert len(found) == len(rows) and len(links) > 30
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {k: (len(s), expected[k]) for k, s in sets.items()}


def test_buckets_grow_with_the_signatures(spark):
    sizes = spark.range(40).selectExpr("100000000 AS filled")
    assert bucket_bits(sizes.limit(0)) == 10
    few, many = bucket_bits(sizes.limit(4)), bucket_bits(sizes)
    assert 800_000_000 >> few <= similarity_join.BUCKET_SIGNATURES
    assert 8_000_000_000 >> many <= similarity_join.BUCKET_SIGNATURES


def test_no_documents_have_no_groups(make_docs):
    assert join_similar(make_docs([])).count() == 0


@pytest.mark.parametrize("shard_bytes", [900, 1 << 20])
def test_merged_transforms_number_equal_strings_alike(shard_bytes):
    rng = random.Random(7)
    base = "".join(rng.choice("abc") for _ in range(2000))
    strings = [base[k:k + 700].encode() for k in (0, 5, 300, 900, 900)] + [b"ab" * 300]
    offsets = np.cumsum([0, *map(len, strings)])
    groups = repeat_groups(np.frombuffer(b"".join(strings), np.uint8), offsets, 400, shard_bytes)
    by_string: dict = {}
    for first, text in zip(offsets, strings, strict=False):
        for k in range(len(text) - 399):
            by_string.setdefault(text[k:k + 400], set()).add(int(groups[first + k]))
    numbers = [n for found in by_string.values() for n in found]
    assert len(numbers) == len(set(numbers)) == len(by_string)


@pytest.mark.parametrize("max_contents", [1, 5000])
def test_repeated_passages_match_brute_force(make_docs, odd_texts, monkeypatch, max_contents):
    monkeypatch.setattr(repeats, "BATCH_BYTES", 5000)
    rng = random.Random(8)
    passage, texts = made_up_text(rng, 150), {}
    for k in range(25):
        cut = rng.randrange(300)
        texts[100 + k] = made_up_text(rng, 40) + passage[cut:cut + rng.randrange(380, 700)] + made_up_text(rng, 40)
    texts |= {200: "é" * 700, 201: "ab" * 500, 202: texts[100], 203: "x" * 399}
    rows = [*texts.items(), *odd_texts]
    seen: dict[bytes, int] = {}
    for _, text in rows:
        data = (text or "").encode()
        for k in range(len(data) - 399):
            seen[data[k:k + 400]] = seen.get(data[k:k + 400], 0) + 1
    found = {r["doc_id"]: r for r in remove_repeats(make_docs(rows), max_contents=max_contents).collect()}
    for k, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, dtype=bool)
        for i in range(len(data) - 399):
            if seen[data[i:i + 400]] > 1:
                gone[i:i + 400] = True
        kept = bytes(b for b, g in zip(data, gone, strict=False) if not g)
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        assert (found[k]["n_bytes"], found[k]["n_removed"], found[k]["n_spans"], bytes(found[k]["kept"])) == (
            len(data), len(data) - len(kept), spans, kept
        )
    assert remove_repeats(make_docs([])).count() == 0


@pytest.mark.parametrize("max_contents", [1, 5000])
def test_first_occurrences_stay(spark, make_docs, max_contents):
    """Brute force over the order of texts that the operator uses."""
    rng = random.Random(11)
    passage = made_up_text(rng, 150)
    texts = {k: made_up_text(rng, 20) + passage[(a := rng.randrange(300)):a + rng.randrange(250, 500)] for k in range(15)}
    texts |= {20: texts[3], 21: texts[3] + " " + texts[3], 22: "é" * 300}
    keyed = make_docs(texts).selectExpr("doc_id", "xxhash64(doc_id, text) AS text_key").collect()
    order = [r["doc_id"] for r in sorted(keyed, key=lambda r: r["text_key"])]
    seen, expected = set(), {}
    for k in order:
        data = texts[k].encode()
        gone = np.zeros(len(data), dtype=bool)
        for i in range(len(data) - 199):
            if data[i:i + 200] in seen:
                gone[i:i + 200] = True
            seen.add(data[i:i + 200])
        expected[k] = bytes(b for b, g in zip(data, gone, strict=True) if not g)
    found = remove_repeats(make_docs(texts), length=200, anchor=64, max_contents=max_contents, keep_first=True).collect()
    assert {r["doc_id"]: bytes(r["kept"]) for r in found} == expected


def test_one_of_two_documents_keeps_a_shared_passage_and_words_stay_whole(make_docs):
    rng = random.Random(12)
    shared, own = made_up_text(rng, 46), [made_up_text(rng, 40) for _ in range(4)]
    texts = {1: f"{own[0]} pre{shared}fix {own[1]}", 2: f"{own[2]} {shared} {own[3]}", 3: "漢字" * 100, 4: "字漢" * 100}
    assert 280 < len(shared) < 310
    found = remove_repeats(make_docs(texts), length=240, anchor=64, keep_first=True, whole_words=True).collect()
    kept = {r["doc_id"]: bytes(r["kept"]).decode() for r in found}
    inner = " ".join(shared.split()[1:-1])
    assert sum(inner in " ".join(kept[k].split()) for k in (1, 2)) == 1
    for k in (1, 2):
        assert set(kept[k].split()) <= set(texts[k].split()) and all(part in kept[k] for part in own[2 * k - 2:2 * k])
    assert set(kept[3] + kept[4]) == {"漢", "字"} and len(kept[3] + kept[4]) < 400
