"""Packing, toxicity, language model, page text and the pipeline."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from dispatchlens.llm.html_text import extract_text
from dispatchlens.llm.language_model import score_likelihood
from dispatchlens.llm.packing import BestFit, Capacity, pack_documents
from dispatchlens.llm.recurrent import GatedNetwork
from dispatchlens.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.conftest import made_up_text


def test_packed_pieces_give_back_every_token(make_docs, odd_texts):
    rng = random.Random(9)
    texts = [*odd_texts, *((100 + k, made_up_text(rng, rng.randrange(1, 600))) for k in range(60)), (200, "a <|endoftext|> b")]
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rows = pack_documents(make_docs(texts), folder).collect()
    for doc_id, text in {k: t for k, t in texts if k != 7}.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        pieces = sorted((r for r in rows if r["doc_id"] == doc_id), key=lambda r: r["piece"])
        assert [r["piece"] for r in pieces] == list(range(-(-len(ids) // 1024)))
        assert sum(r["length"] for r in pieces) == len(ids) and all(r["length"] == 1024 for r in pieces[1:])
        for r in pieces:
            assert r["ids_crc32"] == zlib.crc32(ids[r["start"]:r["start"] + r["length"]].tobytes())
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled[r["sequence_id"]]
        filled[r["sequence_id"]] += r["length"]
    assert max(filled.values()) <= 1024
    assert pack_documents(make_docs([]), folder).count() == 0


def test_best_fit_keeps_every_capacity():
    fit, held, rng = BestFit(Capacity(tokens=100, documents=4, attention=5000)), {}, random.Random(10)
    for _ in range(500):
        length = rng.randrange(1, 70)
        sequence, offset = fit.place(length)
        assert offset == sum(held.setdefault(sequence, []))
        held[sequence].append(length)
    assert all(sum(x) <= 100 and len(x) <= 4 and sum(n * n for n in x) <= 5000 for x in held.values())


def test_toxic_words_are_learnt_and_found_in_unseen_texts(spark, make_docs, odd_texts):
    """The insults are made up for the test."""
    rng = random.Random(11)
    insults, texts, toxic = ["grumblewort", "snotfang", "dreckpilz"], {}, {}
    for k in range(100, 700):
        words = made_up_text(rng, 80).split(" ")
        toxic[k] = int(k % 4 == 0)
        for _ in range(3 * toxic[k]):
            words[rng.randrange(len(words))] = rng.choice(insults)
        texts[k] = " ".join(words)
    docs = make_docs([*texts.items(), *odd_texts])
    labels = spark.createDataFrame([(k, x) for k, x in toxic.items() if k < 550] + [(None, 1), (101, None)], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()}
    right = [(scores[k] >= 0.7) == bool(x) for k, x in toxic.items() if k >= 550]
    assert sum(right) >= 0.95 * len(right) and all(0 <= s <= 1 for s in scores.values()) and scores[2] < 0.7
    assert score_toxicity(docs.limit(0), fit_toxicity(docs.limit(0), labels.limit(0))).count() == 0


def test_network_likelihood_does_not_depend_on_the_layout_and_training_helps():
    rng = np.random.default_rng(12)
    texts = [np.append((np.arange(n) + rng.integers(5)) % 5, 5) for n in rng.integers(0, 90, 60)]
    net = GatedNetwork(6, 8)
    before = net.log_probabilities(texts, 5, lanes=3, length=7)
    assert np.allclose(before, net.log_probabilities(texts, 5, lanes=64, length=32), atol=1e-2)
    for _ in range(30):
        net.train(texts, 5, 0.02, lanes=8)
    assert net.log_probabilities(texts, 5).sum() > 0.5 * before.sum()


def test_likelihoods_count_every_token_and_beat_counts_on_unseen_texts(make_docs, odd_texts):
    rng = random.Random(13)
    texts = {k: " ".join(f"{'AB'[k % 2]}{min(rng.randrange(60), rng.randrange(60))}" for _ in range(90)) for k in range(100, 400)}
    rows = [*texts.items(), *((k, t) for k, t in odd_texts if k != 5)]
    found = {r["doc_id"]: r for r in score_likelihood(make_docs(rows), F.col("doc_id") % 5 != 0, frequent=50, own_classes=20).collect()}
    tokens = {k: [*(t or "").lower().split(), None] for k, t in rows}
    counts = Counter(w for k, t in rows if k % 5 for w in tokens[k])
    total, distinct = sum(counts.values()), len(counts)
    for k, words in tokens.items():
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words)
        assert (found[k]["n_tokens"], found[k]["n_known"], found[k]["train_tokens"]) == (len(words), sum(w in counts for w in words), total)
        assert found[k]["base_score"] == pytest.approx(base) and found[k]["score"] < 0
    unseen = [k for k in texts if k % 5 == 0]
    assert sum(found[k]["score"] for k in unseen) > sum(found[k]["base_score"] for k in unseen)
    assert score_likelihood(make_docs([]), F.lit(True)).count() == 0


@pytest.mark.parametrize("only", [1, 2, 3])
def test_the_network_learns_from_every_training_text(make_docs, only):
    docs = make_docs({k: made_up_text(random.Random(15), 200, 20) for k in (1, 2, 3)})
    trained, untrained = (
        score_likelihood(docs, F.col("doc_id") == only, start_rows=0, rate=rate).agg(F.sum("score")).first()[0] for rate in (0.002, 0.0)
    )
    assert trained > untrained + 1


def test_pages_lose_everything_around_the_article(spark):
    body = "<h2>Head &amp; line</h2><p>First <b>bo</b>ld<br>text</p><ul><li>one<li>two</ul>"
    page = (
        "<html><head><title>T</title><style>p{{}}</style></head><body class='has-sidebar'><nav><a href='/'>Home</a></nav>"
        "<div class=\"cookie-notice\">We use cookies</div><div class='content c{n}'>{body}<script>var x='</p>'</script>"
        "<div id=comments><p>Nice!</p></div></div><aside>More</aside><footer>&copy; x</footer></body></html>"
    )
    pages = [(k, f"http://a.org/{k}", page.format(n=k, body=body + f"<p>Number {k}</p>")) for k in range(5)]
    pages += [(10, None, None), (11, "http://a.org/x", ""), (12, "http://b.org", "plain < text &lt;b&gt; <!-- open"), (13, "", "<p>a<p title='>'>b")]
    found = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {k: f"Head & line First bold text one two Number {k}" for k in range(5)} | {10: "", 11: "", 12: "plain < text <b>", 13: "a b"}


def test_an_article_keeps_what_stands_outside_its_longest_part(spark):
    long = "long text " * 200
    bodies = {
        "article": f"<article><h1>Title</h1><p>Lead</p><div>By us</div><div class=body>{long}</div></article>",
        "main": f"<div id=top>Start</div><main><h1>Title</h1><p>Lead</p><div>By us</div><article><p>{long}</article></main>",
        "plain": f"<div id=top>Start</div><div class=text><h1>Title</h1><p>Lead</p><div>By us</div><div class=body><p>{long}</div></div>",
        "table": f"<div><div><h2>Title</h2><p>Lead</p>By us<table><tr><td>{long}</table></div></div>",
    }
    pages = [(k, f"http://{host}.org/{k}", f"<html><body>{body}</body></html>") for host, body in bodies.items() for k in range(3)]
    found = extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert len(found) == len(pages) and {r["text"] for r in found} == {f"Title Lead By us {long.strip()}"}


def test_pipeline_keeps_clean_documents_and_one_of_each_copy(spark, make_docs, odd_texts, tmp_path):
    rng = random.Random(14)
    texts = {k: made_up_text(rng, 120) for k in range(100, 140)}
    texts |= {200: texts[100], 201: texts[101] + " tail", 202: made_up_text(rng, 60) + "\n" + made_up_text(random.Random(1), 30)}
    docs = make_docs([*texts.items(), *((k, t) for k, t in odd_texts if k != 5)])
    spark.createDataFrame([(1, made_up_text(random.Random(1), 30))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns, name
    assert {r["doc_id"]: r["text"] for r in docs.filter("doc_id >= 100").collect()} == {k: texts[k] for k in range(100, 140)}
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert {r["doc_id"] for r in packed.collect()} >= set(range(100, 140))
