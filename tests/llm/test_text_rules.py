"""Operators that use DataFrame functions only: quality rules, licences, URLs, contamination."""

from __future__ import annotations

import random
import re

from dispatchlens.llm.contamination import find_contamination
from dispatchlens.llm.licenses import Template, scan_licenses
from dispatchlens.llm.quality import apply_quality_rules
from dispatchlens.llm.urls import HostRule, PatternRule, filter_urls
from tests.llm.conftest import made_up_text

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts_by_hand(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_text_statistics_match_a_plain_count(spark, make_docs, odd_texts):
    rng = random.Random(1)
    texts = {k: " ".join(rng.choice("abc#|") for _ in range(rng.randrange(40))) for k in range(100, 130)}
    texts |= {130: "a b c d e\n\na b c d e\nx", 131: "é\x0b<b>\r\n%"}
    texts |= {k: t for k, t in odd_texts if k != 5}
    found = apply_quality_rules(make_docs(texts)).collect()
    assert {r["doc_id"]: tuple(r[1:6]) for r in found} == {k: counts_by_hand(t) for k, t in texts.items()}
    for r in found:
        assert r["base_failed"] == (r["n_words"] < 10 or 100 * r["n_repeat_words"] > 20 * r["n_words"])
        assert not (r["kept"] and r["base_failed"])


def test_lines_common_to_a_host_go_and_depleted_documents_fail(make_docs):
    rng = random.Random(2)
    slogan = "home about contact imprint privacy terms jobs press blog shop help login"
    texts = {k: f"{slogan}\n{made_up_text(rng, 60)}" for k in range(20)} | {50: f"{slogan}\nonly this"}
    texts |= {k: texts[3] for k in range(60, 90)}  # exact copies count once
    found = {r["doc_id"]: r for r in apply_quality_rules(make_docs(texts), min_docs=10).collect()}
    assert found[0]["clean_text"] == texts[0]  # the first document that has the line keeps it
    assert found[5]["clean_text"] == texts[5].split("\n", 1)[1] and found[5]["kept"]
    assert not found[50]["kept"] and not found[50]["base_failed"]
    assert all(found[k]["kept"] for k in range(60, 90))


def test_a_notice_is_common_however_large_its_host_is(make_docs):
    rng = random.Random(16)
    texts = {k: made_up_text(rng, 30) for k in range(1600)}
    carriers = range(0, 1200, 100)
    plain = {k: texts[k] for k in carriers}
    texts |= {k: f"all rights reserved by us\nread more\n{plain[k]}" for k in carriers}
    found = {r["doc_id"]: (r["clean_text"], r["n_left"]) for r in apply_quality_rules(make_docs(texts), min_docs=10).collect()}
    clean = texts | {k: f"read more\n{plain[k]}" for k in carriers if k}
    assert found == {k: (t, len(t.split())) for k, t in clean.items()}


def test_quality_rules_take_odd_and_no_rows(make_docs, odd_texts):
    assert apply_quality_rules(make_docs(odd_texts)).count() == len(odd_texts)
    assert apply_quality_rules(make_docs([])).count() == 0


def test_license_phrases_are_found_wherever_they_stand(make_docs, odd_texts):
    phrases = [Template("mit", "under the mit license"), Template("cc-by-nc", "cc by nc"), Template("double", "a b a")]
    texts = {
        10: "Released UNDER the\nMIT-License, under the mit license.", 11: "see x the mit under license", 12: "a b a b a", 13: "CC BY-NC 4.0",
        14: "GNU General Public License, version 3",
    }
    found = {r["doc_id"]: r for r in scan_licenses(make_docs([*texts.items(), *odd_texts]), phrases).collect()}
    places = {k: sorted((p["label"], p["start"]) for p in r["places"] if p["base"]) for k, r in found.items()}
    assert places[10] == [("mit", 1), ("mit", 5)] and places[12] == [("double", 0), ("double", 2)] and places[13] == [("cc-by-nc", 0)]
    assert not places[11] and not places[1] and found[10]["score"] == 1 and 0 < found[11]["score"] < 1 and found[1]["score"] == 0
    assert [(p["label"], p["base"]) for p in found[14]["places"]] == [("gpl-3", False)]
    assert found[1]["n_words"] == 0 and found[13]["n_words"] == 5
    assert scan_licenses(make_docs([]), phrases).count() == 0


def test_the_longest_host_rule_decides_and_patterns_judge_the_rest(spark):
    rules = [HostRule("allow", "com"), HostRule("block", "example.com", "/en/"), HostRule("allow", "www.example.com", "/en/")]
    urls = {
        1: "http://Shop.Example.com/en/a?x#y", 2: "https://www.example.com/en/", 3: "http://notexample.com/en/", 4: "http://a.org/ads/1",
        5: None, 6: "no scheme", 7: "http://a.com?q=/en/", 8: "http://badcasinos.org/", 9: "http://casino.org", 10: "",
    }
    pages = spark.createDataFrame([(k, u, "x") for k, u in urls.items()], "page_id long, url string, host string")
    found = {r["page_id"]: tuple(r)[1:] for r in filter_urls(pages, rules).collect()}
    assert found == {
        1: ("shop.example.com", "/en/a", "example.com/en/", "block"), 2: ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        3: ("notexample.com", "/en/", "com/", "allow"), 4: ("a.org", "/ads/1", None, "block"), 5: ("", "", None, "allow"),
        6: ("", "", None, "allow"), 7: ("a.com", "", None, "allow"), 8: ("badcasinos.org", "/", None, "allow"),
        9: ("casino.org", "", None, "block"), 10: ("", "", None, "allow"),
    }
    only = filter_urls(pages, [], [PatternRule("block", ("en",), "/en/")]).filter("verdict = 'block'")
    assert {r["page_id"] for r in only.collect()} == {1, 2, 3, 7}
    assert filter_urls(pages.limit(0), rules).count() == 0


def test_contamination_matches_exact_containment(spark, make_docs, odd_texts):
    rng = random.Random(3)
    items = {k: made_up_text(rng, rng.randrange(6, 60), 300) for k in range(30)} | {90: None, 91: "", 92: "one"}
    texts = {}
    for k in range(60):
        words = items[k % 30].split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = "changed"
        texts[100 + k] = f"{made_up_text(rng, 200)} {' '.join(words)} {made_up_text(rng, 50)}"

    def shingles(text):
        words = [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower()) if w]
        return {tuple(words[k:k + 5]) for k in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}

    everything = [*texts.items(), *odd_texts]
    expected = {
        (d, i) for d, t in everything for i, item in items.items()
        if (own := shingles(item)) and 100 * len(own & shingles(t)) >= 80 * len(own)
    }
    bench = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = find_contamination(make_docs(everything), bench)
    pairs = [(r["doc_id"], r["item_id"]) for r in found.collect()]
    assert len(pairs) == len(set(pairs)) and set(pairs) == expected and len(expected) > 20
    assert find_contamination(make_docs([]), bench).count() == 0 and find_contamination(make_docs(texts), bench.limit(0)).count() == 0
