"""Licence scan: find licence wordings through a positional index of their rarest words.

Every template is indexed by its two words with the highest inverse document
frequency in the scanned corpus, each with its offset in the template.  A
text's occurrences of indexed words give candidate starts; starts on which
both words agree are checked against the whole phrase.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispatchlens.llm.common import let, lower_ascii, split_words

#: Everything in ASCII but digits and letters separates words.
SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"


@dataclass(frozen=True)
class Template:
    """A licence wording: its label and the phrase that must stand in the text word by word."""

    label: str
    phrase: str

    @property
    def words(self) -> list[str]:
        return self.phrase.split()


#: Phrases by which common licences are named or quoted.
TEMPLATES = (
    Template("agpl", "gnu affero general public license"),
    Template("bsd", "redistribution and use in source and binary forms"),
    Template("cc-by-sa", "cc by sa"),
    Template("cc0", "cc0 1 0 universal"),
    Template("gpl-2", "gnu general public license version 2"),
    Template("gpl-3", "gnu general public license version 3"),
    Template("lgpl", "gnu lesser general public license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    Template("mpl-2", "mozilla public license version 2"),
    Template("unlicense", "free and unencumbered software released into the public domain"),
)


def inverse_document_frequency(texts: DataFrame, vocabulary: Sequence[str]) -> dict[str, float]:
    """Of each word of ``vocabulary`` over all rows (column ``words``); only these counts reach the driver."""
    held = F.explode(F.array_append(F.array_intersect("words", F.array(*map(F.lit, vocabulary))), F.lit("")))
    counts = {r["word"]: r["count"] for r in texts.select(held.alias("word")).groupBy("word").count().collect()}
    return {w: math.log((1 + counts.get("", 0)) / (1 + counts.get(w, 0))) for w in vocabulary}


def scan_licenses(docs: DataFrame, base: Sequence[Template], more: Sequence[Template] = TEMPLATES) -> DataFrame:
    """Find every place of every template in the whole ``text`` of each row.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``n_words``, ``places`` (an
    array of label, ``base`` flag and start word, from 0) and ``score``, the
    largest share of a template's inverse-document-frequency weight that
    stands in the text at the right distances: 1 where a whole phrase does.
    Null and empty texts have no words, no places and score 0.
    """
    templates = [*base, *more]
    rows = docs.select("doc_id", split_words(lower_ascii(F.col("text")), SEPARATORS).alias("words"))
    idf = inverse_document_frequency(rows, sorted({w for t in templates for w in t.words}))

    index: tuple[dict, dict] = ({}, {})
    for number, template in enumerate(templates):
        rarest = sorted(set(template.words), key=lambda w: (-idf[w], w))[:2]
        for postings, word in zip(index, (rarest[0], rarest[-1]), strict=True):
            for offset in (k for k, w in enumerate(template.words) if w == word):
                postings.setdefault(word, []).append((number, offset))
    indexed = F.array(*map(F.lit, sorted({*index[0], *index[1]})))

    weights = [[idf[w] + 1e-9 for w in t.words] for t in templates]
    table = F.array(*[
        F.struct(
            F.lit(t.label).alias("label"),
            F.lit(k < len(base)).alias("base"),
            F.array(*map(F.lit, t.words)).alias("words"),
            F.array(*[F.lit(x / sum(weights[k])) for x in weights[k]]).alias("weights"),
        )
        for k, t in enumerate(templates)
    ])

    def candidates(hits: Column, postings: dict) -> Column:
        """Template number and start, as one long, from each occurrence of an indexed word."""
        by_word = F.create_map(*[
            x for word, places in postings.items()
            for x in (F.lit(word), F.array(*[
                F.struct(F.lit(n).cast("long").alias("template"), F.lit(k).cast("long").alias("offset")) for n, k in places
            ]))
        ])
        return F.array_distinct(F.flatten(F.transform(hits, lambda h: F.coalesce(F.transform(
            F.filter(by_word[h["word"]], lambda p: p["offset"] <= h["at"]),
            lambda p: F.shiftleft(p["template"], 32) + h["at"] - p["offset"],
        ), F.array().cast("array<bigint>")))))

    def template(code: Column) -> Column:
        return F.get(table, F.shiftright(code, 32).cast("int"))

    def start(code: Column) -> Column:
        return code.bitwiseAND(F.lit(2**32 - 1)).cast("int")

    hits = F.when(F.arrays_overlap("words", indexed), F.filter(
        F.transform("words", lambda w, i: F.when(
            F.array_contains(indexed, w), F.struct(w.alias("word"), i.cast("long").alias("at")))),
        lambda h: h.isNotNull(),
    )).otherwise(F.array().cast("array<struct<word:string,at:bigint>>"))
    found = rows.select("doc_id", "words", hits.alias("hits")).select(
        "doc_id", "words", candidates(F.col("hits"), index[0]).alias("first"), candidates(F.col("hits"), index[1]).alias("second")
    )

    def stands(code: Column) -> Column:
        return let(template(code), lambda t: F.slice("words", start(code) + 1, F.size(t["words"])) == t["words"])

    def share(code: Column) -> Column:
        return let(template(code), lambda t: F.aggregate(
            F.transform(t["words"], lambda w, k: F.when(
                F.get(F.col("words"), start(code) + k) == w, F.get(t["weights"], k)).otherwise(F.lit(0.0))),
            F.lit(0.0), lambda total, x: total + x,
        ))

    return found.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.transform(
            F.filter(F.array_intersect("first", "second"), stands),
            lambda c: F.struct(
                template(c)["label"].alias("label"), template(c)["base"].alias("base"), start(c).cast("long").alias("start")
            ),
        ).alias("places"),
        F.least(F.lit(1.0), F.round(F.coalesce(F.array_max(F.transform("first", share)), F.lit(0.0)), 9)).alias("score"),
    )
