"""Benchmark contamination: which documents hold the text of a test item.

A test item is short and a document may be very long, so the share of the
item inside the document (containment) counts, not their similarity.  Items
are grouped into classes by size.  Each class keeps that many of an item's
smallest shingle hashes (a bottom-k MinHash sketch) that a document which
holds the asked share of the item must hold at least one of them.  A document
whose shingles meet a sketch is then compared with the whole item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispatchlens.llm.common import let, split_words, stored
from dispatchlens.llm.licenses import SEPARATORS

SHINGLE = 5


def shingles(text: Column, width: int = SHINGLE) -> Column:
    """Distinct hashes of the ``width``-word shingles of a text, without case and punctuation.

    A text with fewer words is one shingle; one without words has none.
    """

    def hashes(words: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(words) - width), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(width)])
        )

    return F.array_distinct(let(
        split_words(F.lower(text), SEPARATORS),
        lambda words: F.when(F.size(words) >= width, hashes(words))
        .when(F.size(words) > 0, F.array(F.xxhash64(words)))
        .otherwise(F.array().cast("array<bigint>")),
    ))


def item_sketches(items: DataFrame, min_percent: int) -> DataFrame:
    """Size class, sketch and all shingles of each item (``item_id``, ``text``) that has words.

    A class holds sizes from a power of two up to the next.  A document may
    miss up to ``100 - min_percent`` percent of an item, so one more hash
    than the largest item of the class can miss always leaves a common one.
    """
    sizes = (
        items.select("item_id", shingles(F.col("text")).alias("item"))
        .filter(F.size("item") > 0)
        .withColumn("size_class", F.floor(F.log2(F.size("item"))).cast("int"))
    )
    missed = F.floor((F.pow(F.lit(2), F.col("size_class") + 1) - 1) * (100 - min_percent) / 100)
    return sizes.withColumn("sketch", F.slice(F.array_sort("item"), F.lit(1), (missed + 1).cast("int")))


def find_contamination(docs: DataFrame, items: DataFrame, min_percent: int = 80) -> DataFrame:
    """Pairs of a document and a test item of which it holds at least ``min_percent`` percent.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` ``item_id`` and
    ``text``; other columns are ignored.  Returns ``doc_id``, ``item_id``,
    ``n_item`` (shingles of the item), ``n_shared`` and ``containment``, one
    row per pair; clean documents and documents without text have none, and
    rows without an id are left out.  Of repeated ids the fullest match
    counts.
    """
    docs = docs.select("doc_id", "text").filter(F.col("doc_id").isNotNull())
    items = stored(item_sketches(items.filter(F.col("item_id").isNotNull()), min_percent), "items")
    sketches = items.select("item_id", F.explode("sketch").alias("shingle"))
    candidates = stored(
        docs.select("doc_id", F.explode(shingles(F.col("text"))).alias("shingle"))
        .join(sketches, "shingle").groupBy("doc_id").agg(F.collect_set("item_id").alias("items")),
        "contamination-candidates",
    )
    pairs = (
        docs.join(candidates, "doc_id")
        .select("doc_id", shingles(F.col("text")).alias("held"), "items")
        .select("doc_id", "held", F.explode("items").alias("item_id"))
        .join(items.select("item_id", "item"), "item_id")
        .select("doc_id", "item_id", F.size("item").alias("n_item"), F.size(F.array_intersect("item", "held")).alias("n_shared"))
        .filter(100 * F.col("n_shared") >= min_percent * F.col("n_item"))
    )
    return (
        pairs.groupBy("doc_id", "item_id")
        .agg(F.max(F.struct(F.col("n_shared") / F.col("n_item"), "n_item", "n_shared")).alias("best"))
        .select(
            "doc_id", "item_id", F.col("best.n_item").cast("long").alias("n_item"), F.col("best.n_shared").cast("long").alias("n_shared"),
            (F.col("best.n_shared") / F.col("best.n_item")).alias("containment"),
        )
    )
