"""Removal of lines that many documents share: menus, notices, licence headers.

Lines are compared by a key: the line without white space at its ends, with
A to Z in lower case.  Keys are hashed where the documents are read, and each
key's documents are counted from partial results, so a line that every
document holds costs no task more than the others.  Only hashes and places
are shuffled for the decision; the texts move once, to meet the places of
their common lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispatchlens.llm.common import WHITE_SPACE, let, lower_ascii, stored

#: Tasks that share the places of one line.
PARTS = 16


def split_lines(text: Column) -> Column:
    """All lines of a text, empty ones included; null is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_places(docs: DataFrame, min_chars: int) -> DataFrame:
    """``high`` and ``low``, a 128-bit hash of the key, of every line with ``min_chars`` characters or more in its key."""
    keys = F.transform(split_lines(lower_ascii(F.col("text"))), lambda line: F.btrim(line, F.lit(WHITE_SPACE)))
    lines = docs.select("document", "row", F.posexplode(keys).alias("place", "key")).filter(F.char_length("key") >= min_chars)
    return lines.select("document", "row", "place", F.xxhash64("key").alias("high"), F.xxhash64(F.lit(1), "key").alias("low"))


def without_places(text: Column, places: Column) -> Column:
    """The lines of ``text`` but for those at ``places``, joined again."""

    def rest(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), places)
        return F.array_join(F.transform(left, lambda place: F.get(lines, place)), "\n")

    return let(split_lines(text), rest)


def drop_common_lines(docs: DataFrame, min_documents: int = 10, min_chars: int = 1) -> DataFrame:
    """Take every line found in ``min_documents`` documents or more out of all documents.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Lines
    whose key is shorter than ``min_chars`` characters always stay.  Returns
    one row per input row: ``doc_id``, ``n_lines`` (before), ``n_dropped`` and
    ``kept``, the other lines in their order.  A null or empty text is one
    empty line.  Rows with the same id are one document; rows without an id
    are told apart by their texts.
    """
    document = F.when(F.col("doc_id").isNull(), F.xxhash64(F.lit(0), "text")).otherwise(F.xxhash64("doc_id"))
    docs = docs.select("doc_id", "text", document.alias("document"), F.xxhash64("doc_id", "text").alias("row"))
    places = stored(line_places(docs, min_chars), "line-places")
    common = (
        places.select("high", "low", "document").distinct()
        .groupBy("high", "low").agg(F.count("*").alias("documents")).filter(F.col("documents") >= min_documents)
    )
    # A line that very many documents hold is met in several tasks.
    common = common.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    placed = places.withColumn("part", F.pmod("row", F.lit(PARTS)).cast("int"))
    dropped = placed.join(common, ["high", "low", "part"], "left_semi").groupBy("row").agg(F.collect_set("place").alias("dropped"))
    found = F.col("dropped").isNotNull()
    # The places grow with the corpus, so the texts are shuffled to them at every size.
    return docs.join(dropped.hint("merge"), "row", "left").select(
        "doc_id", F.size(split_lines(F.col("text"))).cast("long").alias("n_lines"),
        F.when(found, F.size("dropped")).otherwise(0).cast("long").alias("n_dropped"),
        F.when(found, without_places(F.col("text"), F.col("dropped"))).otherwise(F.coalesce("text", F.lit(""))).alias("kept"),
    )
