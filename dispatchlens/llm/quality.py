"""Quality rules: text statistics per document and lines repeated across a host's documents.

A line that many documents of one host carry (navigation, notices, slogans)
says nothing about any of them.  Lines are normalised and hashed, counted
over the distinct documents of each host, and removed where the count passes
the limit.  Lines of one or two words also recur by chance, so these must be
in a share of the host's documents too.  A document with too little left is rejected.  Exact copies of a
document count once, and the first document that carries a line keeps it, so
a much copied document loses its copies but never all of its text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispatchlens.llm.common import WHITE_SPACE, let, split_words, stored

WINDOW = 5
SEPARATORS = r" \t-\r"
SYMBOLS = "[#*$%&|<>]"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _has_word(line: Column) -> Column:
    return line.rlike(f"[^{SEPARATORS}]")


def line_key(line: Column) -> Column:
    """Hash of a line without case and surrounding white space."""
    return F.xxhash64(F.lower(F.btrim(line, F.lit(WHITE_SPACE))))


def repeated_window_words(words: Column, width: int = WINDOW) -> Column:
    """Words inside ``width``-word windows that occur twice or more in the same text."""

    def covered(ws: Column) -> Column:
        windows = F.transform(
            F.sequence(F.lit(0), F.size(ws) - width),
            lambda i: F.xxhash64(*[F.get(ws, i + k) for k in range(width)]),
        )
        return let(windows, count_positions)

    def count_positions(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            let(F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), from_sorted)
        )

    def from_sorted(pairs: Column) -> Column:
        starts = F.filter(
            pairs,
            lambda p, k: F.coalesce(F.get(pairs, k - 1)["h"] == p["h"], F.lit(False))
            | F.coalesce(F.get(pairs, k + 1)["h"] == p["h"], F.lit(False)),
        )
        return let(F.array_sort(F.transform(starts, lambda p: p["i"])), union_length)

    def union_length(starts: Column) -> Column:
        return F.aggregate(
            F.transform(starts, lambda s, k: F.least(F.coalesce(F.get(starts, k + 1) - s, F.lit(width)), F.lit(width))),
            F.lit(0),
            lambda total, n: total + n,
        )

    return F.when(F.size(words) < width, F.lit(0)).otherwise(let(words, covered)).cast("long")


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the counts over each whole ``text``; null counts as empty."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), _has_word)
    return docs.withColumn("words", split_words(F.col("text"), SEPARATORS)).select(
        *docs.columns,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        let(lines, lambda ls: F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("words")).alias("n_repeat_words"),
    )


def text_lines(docs: DataFrame) -> DataFrame:
    """``host``, ``doc_id``, ``copy`` (hash of the text), ``place``, ``key`` and ``words`` (count) of every line with a word."""
    lines = docs.select("host", "doc_id", F.xxhash64("text").alias("copy"), F.posexplode(F.split("text", "\n")).alias("place", "line"))
    return lines.filter(_has_word(F.col("line"))).select(
        "host", "doc_id", "copy", "place", line_key(F.col("line")).alias("key"),
        F.regexp_count("line", F.lit(f"[^{SEPARATORS}]+")).alias("words"),
    )


def common_lines(docs: DataFrame, min_docs: int, min_share: float) -> DataFrame:
    """``host``, ``key`` and ``first`` (document) of the lines that at least ``min_docs`` documents of the host carry.

    Lines of one or two words must be in ``min_share`` of its documents too.
    """
    per_host = docs.select("host", F.xxhash64("text").alias("copy")).distinct().groupBy("host").agg(F.count("*").alias("docs"))
    per_line = (
        text_lines(docs).groupBy("host", "key", "words", "copy").agg(F.min("doc_id").alias("first"))
        .groupBy("host", "key", "words").agg(F.count("*").alias("n"), F.min("first").alias("first"))
        .filter(F.col("n") >= min_docs)
    )
    return (
        per_line.join(per_host.withColumnRenamed("host", "of"), F.col("host").eqNullSafe(F.col("of")))
        .filter((F.col("words") > 2) | (F.col("n") >= min_share * F.col("docs")))
        .select("host", "key", "first")
    )


def lines_to_remove(docs: DataFrame, common: DataFrame) -> DataFrame:
    """``common``: place and words of the common lines in each text that has some, but for those it is the first to carry.

    A text is known by ``of_host``, ``of_doc`` and ``of_copy``; identical rows share one.
    """
    lines, common = text_lines(docs), common.withColumnsRenamed({"host": "of", "key": "common_key"})
    return (
        lines.join(common, (F.col("key") == F.col("common_key")) & F.col("host").eqNullSafe(F.col("of")))
        .filter(~F.col("first").eqNullSafe(F.col("doc_id")))
        .groupBy(F.col("host").alias("of_host"), F.col("doc_id").alias("of_doc"), F.col("copy").alias("of_copy"))
        .agg(F.collect_set(F.struct("place", "words")).alias("common"))
    )


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    min_words: int = 10,
    max_repeat_percent: int = 20,
    min_docs: int = 50,
    min_share: float = 0.01,
    min_left_percent: int = 30,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Judge every document; one row per input row.

    ``docs`` needs ``doc_id``, ``text`` and the ``host`` column; other columns
    are ignored.  Returns ``doc_id``, the counts of :func:`with_text_statistics`,
    ``base_failed`` (too few words or too many repeated ones), ``clean_text``
    (the text without its host's common lines), ``n_left`` (its words) and
    ``kept``.  A null text is empty and fails.  Documents with a null host
    form one host.  ``carry`` names input columns to return unchanged, in the
    struct ``row``.
    """
    carried = [F.struct(*carry).alias("row")] if carry else []
    docs = docs.select("doc_id", "text", F.col(host).alias("host"), *carried)
    common = stored(common_lines(docs, min_docs, min_share), "common-lines")
    found = stored(lines_to_remove(docs, common), "lines-to-remove")
    same = (
        (F.col("copy") == F.col("of_copy")) & F.col("doc_id").eqNullSafe(F.col("of_doc")) & F.col("host").eqNullSafe(F.col("of_host"))
    )

    def without(places: Column) -> Column:
        return F.array_join(F.filter(F.split("text", "\n"), lambda _, place: ~F.array_contains(places, place)), "\n")

    # The words left follow from the lines removed, so the join moves texts only where the caller reads clean_text.
    # What is found grows with the corpus, so it is never sent to every task.
    judged = with_text_statistics(docs.withColumn("copy", F.xxhash64("text"))).join(found.hint("merge"), same, "left").withColumn(
        "clean_text", F.when(F.col("common").isNotNull(), let(F.col("common")["place"], without)).otherwise(F.coalesce("text", F.lit("")))
    )
    gone = F.aggregate(F.col("common")["words"], F.lit(0), lambda total, n: total + n)
    left = F.col("n_words") - F.coalesce(gone, F.lit(0))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return (
        judged.select("doc_id", *COUNTS, failed.alias("base_failed"), "clean_text", left.cast("long").alias("n_left"), *(["row"] if carry else []))
        .withColumn(
            "kept",
            ~F.col("base_failed")
            & (F.col("n_left") >= min_words)
            & (100 * F.col("n_left") >= min_left_percent * F.col("n_words")),
        )
    )
