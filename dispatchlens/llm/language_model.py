"""Scoring whole texts with a gated recurrent language model.

The output softmax is factored by class: the network predicts the class of
the next token, and the token's probability within its class comes from
corpus counts.  The most frequent words are classes of their own; the others
are grouped by how they end, which also places words never seen before.

Counts cover every training text and stay distributed: frequent words are
looked up where the text is read, the others by a join.  The network starts
from a small sample and is then trained on all texts of every partition, and
the weights are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispatchlens.llm.bytewise import lower_ascii_bytes, prefix_hashes, span_hashes, text_slices, word_spans
from dispatchlens.llm.common import stored
from dispatchlens.llm.recurrent import GatedNetwork

#: Stands for the end of a text among the word hashes.
END = np.uint64(1)
LOG_E = np.log10(np.e)


def token_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending (last two bytes) of every token, and the first token of each text; one END closes each."""
    data = lower_ascii_bytes(data)
    starts, ends, first = word_spans(data, offsets)
    hashes = span_hashes(prefix_hashes(data), starts, ends)
    endings = data[ends - 1].astype(np.int32) * 256 + np.where(ends - starts > 1, data[ends - 2], 0)
    return np.insert(hashes, first[1:], END), np.insert(endings, first[1:], 0), first + np.arange(len(first))


@dataclass(frozen=True)
class Vocabulary:
    """What every task needs to know about the training tokens."""

    tokens: int
    distinct: int
    hashes: np.ndarray  # of the frequent words, sorted
    counts: np.ndarray
    classes: np.ndarray  # of the words that are classes of their own, by their place in hashes; else -1
    by_ending: np.ndarray  # class of all other words
    mass: np.ndarray  # by class: tokens + distinct words + 1 of the words that share it

    @property
    def end(self) -> int:
        return int(self.classes[np.searchsorted(self.hashes, END)])

    @property
    def texts(self) -> int:
        """Training texts: each has one end."""
        return int(self.counts[np.searchsorted(self.hashes, END)])

    def look_up(self, hashes: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Class and count of each token, and whether its class is its own; the count of a rarer word is 0."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        found = self.hashes[at] == hashes
        own = np.where(found, self.classes[at], -1)
        return np.where(own >= 0, own, self.by_ending[endings]), np.where(found, self.counts[at], 0), own >= 0


def count_words(docs: DataFrame, flush: int = 1 << 20) -> DataFrame:
    """``hash``, ``ending`` and ``count`` of every distinct token of all rows of ``docs`` (``text``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def merged(parts: list[np.ndarray]) -> pa.RecordBatch:
            hashes, endings, counts = np.concatenate(parts, axis=1)
            hashes, at, inverse = np.unique(hashes, return_index=True, return_inverse=True)
            total = np.zeros(len(hashes), dtype=np.int64)
            np.add.at(total, inverse, counts.astype(np.int64))
            return pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), pa.array(endings[at].astype(np.int32)), pa.array(total)],
                names=["hash", "ending", "count"],
            )

        parts, size = [], 0
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                hashes, endings, _ = token_hashes(data, offsets)
                hashes, at, counts = np.unique(hashes, return_index=True, return_counts=True)
                parts.append(np.stack([hashes, endings[at].astype(np.uint64), counts.astype(np.uint64)]))
                size += len(hashes)
                if size >= flush:
                    yield merged(parts)
                    parts, size = [], 0
        if parts:
            yield merged(parts)

    counted = docs.select("text").mapInArrow(run, "hash long, ending int, count long")
    return counted.groupBy("hash").agg(F.first("ending").alias("ending"), F.sum("count").alias("count"))


def read_vocabulary(counts: DataFrame, frequent: int, own_classes: int, classes: int) -> Vocabulary:
    """The most frequent words, ``frequent`` at most, and the classes; no more rows than that reach the driver."""
    step = F.floor(8 * F.log2("count")).alias("step")
    steps = counts.groupBy(step).count().toPandas().sort_values("step", ascending=False)
    within = steps["step"][steps["count"].cumsum() <= frequent]
    by_ending = counts.groupBy("ending").agg(F.sum("count").alias("tokens"), F.count("*").alias("words")).toPandas()
    top = counts.filter(step >= int(within.min()) if len(within) else F.lit(False)).toPandas()
    top = top.sort_values(["count", "hash"], ascending=[False, True], ignore_index=True)
    if not (top["hash"] == int(END)).any():  # no text ends, as the table is empty, or ends are rarer than all these
        end = counts.filter(F.col("hash") == int(END)).toPandas()
        top.loc[len(top)] = [int(END), 0, int(end["count"].sum())]
    hashes, counted = top["hash"].to_numpy().astype(np.int64).view(np.uint64), top["count"].to_numpy().astype(np.int64)
    own = np.full(len(top), -1, dtype=np.int64)
    own[:own_classes] = np.arange(len(own[:own_classes]))
    own[hashes == END] = own_classes

    tokens, words = np.zeros((2, 1 << 16), dtype=np.int64)
    tokens[by_ending["ending"]], words[by_ending["ending"]] = by_ending["tokens"], by_ending["words"]
    alone = own >= 0
    np.subtract.at(tokens, top["ending"].to_numpy()[alone].astype(np.int64), counted[alone])
    np.subtract.at(words, top["ending"].to_numpy()[alone].astype(np.int64), 1)
    shared = np.full(1 << 16, classes - 1, dtype=np.int64)
    common = np.argsort(-tokens, kind="stable")[:classes - own_classes - 2]
    shared[common] = own_classes + 1 + np.arange(len(common))
    mass = np.bincount(shared, np.maximum(tokens, 0) + np.maximum(words, 0), minlength=classes) + 1
    order = np.argsort(hashes)
    return Vocabulary(
        int(by_ending["tokens"].sum()), int(by_ending["words"].sum()), hashes[order], counted[order], own[order], shared, mass
    )


def _class_sequences(column: pa.Array, vocabulary: Vocabulary) -> Iterator[np.ndarray]:
    for _, data, offsets in text_slices(column):
        hashes, endings, first = token_hashes(data, offsets)
        yield from np.split(vocabulary.look_up(hashes, endings)[0].astype(np.int16), first[1:-1])


def train_network(
    docs: DataFrame, vocabulary: Vocabulary, classes: int, hidden: int, start_rows: int, rate: float
) -> np.ndarray:
    """Weights fitted to ``docs`` (``doc_id``, ``text``).

    About ``start_rows`` texts give every partition the same start; each partition
    then trains on all of its texts, and Spark averages the weights by the
    tokens seen.
    """
    draw = F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1 << 53)) / float(1 << 53)
    sample = docs.filter(draw * max(vocabulary.texts, 1) < start_rows).select("text").toPandas()["text"]
    net = GatedNetwork(classes, hidden)
    texts = list(_class_sequences(pa.array(sample, type=pa.large_string()), vocabulary))
    for step in (4 * rate, 2 * rate):
        if texts:
            net.train(texts, vocabulary.end, step, lanes=32)
    start = net.weights

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local, seen = GatedNetwork(classes, hidden, start), 0
        for batch in batches:
            if batch.num_rows:
                seen += local.train(list(_class_sequences(batch.column(0), vocabulary)), vocabulary.end, rate, lanes=128)
        if seen:
            yield pa.RecordBatch.from_arrays(
                [pa.array([seen]), pa.array([local.weights.tolist()], type=pa.list_(pa.float64()))], names=["seen", "weights"]
            )

    trained = (
        docs.select("text").mapInArrow(run, "seen long, weights array<double>")
        .select("seen", F.posexplode("weights").alias("place", "weight"))
        .groupBy("place").agg((F.sum(F.col("seen") * F.col("weight")) / F.sum("seen")).alias("weight"))
        .toPandas().sort_values("place")
    )
    return trained["weight"].to_numpy(dtype=np.float32) if len(trained) else start


def score_texts(docs: DataFrame, vocabulary: Vocabulary, weights: np.ndarray, classes: int, hidden: int) -> DataFrame:
    """Per row of ``docs``: token counts, the sums that frequent words settle, and the hashes of the others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = GatedNetwork(classes, hidden, weights)
        for batch in batches:
            sequences, rows, rare = [], [], []
            for _, data, offsets in text_slices(batch.column("text")):
                hashes, endings, first = token_hashes(data, offsets)
                kinds, counts, own = vocabulary.look_up(hashes, endings)
                text = np.repeat(np.arange(len(first) - 1), np.diff(first))
                logs = np.log10(counts + 1.0)
                within = np.where(own, 0, logs - np.log10(vocabulary.mass[kinds]))
                known, logs, within = (
                    np.bincount(text, values, minlength=len(first) - 1) for values in (counts > 0, logs, within)
                )
                rows.append(np.stack([np.diff(first), known, logs, within]))
                sequences += np.split(kinds.astype(np.int16), first[1:-1])
                rare += np.split(hashes[counts == 0].view(np.int64), np.cumsum(np.diff(first) - known)[:-1].astype(np.int64))
            if not sequences:
                continue
            tokens, known, logs, within = np.concatenate(rows, axis=1)
            lengths = np.array([0, *map(len, rare)])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(tokens.astype(np.int64)), pa.array(known.astype(np.int64)), pa.array(logs),
                    pa.array(within + LOG_E * net.log_probabilities(sequences, vocabulary.end)),
                    pa.ListArray.from_arrays(pa.array(np.cumsum(lengths).astype(np.int32)), pa.array(np.concatenate(rare))),
                ],
                names=["doc_id", "n_tokens", "n_known", "logs", "score", "rare"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, n_known long, logs double, score double, rare array<long>"
    )


def score_likelihood(
    docs: DataFrame,
    learns: Column,
    frequent: int = 1 << 18,
    own_classes: int = 95,
    classes: int = 128,
    hidden: int = 24,
    start_rows: int = 400,
    rate: float = 0.002,
) -> DataFrame:
    """Log probability of every whole text of ``docs``, learning from the rows where ``learns`` holds.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``n_tokens`` (words and one
    end), ``n_known`` (those that occur in training), ``train_tokens``,
    ``base_score`` (by token counts alone) and ``score`` (the model's), both
    as log10.  A null or empty text is its end alone.
    """
    docs = docs.select("doc_id", "text", F.coalesce(learns, F.lit(False)).alias("learns"))
    training = docs.filter("learns")
    counts = stored(count_words(training), "word-counts")
    vocabulary = read_vocabulary(counts, frequent, own_classes, classes)
    weights = train_network(training, vocabulary, classes, hidden, start_rows, rate)

    scored = score_texts(docs, vocabulary, weights, classes, hidden)
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rare = (
        scored.select("row", F.explode("rare").alias("hash")).join(counts.select("hash", "count"), "hash")
        .groupBy("row").agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("count") + 1)).alias("more_logs"))
    )
    more = F.coalesce("more_logs", F.lit(0.0))
    spread = float(np.log10(vocabulary.tokens + vocabulary.distinct + 1))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + more - F.col("n_tokens") * spread).alias("base_score"),
        (F.col("score") + more).alias("score"),
    )
