"""Detection and removal of word sequences that repeat back to back.

A run is a maximal stretch of words with a period: every word equals the one
a period later.  The dictionary of basic factors names all stretches of 1, 2,
4, 8 ... words, equal stretches alike.  Where a stretch of ``size`` words
comes again less than twice ``size`` words later, the distance is proposed as
a period; the places of a run propose it in arithmetic progression.  Each
proposal is extended as far as the period holds, jumping by named stretches,
and the extensions that coincide are one run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dispatchlens.llm.bytewise import mix, prefix_hashes, span_hashes, text_slices, word_spans

_LEFT, _RIGHT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)

RUNS = "array<struct<start: long, length: long, period: long>>"


class BasicFactors:
    """Names of all stretches of 1, 2, 4 ... words of several texts; a name is a 64-bit hash of the words."""

    def __init__(self, words: np.ndarray, first: np.ndarray) -> None:
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        self.start, self.end = first[text], first[text + 1]
        self.names = [words]

    def grow(self) -> None:
        """Name the stretches of twice the longest size from pairs of the longest."""
        names, size = self.names[-1], self.size
        longer = np.zeros_like(names)
        longer[:-size] = mix(names[:-size] * _LEFT + names[size:] * _RIGHT)
        self.names.append(longer)

    @property
    def size(self) -> int:
        return 1 << (len(self.names) - 1)

    def extend(self, place: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last-but-one word of the longest stretch around each place that keeps its period."""
        right, left = place.copy(), place.copy()
        for level in reversed(range(len(self.names))):
            names, size = self.names[level], 1 << level
            for at, ahead in ((right, True), (left, False)):
                moving = np.arange(len(at))
                while len(moving):  # only the longest stretches can follow each other
                    here = at[moving] if ahead else at[moving] - size
                    fits = here + period[moving] + size <= self.end[place[moving]] if ahead else here >= self.start[place[moving]]
                    moving, here = moving[fits], here[fits]
                    same = names[here] == names[here + period[moving]]
                    moving = moving[same]
                    at[moving] += size if ahead else -size
        return left, right + period


def find_runs(words: np.ndarray, first: np.ndarray, min_length: int, min_repeats: int) -> np.ndarray:
    """Rows (start, length, period) of all runs by start, then period; texts begin at ``first`` (and the last one ends there)."""
    factors = BasicFactors(words, first)
    while 2 * factors.size <= min_length // 2:
        factors.grow()
    places, proposals = np.arange(len(words)), []
    while True:
        size = factors.size
        places = places[places + size <= factors.end[places]]
        names = factors.names[-1][places]
        order = np.argsort(names, kind="stable")
        here, following = places[order[:-1]], places[order[1:]]
        again = (names[order[1:]] == names[order[:-1]]) & (following < factors.end[here])
        here, following = here[again], following[again]
        if not len(here):
            break
        near = following - here < 2 * size
        proposals.append(np.stack([following - here, here], axis=1)[near])
        repeated = np.zeros(len(words) + size, dtype=bool)
        repeated[here] = repeated[following] = True
        places = np.flatnonzero(repeated[:-size] & repeated[size:])
        factors.grow()
    found = np.concatenate(proposals) if proposals else np.zeros((0, 2), dtype=np.int64)
    if not len(found):
        return np.zeros((0, 3), dtype=np.int64)
    found = found[np.lexsort((found[:, 1], found[:, 0]))]
    follows = np.all(found[1:] == found[:-1] + [0, 1], axis=1)
    period, place = found[np.concatenate([[True], ~follows])].T
    start, end = factors.extend(place, period)
    long = end - start >= np.maximum(min_length, min_repeats * period)
    return np.unique(np.stack([start, period, end - start], axis=1)[long], axis=0)[:, [0, 2, 1]]


def collapse_runs(docs: DataFrame, min_length: int = 24, min_repeats: int = 3) -> DataFrame:
    """Find every run of each text and keep only its first period.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A run
    is a stretch of at least ``min_length`` words, and ``min_repeats`` (3 or
    more) times its smallest period, that no neighbouring word extends.
    Returns one row per input row: ``doc_id``, ``runs`` (first word's number,
    length and period, by number, then period) and ``kept``, the words that no
    run holds beyond its first period, joined by one space.  A null or blank
    text has no words.  Memory grows with the longest text, not with the
    table.
    """
    if min_repeats < 3 or min_length < 2:
        raise ValueError("a run needs at least three repeats and two words")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column("text")):
                begins, ends, first = word_spans(data, offsets)
                runs = find_runs(span_hashes(prefix_hashes(data), begins, ends), first, min_length, min_repeats)
                text_of = np.searchsorted(first, runs[:, 0], side="right") - 1
                bounds = np.searchsorted(text_of, np.arange(len(first)))
                runs[:, 0] -= first[text_of]
                raw, kept = data.tobytes(), []
                for k in range(len(first) - 1):
                    words = raw[offsets[k]:offsets[k + 1]].split()
                    for start, length, period in runs[bounds[k]:bounds[k + 1]].tolist():
                        words[start + period:start + length] = [None] * (length - period)
                    if bounds[k] < bounds[k + 1]:
                        words = [word for word in words if word is not None]
                    kept.append(b" ".join(words))
                listed = pa.StructArray.from_arrays([pa.array(c) for c in runs.T.copy()], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(row, len(kept)),
                        pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), listed),
                        pa.array(kept, pa.binary()).cast(pa.string()),
                    ],
                    names=["doc_id", "runs", "kept"],
                )

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, runs {RUNS}, kept string")
