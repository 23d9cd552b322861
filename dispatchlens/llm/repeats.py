"""Removal of long byte strings that occur more than once in a corpus.

Every string of ``length`` bytes belongs to the anchor in it, the place
whose hash is smallest, so equal strings have equal anchors and meet.  Runs
of strings with one anchor are counted by content first, which settles
exact copies however many there are.  Where an anchor has different
contents around it, suffix order decides: Burrows-Wheeler transforms of the
contents' shards are merged, and suffixes whose common prefix reaches
``length`` are repeated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlens.llm.bytewise import prefix_hashes, span_hashes, text_slices
from dispatchlens.llm.common import stored
from dispatchlens.llm.transform_merge import repeat_groups

#: Contents of this many bytes are ordered at once; an anchor's contents stay together.
BATCH_BYTES = 1 << 20


def anchored_runs(data: np.ndarray, offsets: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Runs of consecutive ``length``-byte strings with the same anchor, within the texts at ``offsets``.

    Returns each run's first start, number of starts, anchor hash and content
    hash.  An anchor is the leftmost smallest ``anchor``-byte string.
    """
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    sums = prefix_hashes(data)
    places = np.arange(len(data) - anchor + 1)
    hashes = span_hashes(sums, places, places + anchor)
    low = np.uint64((1 << len(hashes).bit_length()) - 1)
    smallest = (hashes & ~low) | places.astype(np.uint64)
    width, span = length - anchor + 1, 1
    while span < width:
        step = min(span, width - span)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        span += step
    at = (smallest & low).astype(np.int64)
    text = np.searchsorted(offsets, np.arange(len(at)), side="right") - 1
    valid = np.arange(len(at)) + length <= offsets[text + 1]
    same = (at[1:] == at[:-1]) & (text[1:] == text[:-1])
    first = np.flatnonzero(valid & ~np.concatenate([[False], same & valid[:-1]]))
    last = np.flatnonzero(valid & ~np.concatenate([same & valid[1:], [False]]))
    return first, last - first + 1, hashes[at[first]], span_hashes(sums, first, last + length)


def find_runs(docs: DataFrame, length: int, anchor: int) -> DataFrame:
    """All runs of all texts (``text_key``, ``text``): where they start, how many starts, anchor and content."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("text_key").to_numpy(zero_copy_only=False)
            for row, data, offsets in text_slices(batch.column("text")):
                first, count, anchors, contents = anchored_runs(data, offsets, length, anchor)
                text = np.searchsorted(offsets, first, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys[row + text]), pa.array(first - offsets[text]), pa.array(count.astype(np.int32)),
                        pa.array(anchors.view(np.int64)), pa.array(contents.view(np.int64)),
                    ],
                    names=["text_key", "start", "starts", "anchor", "content"],
                )

    return docs.select("text_key", "text").mapInArrow(run, "text_key long, start long, starts int, anchor long, content long")


def cut_contents(docs: DataFrame, contested: DataFrame, length: int) -> DataFrame:
    """The bytes of contested runs, read from one text that holds each."""
    wanted = contested.groupBy("text_key").agg(F.collect_list(F.struct("start", "starts", "anchor", "content")).alias("runs"))
    kinds = "anchor long, content long, starts int, text_key long, start long, bytes binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, runs in zip(*batch.columns, strict=True):
                text, runs = text.as_py().encode(), runs.as_py()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([r["anchor"] for r in runs], pa.int64()), pa.array([r["content"] for r in runs], pa.int64()),
                        pa.array([r["starts"] for r in runs], pa.int32()),
                        pa.array([key.as_py()] * len(runs), pa.int64()), pa.array([r["start"] for r in runs], pa.int64()),
                        pa.array([text[r["start"]:r["start"] + r["starts"] + length - 1] for r in runs], pa.binary()),
                    ],
                    names=["anchor", "content", "starts", "text_key", "start", "bytes"],
                )

    texts = docs.select("text_key", "text").join(wanted, "text_key")
    return texts.select("text_key", "text", "runs").mapInArrow(run, kinds)


def repeated_in_order(contents: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Which starts of the contents of each anchor occur in another content too, from merged suffix order.

    With ``keep_first`` only those that another content has earlier in the corpus.
    """

    def decide(rows: pa.Table) -> pa.RecordBatch:
        strings = rows.column("bytes").to_pylist()
        offsets = np.cumsum([0, *map(len, strings)])
        groups = repeat_groups(np.frombuffer(b"".join(strings), dtype=np.uint8), offsets, length)
        starts = rows.column("starts").to_numpy()
        owner = np.repeat(np.arange(len(strings)), starts)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(starts) - starts, starts)
        place = groups[offsets[owner] + nth]
        again = np.bincount(place)[place] > 1
        if keep_first:
            rank = np.empty(len(strings), dtype=np.int64)
            rank[np.lexsort((rows.column("start").to_numpy(), rows.column("text_key").to_numpy()))] = np.arange(len(strings))
            earliest = np.full(len(groups) + 1, len(strings))
            np.minimum.at(earliest, place, rank[owner])
            again &= rank[owner] > earliest[place]
        return _spans(rows.column("content").to_numpy(), owner[again], nth[again])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = None
        for batch in batches:
            rows = pa.Table.from_batches([*(rows.to_batches() if rows else []), batch]).combine_chunks()
            anchors = rows.column("anchor").to_numpy()
            first = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]])) if len(anchors) else [0]
            held = np.cumsum([0, *pc.binary_length(rows.column("bytes")).to_pylist()])[first]
            at = 0
            while at < len(first) - 1:  # the last anchor may go on in the next batch
                end = min(max(int(np.searchsorted(held, held[at] + BATCH_BYTES, side="right")) - 1, at + 1), len(first) - 1)
                yield decide(rows.slice(first[at], first[end] - first[at]))
                at = end
            rows = rows.slice(first[-1])
        if rows:
            yield decide(rows)

    ordered = contents.repartition("anchor").sortWithinPartitions("anchor")
    return ordered.mapInArrow(run, "content long, first int, count int")


def _spans(contents: np.ndarray, owner: np.ndarray, nth: np.ndarray) -> pa.RecordBatch:
    """Consecutive starts of one content as one row."""
    new = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (nth[1:] != nth[:-1] + 1)])) if len(owner) else owner
    counts = np.diff(np.append(new, len(owner)))
    return pa.RecordBatch.from_arrays(
        [pa.array(contents[owner[new]], pa.int64()), pa.array(nth[new], pa.int32()), pa.array(counts, pa.int32())],
        names=["content", "first", "count"],
    )


def repeated_by_string(contents: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """The same decision string by string, for anchors with too many contents to order in one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, text, key, start in zip(*batch.columns, strict=True):
                data = np.frombuffer(text.as_py(), dtype=np.uint8)
                first = np.arange(len(data) - length + 1)
                hashes = span_hashes(prefix_hashes(data), first, first + length)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(first), content.as_py())), pa.array(first.astype(np.int32)), pa.array(hashes.view(np.int64)),
                        pa.array(np.full(len(first), key.as_py())), pa.array(np.full(len(first), start.as_py())),
                    ],
                    names=["content", "first", "string", "text_key", "start"],
                )

    kinds = "content long, first int, string long, text_key long, start long"
    strings = contents.select("content", "bytes", "text_key", "start").mapInArrow(run, kinds)
    place = F.struct("text_key", F.col("start") + F.col("first"))
    again = strings.groupBy("string").agg(F.count("*").alias("n"), F.min(place).alias("earliest")).filter("n > 1")
    found = strings.join(again, "string").filter(place != F.col("earliest")) if keep_first else strings.join(again, "string")
    return found.select("content", "first", F.lit(1).alias("count"))


def remove_repeats(
    docs: DataFrame, length: int = 400, anchor: int = 128, max_contents: int = 5000, carry: Sequence[str] = (),
    keep_first: bool = False, whole_words: bool = False,
) -> DataFrame:
    """Remove every byte that a repeated ``length``-byte string covers.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A
    string counts as repeated if it also starts anywhere else, in the same
    text or another; strings never cross texts and are judged on the input.
    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs) and ``kept``, the bytes that remain.
    A null text is empty.  Repeated rows are copies of each other.
    ``carry`` names input columns to return unchanged, in the struct ``row``.

    With ``keep_first`` a string stays where it occurs first, by a fixed order
    of the texts, so that no content leaves the corpus; repeated rows all keep
    it.  With ``whole_words`` a word that a removed range would cut stays
    whole (a character, where the range has no white space).  ``length`` is a
    multiple of 4, longer than ``anchor``.
    """
    carried = [F.struct(*carry).alias("row")] if carry else []
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *carried).withColumn("text_key", F.xxhash64("doc_id", "text"))
    runs = stored(find_runs(docs.filter(F.octet_length("text") >= length), length, anchor), "runs")
    contents = stored(
        runs.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min(F.struct("text_key", "start", "starts")).alias("at")),
        "run-contents",
    )
    contested = (
        contents.groupBy("anchor").agg(F.count("*").alias("contents")).filter("contents > 1")
        .join(contents, "anchor").select("anchor", "content", "contents", "copies", "at.*")
    )
    contested = stored(contested, "contested-runs")
    few = F.col("contents") <= max_contents
    decided = repeated_in_order(cut_contents(docs, contested.filter(few), length), length, keep_first).unionByName(
        repeated_by_string(cut_contents(docs, contested.filter(~few), length), length, keep_first)
    )
    # The first copy of a content stays, but for strings that came earlier in another content.
    stays = F.struct("at.text_key", "at.start") if keep_first else F.lit(None).cast("struct<text_key: long, start: long>")
    copied = contents.filter("copies > 1").select("content", F.lit(0).alias("first"), F.col("at.starts").alias("count"), stays.alias("stays"))
    if not keep_first:
        decided = decided.join(contested.filter("copies = 1").select("content"), "content", "left_semi")
    repeated = stored(copied.unionByName(decided, allowMissingColumns=True), "repeated-runs")
    spans = (
        runs.select("text_key", "start", "content").join(repeated, "content")
        .filter(F.col("stays").isNull() | (F.struct("text_key", "start") != F.col("stays")))
        .groupBy("text_key")
        .agg(F.collect_set(F.struct((F.col("start") + F.col("first")).alias("first"), "count")).alias("spans"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column("text"), batch.column("spans"), strict=True):
                text = text.as_py().encode()
                gone, kept, at = 0, [], 0
                for first, end in _union(found.as_py() or [], length):
                    if whole_words:
                        first, end = _between_words(text, first, end)
                    if first == end:
                        continue
                    kept.append(text[at:first])
                    gone, at = gone + 1, end
                kept = b"".join([*kept, text[at:]])
                rows.append((len(text), len(text) - len(kept), gone, kept))
            columns = list(zip(*rows, strict=True)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c) for c in unchanged),
                    *(pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.binary()], strict=True)),
                ],
                names=[*unchanged, "n_bytes", "n_removed", "n_spans", "kept"],
            )

    unchanged = ["doc_id", "row"] if carry else ["doc_id"]
    joined = docs.join(spans, "text_key", "left").select(*unchanged, "text", "spans")
    no = F.lit(0).cast("long")
    schema = joined.select(*unchanged, no.alias("n_bytes"), no.alias("n_removed"), no.alias("n_spans"), F.lit(b"").alias("kept")).schema
    return joined.mapInArrow(cut, schema)


def _union(spans: list[dict], length: int) -> Iterator[tuple[int, int]]:
    """Maximal byte ranges that strings starting in ``spans`` cover."""
    first = end = None
    for span in sorted(spans, key=lambda s: s["first"]):
        if end is not None and span["first"] <= end:
            end = max(end, span["first"] + span["count"] + length - 1)
            continue
        if end is not None:
            yield first, end
        first, end = span["first"], span["first"] + span["count"] + length - 1
    if end is not None:
        yield first, end


def _between_words(text: bytes, first: int, end: int) -> tuple[int, int]:
    """The part of a range that cuts no word, or no character if it has no white space."""
    spaces = [m.end() for m in re.finditer(rb"[ \t-\r]+", text[first:end])]
    if not spaces:
        while first < end and text[first] & 0xC0 == 0x80:
            first += 1
        while first < end < len(text) and text[end] & 0xC0 == 0x80:
            end -= 1
        return first, end
    starts_word = first == 0 or text[first - 1:first].isspace()
    ends_word = end == len(text) or text[end:end + 1].isspace()
    return first if starts_word else first + spaces[0], end if ends_word else first + spaces[-1]
