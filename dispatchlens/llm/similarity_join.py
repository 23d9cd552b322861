"""Documents whose word shingles overlap: an exact Jaccard join by PartEnum signatures.

Two sets of ``a`` and ``b`` shingles that reach the threshold differ in at
most ``limit(a, b)`` shingles.  The shingle domain is cut into so many equal
partitions that more of them are filled than can hold a difference, so two
such sets agree in at least one whole partition.  The contents of a set's
partitions are its signatures.  The number of partitions is a power of two
that follows the set's size; a set near the end of a size band also signs
with the next band's partitions, to meet larger sets.

Sets that share a signature are candidates.  Signatures that few sets share
give pairs.  Signatures that many share (parts of a common passage) are only
counted: a set with fewer of them than it must have in common with any
partner meets every partner elsewhere.  What is left, the members of large
families of near copies, is compared in blocks of similar size, so no pairs
of a large group are ever written.  In both, the number of partitions on
which two sets agree rules most candidates out before the shingles
themselves are compared.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlens.llm.bytewise import lower_ascii_bytes, mix, shingle_sets, text_slices
from dispatchlens.llm.common import stored
from dispatchlens.llm.components import connected_components

SHINGLE = 5
#: Signatures that meet in one bucket, on average; the number of buckets follows from it.
BUCKET_SIGNATURES = 250_000
#: A signature of more sets than this gives no pairs.
ROOM = 32
#: Shingles in one side of a block.
BLOCK_SHINGLES = 2_000_000


def pack(values: np.ndarray, width: int) -> bytes:
    """The upper ``width`` bytes of each 64-bit value."""
    return (values >> np.uint64(64 - 8 * width)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def unpack(packed: bytes, width: int) -> np.ndarray:
    values = np.zeros((len(packed) // width, 8), dtype=np.uint8)
    values[:, :width] = np.frombuffer(packed, dtype=np.uint8).reshape(-1, width)
    return values.view("<u8").ravel() << np.uint64(64 - 8 * width)


class Threshold:
    """Arithmetic of one Jaccard threshold, in percent."""

    def __init__(self, percent: int) -> None:
        self.percent = percent

    def limit(self, a, b):
        """The most shingles in which sets of ``a`` and ``b`` that reach the threshold differ."""
        return (a + b) * (100 - self.percent) // (100 + self.percent)

    def largest_partner(self, n):
        return n * 100 // self.percent

    def level(self, n) -> np.ndarray:
        """Partitions of a set of ``n`` shingles, as a power of two: half as many again as it can differ in, or more."""
        return np.ceil(np.log2(np.maximum(n, 1) * (3.15 * (100 - self.percent) / (100 + self.percent)) + 1)).astype(np.int64)

    def links(self, shared, a, b):
        return 100 * shared >= self.percent * (a + b - shared)


def partition_contents(shingles: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """The filled partitions of a sorted set and a hash of what each holds."""
    if not level:
        return np.zeros(1, np.int64), mix(shingles).sum(keepdims=True)
    place = (shingles >> np.uint64(64 - level)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    return place[first], mix(np.add.reduceat(mix(shingles), first) + np.uint64(level))


def signatures(shingles: np.ndarray, threshold: Threshold) -> np.ndarray:
    """One signature for each filled partition, at the set's own level and its largest partner's.

    A set with too few filled partitions to rule out that every one of them
    differs also signs with each of its shingles.
    """
    n, found = len(shingles), []
    own, largest = int(threshold.level(n)), int(threshold.largest_partner(n))
    for level in {own, int(threshold.level(largest))}:
        contents = partition_contents(shingles, level)[1]
        found.append(contents)
        if len(contents) <= threshold.limit(n, largest):
            found.append(mix(shingles ^ np.uint64(level + 1)))
    return np.concatenate(found)


def fingerprint(shingles: np.ndarray) -> np.uint64:
    return mix(mix(shingles).sum(keepdims=True) + np.uint64(len(shingles)))[0]


def _sets(column: pa.Array) -> list[np.ndarray]:
    return [s for _, data, offsets in text_slices(column) for s in shingle_sets(lower_ascii_bytes(data), offsets, SHINGLE)]


def summarize(docs: DataFrame, threshold: Threshold) -> DataFrame:
    """Set size, fingerprint and number of filled partitions of every row (``doc_id``, ``text``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = _sets(batch.column("text"))
            sizes = np.array([len(s) for s in sets], dtype=np.int64)
            filled = [len(partition_contents(s, int(k))[0]) if len(s) else 0 for s, k in zip(sets, threshold.level(sizes), strict=True)]
            prints = np.array([fingerprint(s) if len(s) else 0 for s in sets], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), pa.array(prints.view(np.int64)), pa.array(filled, pa.int32())],
                names=["doc_id", "n_shingles", "set", "filled"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, set long, filled int")


def bucket_bits(summary: DataFrame) -> int:
    """Leading bits of a signature that name its bucket, from the number of filled partitions of all sets."""
    filled = summary.agg(F.sum(F.col("filled").cast("long"))).first()[0] or 0
    return max(10, (2 * filled // BUCKET_SIGNATURES).bit_length())


def find_candidates(docs: DataFrame, threshold: Threshold, bits: int) -> DataFrame:
    """Sets that share signatures: pairs ``a``, ``b`` with how many, and ``a`` alone where many sets share one.

    Signatures meet in ``2 ** bits`` buckets.  How often a set appears alone
    may be counted too high, which only lets more candidates through.
    """

    def crowded(prints: np.ndarray) -> pa.RecordBatch:
        sets, times = np.unique(prints, return_counts=True)
        return _rows(sets, np.zeros(len(sets), np.uint64), times, alone=True)

    def _rows(a: np.ndarray, b: np.ndarray, shared: np.ndarray, alone: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(a.view(np.int64)), pa.array(b.view(np.int64), mask=np.full(len(b), alone)), pa.array(shared.astype(np.int32))],
            names=["a", "b", "shared"],
        )

    def thin_out(signs: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct rows in order, of a crowded signature just enough to show that it is; and all sets of those."""
        order = np.lexsort((prints, signs))
        signs, prints = signs[order], prints[order]
        new = np.ones(len(signs), dtype=bool)
        new[1:] = (signs[1:] != signs[:-1]) | (prints[1:] != prints[:-1])
        signs, prints = signs[new], prints[new]
        first, size = _groups(signs)
        nth = np.arange(len(signs)) - np.repeat(first, size)
        return signs[nth <= ROOM], prints[nth <= ROOM], prints[np.repeat(size > ROOM, size)]

    def _groups(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and length of each run of equal values."""
        first = np.flatnonzero(np.concatenate([np.ones(min(len(values), 1), bool), values[1:] != values[:-1]]))
        return first, np.diff(np.append(first, len(values)))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Signatures by bucket; sets of crowded signatures go to buckets below zero."""
        for number, batch in enumerate(batches):
            sets = {int(fingerprint(s)): s for s in _sets(batch.column(0)) if len(s)}
            signed = [signatures(s, threshold) for s in sets.values()]
            if not signed:
                continue
            prints = np.repeat(np.array(list(sets), dtype=np.uint64), [len(s) for s in signed])
            signs, prints, many = thin_out(np.concatenate(signed), prints)
            buckets, blobs = [-1 - number % (1 << bits)], [many.tobytes()]
            places = signs >> np.uint64(64 - bits)
            for start, size in zip(*_groups(places), strict=True):
                part = slice(start, start + size)
                buckets.append(int(places[start]))
                blobs.append(pack(signs[part] << np.uint64(bits), 6) + prints[part].tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(buckets, pa.int64()), pa.array(blobs, pa.binary())], names=["bucket", "signed"])

    def meet(signs: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        """Pairs of sets that share a signature which is not crowded."""
        first, size = _groups(signs)
        pairs = [np.zeros((2, 0), dtype=np.uint64)]
        for k in range(2, ROOM + 1):
            room = prints[first[size == k][:, None] + np.arange(k)]
            a, b = np.triu_indices(k, 1)
            pairs.append(np.stack([room[:, a].ravel(), room[:, b].ravel()]))
        a, b = np.concatenate(pairs, axis=1)
        order = np.lexsort((b, a))
        a, b = a[order], b[order]
        first = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])) if len(a) else order
        return _rows(a[first], b[first], np.diff(np.append(first, len(a))), alone=False)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each bucket in turn; one that fills up is thinned out before more is read."""
        none = np.zeros(0, dtype=np.uint64)
        bucket, held, waiting, size = None, (none, none), [], 0

        def gather() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            cuts = [len(b) // 14 * 6 for b in waiting]
            signs = unpack(b"".join(b[:c] for b, c in zip(waiting, cuts, strict=True)), 6)
            prints = np.frombuffer(b"".join(b[c:] for b, c in zip(waiting, cuts, strict=True)), dtype=np.uint64)
            return thin_out(np.concatenate([held[0], signs]), np.concatenate([held[1], prints]))

        for batch in batches:
            for k, blob in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if waiting and (k != bucket or size > 14 * max(4 * BUCKET_SIGNATURES, len(held[0]))):
                    *held, many = gather()
                    yield crowded(many)
                    waiting, size = [], 0
                if k != bucket:
                    yield meet(*held)
                    bucket, held = k, (none, none)
                if k < 0:
                    yield crowded(np.frombuffer(blob.as_py(), dtype=np.uint64))
                else:
                    waiting.append(blob.as_py())
                    size += len(waiting[-1])
        *held, many = gather()
        yield crowded(many)
        yield meet(*held)

    signed = docs.select("text").mapInArrow(sign, "bucket long, signed binary")
    found = signed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, "a long, b long, shared int")
    return found.groupBy("a", "b").agg(F.sum("shared").alias("shared"))


def read_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``set``, ``n`` and packed ``shingles`` of the sets in ``wanted`` (``set``, ``doc_id`` of one that has it)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = _sets(batch.column("text"))
            prints = np.array([fingerprint(s) if len(s) else 0 for s in sets], dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(prints), batch.column("set"), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([s.tobytes() for s in sets], pa.binary()),
                ],
                names=["found", "set", "n", "shingles"],
            )

    read = docs.select("doc_id", "text").join(wanted.select("doc_id", "set"), "doc_id").select("text", "set")
    sets = read.mapInArrow(run, "found long, set long, n long, shingles binary")
    return sets.filter("found = set").drop("found")


def verify_pairs(pairs: DataFrame, sets: DataFrame, threshold: Threshold) -> DataFrame:
    """Those pairs ``a``, ``b`` whose sets reach the threshold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column("in_a"), batch.column("in_b"), strict=True):
                x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
                linked.append(bool(threshold.links(len(np.intersect1d(x, y)), len(x), len(y))))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return (
        pairs.select("a", "b")
        .join(sets.select(F.col("set").alias("a"), F.col("shingles").alias("in_a")), "a")
        .join(sets.select(F.col("set").alias("b"), F.col("shingles").alias("in_b")), "b")
        .mapInArrow(run, "a long, b long")
    )


def compare_block(left: list[tuple[int, np.ndarray]], right: list[tuple[int, np.ndarray]], threshold: Threshold) -> set[tuple[int, int]]:
    """Links that connect whatever is linked among ``left`` and between it and ``right``.

    Sets (name, sorted shingles) are compared only while they are not yet
    connected, and only if they agree on as many partitions as a link needs.
    """
    members = sorted(((len(s), k < len(left), name, s) for k, (name, s) in enumerate(left + right)), key=lambda m: (m[0], m[2]))
    sizes = np.array([m[0] for m in members], dtype=np.int64)
    of_left = np.array([m[1] for m in members], dtype=bool)
    levels, larger = threshold.level(sizes), threshold.level(threshold.largest_partner(sizes))
    root = np.arange(len(members))
    links = set()
    for level in np.unique(levels):
        rows = np.flatnonzero((levels == level) | (larger == level))
        table = np.zeros((len(rows), 1 << int(level)), dtype=np.uint16)
        for k, row in enumerate(rows):
            place, contents = partition_contents(members[row][3], int(level))
            table[k, place] = (contents >> np.uint64(49)).astype(np.uint16) | 1
        for k in np.flatnonzero(levels[rows] == level):
            row = rows[k]
            low = int(np.searchsorted(sizes[rows], -(-sizes[row] * threshold.percent // 100)))
            near = rows[low:k]
            open_ = (root[near] != root[row]) & (of_left[near] | of_left[row])
            if not open_.any():
                continue
            near, held = near[open_], table[low:k][open_]
            filled = np.flatnonzero(table[k])
            agree = np.count_nonzero(held[:, filled] == table[k][filled], axis=1)
            near = near[agree >= len(filled) - threshold.limit(sizes[near], sizes[row])]
            for other in near[::-1]:
                if root[other] != root[row]:
                    shared = len(np.intersect1d(members[other][3], members[row][3], assume_unique=True))
                    if threshold.links(shared, sizes[other], sizes[row]):
                        links.add((members[other][2], members[row][2]))
                        root[root == root[other]] = root[row]
    return links


def compare_crowd(crowd: DataFrame, threshold: Threshold) -> DataFrame:
    """Links among the sets of ``crowd`` (``set``, ``n``, ``shingles``), block against block.

    Blocks hold sets of one size band; a set can only link within its band
    and with the next one.  Large bands are split into parts.
    """
    band = F.floor(F.log(F.col("n")) / float(np.log(100 / threshold.percent)) + 1e-9).cast("int")
    rows = crowd.withColumn("band", band)
    held = {r["band"]: r["held"] for r in rows.groupBy("band").agg(F.sum("n").alias("held")).collect()}
    if not held:
        return crowd.select(F.col("set").alias("a"), F.col("set").alias("b")).limit(0)
    parts = [-(-held.get(k, 0) // BLOCK_SHINGLES) for k in range(max(held) + 2)]
    count = F.array(*map(F.lit, parts))
    here, part = F.col("band"), F.col("part")

    def tasks(band_a, a, band_b, b, is_left: bool):
        return F.struct(*[c.cast("int").alias(n) for n, c in zip(("s", "i", "t", "j"), (band_a, a, band_b, b), strict=True)], F.lit(is_left).alias("is_left"))

    def each(low, high, make):
        return F.when(high > low, F.transform(F.sequence(low, high - 1), make)).otherwise(F.array().cast("array<struct<s:int,i:int,t:int,j:int,is_left:boolean>>"))

    zero, after, previous = F.lit(0), F.get(count, here + 1).cast("int"), F.coalesce(F.get(count, here - 1), F.lit(0)).cast("int")
    own = F.get(count, here).cast("int")
    rows = rows.withColumn("part", F.pmod(F.col("set"), F.get(count, here)).cast("int")).withColumn("task", F.explode(F.concat(
        each(part, own, lambda j: tasks(here, part, here, j, True)),
        each(zero, part, lambda i: tasks(here, i, here, part, False)),
        each(zero, after, lambda j: tasks(here, part, here + 1, j, True)),
        each(zero, previous, lambda i: tasks(here - 1, i, here, part, False)),
    )))

    def run(block: pa.Table) -> pa.Table:
        sides: dict[bool, list] = {True: [], False: []}
        for name, shingles, is_left in zip(*(block.column(c).to_pylist() for c in ("set", "shingles", "is_left")), strict=True):
            sides[is_left].append((name, np.frombuffer(shingles, np.uint64)))
        links = sorted(compare_block(sides[True], sides[False], threshold))
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return rows.select("set", "shingles", "task.*").groupBy("s", "i", "t", "j").applyInArrow(run, "a long, b long")


def join_similar(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group documents by links between those whose shingle sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A set
    holds the distinct 5-word shingles of the whole text, A to Z lower-cased;
    a shorter text is one shingle.  Returns one row per input row:
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id``
    reachable by links.  Null texts and texts without words are linked with
    nothing.  Repeated rows link like any copies.
    """
    threshold = Threshold(percent)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    summary = stored(summarize(docs, threshold), "shingle-sets")
    found = stored(find_candidates(docs, threshold, bucket_bits(summary)), "candidates")
    classes = summary.filter("n_shingles > 0").groupBy("set").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("filled").alias("filled")
    )
    crowded = found.filter("b is null").select(F.col("a").alias("set"), F.col("shared").alias("crowded"))
    differs = F.floor((F.col("n") + F.floor(F.col("n") * 100 / percent)) * (100 - percent) / (100 + percent))
    sizes = stored(
        classes.join(crowded, "set", "left").withColumn("crowded", F.coalesce("crowded", F.lit(0)))
        .withColumn("in_crowd", (F.col("crowded") > 0) & (F.col("crowded") >= F.col("filled") - differs)),
        "set-sizes",
    )

    def side(name: str) -> DataFrame:
        return sizes.select(F.col("set").alias(name), F.struct("n", "filled", "crowded", "in_crowd").alias(f"of_{name}"))

    smaller, larger = F.array_sort(F.array("of_a", "of_b"))[0], F.array_sort(F.array("of_a", "of_b"))[1]
    differ = F.floor((smaller["n"] + larger["n"]) * (100 - percent) / (100 + percent))
    pairs = (
        found.filter("b is not null").join(side("a"), "a").join(side("b"), "b")
        .filter(100 * smaller["n"] >= percent * larger["n"])
        .filter(~(smaller["in_crowd"] & larger["in_crowd"]))
        .filter(F.col("shared") + F.least(smaller["crowded"], larger["crowded"]) >= larger["filled"] - differ)
        .select("a", "b")
    )
    pairs = stored(pairs, "similar-candidates")
    crowd = sizes.filter("in_crowd").select("set")
    wanted = pairs.select(F.col("a").alias("set")).union(pairs.select("b")).union(crowd).distinct()
    sets = stored(read_sets(docs, wanted.join(sizes, "set")), "candidate-sets")
    links = verify_pairs(pairs, sets, threshold).union(compare_crowd(sets.join(crowd, "set", "left_semi"), threshold))
    components = stored(connected_components(links), "components")
    named = sizes.select("set", "doc_id").join(components.withColumnRenamed("node", "set"), "set")
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    linked = named.join(smallest, "component").select("set", "component_id")
    alone = sizes.select("set", F.col("doc_id").alias("own"))
    answer = alone.join(linked, "set", "left").select("set", F.coalesce("component_id", "own").alias("component_id"))
    return summary.join(answer, "set", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
