"""Toxicity by compression distance.

Two zstandard dictionaries are trained, on ordinary text and on the passages by
which toxic text differs; ordinary strings, which toxic text uses as well, help
to compress windows in both cases.  The more bytes
the second dictionary saves in a window of a text, the more toxic it sounds;
how much windows beyond each threshold weigh is calibrated on labelled rows
that took no part in making the dictionaries.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from dispatchlens.llm.bytewise import text_slices

#: Lengths in bytes of the strings whose frequencies are compared; at most 8, so that one fits an integer.
GRAMS = (6, 8)


@dataclass(frozen=True)
class ToxicityModel:
    """Both dictionaries, the window length in bytes, and the calibrated weights of each saving."""

    ordinary: bytes
    toxic: bytes
    window: int
    weights: tuple[float, ...] = ()


def _grams(text: bytes, length: int) -> np.ndarray:
    """The ``length``-byte strings of a text as integers, by position."""
    data = np.frombuffer(text, dtype=np.uint8).astype(np.uint64)
    n = max(len(data) - length + 1, 0)
    return sum((data[k:k + n] << np.uint64(8 * k) for k in range(length)), np.zeros(n, np.uint64))


def _document_counts(texts: Sequence[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    found = [np.unique(_grams(t, length)) for t in texts]
    return np.unique(np.concatenate([*found, np.zeros(0, np.uint64)]), return_counts=True)


def without_copies(texts: Sequence[bytes], length: int = 8, samples: int = 4) -> list[bytes]:
    """Texts that share fewer than half of their ``samples`` smallest string hashes with an earlier one.

    Copies of one text would otherwise make its every word look typical.
    """
    factors = np.arange(1, 2 * samples, 2, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    seen: set[tuple[int, int]] = set()
    kept = []
    for text in texts:
        grams = _grams(text, length)
        if len(grams):
            mixed = grams ^ (grams >> np.uint64(29))
            keys = {(k, int((mixed * f).min())) for k, f in enumerate(factors)}
            if 2 * len(keys & seen) < samples:
                kept.append(text)
            seen |= keys
    return kept


def distinctive_strings(toxic: Sequence[bytes], ordinary: Sequence[bytes], length: int, evidence: float) -> np.ndarray:
    """Strings that more toxic texts hold than chance explains, by the log-likelihood ratio of their counts."""
    grams, counts = _document_counts(toxic, length)
    others, other_counts = _document_counts(ordinary, length)
    _, here, there = np.intersect1d(grams, others, assume_unique=True, return_indices=True)
    also = np.zeros(len(grams))
    also[here] = other_counts[there]
    share = len(toxic) / max(len(toxic) + len(ordinary), 1)
    expected = (counts + also) * share
    with np.errstate(divide="ignore", invalid="ignore"):
        rest = np.where(also > 0, also * np.log(also / (counts + also - expected)), 0)
    return grams[(2 * (counts * np.log(counts / expected) + rest) >= evidence) & (counts > 4 * expected * (1 - share) ** 2)]


def distinctive_passages(toxic: Sequence[bytes], ordinary: Sequence[bytes], evidence: float) -> Counter:
    """Passages of the toxic texts that consist of distinctive strings, with the texts that hold them."""
    marked = {n: distinctive_strings(toxic, ordinary, n, evidence) for n in GRAMS}
    passages: Counter = Counter()
    for text in toxic:
        covered = np.zeros(len(text) + 1, dtype=np.int32)
        for n, strings in marked.items():
            at = np.flatnonzero(np.isin(_grams(text, n), strings))
            np.add.at(covered, at, 1)
            np.add.at(covered, at + n, -1)
        edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(covered) > 0, [0]]).astype(np.int8)))
        passages.update({text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)})
    return passages


def _trained(samples: Sequence[bytes], size: int) -> bytes:
    """What zstandard finds worth having in a dictionary for texts like ``samples``."""
    try:
        return zstandard.train_dictionary(size, list(samples)).as_bytes()[-size:]
    except zstandard.ZstdError:  # too little text to train on
        return b"".join(samples)[-size:]


def train_dictionaries(
    toxic: Sequence[bytes], ordinary: Sequence[bytes], window: int = 32, size: int = 4096, evidence: float = 30.0
) -> ToxicityModel:
    """Dictionaries of ``size`` bytes trained on ordinary text and on the passages of toxic text."""
    toxic, ordinary = without_copies(toxic), without_copies(ordinary)
    common = _trained([t[k:k + 256] for t in ordinary for k in range(0, len(t), 256)], size)
    passages = distinctive_passages(toxic, ordinary, evidence)
    samples = [p for p in sorted(passages, key=lambda p: (passages[p], p)) if len(p) >= 8 for _ in range(passages[p])]
    return ToxicityModel(common, common + _trained(samples, size), window)


class WindowScorer:
    """Compresses the windows of many texts under both dictionaries."""

    def __init__(self, model: ToxicityModel) -> None:
        self.window = model.window
        self.compressors = []
        for content in (model.ordinary, model.toxic):
            settings = zstandard.ZstdCompressionParameters.from_level(
                3, strategy=zstandard.STRATEGY_LAZY, min_match=4, write_content_size=0, write_checksum=0, write_dict_id=0
            )
            dictionary = zstandard.ZstdCompressionDict(content or b"\0" * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(compression_params=settings)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings))

    def gains(self, data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Bytes that the toxic dictionary saves in each window ``data[start:end]``."""
        if not len(starts):
            return np.zeros(0, np.int64)
        segments = np.stack([starts, ends - starts], axis=1).astype("<u8").tobytes()
        sizes = []
        for c in self.compressors:
            packed = c.multi_compress_to_buffer(zstandard.BufferWithSegments(data, segments), threads=0)
            sizes.append(np.fromiter((len(packed[k]) for k in range(len(packed))), np.int64, len(packed)))
        return sizes[0] - sizes[1]


def cut_windows(offsets: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of the windows of texts at ``offsets``, and each window's text; they overlap by a quarter."""
    step = window - window // 4
    lengths = np.diff(offsets)
    count = np.where(lengths > 0, 1 + np.maximum(0, -(-(lengths - window) // step)), 0)
    owner = np.repeat(np.arange(len(lengths)), count)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    starts = offsets[owner] + nth * step
    return starts, np.minimum(starts + window, offsets[owner + 1]), owner


def count_hits(scorer: WindowScorer, data: bytes, offsets: np.ndarray, levels: int = 12) -> np.ndarray:
    """Per text, how many windows save at least 1, 2, ... ``levels`` bytes, then the number of windows."""
    starts, ends, owner = cut_windows(offsets, scorer.window)
    gains = np.clip(scorer.gains(data, starts, ends), 0, levels)
    table = np.bincount(owner * (levels + 1) + gains, minlength=(len(offsets) - 1) * (levels + 1)).reshape(-1, levels + 1)
    at_least = table[:, ::-1].cumsum(axis=1)[:, ::-1]
    return np.concatenate([at_least[:, 1:], at_least[:, :1]], axis=1)


def _features(hits: np.ndarray) -> np.ndarray:
    windows = np.maximum(hits[:, -1:], 1)
    return np.hstack([np.log1p(hits[:, :-1]), np.sqrt(hits[:, :-1] / windows), np.log1p(hits[:, -1:])])


def _probability(model: ToxicityModel, hits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(_features(hits) @ np.array(model.weights[:-1]) + model.weights[-1], -30, 30)))


def calibrate(model: ToxicityModel, texts: Sequence[bytes], toxic: np.ndarray, penalty: float = 1.0) -> ToxicityModel:
    """Weigh the numbers of windows beyond each saving by logistic regression on labelled texts."""
    offsets = np.cumsum([0, *map(len, texts)])
    x = _features(count_hits(WindowScorer(model), b"".join(texts), offsets))
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
    z = np.hstack([(x - mean) / scale, np.ones((len(x), 1))])
    ridge = penalty * np.eye(z.shape[1])
    ridge[-1, -1] = 1e-3
    w = np.zeros(z.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        w -= np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + ridge, z.T @ (p - toxic) + ridge @ w)
    weights = w[:-1] / scale
    return replace(model, weights=(*weights.tolist(), float(w[-1] - weights @ mean)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 3000) -> ToxicityModel:
    """Train on labelled documents.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` ``doc_id`` and
    ``toxic`` (0 or 1); rows with nulls in them are not used and of repeated
    ids the toxic label counts.  At most ``max_rows`` whole texts of each
    label, chosen by a hash of their id, reach the driver; three quarters
    make the dictionaries and the rest calibrate the score.
    """
    order = F.xxhash64("doc_id")
    known = labels.select("doc_id", "toxic").dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.filter("toxic = 1").orderBy(order).limit(max_rows).unionAll(
        known.filter("toxic = 0").orderBy(order).limit(max_rows)
    )
    rows = (
        docs.select("doc_id", "text").dropna().join(F.broadcast(chosen), "doc_id")
        .select("text", "toxic", (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0).alias("calibrates"))
        .toPandas()
    )
    texts = [t.encode() for t in rows["text"]]
    toxic, calibrates = rows["toxic"].to_numpy(), rows["calibrates"].to_numpy(dtype=bool)
    model = train_dictionaries(
        [t for t, x, c in zip(texts, toxic, calibrates, strict=True) if x and not c],
        [t for t, x, c in zip(texts, toxic, calibrates, strict=True) if not x and not c],
    )
    rest = [t for t, c in zip(texts, calibrates, strict=True) if c]
    return calibrate(model, rest or [b""], toxic[calibrates] if rest else np.zeros(1))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row of ``docs`` (``doc_id``, ``text``).

    The whole text counts, window by window.  Null and empty texts have no
    windows and get the lowest evidence the model knows.  Other columns are
    ignored; repeated rows are scored alike.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = WindowScorer(model)
        for batch in batches:
            scores = [
                _probability(model, count_hits(scorer, data.tobytes(), offsets))
                for _, data, offsets in text_slices(batch.column("text"))
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.concatenate([*scores, np.zeros(0)]))], names=["doc_id", "score"]
            )

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(run, StructType([docs.schema["doc_id"], StructField("score", DoubleType())]))
