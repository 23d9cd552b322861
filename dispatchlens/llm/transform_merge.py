"""Burrows-Wheeler transforms of string collections over wide symbols, and their merge.

A symbol is a block of ``width`` bytes, so a string is read in ``width``
interleaved phases and ``DEPTH`` symbols span the length that is compared.  The
suffixes of one shard are sorted once.  Shards are merged by refining an
interleave: which shard the next suffix comes from.  Each round reads the
merged transform and sorts the interleave by it, which extends the order by
one symbol; where neighbours part tells their common prefix.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from dispatchlens.llm.bytewise import prefix_hashes, span_hashes

DEPTH = 4


@dataclass
class Shard:
    """Suffixes in order, the symbol before each, and the number of its group of equal prefixes."""

    suffixes: np.ndarray
    before: np.ndarray
    group: np.ndarray


def _order(ranks: np.ndarray) -> np.ndarray:
    """Stable order of small non-negative integers."""
    packed = (ranks.astype(np.uint64) << np.uint64(32)) | np.arange(len(ranks), dtype=np.uint64)
    packed.sort()
    return (packed & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _dense(values: np.ndarray) -> np.ndarray:
    """Rank of each value among the distinct ones."""
    order = np.argsort(values)
    ordered = values[order]
    ranks = np.empty(len(values), dtype=np.int64)
    ranks[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]])) if len(values) else 0
    return ranks


def build_shard(data: np.ndarray, offsets: np.ndarray, first: int, width: int) -> Shard:
    """Sort the suffixes of strings at ``offsets`` by ``DEPTH`` symbols of ``width`` bytes; suffixes are numbered from ``first``.

    A place with fewer than ``width`` bytes left has the end symbol 0, after
    which its phase starts again.
    """
    places = np.arange(len(data))
    begin = np.repeat(offsets[:-1], np.diff(offsets))
    end = np.repeat(offsets[1:], np.diff(offsets))
    whole = places + width <= end
    symbols = np.zeros(len(data), dtype=np.uint64)
    symbols[whole] = span_hashes(prefix_hashes(data), places[whole], places[whole] + width) | np.uint64(1)
    phase = begin + (places - begin) % width
    after = np.where(whole & (places + width < end), places + width, phase)
    ranks, known = _dense(symbols), 1
    step = after
    while known < DEPTH:
        ranks = _dense((ranks.astype(np.uint64) << np.uint64(32)) | ranks[step].astype(np.uint64))
        step, known = step[step], 2 * known
    order = _order(ranks)
    before = np.empty_like(symbols)
    before[after] = symbols
    return Shard(order + first, before[order], ranks[order])


def merge_shards(a: Shard, b: Shard) -> Shard:
    """Merge two shards sorted by ``DEPTH`` symbols without comparing suffixes."""
    symbols = _dense(np.concatenate([a.before, b.before]))
    of_a, of_b = symbols[:len(a.before)], symbols[len(a.before):]
    from_b = np.repeat([False, True], [len(of_a), len(of_b)])
    group = np.zeros(len(symbols), dtype=np.int64)
    for _ in range(DEPTH):
        merged = np.empty_like(symbols)
        merged[~from_b], merged[from_b] = of_a, of_b
        order = _order(merged)
        from_b, merged, group = from_b[order], merged[order], group[order]
        parts = (merged[1:] != merged[:-1]) | (group[1:] != group[:-1])
        group = np.cumsum(np.concatenate([[0], parts]))
    suffixes, before = np.empty_like(a.suffixes, shape=len(symbols)), np.empty_like(a.before, shape=len(symbols))
    suffixes[~from_b], suffixes[from_b] = a.suffixes, b.suffixes
    before[~from_b], before[from_b] = a.before, b.before
    return Shard(suffixes, before, group)


def repeat_groups(data: np.ndarray, offsets: np.ndarray, length: int, shard_bytes: int = 1 << 19) -> np.ndarray:
    """For every place of the strings, a number that it shares with the places that start the same ``length`` bytes.

    ``length`` is a multiple of ``DEPTH``.  Only places with that many bytes
    left are comparable.
    """
    cuts = [0]
    while cuts[-1] < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[cuts[-1]] + shard_bytes, side="right")) - 1
        cuts.append(min(max(last, cuts[-1] + 1), len(offsets) - 1))
    shards = [
        build_shard(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], int(offsets[a]), length // DEPTH)
        for a, b in zip(cuts[:-1], cuts[1:], strict=True)
    ]
    while len(shards) > 1:
        pairs = [merge_shards(a, b) for a, b in zip(shards[::2], shards[1::2], strict=False)]
        shards = pairs + shards[2 * len(pairs):]
    groups = np.empty(len(data), dtype=np.int64)
    if shards:
        groups[shards[0].suffixes] = shards[0].group
    return groups
