"""Whole texts of an Arrow column as flat numpy arrays: bytes, words, lines and their hashes.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed and carriage
return. Hashing works on all words of a slice at once: one running sum of weighted bytes gives
the 64-bit hash of any span by a subtraction, so no Python string is made per word. Long spans
are hashed one by one with BLAKE2.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in slices of about so many bytes, so a task's memory does not depend on
#: the size of its partition (a longer text is a slice of its own).
SLICE_BYTES = 1 << 20

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
_BYTE_WEIGHT = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_LOWER_WEIGHT = _BYTE_WEIGHT.copy()
_LOWER_WEIGHT[65:91] = _BYTE_WEIGHT[97:123]
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: From this length on, different texts with equal running sums can be written on purpose.
_LONG_SPAN = 256
_BASE = 0x9E3779B97F4A7C15  # odd, so powers have inverses modulo 2**64
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class FlatText:
    """Texts ``i`` = ``data[offsets[i]:offsets[i + 1]]``; a null text is empty."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def totals(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        running = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=running[1:])
        return running[self.offsets[1:]] - running[self.offsets[:-1]]

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of flagged bytes within each text: starts, ends, and the first run of each text."""
        n = len(inside)
        before, after = np.zeros(n, bool), np.zeros(n, bool)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        cuts = self.offsets[(self.offsets > 0) & (self.offsets < n)]
        before[cuts], after[cuts - 1] = False, False
        starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.spans(_IS_WORD[self.data])

    def hasher(self, fold_case: bool = False):
        """A function of (starts, ends), disjoint spans in order, giving the hash of each."""
        weights = _LOWER_WEIGHT if fold_case else _BYTE_WEIGHT

        def digest(a: int, b: int) -> int:
            span = self.data[a:b]
            return int.from_bytes(hashlib.blake2b((_LOWER[span] if fold_case else span).tobytes(), digest_size=8).digest())

        def hashes(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            out = np.zeros(len(starts), np.uint64)
            # Running sums cover one stretch of spans at a time, whatever the size of the whole.
            cuts = np.flatnonzero(np.diff(starts // SLICE_BYTES)) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(starts)]):
                if a == b:
                    continue
                low, high = starts[a], ends[b - 1]
                up, down = _powers_up_to(high - low + 1)
                running = np.zeros(high - low + 1, np.uint64)
                np.cumsum(weights[self.data[low:high]] * up[:high - low], out=running[1:])
                begin, end = starts[a:b] - low, ends[a:b] - low
                out[a:b] = mix((running[end] - running[begin]) * down[begin] + (end - begin).astype(np.uint64))
            for k in np.flatnonzero(ends - starts >= _LONG_SPAN).tolist():
                out[k] = digest(starts[k], ends[k])
            return out

        return hashes


def byte_hashes(data: np.ndarray):
    """A function of (starts, sizes) giving the hash of each span of ``data``; spans may overlap."""
    up, down = _powers_up_to(len(data) + 1)
    running = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_WEIGHT[data] * up[:len(data)], out=running[1:])

    def hashes(starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        return mix((running[starts + sizes] - running[starts]) * down[starts] + np.asarray(sizes).astype(np.uint64))

    return hashes


def flat_text(column: pa.Array) -> FlatText:
    """The column's texts without copying them (nulls count as empty)."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = pc.fill_null(column, "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return FlatText(whole[at[0]:at[-1]], at - at[0])


def slices(batches: Iterator[pa.RecordBatch], text: str, max_bytes: int = SLICE_BYTES,
           max_rows: int = 2048) -> Iterator[pa.RecordBatch]:
    """The batches again, cut so that each holds about ``max_bytes`` of text or one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index(text))), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = int(np.searchsorted(ends, before + max_bytes, side="right"))
            stop = min(max(stop, start + 1), start + max_rows, batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and the first window of each text.

    ``first[i]:first[i + 1]`` are the words of text ``i``. Texts with fewer words have none.
    """
    counts = np.maximum(np.diff(first) - size + 1, 0)
    total = int(counts.sum())
    at = np.concatenate([[0], np.cumsum(counts)])
    if not total:
        return np.zeros(0, np.uint64), at
    position = np.arange(total) + np.repeat(first[:-1] - at[:-1], counts)
    out = np.full(total, size, np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + hashes[position + k]
    return mix(out), at


def shingle_sets(texts: FlatText, size: int = 5) -> list[np.ndarray]:
    """Per text the sorted distinct hashes of its runs of ``size`` words, with A-Z lower-cased.

    A text with fewer words has one run, its whole sequence; one without words has none.
    """
    starts, ends, first = texts.words()
    hashes = texts.hasher(fold_case=True)(starts, ends)
    runs, at = windows(hashes, first, size)
    sets = []
    for i, n in enumerate(np.diff(first)):
        if n >= size:
            run = np.sort(runs[at[i]:at[i + 1]])
            sets.append(run[np.concatenate([[True], run[1:] != run[:-1]])])
        else:
            sets.append(windows(hashes[first[i]:first[i + 1]], np.array([0, n]), int(n))[0] if n else runs[:0])
    return sets
