"""Encoding every distinct piece of text once.

Tokenizers work on pieces that do not depend on their neighbours, such as a word with the space
before it. The pieces of many texts are found and hashed as flat arrays; only those not met
before are encoded, and the ids of whole texts are then gathered from the known ones.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

from vitrine.llm.flat_text import FlatText


def flagged(data: np.ndarray, characters: str) -> np.ndarray:
    """Which bytes of UTF-8 text belong to one of ``characters``."""
    single = np.zeros(256, bool)
    single[[ord(c) for c in characters if c.isascii()]] = True
    out = single[data]
    for coded in (c.encode() for c in characters if not c.isascii()):
        at = np.flatnonzero(data[:len(data) - len(coded) + 1] == coded[0])
        for k, byte in enumerate(coded[1:], 1):
            at = at[data[at + k] == byte]
        for k in range(len(coded)):
            out[at + k] = True
    return out


_ASCII_LETTER = np.array([chr(k).isalpha() for k in range(128)] + [False] * 128)
_ASCII_MARK = np.array([33 <= k < 127 and not chr(k).isalnum() for k in range(256)])


def piece_starts(texts: FlatText, space: str, alone: str = "", marks: bool = False) -> np.ndarray:
    """Where pieces begin: at the first of several ``space`` characters, at and after each of
    ``alone``, with ``marks`` at punctuation after a letter (both in ASCII), and at the start of
    every text that is not empty."""
    blank = flagged(texts.data, space)
    starts = blank.copy()
    starts[1:] &= ~blank[:-1]
    if marks:
        starts[1:] |= _ASCII_MARK[texts.data[1:]] & _ASCII_LETTER[texts.data[:-1]]
    if alone:
        own = flagged(texts.data, alone)
        starts |= own
        starts[1:] |= own[:-1]
    starts[texts.offsets[:-1][np.diff(texts.offsets) > 0]] = True
    return np.flatnonzero(starts)


class PieceCache:
    """The ids of texts from ``encode``, a function of a list of distinct pieces.

    Pieces are told apart by 64-bit hashes. The cache starts anew when it holds ``limit``
    pieces, so its memory is bounded.
    """

    def __init__(self, encode: Callable[[list[str]], Sequence[Sequence[int]]], limit: int = 600_000):
        self.encode, self.limit = encode, limit
        self.clear()

    def clear(self) -> None:
        self.hashes, self.codes = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        found = self.encode(pieces)
        codes = np.arange(len(self.codes), len(self.codes) + len(pieces), dtype=np.int32)
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.codes = np.insert(self.hashes, at, hashes), np.insert(self.codes, at, codes)
        self.ids = np.concatenate([self.ids, np.fromiter((i for ids in found for i in ids), np.uint32)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(ids) for ids in found])])

    def __call__(self, texts: FlatText, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the number of ids of each text."""
        if len(self.hashes) > self.limit:
            self.clear()
        ends = np.append(starts[1:], len(texts.data))
        distinct, example, piece = np.unique(texts.hasher()(starts, ends[:len(starts)]), return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, distinct)
        known = np.zeros(len(distinct), bool)
        inside = at < len(self.hashes)
        known[inside] = self.hashes[at[inside]] == distinct[inside]
        if not known.all():
            raw = texts.data.tobytes()
            spans = zip(starts[example[~known]].tolist(), ends[example[~known]].tolist())
            self._learn(distinct[~known], [raw[a:b].decode() for a, b in spans])
            at = np.searchsorted(self.hashes, distinct)
        codes = self.codes[at][piece]
        sizes = self.ends[codes + 1] - self.ends[codes]
        after = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.arange(after[-1]) + np.repeat(self.ends[codes] - after[:-1], sizes)]
        return ids, np.diff(after[np.searchsorted(starts, texts.offsets)])
