"""SentencePiece BPE encoding and decoding in vectorised rounds.

The characters of all distinct words of a slice lie in one flat array of symbols. In every
round each word merges the pair whose joined piece scores best: the
smallest rank per word is a segmented minimum. Where the same pair occurs again in the word,
those merge in the same round, from left to right. Merged symbols are closed up, words without a
pair left are done, and only the two pairs next to a merge are looked up again. This is the
order in which the library merges, so the ids are the same.

It holds for models that keep text as it is apart from one space put before it and written as
the word mark; loading another model is an error.
"""

from __future__ import annotations

import codecs
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.flat_text import flat_text, slices
from vitrine.llm.pieces import PieceCache, piece_starts
from vitrine.llm.tables import corpus_table

MODEL_FILE = "piece_bpe_32k.model"
MARK = "▁"
_NONE = np.int64(1) << 62
_SIDE = np.int64(1) << 31

codecs.register_error("mark each byte", lambda e: ("�" * (e.end - e.start), e.end))


class SentencePieces:
    """A model's pieces and the pairs that join into one."""

    def __init__(self, model: bytes):
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        probe = " AÅ  Ａ "
        if library.normalize(probe) != (MARK + probe).replace(" ", MARK):
            raise ValueError("the model changes its text before encoding")
        size = library.get_piece_size()
        pieces = [library.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
        self.size, self.begin, self.end = size, library.bos_id(), library.eos_id()
        self.id_of = {pieces[i]: i for i in plain}
        self.bytes_at = next(i for i in range(size) if library.is_byte(i))
        scores = sorted({library.get_score(i) for i in plain}, reverse=True)
        rank_of = {score: rank for rank, score in enumerate(scores)}
        joined = {}
        for i in plain:
            for cut in range(1, len(pieces[i])):
                left, right = self.id_of.get(pieces[i][:cut]), self.id_of.get(pieces[i][cut:])
                if left is not None and right is not None:
                    joined[left * int(_SIDE) + right] = (rank_of[library.get_score(i)], i)
        self.pairs = np.array(sorted(joined), np.int64)
        self.ranks = np.array([joined[k][0] for k in self.pairs.tolist()], np.int64)
        self.joins = np.array([joined[k][1] for k in self.pairs.tolist()], np.int64)
        self.longest = max(len(pieces[i]) for i in plain)
        # What each id stands for in decoded text.
        shown = [b"" if library.is_control(i) else b" \xe2\x81\x87 " if library.is_unknown(i)
                 else bytes([i - self.bytes_at]) if library.is_byte(i) else pieces[i].replace(MARK, " ").encode() for i in range(size)]
        self.shown = np.frombuffer(b"".join(shown), np.uint8)
        self.shown_ends = np.concatenate([[0], np.cumsum([len(s) for s in shown])])
        self.cache = PieceCache(self.merge)
        # Text can be cut between letters and punctuation if no piece holds both in that order.
        self.marks = not any(re.search(r"[A-Za-z][!-/:-@\[-`{-~]", pieces[i]) for i in plain)

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and id of the piece that each pair of symbols joins into."""
        key = left * _SIDE + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        known = self.pairs[at] == key
        return np.where(known, self.ranks[at], _SIDE - 1), self.joins[at]

    def merge(self, words: list[str]) -> list[list[int]]:
        """The ids of each word; characters without a piece become the ids of their bytes."""
        symbols = [[self.id_of.get(c, self.size + ord(c)) for c in word.replace(" ", MARK)] for word in words]
        done = [()] * len(words)
        filled = [k for k, s in enumerate(symbols) if s]
        if filled:
            for k, ids in zip(filled, self._merge_rounds([symbols[k] for k in filled])):
                done[k] = ids
        return [[i for s in ids for i in ([s] if s < self.size else [self.bytes_at + b for b in chr(s - self.size).encode()])]
                for ids in done]

    def _waits(self, at: np.ndarray, symbol: np.ndarray, word: np.ndarray, rank: np.ndarray, join: np.ndarray) -> np.ndarray:
        """Which merges have to wait for the next round. A merge may make a pair that scores better
        than itself, and the library takes that one first. It can grow to the longest piece, so
        later merges of the word within that reach wait."""
        end = len(symbol) - 1
        before, after = np.maximum(at - 1, 0), np.minimum(at + 2, end)
        left = np.where(np.diff(at, prepend=-9) == 2, join[at], symbol[before])
        better = (word[before] == word[at]) & (at > 0) & (self._look_up(left, join[at])[0] <= rank[at])
        better |= (word[after] == word[at]) & (at + 2 <= end) & (self._look_up(join[at], symbol[after])[0] <= rank[at])
        last = np.maximum.accumulate(np.where(better, np.arange(len(at)), -1))
        last = np.append(-1, last[:-1])[:len(at)]
        return (last >= 0) & (word[at[last]] == word[at]) & (at - at[last] <= self.longest)

    def _merge_rounds(self, symbols: list[list[int]]) -> list[list[int]]:
        lengths = np.array([len(s) for s in symbols])
        symbol = np.array([i for s in symbols for i in s], np.int64)
        word = np.repeat(np.arange(len(symbols)), lengths)
        ended_words, ended_symbols = [], []
        last = np.append(word[1:] != word[:-1], True)
        rank, join = self._look_up(symbol, np.append(symbol[1:], 0))
        rank[last] = _SIDE - 1
        while len(symbol):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            lengths = np.diff(np.append(first, len(symbol)))
            best = np.minimum.reduceat(rank, first)
            merging = best != _SIDE - 1
            at = np.flatnonzero((rank == np.repeat(best, lengths)) & (rank != _SIDE - 1))
            # Of pairs that overlap, as in "aaaa", every other one merges.
            apart = np.diff(at, prepend=-2) != 1
            at = at[(at - np.maximum.accumulate(np.where(apart, at, 0))) % 2 == 0]
            at = at[~self._waits(at, symbol, word, rank, join)]
            symbol[at] = join[at]
            last[at] = last[at + 1]
            keep = np.repeat(merging, lengths)
            ended_words.append(word[~keep])
            ended_symbols.append(symbol[~keep])
            keep[at + 1] = False
            at = (np.cumsum(keep) - 1)[at]
            symbol, word, rank, join, last = symbol[keep], word[keep], rank[keep], join[keep], last[keep]
            # Only pairs that begin or end with a merged symbol have changed.
            near = np.concatenate([at, at[at > 0] - 1])
            rank[near], join[near] = self._look_up(symbol[near], symbol[np.minimum(near + 1, len(symbol) - 1)])
            rank[near[last[near]]] = _SIDE - 1
        word = np.concatenate(ended_words)
        ids = np.concatenate(ended_symbols)[np.argsort(word, kind="stable")].tolist()
        ends = np.cumsum(np.bincount(word, minlength=len(symbols))).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, with begin and end ids, and the number of ids of each."""
        column = pc.fill_null(column.cast(pa.large_string()), "")
        spaced = pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), column, pa.scalar("", pa.large_string()))
        texts = flat_text(pc.if_else(pc.equal(column, ""), column, spaced))
        ids, lengths = self.cache(texts, piece_starts(texts, " " + MARK, alone="\n", marks=self.marks))
        ends = np.cumsum(lengths)
        return np.insert(ids, np.column_stack([ends - lengths, ends]).ravel(), np.tile([self.begin, self.end], len(lengths))), lengths + 2

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> list[str]:
        """The text of each run of ids. The space put before a text is taken away again."""
        sizes = self.shown_ends[ids + 1] - self.shown_ends[ids]
        after = np.concatenate([[0], np.cumsum(sizes)])
        raw = self.shown[np.arange(after[-1]) + np.repeat(self.shown_ends[ids] - after[:-1], sizes)].tobytes()
        ends = after[np.concatenate([[0], np.cumsum(lengths)])].tolist()
        return [raw[a + (raw[a:a + 1] == b" " and a < b):b].decode("utf-8", "mark each byte") for a, b in zip(ends, ends[1:])]


@lru_cache(maxsize=2)
def sentence_pieces(model: bytes) -> SentencePieces:
    return SentencePieces(model)


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``ids`` with begin and end ids, and ``decoded``, the
    text they decode to. A null text is empty. Other columns are ignored; rows are kept as
    they come, repeated ones and those without an id included."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = sentence_pieces(model)
        for batch in slices(batches, "text"):
            ids, lengths = pieces.encode(batch.column("text"))
            ends = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
            yield pa.record_batch([batch.column("doc_id"), pa.ListArray.from_arrays(ends, pa.array(ids, pa.int32())),
                                   pa.array(pieces.decode(ids.astype(np.int64), lengths), pa.string())], ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        encode, "doc_id bigint, ids array<int>, decoded string")


def digest_encoding(docs: DataFrame, model: bytes) -> DataFrame:
    """Per row of ``docs``: ``n_tokens``, and the SHA-256 of its ids as little-endian 32-bit
    integers and of the text they decode to. Digests are taken where the ids are made, so the
    ids themselves are not sent anywhere."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = sentence_pieces(model)
        for batch in slices(batches, "text"):
            ids, lengths = pieces.encode(batch.column("text"))
            raw, ends = ids.astype("<u4").tobytes(), np.cumsum(lengths).tolist()
            yield pa.record_batch([
                batch.column("doc_id"), pa.array(lengths, pa.int64()),
                pa.array([hashlib.sha256(raw[4 * a:4 * b]).hexdigest() for a, b in zip([0, *ends], ends)], pa.string()),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in pieces.decode(ids.astype(np.int64), lengths)], pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        digest, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def model_bytes(tokenizers: str | None = None) -> bytes:
    """The model file in the folder of tokenizers (default: TOKENIZER_DIR)."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encoded_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode the whole corpus and digest both."""
    return digest_encoding(corpus_table(spark, root, "documents"), model_bytes(tokenizers))
