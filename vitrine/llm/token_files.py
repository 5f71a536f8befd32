"""Token ids of whole texts, written as Simple-8b words and read back.

Simple-8b packs as many numbers into a 64-bit word as fit at one width; four selector bits name
the width. A run of ids is coded in blocks. Each block records how many ids of its part come
before it and how many each document has, so a document can be decoded without earlier blocks,
and all words of one selector are unpacked at once. An id too wide for the widest selector is
escaped: a zero stands in the word, and the id and its place in a list beside the words.

The files are Parquet with one row per block: ``part`` and ``before`` (ids of the part before
the block) give the order, ``doc_ids`` and ``lengths`` the documents, ``words`` the packed ids
and ``escapes`` the escaped ones as (place, id) pairs.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.flat_text import flat_text, slices
from vitrine.llm.pieces import PieceCache, piece_starts
from vitrine.llm.tables import corpus_table
from vitrine.session import work_dir

END_ID = 0
TOKENIZER_FILE = "byte_bpe_50k.json"

# Selector s packs COUNTS[s] ids of WIDTHS[s] bits; selectors 0 and 1 hold runs of zeros.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The Simple-8b words of unsigned ids, and the escaped ids as (place, id) rows."""
    ids = ids.astype(np.uint64)
    wide = np.flatnonzero(ids >> np.uint64(60))
    escapes = np.column_stack([wide.astype(np.uint64), ids[wide]])
    ids[wide] = 0
    n = len(ids)
    bits = np.frexp(ids.astype(np.float64))[1].astype(np.uint8)
    # The selector with the most ids that fit, if a word began at each place.
    best = np.full(n, 15, np.uint8)
    for selector in range(14, -1, -1):
        count = COUNTS[selector]
        if count > n:
            continue
        too_wide = np.concatenate([[0], np.cumsum(bits > WIDTHS[selector], dtype=np.int32)])
        best[:n - count + 1][too_wide[count:] == too_wide[:-count]] = selector
    following = (np.arange(n) + COUNTS[best]).tolist()
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at = following[at]
    starts = np.array(starts, np.int64)
    selectors = best[starts]
    words = selectors.astype(np.uint64) << np.uint64(60)
    for selector in np.unique(selectors):
        rows = np.flatnonzero(selectors == selector)
        for k in range(COUNTS[selector] if WIDTHS[selector] else 0):
            words[rows] |= ids[starts[rows] + k] << np.uint64(k * WIDTHS[selector])
    return words, escapes


def unpack(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """The ids of a block, all words of one selector at a time."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(COUNTS[selectors])
    ids = np.zeros(ends[-1] if len(ends) else 0, np.uint64)
    starts = ends - COUNTS[selectors]
    for selector in np.unique(selectors):
        rows = np.flatnonzero(selectors == selector)
        width = int(WIDTHS[selector])
        for k in range(COUNTS[selector] if width else 0):
            ids[starts[rows] + k] = (words[rows] >> np.uint64(k * width)) & np.uint64((1 << width) - 1)
    ids[escapes[:, 0].astype(np.int64)] = escapes[:, 1]
    return ids


# White space as Unicode defines it. The tokenizer's own split never crosses from other
# characters into white space, nor from letters into punctuation, so text can be cut there.
SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))


@lru_cache(maxsize=2)
def byte_level_encoder(definition: str) -> PieceCache:
    """An encoder for a byte-level tokenizer given by its JSON. Strings that look like special
    tokens are ordinary text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return PieceCache(lambda pieces: [e.ids for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)])


FILE_SCHEMA = ("part int, before bigint, doc_ids array<bigint>, lengths array<int>, words binary, escapes binary")


def write_token_files(docs: DataFrame, definition: str, path: str, end_id: int = END_ID) -> None:
    """Encode ``docs`` (doc_id, text), end each document with ``end_id`` and write token files.

    Documents are written in ascending order of doc_id, null ids first and rows of one id in
    the order of their texts. A null text is empty. Other columns are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before = byte_level_encoder(definition), 0
        part = TaskContext.get().partitionId()
        for batch in slices(batches, "text"):
            texts = flat_text(batch.column("text"))
            ids, lengths = encoder(texts, piece_starts(texts, SPACE, marks=True))
            ids = np.insert(ids, np.cumsum(lengths), end_id)
            words, escapes = pack(ids)
            yield pa.record_batch([
                pa.array([part], pa.int32()), pa.array([before], pa.int64()),
                pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                pa.array([lengths + 1], pa.list_(pa.int32())),
                pa.array([words.tobytes()]), pa.array([escapes.tobytes()])],
                ["part", "before", "doc_ids", "lengths", "words", "escapes"])
            before += len(ids)

    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
     .repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, FILE_SCHEMA).write.parquet(path))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            part, before, doc_ids, lengths, words, escapes = (c[row] for c in batch.columns)
            lengths = lengths.values.to_numpy().astype(np.int64)
            ids = unpack(np.frombuffer(words.as_py(), np.uint64), np.frombuffer(escapes.as_py(), np.uint64).reshape(-1, 2))
            raw, ends = ids.astype("<u4").tobytes(), np.cumsum(lengths)
            sums = [zlib.crc32(raw[4 * (end - n):4 * end]) for end, n in zip(ends.tolist(), lengths.tolist())]
            yield pa.record_batch([pa.array([part.as_py()] * len(ends), pa.int32()), doc_ids.values.cast(pa.int64()),
                                   pa.array(before.as_py() + ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())],
                                  ["part", "doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the token files: doc_id, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32`` of its ids as little-endian 32-bit integers."""
    blocks = spark.read.schema(FILE_SCHEMA).parquet(path)
    last = blocks.groupBy("part").agg(F.max(F.col("before") + F.expr("aggregate(lengths, 0L, (a, x) -> a + x)")).alias("_n"))
    # One row per part of the files, so one task can add up the parts' sizes.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = last.select("part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return (blocks.mapInArrow(_digests, "part int, doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
            .join(F.broadcast(offsets), "part")
            .select("doc_id", (F.col("start") + F.col("_offset")).alias("start"), "n_tokens", "ids_crc32"))


def token_files(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Write the whole corpus as token files and digest every document from what they hold.

    ``tokenizers`` is the folder of tokenizer definitions (default: TOKENIZER_DIR).
    """
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        definition = file.read()
    path = work_dir(spark, "token-files")
    write_token_files(corpus_table(spark, root, "documents"), definition, path)
    return read_token_digests(spark, path)
