"""Passages that repeat anywhere in the corpus, found byte by byte with suffix arrays.

A passage of 100 bytes that also starts earlier is removed: in a document with a smaller id, or
earlier in the same one. To compare every start with every other, suffixes are sorted so that
equal passages become neighbours. The sort is a difference-cover algorithm: two of three
suffixes are sorted by their first three symbols, those triples get names, the string of names is
sorted the same way until no name repeats, and the remaining third is merged in.

One suffix array over a whole corpus would take more than 20 bytes per byte of text through every
shuffle. So the text is first dealt out by content, and each share gets an array of its own:

* every 100-byte window has a lowest-hashing run of 32 bytes, its mark. Equal windows have equal
  marks, so only windows with the same mark need to meet;
* neighbouring windows mostly have the same mark and travel together as one stretch of text;
* a stretch that is equal to an earlier one as a whole is settled by its hash;
* stretches whose mark nothing else has cannot repeat and stay where they are.

What is left is sorted, in blocks of about a megabyte. A mark that very many different stretches
share is spread over blocks; each finds its own first windows, and these are then compared by
their digests.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.flat_text import SLICE_BYTES, byte_hashes, flat_text, slices
from vitrine.llm.tables import corpus_table, maybe_among, stored

#: Bytes of the passages that are compared.
PASSAGE = 100
#: Bytes of a mark.
MARK = 32
#: Windows that travel together at most.
STRETCH = 128
#: Stretches of one mark in one block; more are spread over blocks.
GROUP = 4096
#: Bytes of text sorted at a time. Names must fit into 21 bits.
BLOCK_BYTES = 1 << 20
#: A document's place is its offset plus this times a number that tells texts with one id apart.
VARIANT = 1 << 40

_STRETCHES = pa.schema([("mark", pa.int64()), ("content", pa.int64()), ("doc_id", pa.int64()), ("place", pa.int64()),
                        ("n", pa.int32()), ("echoes", pa.bool_())])
_PIECES = pa.schema([("mark", pa.int64()), ("share", pa.int32()), ("spread", pa.bool_()), ("doc_id", pa.int64()),
                     ("place", pa.int64()), ("piece", pa.binary())])
_FOUND = pa.schema([("doc_id", pa.int64()), ("place", pa.int64()), ("n", pa.int32()), ("digest", pa.binary())])
_KEPT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                   ("kept", pa.binary())])


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of ``symbols`` in order. Symbols lie from 1 to 2 ** 21 - 1, and
    there are fewer than 2 ** 21 - 1 of them."""
    n, bits = len(symbols), np.uint64(21)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: symbols[i:].tolist()), np.int64)
    s = np.zeros(n + 3, np.uint64)
    s[:n] = symbols
    # Sort the sampled suffixes by triples and name them. Where the string ends right before a
    # sampled place, an empty suffix keeps the two halves of the names apart.
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sampled = np.concatenate([ones, twos])
    triples = (s[sampled] << bits | s[sampled + 1]) << bits | s[np.minimum(sampled + 2, n + 2)]
    order = np.argsort(triples)
    is_new = np.diff(triples[order], prepend=triples[order[:1]]) != 0
    names = np.empty(len(sampled), np.int64)
    names[order] = np.cumsum(is_new) + 1
    if names.max() < len(sampled):
        order = suffix_array(names)
    by_rank = sampled[order]
    rank = np.zeros(n + 3, np.uint64)
    rank[by_rank] = np.arange(1, len(sampled) + 1, dtype=np.uint64)
    by_rank = by_rank[by_rank < n]
    # The others follow from their first symbol and the rank of the sampled suffix after it.
    rest = np.arange(0, n, 3)
    pairs = s[rest] << bits | rank[rest + 1]
    order = np.argsort(pairs)
    rest, pairs = rest[order], pairs[order]
    # Merge: each compares with a sampled suffix over one or two symbols, up to places where both
    # have a rank.
    first, second = by_rank[by_rank % 3 == 1], by_rank[by_rank % 3 == 2]
    longer = lambda at: (s[at] << bits | s[at + 1]) << bits | rank[at + 2]
    at = (np.arange(len(rest)) + np.searchsorted(s[first] << bits | rank[first + 1], pairs)
          + np.searchsorted(longer(second), longer(rest)))
    out, is_rest = np.empty(n, np.int64), np.zeros(n, bool)
    is_rest[at] = True
    out[at], out[~is_rest] = rest, by_rank
    return out


def repeated_windows(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all windows of ``PASSAGE`` bytes within ``pieces``, joined with a byte between
    them; which of these repeat an earlier one; and the start of each piece."""
    data = np.frombuffer(b"\0".join([*pieces, b"\0" * 8]), np.uint8)
    sizes = np.array([len(p) for p in pieces])
    begin = np.concatenate([[0], np.cumsum(sizes + 1)])[:-1]
    symbols = data[:begin[-1] + sizes[-1]].astype(np.int64) + 2
    symbols[begin[1:] - 1] = 1
    windows = np.zeros(len(symbols), bool)
    for a, n in zip(begin.tolist(), sizes.tolist()):
        windows[a:a + max(n - PASSAGE + 1, 0)] = True
    order = suffix_array(symbols)
    order = order[windows[order]]
    # Neighbours in this order are compared over the whole passage, eight bytes at a time.
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    equal = np.arange(1, len(order))
    for k in [PASSAGE - 8, *range(0, PASSAGE - 8, 8)]:
        equal = equal[eight[order[equal] + k] == eight[order[equal - 1] + k]]
    is_first = np.ones(len(order), bool)
    is_first[equal] = False
    firsts = np.flatnonzero(is_first)
    repeats = np.ones(len(symbols), bool)
    if len(firsts):
        repeats[np.minimum.reduceat(order, firsts)] = False
    starts = np.flatnonzero(windows)
    return starts, repeats[starts], begin


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of set flags."""
    edges = np.flatnonzero(np.diff(flags.astype(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


def marked_stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Per stretch of neighbouring windows with the same mark: its first window, the number of
    windows, the mark, a hash of the stretch, and whether two of its windows may be equal."""
    reach = PASSAGE - MARK + 1
    inside = np.zeros(len(data), bool)
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        inside[a:max(b - PASSAGE + 1, a)] = True
    at = np.flatnonzero(inside)
    if not len(at):
        return at, at, at, at, inside[:0]
    hashes = byte_hashes(data)
    grams = hashes(np.arange(len(data) - MARK + 1), MARK)
    lowest, size = grams, 1
    while 2 * size <= reach:
        lowest, size = np.minimum(lowest[:-size], lowest[size:]), 2 * size
    lowest = np.minimum(lowest[:len(lowest) - reach + size], lowest[reach - size:])[at]
    cut = np.ones(len(at), bool)
    cut[1:] = (lowest[1:] != lowest[:-1]) | (np.diff(at) > 1)
    first = np.flatnonzero(cut)
    cut |= (np.arange(len(at)) - np.repeat(first, np.diff(first, append=len(at)))) % STRETCH == 0
    first = np.flatnonzero(cut)
    n = np.diff(first, append=len(at))
    # Two equal windows of a stretch hold the mark at two places: it leaves the stretch at one and
    # enters it at the other.
    leaves = np.minimum.reduceat(np.where(grams[at] == lowest, at, len(data)), first)
    enters = np.maximum.reduceat(np.where(grams[at + reach - 1] == lowest, at + reach - 1, -1), first)
    return at[first], n, lowest[first].view(np.int64), hashes(at[first], n + PASSAGE - 1).view(np.int64), leaves < enters


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        texts, ids = flat_text(batch.column("text")), batch.column("doc_id").to_numpy(zero_copy_only=False)
        base = batch.column("variant").to_numpy(zero_copy_only=False).astype(np.int64) * VARIANT - texts.offsets[:-1]
        # A longer text is worked on in parts that overlap by all but one byte of a window.
        for a in range(0, max(len(texts.data) - PASSAGE + 1, 1), 2 * SLICE_BYTES):
            part = texts.data[a:a + 2 * SLICE_BYTES + PASSAGE - 1]
            at, n, marks, contents, echoes = marked_stretches(part, np.clip(texts.offsets - a, 0, len(part)))
            of = np.searchsorted(texts.offsets, at + a, side="right") - 1
            yield pa.record_batch([pa.array(marks), pa.array(contents), pa.array(ids[of], pa.int64()), pa.array(at + a + base[of]),
                                   pa.array(n, pa.int32()), pa.array(echoes)], schema=_STRETCHES)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of the stretches listed beside each document."""
    for batch in slices(batches, "text"):
        rows = []
        for doc_id, text, wanted in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "wanted"))):
            data = text.encode()
            for w in wanted:
                a = w["place"] % VARIANT
                rows.append((w["mark"], w["share"], w["spread"], doc_id, w["place"], data[a:a + w["n"] + PASSAGE - 1]))
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * len(_PIECES), _PIECES)], schema=_PIECES)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows that repeat an earlier one, from rows sorted by mark and
    share. For marks spread over blocks, each block's first windows follow with a digest."""
    held, size, last = [], 0, None

    def found() -> pa.RecordBatch:
        held.sort(key=lambda r: (r["doc_id"], r["place"]))
        starts, repeats, begin = repeated_windows([r["piece"] for r in held])
        flags = np.zeros(begin[-1] + len(held[-1]["piece"]), bool)
        flags[starts[repeats]] = True
        rows = []
        for a, b in zip(*_runs(flags)):
            k = np.searchsorted(begin, a, side="right") - 1
            rows.append((held[k]["doc_id"], held[k]["place"] + int(a - begin[k]), int(b - a), None))
        for k, r in enumerate(held):
            if r["spread"]:
                for a in range(len(r["piece"]) - PASSAGE + 1):
                    if not flags[begin[k] + a]:
                        digest = hashlib.blake2b(r["piece"][a:a + PASSAGE], digest_size=16).digest()
                        rows.append((r["doc_id"], r["place"] + a, 1, digest))
        held.clear()
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * 4, _FOUND)], schema=_FOUND)

    for batch in batches:
        for row in batch.to_pylist():
            if held and size > BLOCK_BYTES // 2 and last != (row["mark"], row["share"]):
                yield found()
                size = 0
            held.append(row)
            size, last = size + len(row["piece"]) + 1, (row["mark"], row["share"])
    if held:
        yield found()


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document without the bytes of its removed windows."""
    for batch in slices(batches, "text"):
        rows = []
        for doc_id, text, windows in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "windows"))):
            data = text.encode()
            spans, parts, removed, end = 0, [], 0, 0
            for a, n in sorted((w["place"] % VARIANT, w["n"]) for w in windows or []):
                b = a + n + PASSAGE - 1
                if not spans or a > end:
                    parts.append(data[end:a])
                    spans, removed, end = spans + 1, removed + b - a, b
                elif b > end:
                    removed, end = removed + b - end, b
            rows.append((doc_id, len(data), removed, spans, b"".join([*parts, data[end:]])))
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), _KEPT)], schema=_KEPT)


def _with_variants(docs: DataFrame) -> DataFrame:
    """(doc_id, text, variant): a number that tells different texts with the same id apart."""
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    repeated = stored(docs.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("doc_id"),
                      "repeated-passages")
    number = F.row_number().over(Window.partitionBy("doc_id").orderBy("_hash"))
    variants = stored(docs.join(repeated, "doc_id").select("doc_id", F.xxhash64("text").alias("_hash")).distinct()
                      .withColumn("variant", number), "repeated-passages")
    return docs.withColumn("_hash", F.xxhash64("text")).join(variants, ["doc_id", "_hash"], "left").drop("_hash")


def _repeated_places(texts: DataFrame, group: int) -> DataFrame:
    """(doc_id, place, n): runs of ``n`` windows that repeat earlier ones, from distinct texts."""
    of_mark = Window.partitionBy("mark")
    in_order = of_mark.orderBy("content", "doc_id", "place")
    settled = F.coalesce(F.lag("content").over(in_order) == F.col("content"), F.lit(False))
    several = F.min("content").over(of_mark) < F.max("content").over(of_mark)
    met = stored(texts.mapInArrow(_stretches, "mark bigint, content bigint, doc_id bigint, place bigint, n int, echoes boolean")
                 .select("*", settled.alias("settled"), several.alias("several"), F.count(F.lit(1)).over(of_mark).alias("size"))
                 .where("settled OR several OR echoes")
                 .select("doc_id", "place", "n", "settled", *(F.when(~F.col("settled"), F.col(c)).alias(c) for c in ("mark", "size"))),
                 "repeated-passages")
    shares = F.ceil(F.col("size") / group)
    wanted = (met.where("NOT settled").withColumn("variant", F.expr(f"int(place div {VARIANT})"))
              .groupBy("doc_id", "variant").agg(F.collect_list(F.struct(
                  "mark", F.pmod(F.xxhash64("doc_id"), shares).cast("int").alias("share"), (shares > 1).alias("spread"), "place", "n")).alias("wanted")))
    wanted = stored(wanted, "repeated-passages")
    compared = stored(
        maybe_among(texts, wanted, "doc_id").where("maybe").join(wanted, ["doc_id", "variant"]).select("doc_id", "text", "wanted")
        .mapInArrow(_cut, "mark bigint, share int, spread boolean, doc_id bigint, place bigint, piece binary")
        .repartition("mark", "share").sortWithinPartitions("mark", "share", "doc_id", "place")
        .mapInArrow(_compared, "doc_id bigint, place bigint, n int, digest binary"), "repeated-passages")
    earlier = F.row_number().over(Window.partitionBy("digest").orderBy("doc_id", "place")) > 1
    later = compared.where("digest IS NOT NULL").withColumn("_later", earlier).where("_later")
    columns = ["doc_id", "place", "n"]
    return met.where("settled").select(columns).union(compared.where("digest IS NULL").select(columns)).union(later.select(columns))


def remove_repeated_passages(docs: DataFrame, group: int = GROUP) -> DataFrame:
    """Per row of ``docs`` (doc_id, text), as UTF-8 bytes: ``n_bytes``, ``n_removed``, ``n_spans`` (runs
    of removed bytes) and ``kept``, the bytes that are left.

    A byte goes when a passage of 100 bytes over it also starts earlier, which is judged on the
    texts as they came. Passages do not cross documents. A null text is empty. Rows that repeat
    id and text count as one document and get the same result; different texts with one id
    count as one after the other. A row without an id is kept whole and makes nothing repeat.
    Other columns are ignored. ``group`` bounds how many stretches of one mark are sorted together.
    """
    texts = _with_variants(docs)
    known = texts.where("doc_id IS NOT NULL")
    distinct = known.where("variant IS NULL").union(known.where("variant IS NOT NULL").dropDuplicates(["doc_id", "variant"]))
    distinct = distinct.withColumn("variant", F.coalesce("variant", F.lit(0)))
    windows = stored(_repeated_places(distinct, group).withColumn("variant", F.expr(f"int(place div {VARIANT})"))
                     .groupBy("doc_id", "variant").agg(F.collect_list(F.struct("place", "n")).alias("windows")), "repeated-passages")
    marked = maybe_among(texts.withColumn("variant", F.coalesce("variant", F.lit(0))), windows, "doc_id")
    touched = marked.where("maybe").join(windows, ["doc_id", "variant"], "left").select("doc_id", "text", "windows")
    whole = marked.where("NOT maybe").select("doc_id", "text", F.lit(None).cast(windows.schema["windows"].dataType))
    return touched.union(whole).mapInArrow(_without, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Repeated passages over the whole corpus, with a digest of what each document keeps."""
    kept = remove_repeated_passages(corpus_table(spark, root, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
