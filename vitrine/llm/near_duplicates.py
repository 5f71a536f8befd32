"""Near-duplicate documents by SuperMinHash signatures, confirmed on the full shingle sets.

A document is the set of its distinct runs of five words. Every run ranks the slots of a
signature by a random permutation of its own; a slot keeps the lowest rank it is offered, with
a random fraction that settles ties. The first ranks already fill the signature of a long
text, so later ranks are only drawn while a slot is empty. Two documents agree in a slot with
a probability equal to the similarity of their sets.

Slots are read in bands of four. Documents that agree in a band may be near copies, and each
such link is confirmed on whole sets. So that a group of thousands of copies does not cost
millions of comparisons:

* documents with equal sets are collapsed to one before anything is compared;
* members of a band are first compared with a single member of it, which joins most groups;
* only members that are still apart from others in their band are then compared with those,
  many at a time and without writing out a pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.flat_text import flat_text, mix, shingle_sets, slices
from vitrine.llm.tables import corpus_table, maybe_among, stored
from vitrine.operators.components import connected_components

SHINGLE_WORDS = 5
#: Documents are linked when 100 * intersection >= SIMILAR_PERCENT * union.
SIMILAR_PERCENT = 75
#: 32 bands of 4 slots miss a pair of similarity 0.75 with a probability of 5 in a million.
BANDS, BAND_SLOTS = 32, 4
SLOTS = BANDS * BAND_SLOTS
#: Members compared with one copy of a text in one task, before another task gets a copy.
MEMBERS_PER_TASK = 128
#: Documents that are compared with each other at a time.
TILE = 256

_SLOT_BITS = np.uint64(SLOTS.bit_length() - 1)
_RANK_SHIFT = np.uint64(56)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """SuperMinHash signatures of sorted sets of hashes, one row per set: in each slot the rank
    (upper 8 bits) and fraction of the winning run. A row of an empty set stays at the maximum.
    """
    out = np.full((len(sets), SLOTS), np.iinfo(np.uint64).max)
    runs = np.concatenate([np.zeros(0, np.uint64), *sets])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    # The upper bits of a hash name the slot that the run ranks first, so in sorted order the
    # first run of each slot wins it.
    picked = (runs >> (np.uint64(64) - _SLOT_BITS)).astype(np.int64)
    cell = owner * SLOTS + picked
    winners = np.flatnonzero(np.diff(cell, prepend=-1))
    out.reshape(-1)[cell[winners]] = runs[winners] >> np.uint64(8)
    order = None
    for rank in range(1, SLOTS):
        # A slot can still change while it holds a later rank than the next one to be drawn.
        open_ = (out.max(axis=1) >= np.uint64(rank) << _RANK_SHIFT)[owner]
        if not open_.any():
            break
        runs, owner = runs[open_], owner[open_]
        rows = np.arange(len(runs))
        if order is None:
            order = np.tile(np.arange(SLOTS, dtype=np.uint8), (len(runs), 1))
            order[rows, picked[open_]] = 0
        elif not open_.all():
            order = order[open_]
        drawn = mix(runs + np.uint64(rank * 0x632BE59BD9B4E019 % (1 << 64)))
        picked = rank + (drawn % np.uint64(SLOTS - rank)).astype(np.int64)
        slots = order[rows, picked]
        order[rows, picked] = order[:, rank]
        np.minimum.at(out.reshape(-1), owner * SLOTS + slots, (np.uint64(rank) << _RANK_SHIFT) | (drawn >> np.uint64(8)))
    return out


def band_keys(slots: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of each signature."""
    key = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(slots), 1))
    for k in range(BAND_SLOTS):
        key = mix(key + slots[:, k::BAND_SLOTS])
    return key.view(np.int64)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.binary()),
                        ("bands", pa.list_(pa.int64()))])
    for batch in slices(batches, "text"):
        sets = shingle_sets(flat_text(batch.column("text")), SHINGLE_WORDS)
        sizes = np.array([len(s) for s in sets])
        keys = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
        bands = band_keys(signatures(sets))[sizes > 0]
        ends = np.concatenate([[0], np.cumsum((sizes > 0) * BANDS)]).astype(np.int32)
        yield pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                               pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.reshape(-1)))], schema=schema)


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that hold on full sets. Rows come sorted: a centre's own text, then its members'."""
    schema = pa.schema([("centre", pa.int64()), ("member", pa.int64())])
    current, own = None, None
    for batch in slices(batches, "text"):
        sets = shingle_sets(flat_text(batch.column("text")), SHINGLE_WORDS)
        kept = []
        for centre, part, member, runs in zip(*(batch.column(c).to_pylist() for c in ("centre", "part", "member")), sets):
            if member is None:
                current, own = (centre, part), runs
            elif current == (centre, part):
                shared = len(own) + len(runs) - len(np.union1d(own, runs))
                if 100 * shared >= SIMILAR_PERCENT * (len(own) + len(runs) - shared):
                    kept.append((centre, member))
        yield pa.record_batch([pa.array([k[i] for k in kept], pa.int64()) for i in (0, 1)], schema=schema)


def confirmed_links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The (centre, member) pairs whose whole texts are near copies.

    A centre's text is sent once for every ``MEMBERS_PER_TASK`` of its members, not once per
    pair, and a centre with very many members is spread over tasks.
    """
    pairs = stored(pairs, "near-duplicates")
    members = pairs.groupBy("centre").agg(F.count(F.lit(1)).alias("_n"))
    parts = F.ceil(F.col("_n") / MEMBERS_PER_TASK).cast("int")
    dealt = (pairs.join(members, "centre")
             .select("centre", "member", F.pmod(F.xxhash64("member"), parts).cast("int").alias("part")))
    wanted = dealt.select("centre", "part", "member", F.col("member").alias("doc_id")).union(
        members.select("centre", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"),
                       F.lit(None).cast("bigint"), F.col("centre")))
    asked = pairs.select(F.explode(F.array("centre", "member")).alias("doc_id"))
    rows = wanted.join(maybe_among(texts, asked, "doc_id").where("maybe"), "doc_id").select("centre", "part", "member", "text")
    n = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (rows.repartition(n, "centre", "part").sortWithinPartitions("centre", "part", F.col("member").asc_nulls_first())
            .mapInArrow(_confirmed, "centre bigint, member bigint"))


def _untested(members: DataFrame) -> DataFrame:
    """(centre, member) pairs in different components that share a band, each band's centre
    being its smallest member."""
    centres = members.groupBy("band").agg(F.min(F.struct("doc_id", "root", "n_shingles")).alias("c"),
                                          F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return (members.join(centres, "band").where((F.col("c.root") != F.col("root")) & _alike("c.n_shingles", "n_shingles"))
            .select(F.col("c.doc_id").alias("centre"), F.col("doc_id").alias("member")).distinct())


def _alike(a: str, b: str):
    """Sets of these sizes can be near copies at all."""
    return 100 * F.least(a, b) >= SIMILAR_PERCENT * F.greatest(a, b)


def _clusters_apart(members: DataFrame) -> DataFrame:
    """The documents that share a band with one of another component. A cluster is all documents joined by such bands. Its strays are those
    outside its most common component; only they can still have links to find."""
    mixed = members.groupBy("band").agg(F.min("doc_id").alias("_first"), F.min("root").alias("_a"),
                                        F.max("root").alias("_b")).where("_a < _b")
    shared = stored(members.join(mixed, "band").select("doc_id", "root", "_first").distinct(), "near-duplicates")
    clusters = connected_components(shared, "doc_id", "_first").select(F.col("node").alias("doc_id"), F.col("root").alias("cluster"))
    docs = stored(shared.select("doc_id", "root").distinct().join(clusters, "doc_id"), "near-duplicates")
    sizes = (docs.groupBy("cluster", "root").agg(F.count(F.lit(1)).alias("_n"))
             .groupBy("cluster").agg(F.max(F.struct("_n", "root")).alias("_most"), F.sum("_n").alias("_all")))
    return docs.join(sizes, "cluster").select(
        "doc_id", "root", "cluster", (F.col("root") != F.col("_most.root")).alias("stray"),
        F.ceil((F.col("_all") - F.col("_most._n")) / TILE).cast("int").alias("stray_tiles"),
        F.ceil(F.col("_all") / TILE).cast("int").alias("tiles"))


def _tile_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of strays to the members of a tile. Rows come sorted: a tile's members, then strays.

    The members' sets are laid out as one list sorted by hash, so the sizes of a stray's
    intersections with all of them are counted in one go."""
    schema = pa.schema([("centre", pa.int64()), ("member", pa.int64())])
    current, tile, index = None, [], None
    for batch in slices(batches, "text"):
        sets = shingle_sets(flat_text(batch.column("text")), SHINGLE_WORDS)
        kept = []
        for *key, stray, doc_id, root, runs in zip(*(batch.column(c).to_pylist() for c in (
                "cluster", "i", "j", "stray", "doc_id", "root")), sets):
            if key != current:
                current, tile, index = key, [], None
            if not stray:
                tile.append((doc_id, root, runs))
                continue
            if index is None:
                ids, roots, held = (list(x) for x in zip(*tile)) if tile else ([], [], [])
                sizes = np.array([len(r) for r in held], np.int64)
                hashes = np.concatenate([runs[:0], *held])
                order = np.argsort(hashes, kind="stable")
                index = np.array(ids), np.array(roots), sizes, hashes[order], np.repeat(np.arange(len(held)), sizes)[order]
            ids, roots, sizes, hashes, owner = index
            low, high = np.searchsorted(hashes, runs), np.searchsorted(hashes, runs, side="right")
            counts = high - low
            at = np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)
            shared = np.bincount(owner[at], minlength=len(ids))
            near = np.flatnonzero((100 * shared >= SIMILAR_PERCENT * (sizes + len(runs) - shared)) & (roots != root))
            # One link to each other component is enough to join them.
            kept += [(int(ids[k]), doc_id) for k in near[np.unique(roots[near], return_index=True)[1]]]
        yield pa.record_batch([pa.array([k[i] for k in kept], pa.int64()) for i in (0, 1)], schema=schema)


def remaining_links(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between documents that share a band but are in different components so far.

    Strays are compared with their whole cluster, ``TILE`` documents by ``TILE`` at a time, so
    no pair is written out and a large cluster is spread over many tasks."""
    docs = stored(_clusters_apart(members), "near-duplicates")
    tile = lambda parts: F.pmod(F.xxhash64("doc_id"), F.col(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
    rows = (docs.withColumn("j", tile("tiles")).withColumn("i", every("stray_tiles")).withColumn("stray", F.lit(False))
            .unionByName(docs.where("stray").withColumn("i", tile("stray_tiles")).withColumn("j", every("tiles"))))
    n = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (rows.join(maybe_among(texts, docs, "doc_id").where("maybe"), "doc_id").select("cluster", "i", "j", "stray", "doc_id", "root", "text")
            .repartition(n, "cluster", "i", "j").sortWithinPartitions("cluster", "i", "j", "stray")
            .mapInArrow(_tile_links, "centre bigint, member bigint"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``n_shingles``, ``component_id`` (the smallest doc_id
    reachable over links) and ``kept`` (whether the row is that document).

    A text without words, or null, is its own component. Rows that repeat an id are judged each
    by its own text. A row with a null id links with nothing, gets a null component and is
    kept. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    signed = stored(texts.mapInArrow(_signed, "doc_id bigint, n_shingles bigint, set_key binary, bands array<bigint>"),
                    "near-duplicates")
    known = signed.where("doc_id IS NOT NULL AND set_key IS NOT NULL")
    classes = stored(known.groupBy("set_key").agg(F.min("doc_id").alias("first_id")), "near-duplicates")
    firsts = (known.join(classes, (known.set_key == classes.set_key) & (known.doc_id == classes.first_id))
              .select("doc_id", "n_shingles", "bands"))
    # Most bands have one document and are not needed again.
    members = stored(firsts.select("doc_id", "n_shingles", F.explode("bands").alias("band"))
                     .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("band"))).where("_n > 1").drop("_n"), "near-duplicates")
    texts = texts.where("doc_id IS NOT NULL")

    alone = members.withColumn("root", F.col("doc_id"))
    links = stored(confirmed_links(_untested(alone), texts), "near-duplicates")
    roots = stored(connected_components(links, "centre", "member"), "near-duplicates")
    settled = (members.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
               .withColumn("root", F.coalesce("root", "doc_id")))
    more = remaining_links(settled, texts)
    roots = connected_components(links.union(more), "centre", "member")

    component = (classes.join(roots, F.col("first_id") == F.col("node"), "left")
                 .select("set_key", F.coalesce("root", "first_id").alias("_component")))
    return (signed.drop("bands").join(component, "set_key", "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("_component", "doc_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are the first of their group, with all their columns. Of rows
    that repeat an id, one whose own text is kept stays; rows without an id all stay. Texts that
    share an id are told apart by a hash, and count as later than all others in their group."""
    # Rows travel whole as one column, so no name of theirs can clash.
    texts = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    text_hash = F.xxhash64("text")
    repeated = stored(texts.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("_id"))
                      .agg(F.count(F.lit(1)).alias("_rows"), (F.min(text_hash) < F.max(text_hash)).alias("_differ"))
                      .where("_rows > 1").select("_id", "_differ"), "near-duplicates")
    # Positive numbers from 2 ** 62 on, above the ids of ordinary documents.
    own = F.shiftrightunsigned(F.xxhash64("_id", "text"), 2).bitwiseOR(F.lit(1 << 62))
    rows = (texts.join(repeated, F.col("doc_id") == F.col("_id"), "left")
            .withColumn("_node", F.when(F.col("_differ"), own).otherwise(F.col("doc_id"))))
    groups = near_duplicate_groups(rows.select(F.col("_node").alias("doc_id"), "text"))
    dropped = stored(groups.where("NOT kept").select(F.col("doc_id").alias("_node")), "near-duplicates")
    kept = rows.join(dropped, "_node", "left_anti").select("row", "_id")
    # Only rows that repeat an id are brought together; all others stay where they are.
    return kept.where("_id IS NULL").union(kept.where("_id IS NOT NULL").dropDuplicates(["_id"])).select("row.*")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-copy groups over the whole corpus."""
    return near_duplicate_groups(corpus_table(spark, root, "documents"))
