"""A trie of conversations by their common beginnings, built as a burst trie.

Training on conversations that begin alike repeats the same tokens; the trie tells how many
conversations share each beginning and what computing it once would save.

A conversation is the sequence of its turns' ids, 16 bytes a turn, and conversations with equal
sequences become one. At first all sequences lie in one container under the root. A container
with too many of them bursts: its head becomes a node of the upper trie, and its sequences move
on by their next turn to a container of their own. What is left are containers of a bounded
size. These are sorted and swept once: while neighbours share turns their nodes stay open, and a
node is done when a sequence leaves it. Totals of the upper nodes are sums over the containers
below them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.tables import stored

#: Sequences that a container holds before it bursts.
CONTAINER_SIZE = 2000
#: Bytes of a turn's id.
TURN = 16
SPACE = r"[\x20\x09-\x0D]+"

_SEQUENCES = pa.schema([("path", pa.binary()), ("words", pa.list_(pa.int32())), ("n_convs", pa.int64()),
                        ("conv_id", pa.int64()), ("ends", pa.string())])
_NODES = pa.schema([("head", pa.binary()), ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()),
                    ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
                    ("saved_tokens", pa.int64()), ("ends_sha256", pa.string())])
_NO_ENDS = hashlib.sha256().hexdigest()


def _as_sql(schema: pa.Schema) -> str:
    names = {pa.binary(): "binary", pa.int64(): "bigint", pa.string(): "string", pa.list_(pa.int32()): "array<int>"}
    return ", ".join(f"{f.name} {names[f.type]}" for f in schema)


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per sequence from rows sorted by sequence and id; their id lists are hashed as
    one comma-joined text that is never put together."""
    current, digest = None, None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if current and row["path"] == current["path"]:
                digest.update(b"," + row["ids"].encode())
                current["n_convs"] += row["n_convs"]
                continue
            if current:
                done.append(current | {"ends": digest.hexdigest()})
            current, digest = row, hashlib.sha256(row["ids"].encode())
        yield pa.RecordBatch.from_pylist(done, schema=_SEQUENCES)
    if current:
        yield pa.RecordBatch.from_pylist([current | {"ends": digest.hexdigest()}], schema=_SEQUENCES)


def sequences(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each distinct sequence of turns once: ``path`` (the turns' ids), ``words`` per turn, number
    of conversations, smallest conv_id, and the hash of all their ids in order."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", role.alias("role"), F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("id"),
                    F.size(F.array_remove(F.split(text, SPACE), "")).alias("words"))
    rows = turns.select("conv_id", turn.alias("t"))
    # A conversation's row without a turn adds nothing to its list but keeps it in the table.
    whole = (rows.union(conversations.select("conv_id", F.lit(None).cast(rows.schema["t"].dataType)))
             .where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
             .select(F.col("conv_id").cast("bigint").alias("conv_id"), F.unhex(F.array_join("t.id", "")).alias("path"), F.col("t.words").alias("words")))
    # Ids of equal sequences are first joined within blocks of 4096 ids, so a sequence that very
    # many conversations share reaches its task as few rows.
    blocks = (whole.groupBy("path", F.shiftright("conv_id", 12).alias("block"))
              .agg(F.any_value("words").alias("words"), F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"),
                   F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    return (blocks.repartition("path").sortWithinPartitions("path", "block")
            .select("path", "words", "n_convs", "conv_id", "ids").mapInArrow(_merged, _as_sql(_SEQUENCES)))


class _Node:
    """A node while sequences through it are being read."""

    def __init__(self, words: int):
        self.words, self.n_convs, self.conv_id, self.ends = words, 0, None, _NO_ENDS
        self.children, self.n_leaves, self.saved = [], 0, 0

    def closed(self, depth: int, out: list[dict]) -> dict:
        """The node's row; the rows of its children are complete now that its conv_id is known."""
        for child in self.children:
            child["parent_conv_id"] = self.conv_id
        out += self.children
        return {"conv_id": self.conv_id, "depth": depth, "n_convs": self.n_convs, "n_children": len(self.children),
                "n_leaves": self.n_leaves or 1, "saved_tokens": self.saved + (self.n_convs - 1) * self.words,
                "ends_sha256": self.ends}


def _swept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of containers whose sequences come in order. ``head`` is set on a container's
    topmost node only, whose parent is not in the container."""
    head, path, open_, out = None, b"", [], []

    def close(depth: int) -> None:
        """Ends all open nodes below ``depth``."""
        while open_ and len(head) // TURN + len(open_) - 1 > depth:
            node = open_.pop()
            row = node.closed(len(head) // TURN + len(open_), out)
            if open_:
                above = open_[-1]
                above.children.append(row)
                above.n_leaves += row["n_leaves"]
                above.saved += row["saved_tokens"]
                above.n_convs += row["n_convs"]
                above.conv_id = row["conv_id"] if above.conv_id is None else min(above.conv_id, row["conv_id"])
            else:
                out.append(row | {"head": head})

    for batch in batches:
        for row in batch.to_pylist():
            top, words = len(row["head"]) // TURN, row["words"]
            if row["head"] != head:
                if head is not None:
                    close(-1)
                head, path = row["head"], row["head"]
                open_.append(_Node(words[top - 1] if top else 0))
            shared = top
            while path[shared * TURN:(shared + 1) * TURN] == row["path"][shared * TURN:(shared + 1) * TURN] != b"":
                shared += 1
            close(shared)
            open_ += [_Node(n) for n in words[shared:]]
            last, path = open_[-1], row["path"]
            last.n_convs, last.conv_id, last.ends = row["n_convs"], row["conv_id"], row["ends"]
        yield pa.RecordBatch.from_pylist(out, schema=_NODES)
        out.clear()
    if head is not None:
        close(-1)
        yield pa.RecordBatch.from_pylist(out, schema=_NODES)


def _burst(rows: DataFrame, depth: int, size: int) -> tuple[DataFrame, DataFrame, DataFrame] | None:
    """Bursts the containers at ``depth`` that hold more than ``size`` sequences: the containers
    that stay, the sequences that move on, and the nodes the burst heads become."""
    rows = rows.withColumn("head", F.expr(f"substring(path, 1, {depth * TURN})"))
    large = stored(rows.groupBy("head").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > size)
                   .select("head", F.lit(True).alias("_large")), "conversation-trie")
    if large.isEmpty():
        return None
    marked = stored(rows.join(large, "head", "left"), "conversation-trie")
    burst = marked.where("_large").drop("_large")
    ended = F.length("path") == depth * TURN
    heads = burst.groupBy("head").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"),
        F.countDistinct(F.when(~ended, F.expr(f"substring(path, {depth * TURN + 1}, {TURN})"))).alias("n_children"),
        F.max(F.col("words")[depth - 1] if depth else F.lit(0)).alias("words"), F.max(F.when(ended, F.col("ends"))).alias("ends"))
    return marked.where("_large IS NULL").drop("_large"), burst.where(~ended).drop("head"), stored(heads, "conversation-trie")


def conversation_trie(turns: DataFrame, conversations: DataFrame, container_size: int = CONTAINER_SIZE) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role,
    text), from the empty one on.

    Turns are read in order of ``turn``, null first; equal numbers go by role and text, and a
    repeated row is a turn of its own. A null role or text is empty. ``conversations`` (conv_id)
    adds those that may have no turn. Rows without a conv_id are no conversation's, other columns
    are ignored, and without any conversation there is no node, not even a root.

    Columns: ``conv_id`` (smallest conversation with this beginning), ``depth`` in turns,
    ``parent_conv_id`` (null at the root), ``n_convs``, ``n_children``, and over all beginnings that
    continue this one, itself included: ``n_leaves`` and ``saved_tokens`` (words that need not be
    read again). ``ends_sha256`` hashes the sorted ids of the conversations that end here.
    """
    moving, depth, containers, heads = stored(sequences(turns, conversations), "conversation-trie"), 0, [], []
    while parts := _burst(moving, depth, container_size):
        containers.append(parts[0])
        moving, depth = parts[1], depth + 1
        heads.append(parts[2])
    containers.append(moving.withColumn("head", F.expr(f"substring(path, 1, {depth * TURN})")))
    held = reduce(DataFrame.unionByName, containers).select("head", "path", "words", "n_convs", "conv_id", "ends")
    nodes = held.repartition("head").sortWithinPartitions("head", "path").mapInArrow(_swept, _as_sql(_NODES))
    if not heads:
        return nodes.drop("head")

    nodes, upper = stored(nodes, "conversation-trie"), reduce(DataFrame.union, heads)
    tops = nodes.where("head IS NOT NULL")
    above = lambda up_to: F.explode(F.expr(f"transform(sequence(0L, {up_to}), d -> substring(head, 1, int(d * {TURN})))"))
    own = (F.col("n_convs") - 1) * F.col("words")
    totals = (tops.select(above(f"length(head) div {TURN} - 1").alias("head"), "n_leaves", "saved_tokens")
              .union(upper.select(above(f"length(head) div {TURN}").alias("head"), F.lit(0), own))
              .groupBy("head").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")))
    upper_nodes = upper.join(totals, "head").withColumns({
        "depth": F.expr(f"length(head) div {TURN}"), "ends_sha256": F.coalesce("ends", F.lit(_NO_ENDS))})
    parents = upper.select(F.col("head").alias("_above"), F.col("conv_id").alias("_parent"))
    columns = [f.name for f in _NODES if f.name not in ("head", "parent_conv_id")]
    joined = (tops.select("head", *columns).union(upper_nodes.select("head", *columns))
              .withColumn("_above", F.expr(f"if(length(head) = 0, NULL, substring(head, 1, length(head) - {TURN}))"))
              .join(parents, "_above", "left").withColumn("parent_conv_id", F.col("_parent")))
    return nodes.where("head IS NULL").drop("head").unionByName(joined.select("parent_conv_id", *columns))
