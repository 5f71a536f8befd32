"""Near-duplicate vectors within a label, by tiles in the order of principal components.

Vectors are scaled to length one and turned so that the components that vary most come first.
The leading components of two vectors nearly fix their cosine: what the rest can add is at most
the product of the rests' lengths. Tiles of vectors are compared over a few leading components,
pairs whose bound stays below the threshold are dropped, and the others go on with the next
components, until their full cosine is taken from the vectors themselves.

Equal vectors are compared as one. Space is cut by a tree: a cell with too many vectors is halved
across the leading component in which its vectors vary most, so cells stay small however common a
label is. A vector belongs to one cell and is also sent to those later cells that lie within reach
of it over all components cut so far. Links are counted and joined inside a task; only one row per
vector and comparison leaves it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.tables import corpus_table, stored
from vitrine.operators.components import connected_components

MIN_COSINE = 0.98
#: The furthest that two linked unit vectors can be apart, with room for rounding.
REACH = float(np.sqrt(2 - 2 * MIN_COSINE)) + 1e-9
#: Vector components in one cell: 8 MB of them, so that one task holds two cells with ease.
CELL = 1 << 20
#: Vectors that are multiplied with as many others at a time.
TILE = 1024
#: Components that cells may be cut across.
LEADING = 16
#: Components that are added before the bound is looked at again.
STEP = 8


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame, size: int) -> np.ndarray:
    """Axes of the unit vectors of length ``size``, from the most varied to the least. Every
    task adds up its own products, so only size * size sums reach the driver."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            unit = _unit(_matrix(batch.column(0)))
            total += unit.T @ unit
        yield pa.record_batch([pa.array(np.arange(size * size)), pa.array(total.ravel())], ["place", "value"])

    rows = (vectors.where(F.size("embedding") == size).select("embedding").mapInArrow(products, "place bigint, value double")
            .groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").collect())
    spread = np.array([r.value for r in rows]).reshape(size, size) if rows else np.eye(size)
    return np.linalg.eigh(spread)[1][:, ::-1]


def near_pairs(left: np.ndarray, right: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of two sets of unit vectors whose cosine is at least ``MIN_COSINE``."""
    a, b, slack = left @ axes, right @ axes, 1e-9
    sums = a[:, :STEP] @ b[:, :STEP].T
    rest = lambda x, k: np.sqrt(np.maximum((x[:, k:] ** 2).sum(axis=1), 0))
    i, j = np.nonzero(sums + np.outer(rest(a, STEP), rest(b, STEP)) >= MIN_COSINE - slack)
    sums = sums[i, j]
    for k in range(STEP, a.shape[1], STEP):
        sums = sums + np.einsum("nd,nd->n", a[i, k:k + STEP], b[j, k:k + STEP])
        open_ = sums + rest(a, k + STEP)[i] * rest(b, k + STEP)[j] >= MIN_COSINE - slack
        i, j, sums = i[open_], j[open_], sums[open_]
    exact = np.einsum("nd,nd->n", left[i], right[j]) >= MIN_COSINE
    return i[exact], j[exact]


def _least_reachable(least: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest node of each node's component, when links are added to components found before."""
    nodes = np.arange(len(least))
    i, j = np.concatenate([i, nodes]), np.concatenate([j, least])
    while True:
        before = least.copy()
        np.minimum.at(least, i, least[j])
        np.minimum.at(least, j, least[i])
        least = least[least]
        if (least == before).all():
            return least


def _cell_links(axes: dict[int, np.ndarray]):
    """Links between the left and the right vectors of one comparison and, where ``within`` is
    set, among the left ones: per vector how many are linked to it, copies counted, and a vector
    of its component. Pairs are held for one tile of each side at a time."""
    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        ids, copies = rows["vec_id"].to_numpy(), rows["copies"].to_numpy()
        is_left, turn = rows["is_left"].to_numpy(zero_copy_only=False), axes[rows["size"][0].as_py()]
        unit = _unit(_matrix(rows["embedding"].combine_chunks()))
        tiles = lambda at: [at[k:k + TILE] for k in range(0, len(at), TILE)]
        left, right = tiles(np.flatnonzero(is_left)), tiles(np.flatnonzero(~is_left))
        pairs = [(a, b) for a in left for b in right]
        if rows["within"][0].as_py():
            pairs += [(a, b) for k, a in enumerate(left) for b in left[k:]]
        links, least = np.zeros(len(ids)), np.arange(len(ids))
        for a, b in pairs:
            i, j = near_pairs(unit[a], unit[b], turn)
            i, j = a[i], b[j]
            if a is b:
                i, j = i[i < j], j[i < j]
            if len(i):
                links += np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
                least = _least_reachable(least, i, j)
        linked = np.flatnonzero(links)
        return pa.table({"vec_id": ids[linked], "links": links[linked].astype(np.int64), "root": ids[least[linked]]})

    return compare


def _with_leading(vectors: DataFrame, axes: dict[int, np.ndarray]) -> DataFrame:
    """``vectors`` with ``lead``, the leading components of the unit vectors (0 beyond their size)."""
    def turned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, lead = batch["size"].to_numpy(), np.zeros((len(batch), LEADING))
            for n in np.unique(size):
                at = np.flatnonzero(size == n)
                lead[at, :min(n, LEADING)] = _unit(_matrix(batch["embedding"].take(pa.array(at)))) @ axes[int(n)][:, :LEADING]
            column = pa.FixedSizeListArray.from_arrays(pa.array(lead.ravel()), LEADING).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, "lead"])

    return vectors.mapInArrow(turned, vectors.schema.simpleString()[len("struct<"):-1] + ",lead:array<double>")


def _cuts(vectors: DataFrame) -> list[DataFrame]:
    """Level by level, the cells that hold too many vectors, and where they are cut: at the mean
    of the component that varies most. Cells whose vectors are alike in all leading components
    stay whole."""
    levels = []
    while True:
        component = lambda k: F.get("lead", F.lit(k))
        widest = F.array_max(F.array(*(F.struct(F.var_pop(component(k)).alias("spread"), F.lit(k).alias("axis"), F.avg(component(k)).alias("cut"))
                                       for k in range(LEADING))))
        cuts = stored(vectors.groupBy("cell").agg(F.sum("size").alias("held"), widest.alias("widest"))
                      .where((F.col("held") > CELL) & (F.col("widest.spread") > 1e-12)).select("cell", "widest.axis", "widest.cut"),
                      "vector-duplicates")
        if cuts.isEmpty():
            return levels
        levels.append(cuts)
        side = F.when(F.get("lead", "axis") < F.col("cut"), "0").when(F.col("cut").isNotNull(), "1").otherwise("")
        vectors = vectors.join(cuts, "cell", "left").withColumn("cell", F.concat("cell", side)).drop("axis", "cut")


def _dealt(vectors: DataFrame, cuts: DataFrame) -> DataFrame:
    """Every vector on its side of the cut. Vectors before a cut, and guests from other cells, also
    go to a side that is not their own if it is within reach; ``gap`` holds how far away the cell
    begins along each component."""
    at = F.get("lead", "axis")

    def side(name: str, beyond: Column) -> Column:
        gap = F.transform("gap", lambda x, k: F.when(k == F.col("axis"), F.greatest(x, beyond)).otherwise(x))
        own = F.col("own") & ((at < F.col("cut")) == F.lit(name == "0"))
        return F.struct(F.concat("cell", F.lit(name)).alias("cell"), own.alias("own"), gap.alias("gap"))

    near = lambda x: F.aggregate(x["gap"], F.lit(0.0), lambda total, gap: total + gap * gap) <= REACH ** 2
    before, after = side("0", at - F.col("cut")), side("1", F.col("cut") - at)
    sides = F.filter(F.array(before, after), lambda x: near(x) & (x["own"] | ~F.col("own") | x["cell"].endswith("1")))
    whole = F.array(F.struct("cell", "own", "gap"))
    others = [c for c in vectors.columns if c not in ("cell", "own", "gap")]
    return (vectors.join(cuts, "cell", "left").withColumn("_side", F.explode(F.when(F.col("cut").isNull(), whole).otherwise(sides)))
            .select(*others, "_side.*"))


def _comparisons(vectors: DataFrame) -> DataFrame:
    """Vectors by comparison (cell, i, j). A cell's own vectors are one part as a rule, its guests
    as many as it takes for each to be no larger than a cell. Every own part meets all others."""
    parts = lambda own: F.ceil(F.sum(F.when(F.col("own") == own, F.col("size")).otherwise(0)) / CELL)
    sizes = vectors.groupBy("cell").agg(parts(True).alias("_own"), F.greatest(parts(False), F.lit(1)).alias("_guests"))
    spread = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n))
    part = F.when(F.col("own"), spread("_own")).otherwise(F.col("_own") + spread("_guests"))
    last = F.when(F.col("own"), F.col("_own") + F.col("_guests") - 1).otherwise(F.col("_own") - 1)
    return (vectors.join(sizes, "cell").withColumn("_part", part)
            .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("bigint"), last))).where("_part != _other")
            .select("cell", F.least("_part", "_other").alias("i"), F.greatest("_part", "_other").alias("j"), (F.col("_part") < F.col("_other")).alias("is_left"),
                    (F.greatest("_part", "_other") == F.col("_own")).alias("within"), "vec_id", "size", "copies", "embedding"))


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Per row of ``vectors`` (vec_id, embedding, label): ``n_links``, the other vectors with the
    same label and a cosine of at least ``MIN_COSINE``; ``component_id``, the smallest vec_id
    reachable over links; and ``kept``, whether the row is that vector.

    A vector without a label or an id, without components, of length zero, or with a component
    that is null or not finite links with nothing. Vectors of different sizes are not compared.
    Other columns are ignored. Rows that repeat an id count as vectors of their own.
    """
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    usable = (F.col("label").isNotNull() & F.col("vec_id").isNotNull() & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x))
              & (squares > 0) & (squares < float("inf")))
    # Two hashes tell vectors apart, so that the vectors themselves are not compared or joined.
    rows = stored(vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"), "embedding")
                  .withColumn("usable", F.coalesce(usable, F.lit(False)))
                  .withColumn("one", F.xxhash64(F.lit(1), "embedding")).withColumn("two", F.xxhash64(F.lit(2), "embedding")),
                  "vector-duplicates")
    same = ["label", "one", "two"]
    classes = stored(rows.where("usable").groupBy(*same).agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies")),
                     "vector-duplicates")
    firsts = (rows.where("usable").join(classes, same).where("vec_id = first_id").dropDuplicates(["vec_id", *same])
              .select("vec_id", "label", "embedding", "copies", F.size("embedding").alias("size")))
    sizes = [r[0] for r in firsts.select("size").distinct().collect()]
    axes = {size: principal_axes(firsts, size) for size in sizes}

    placed = stored(_with_leading(firsts, axes).withColumn("cell", F.concat_ws("/", "label", "size", F.lit(""))), "vector-duplicates")
    dealt = placed.withColumns({"own": F.lit(True), "gap": F.array_repeat(F.lit(0.0), LEADING)})
    for cuts in _cuts(placed.select("cell", "size", "lead")):
        dealt = _dealt(dealt, cuts)
    links = stored(_comparisons(dealt).groupBy("cell", "i", "j").applyInArrow(_cell_links(axes), "vec_id bigint, links bigint, root bigint"),
                   "vector-duplicates")

    linked = links.groupBy("vec_id").agg(F.sum("links").alias("_links"))
    roots = connected_components(links, "vec_id", "root").withColumnRenamed("node", "vec_id")
    found = (classes.join(linked.withColumnRenamed("vec_id", "first_id"), "first_id", "left")
             .join(roots.withColumnRenamed("vec_id", "first_id"), "first_id", "left")
             .select(*same, (F.col("copies") - 1 + F.coalesce("_links", F.lit(0))).alias("_links"),
                     F.coalesce("root", "first_id").alias("_root"), F.lit(True).alias("usable")))
    return (rows.join(found, [*same, "usable"], "left")
            .select("vec_id", F.coalesce("_links", F.lit(0)).cast("bigint").alias("n_links"),
                    F.coalesce("_root", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups over all embeddings."""
    return near_duplicate_vectors(corpus_table(spark, root, "embeddings"))
