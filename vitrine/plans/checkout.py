"""The checkout job: turn checked-out carts into ledger sales and lower catalog stock.

A run is staged, then committed:

1. *Stage*: compute the new ledger lines of every pending cart (no committed run has sold it,
   whatever became of other carts of its batch), write them under ``runs/<run>/lines``, read them back so sale ids are fixed, and write the catalog with lowered stock under
   ``runs/<run>/catalog``.
2. *Commit*: write one small record naming the run and its batches under ``commits/``.
   Spark's committer writes ``_SUCCESS`` last, so the record appears whole or not at all.

Readers see only committed runs: the ledger is the base ledger plus the lines of every
committed run, and the catalog is that of the latest committed run. A run that stopped
before its commit is invisible, and rerunning the job stages the same batches again. A
rerun after a commit finds no pending carts and changes nothing. One writer at a time.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import carts as cart_ops
from vitrine.operators import checkout as ops
from vitrine.operators.serving import admit_in_turn
from vitrine.plans import inputs
from vitrine.session import work_dir, written_once
from vitrine.sources.store import FileSystem

_SUCCESS = "_SUCCESS"


def _new_run_id() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


@dataclass
class StagedRun:
    run_id: str
    lines_path: str
    catalog_path: str


class CheckoutStore:
    """Committed checkout runs under one folder, over a base catalog and ledger."""

    def __init__(self, spark: SparkSession, root: str, base_catalog: DataFrame, base_ledger: DataFrame,
                 base_sale_ids: DataFrame | None = None, base_registry: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = FileSystem(spark)
        self.base_catalog = base_catalog
        self.base_ledger = base_ledger
        self.base_registry = base_registry
        # Sale ids in use before any run. The raw ledger serves as well as the deduplicated
        # one here: copies repeat ids, so the highest id is the same and no shuffle is needed.
        self.base_sale_ids = (base_sale_ids if base_sale_ids is not None else base_ledger).select("sale_id")

    def _run_dir(self, run_id: str) -> str:
        return f"{self.root}/runs/{run_id}"

    def committed_runs(self) -> list[str]:
        """Run ids with a complete commit record, oldest first."""
        commits = f"{self.root}/commits"
        return sorted(name for name in self.fs.list_dirs(commits)
                      if self.fs.exists(f"{commits}/{name}/{_SUCCESS}"))

    def written(self, part: str) -> list[str]:
        """Folders of ``part`` in the committed runs that wrote it, oldest first."""
        paths = [f"{self._run_dir(run)}/{part}" for run in self.committed_runs()]
        return [path for path in paths if self.fs.exists(path)]

    def new_lines(self) -> DataFrame | None:
        """Ledger lines written by committed runs (with the cart each came from)."""
        paths = self.written("lines")
        return self.spark.read.parquet(*paths) if paths else None

    def ledger(self) -> DataFrame:
        """The current ledger: base lines plus every committed run's lines."""
        added = self.new_lines()
        if added is None:
            return self.base_ledger
        return ops.append_sales(self.base_ledger, added.select(*ops.LEDGER_LINE_COLUMNS))

    def catalog(self) -> DataFrame:
        """The current catalog: the latest that a committed run wrote, else the base catalog."""
        return self._latest("catalog", self.base_catalog)

    def registry(self) -> DataFrame:
        """The current registry: the latest that was saved, else the base registry."""
        return self._latest("registry", self.base_registry)

    def _latest(self, part: str, base: DataFrame) -> DataFrame:
        paths = self.written(part)
        return self.spark.read.parquet(paths[-1]).select(*base.columns) if paths else base

    def save(self, part: str, table: DataFrame, changes: DataFrame) -> None:
        """Make ``table`` the current ``catalog`` or ``registry``, and remember the ``change_seq`` of
        the edits it took in. Both appear together, with the commit."""
        run_id = _new_run_id()
        table.write.mode("errorifexists").parquet(f"{self._run_dir(run_id)}/{part}")
        changes.select("change_seq").write.mode("errorifexists").parquet(f"{self._run_dir(run_id)}/{part}_changes")
        self.spark.range(1).select(F.lit(run_id).alias("run_id")).write.parquet(f"{self.root}/commits/{run_id}")

    def unsaved(self, part: str, changes: DataFrame) -> DataFrame:
        """The edits that no saved ``part`` has taken in."""
        paths = self.written(f"{part}_changes")
        return changes.join(self.spark.read.parquet(*paths), "change_seq", "left_anti") if paths else changes

    def sale_ids(self) -> DataFrame:
        """Every sale id in use: the base ledger's and those of committed runs."""
        added = self.new_lines()
        return self.base_sale_ids if added is None else self.base_sale_ids.unionByName(added.select("sale_id"))

    def stage(self, carts: DataFrame, requests: DataFrame, edits: DataFrame,
              registry: DataFrame, in_turn: bool = False) -> StagedRun | None:
        """Write the lines and catalog of all pending carts; None when nothing is pending.

        Carts do not see each other's claims, unless they are served ``in_turn``: then each gets
        what is left of the stock after all carts that checked out before it, and one that gets
        nothing is done too.
        """
        catalog = self.catalog()
        pending, run_id = carts, _new_run_id()
        for done in (self.written("lines"), self.written("served")):
            if done:
                pending = pending.join(self.spark.read.parquet(*done).select("cart_id").distinct(), "cart_id", "left_anti")
        if in_turn:
            served = f"{self._run_dir(run_id)}/served"
            ops.ready_carts(pending, registry).select("cart_id", "sold_at").write.mode("errorifexists").parquet(served)
            admissions = admit_in_turn(self.spark.read.parquet(served), requests, edits, catalog)
            lines = cart_ops.apply_cart_edits(cart_ops.price_cart_lines(admissions, catalog), edits)
        else:
            lines = cart_ops.cart_lines(requests, edits, catalog)
        # The cart lines feed both the choice of checking-out carts and the ledger lines.
        lines = written_once(lines)
        numbered = ops.checkout_lines(pending, lines, registry, self.sale_ids(), keep_cart=True)
        return self._stage_lines(run_id, numbered, catalog)

    def _stage_lines(self, run_id: str, numbered: DataFrame, catalog: DataFrame) -> StagedRun | None:
        """Write numbered lines and ``catalog`` without what they sold; None when there are none."""
        lines_path = f"{self._run_dir(run_id)}/lines"
        numbered.write.mode("errorifexists").parquet(lines_path)
        written = self.spark.read.parquet(lines_path)
        if written.isEmpty():
            return None
        catalog_path = f"{self._run_dir(run_id)}/catalog"
        ops.lowered_catalog(catalog, written).write.mode("errorifexists").parquet(catalog_path)
        return StagedRun(run_id, lines_path, catalog_path)

    def commit(self, run: StagedRun) -> None:
        """Make a staged run visible: its lines and catalog appear together."""
        record = (self.spark.read.parquet(run.lines_path).select("batch_id").distinct()
                  .select(F.lit(run.run_id).alias("run_id"), "batch_id"))
        record.coalesce(1).write.mode("errorifexists").parquet(f"{self.root}/commits/{run.run_id}")

    def run(self, carts: DataFrame, requests: DataFrame, edits: DataFrame,
            registry: DataFrame, in_turn: bool = False) -> StagedRun | None:
        staged = self.stage(carts, requests, edits, registry, in_turn)
        if staged is not None:
            self.commit(staged)
        return staged


def merge_tills(store: CheckoutStore, tills: dict[int, CheckoutStore]) -> DataFrame | None:
    """Bring the sales of tills, which each sold from a copy of ``store``, back into it.

    Their sales get new ids after the store's highest one, and the catalog loses what all of them
    sold. Both appear together. Sales of carts that the store has already are left out, so a till
    can be merged again. Returns the lines that came in with their ``till``, None if there are none.
    """
    sold = [lines.withColumn("till", F.lit(till)) for till, lines in ((k, copy.new_lines()) for k, copy in tills.items()) if lines is not None]
    if not sold:
        return None
    lines = reduce(DataFrame.unionByName, sold)
    if store.written("lines"):
        lines = lines.join(store.new_lines().select("cart_id").distinct(), "cart_id", "left_anti")
    staged = store._stage_lines(_new_run_id(), ops.renumbered_sales(lines, store.sale_ids()), store.catalog())
    if staged is None:
        return None
    store.commit(staged)
    return store.spark.read.parquet(staged.lines_path).select("till", *ops.LEDGER_LINE_COLUMNS)


def open_store(spark: SparkSession, root: str, store_root: str | None = None) -> CheckoutStore:
    """A checkout store over the typed catalog and ledger of the raw tables under ``root``."""
    return CheckoutStore(spark, store_root or work_dir(spark, "checkout"),
                         inputs.catalog(spark, root), inputs.lines(spark, root),
                         inputs.raw(spark, root, "sale_ledger"), inputs.registry(spark, root))


def _cart_inputs(spark: SparkSession, root: str):
    return (inputs.carts(spark, root), inputs.cart_requests(spark, root), inputs.cart_edits(spark, root),
            inputs.registry(spark, root))


def _committed_lines(store: CheckoutStore) -> DataFrame:
    added = store.new_lines()
    if added is None:
        return store.spark.createDataFrame([], store.base_ledger.select(*ops.LEDGER_LINE_COLUMNS).schema)
    return added.select(*ops.LEDGER_LINE_COLUMNS)


def checkout_carts(spark: SparkSession, root: str) -> DataFrame:
    """Run checkout once and return the ledger lines it committed."""
    store = open_store(spark, root)
    store.run(*_cart_inputs(spark, root))
    return _committed_lines(store)


def serve_carts_in_turn(spark: SparkSession, root: str) -> DataFrame:
    """Sell the carts one after another, each from the stock that earlier ones left, so that no
    stock is promised twice. Returns the ledger lines."""
    store = open_store(spark, root)
    store.run(*_cart_inputs(spark, root), in_turn=True)
    return _committed_lines(store)


def replay_checkout_batch(spark: SparkSession, root: str) -> DataFrame:
    """Stop a checkout after staging, rerun it to completion, then rerun it again.

    Returns, per batch, the sales and lines it added to the ledger and the quantity it took
    from catalog stock; each equals the figure of one uninterrupted run.
    """
    store = open_store(spark, root)
    cart_inputs = _cart_inputs(spark, root)
    store.stage(*cart_inputs)          # stopped before its commit: never becomes visible
    store.run(*cart_inputs)            # resumes: stages the same batches again and commits
    store.run(*cart_inputs)            # sold carts are skipped: nothing is pending
    added = store.new_lines()
    if added is None:
        return spark.createDataFrame([], "batch_id bigint, n_sales bigint, n_lines bigint, stock_removed bigint")
    in_catalog = store.base_catalog.select("product_id").where(F.col("product_id").isNotNull()).distinct() \
        .withColumn("_known", F.lit(True))
    return (added.join(in_catalog, "product_id", "left")
            .groupBy("batch_id")
            .agg(F.countDistinct("sale_id").alias("n_sales"),
                 F.count(F.lit(1)).alias("n_lines"),
                 F.coalesce(F.sum(F.when(F.col("_known"), F.col("qty"))), F.lit(0)).cast("bigint")
                 .alias("stock_removed")))
