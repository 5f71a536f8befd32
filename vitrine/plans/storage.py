"""Import, export and layout jobs: typed table versions, CSV backups, the monthly ledger.

Every job writes a new folder (a new table version) and never writes over its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.sharing import shareable_sales
from vitrine.operators.typed import TYPED_CATALOG_COLUMNS, ledger_lines, typed_catalog, typed_registry
from vitrine.plans import inputs
from vitrine.plans.sales import LINES_CTE
from vitrine.session import work_dir
from vitrine.sources import csv_dialect
from vitrine.sources.raw import CUSTOMER_REGISTRY, PRODUCT_CATALOG, SALE_LEDGER, table_path
from vitrine.sources.store import FileSystem, TableStore


def _stored(spark: SparkSession, df: DataFrame, table: str, store_root: str | None, purpose: str) -> DataFrame:
    store = TableStore(spark, store_root or work_dir(spark, purpose))
    version = store.write(df, table)
    return store.read(table, version).select(*df.columns)


def import_products(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Type the raw catalog and store it as a new working-catalog version; return it."""
    typed = typed_catalog(inputs.raw(spark, root, PRODUCT_CATALOG)).select(*TYPED_CATALOG_COLUMNS)
    return _stored(spark, typed, "product_catalog", store_root, "import")


IMPORT_PRODUCTS_SQL = r"""SELECT product_id, row_pos, name,
       CASE WHEN regexp_matches(list_price, '^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$')
            THEN TRY_CAST(trim(list_price) AS DECIMAL(18,2)) END AS list_price,
       CASE WHEN regexp_matches(stock, '^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$')
            THEN TRY_CAST(regexp_extract(stock, '([+-]?[0-9]+)', 1) AS BIGINT) END AS stock,
       TRY_CAST(promo_price AS DECIMAL(18,2)) AS promo_price,
       coalesce(lower(status) <> 'false', true) AS active,
       image, notes, extra_code, category, subcategory, unit, main_supplier, ref_code, brand, min_stock,
       max_stock, promo_flag, promo_start, promo_end, bundle_flag
FROM product_catalog"""


def import_customers(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Store the registry with explicit types as a new working version; return it."""
    typed = typed_registry(inputs.raw(spark, root, CUSTOMER_REGISTRY))
    return _stored(spark, typed, "customer_registry", store_root, "import")


IMPORT_CUSTOMERS_SQL = "SELECT * FROM customer_registry"


def import_sales(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Drop replayed copies, type the ledger and store it as a new version; return it."""
    lines = ledger_lines(inputs.raw(spark, root, SALE_LEDGER))
    return _stored(spark, lines, "sale_ledger", store_root, "import")


IMPORT_SALES_SQL = f"""WITH {LINES_CTE}
SELECT * FROM lines"""


def partition_ledger(spark: SparkSession, lines: DataFrame, dest: str) -> DataFrame:
    """Write typed ledger lines under ``dest`` partitioned by sale month (``month=YYYY-MM-01``).

    Lines are range-partitioned on (month, sale_id): each task writes one contiguous range,
    so a month is spread over as many tasks as its size needs, and each task adds files to
    one or two month folders only. A reader filtering on ``month`` lists only that folder.
    """
    (lines.withColumn("month", F.trunc("sold_at", "month"))
     .repartitionByRange("month", "sale_id")
     .write.mode("errorifexists").partitionBy("month").parquet(dest))
    return spark.read.parquet(dest)


def partition_ledger_by_month(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Store the typed ledger split by month; report the lines each month holds."""
    stored = partition_ledger(spark, inputs.lines(spark, root), dest or work_dir(spark, "ledger-by-month"))
    return (stored.groupBy(F.col("month").cast("date").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_lines")))


PARTITION_LEDGER_BY_MONTH_SQL = f"""WITH {LINES_CTE}
SELECT CAST(date_trunc('month', sold_at) AS DATE) AS month, count(*) AS n_lines FROM lines GROUP BY 1"""

SNAPSHOT_TABLES = (PRODUCT_CATALOG, CUSTOMER_REGISTRY, SALE_LEDGER)


def export_tables(spark: SparkSession, tables: dict[str, str], dest: str) -> DataFrame:
    """Back up Parquet tables (name -> path) as gzip-compressed CSV sets under ``dest``.

    A table whose path does not exist is skipped. Returns a manifest with the row count of
    each CSV set as read back in the same dialect.
    """
    fs = FileSystem(spark)
    counts = []
    for name, path in tables.items():
        if not fs.exists(path):
            continue
        csv_dialect.write_csv(spark.read.parquet(path), f"{dest}/{name}", compression="gzip")
        read_back = csv_dialect.read_csv(spark, f"{dest}/{name}")
        counts.append(read_back.select(F.lit(name).alias("table_name"),
                                       F.count(F.lit(1)).cast("bigint").alias("row_count")))
    if not counts:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    manifest = counts[0]
    for more in counts[1:]:
        manifest = manifest.unionByName(more)
    return manifest


def export_snapshot(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Back up catalog, registry and ledger as ';' CSV; return the manifest."""
    tables = {name: table_path(root, name) for name in SNAPSHOT_TABLES}
    return export_tables(spark, tables, dest or work_dir(spark, "snapshot"))


EXPORT_SNAPSHOT_SQL = """SELECT 'product_catalog' AS table_name, count(*) AS row_count FROM product_catalog
UNION ALL SELECT 'customer_registry', count(*) FROM customer_registry
UNION ALL SELECT 'sale_ledger', count(*) FROM sale_ledger"""


# The shop's own file for each table: its headers and the reader that scans it back.
SHOP_FILES = {
    PRODUCT_CATALOG: (csv_dialect.PRODUCT_HEADERS, csv_dialect.scan_products),
    CUSTOMER_REGISTRY: (csv_dialect.CUSTOMER_HEADERS, csv_dialect.scan_customers),
    SALE_LEDGER: (csv_dialect.SALES_HEADERS, csv_dialect.scan_sales),
}


def _as_text(df: DataFrame, columns: list[str]) -> DataFrame:
    """Columns as text, with null and the empty string made equal (the CSV format cannot
    tell them apart)."""
    return df.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in columns])


def compare_rows(written: DataFrame, read: DataFrame) -> DataFrame:
    """One row: how many rows either table has, and how many rows of either lack an equal one in
    the other, counted with multiplicity. Both have the same text columns, without nulls.

    Rows meet by their SHA-256 digest, in one shuffle of 32 bytes per row, however wide it is.
    Each value goes in with its length, so text cannot move from one column to the next.
    """
    values = [part for c in written.columns for part in (F.octet_length(c).cast("string"), F.col(c))]
    digest = F.unhex(F.sha2(F.concat_ws("|", *values), 256)).alias("_digest")
    sides = (written.select(digest, F.lit(1).alias("_written"), F.lit(0).alias("_read"))
             .union(read.select(digest, F.lit(0), F.lit(1))))
    n = int(written.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    counts = sides.repartition(n, "_digest").groupBy("_digest").agg(F.sum("_written").alias("_written"), F.sum("_read").alias("_read"))
    total = lambda value, name: F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias(name)
    return counts.agg(total(F.col("_written"), "rows_written"), total(F.col("_read"), "rows_read"),
                      total(F.abs(F.col("_written") - F.col("_read")), "mismatched_rows"))


def share_sales_data(spark: SparkSession, root: str) -> DataFrame:
    """The sales for use outside the shop: nothing in them points to a person."""
    return shareable_sales(inputs.lines(spark, root), inputs.registry(spark, root))


def backup_restore_check(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Write the catalog, registry and ledger as the shop's own CSV files (its headers, ';'
    dialect), read them back with the shop-file readers and compare with the originals.

    One row per table: rows written, rows read back, and rows that did not come back
    identical (counted with multiplicity both ways, so lost, added and altered rows show).
    """
    dest = dest or work_dir(spark, "restore-check")
    results = []
    for name, (headers, scan) in SHOP_FILES.items():
        original = inputs.raw(spark, root, name)
        columns = [c for c in headers.values() if c in original.columns]
        csv_dialect.write_csv(original, f"{dest}/{name}", headers)
        back = scan(spark, f"{dest}/{name}")
        compared = compare_rows(_as_text(original, columns), _as_text(back, columns))
        results.append(compared.select(F.lit(name).alias("table_name"), "*"))
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out
