"""Versioned table storage on any Hadoop-compatible file system.

A table is a folder of immutable versions ``v00000001``, ``v00000002``, ... A version is
visible once Spark's committer has written its ``_SUCCESS`` marker, so a job that stops
half-way leaves nothing visible, and a new version never overwrites the one being read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_SUCCESS = "_SUCCESS"


class FileSystem:
    """The few file-system calls the store needs, through the JVM's Hadoop client."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def list_dirs(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return [status.getPath().getName() for status in self._fs(path).listStatus(self._path(path))
                if status.isDirectory()]


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a whole table to a new folder: Parquet, or the shop's ';' CSV dialect.

    The folder must not exist, so a table being read is never written over.
    """
    if fmt == "csv":
        from vitrine.sources.csv_dialect import write_csv
        write_csv(df, path)
    elif fmt == "parquet":
        df.write.mode("errorifexists").parquet(path)
    else:
        raise ValueError(f"unknown table format {fmt!r}")


class TableStore:
    """Named tables, each a sequence of committed versions under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = FileSystem(spark)

    def table_dir(self, table: str) -> str:
        return f"{self.root}/{table}"

    def versions(self, table: str) -> list[int]:
        """Committed version numbers of ``table``, oldest first."""
        found = []
        for name in self.fs.list_dirs(self.table_dir(table)):
            if name.startswith("v") and name[1:].isdigit():
                if self.fs.exists(f"{self.table_dir(table)}/{name}/{_SUCCESS}"):
                    found.append(int(name[1:]))
        return sorted(found)

    def version_path(self, table: str, version: int) -> str:
        return f"{self.table_dir(table)}/v{version:08d}"

    def write(self, df: DataFrame, table: str, partition_by: list[str] | None = None) -> int:
        """Store ``df`` as the next version of ``table`` and return its number.

        The version folder must not exist yet, so two writers never share a version and a
        reader's version is never written over.
        """
        taken = {int(n[1:]) for n in self.fs.list_dirs(self.table_dir(table))
                 if n.startswith("v") and n[1:].isdigit()}
        version = max(taken, default=0) + 1
        # Reports repeat much text, which takes less space this way.
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.version_path(table, version))
        return version

    def read(self, table: str, version: int | None = None) -> DataFrame | None:
        """A committed version of ``table`` (the latest by default), or None if there is none."""
        versions = self.versions(table)
        if not versions:
            return None
        chosen = versions[-1] if version is None else version
        if chosen not in versions:
            raise ValueError(f"{table} has no committed version {chosen}")
        return self.spark.read.parquet(self.version_path(table, chosen))
