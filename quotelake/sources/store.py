"""Stored tables of the pipeline on any Hadoop-compatible path (local, HDFS, s3a, …).

Two kinds of table live under one root folder:

* **Append tables** (staging, history, quarantine, extraction journal): plain Parquet
  datasets that only grow, optionally partitioned (the history by UTC date, so that
  insert-if-absent reads only the days a batch touches).
* **Snapshot tables** (dashboard datasets, daily summaries): every refresh writes a
  complete new version folder ``v00000001``, ``v00000002``, …, committed by Spark's
  ``_SUCCESS`` marker, and then points the table's ``_LATEST`` file at it. Readers
  follow the pointer (falling back to the highest committed version when it is
  missing), so a table is replaced atomically, a refresh never overwrites the files it
  is reading, and no reader lists the growing set of versions.

Old versions are kept; removing them is left to the operator's retention policy.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VERSION_PREFIX = "v"
_COMMITTED = "_SUCCESS"
_POINTER = "_LATEST"


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a local master with no setting, a fresh temporary folder is created and set, so
    tests and single-machine runs work unchanged; on a cluster the setting is required.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(folder)
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="quotelake-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def fresh_store(spark: SparkSession, label: str) -> QuoteStore:
    """A new, empty store in a unique subfolder of the shared folder."""
    return QuoteStore(spark, f"{shared_folder(spark).rstrip('/')}/quotelake/{label}-{uuid.uuid4().hex[:12]}")


def stored(spark: SparkSession, name: str, rows: DataFrame, store_root: str | None = None) -> DataFrame:
    """``rows`` written as the next version of snapshot table ``name``, and that table read back.

    The store lies at ``store_root``, by default in a new folder of the shared folder.
    """
    store = QuoteStore(spark, store_root) if store_root else fresh_store(spark, name)
    store.replace(name, rows)
    return store.read_snapshot(name, rows.schema)


class QuoteStore:
    """A folder of append and snapshot tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # Hadoop file system access, through Spark's own JVM gateway.
    def _fs_path(self, p: str):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(p)
        return path.getFileSystem(conf), path

    def _exists(self, p: str) -> bool:
        fs, path = self._fs_path(p)
        return bool(fs.exists(path))

    def _children(self, p: str) -> list[str]:
        fs, path = self._fs_path(p)
        if not fs.exists(path):
            return []
        return [s.getPath().getName() for s in fs.listStatus(path)]

    def _empty(self, schema: T.StructType) -> DataFrame:
        # Built on the JVM side; an empty Python list would start Python workers.
        return self.spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])

    # Snapshot tables.
    def versions(self, name: str) -> list[int]:
        """Committed versions of a snapshot table, oldest first."""
        found = []
        for child in self._children(self.path(name)):
            if child.startswith(_VERSION_PREFIX) and child[1:].isdigit():
                if self._exists(f"{self.path(name)}/{child}/{_COMMITTED}"):
                    found.append(int(child[1:]))
        return sorted(found)

    def _read_text(self, p: str) -> str | None:
        """First line of a small file; None when it is missing or unreadable."""
        fs, path = self._fs_path(p)
        if not fs.exists(path):
            return None
        jvm = self.spark.sparkContext._jvm
        try:
            stream = fs.open(path)
            try:
                return jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine()
            finally:
                stream.close()
        except Exception:
            return None

    def _write_text(self, p: str, text: str) -> None:
        """Write (or rewrite in place) a one-line file.

        A reader that meets a half-written pointer finds no committed version under it
        and falls back to the highest committed version, so it never reads a partial
        table.
        """
        fs, path = self._fs_path(p)
        out = fs.create(path, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def latest_version(self, name: str) -> int | None:
        """The version the table's pointer names, else the highest committed one."""
        pointed = self._read_text(f"{self.path(name)}/{_POINTER}")
        if pointed and pointed.strip().isdigit():
            version = int(pointed.strip())
            if self._exists(f"{self.path(name)}/{_VERSION_PREFIX}{version:08d}/{_COMMITTED}"):
                return version
        versions = self.versions(name)
        return versions[-1] if versions else None

    def read_snapshot(self, name: str, schema: T.StructType) -> DataFrame:
        """The latest committed version, or an empty table with ``schema``."""
        version = self.latest_version(name)
        if version is None:
            return self._empty(schema)
        return self.spark.read.schema(schema).parquet(f"{self.path(name)}/{_VERSION_PREFIX}{version:08d}")

    def replace(self, name: str, df: DataFrame) -> int:
        """Write ``df`` as the next version of a snapshot table and point the table at it.

        Nothing is overwritten: when a stopped earlier attempt left the next version's
        folder behind, the version after the highest existing folder is used instead.
        """
        version = (self.latest_version(name) or 0) + 1
        if self._exists(f"{self.path(name)}/{_VERSION_PREFIX}{version:08d}"):
            taken = [int(c[1:]) for c in self._children(self.path(name))
                     if c.startswith(_VERSION_PREFIX) and c[1:].isdigit()]
            version = max(taken) + 1
        df.write.mode("errorifexists").parquet(f"{self.path(name)}/{_VERSION_PREFIX}{version:08d}")
        self._write_text(f"{self.path(name)}/{_POINTER}", str(version))
        return version

    # Write-once folders (one per batch), committed by Spark's _SUCCESS marker.
    def is_committed(self, name: str) -> bool:
        return self._exists(f"{self.path(name)}/{_COMMITTED}")

    def write_once(self, name: str, df: DataFrame) -> None:
        """Write ``df`` to folder ``name`` unless a committed copy is already there."""
        if not self.is_committed(name):
            df.write.mode("overwrite").parquet(self.path(name))

    def read_folder(self, name: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))

    # Append tables.
    def read_appended(self, name: str, schema: T.StructType) -> DataFrame:
        """All rows appended so far, or an empty table with ``schema``."""
        if not self._exists(f"{self.path(name)}"):
            return self._empty(schema)
        return self.spark.read.schema(schema).parquet(self.path(name))

    def read_partition(self, name: str, schema: T.StructType, keys: dict[str, object]) -> DataFrame:
        """One partition of an appended table, without its partition columns; no other is listed."""
        return self.read_appended("/".join([name, *(f"{key}={value}" for key, value in keys.items())]), schema)

    def append(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        """Append rows; partitioned tables are rebalanced on their partition columns first.

        The rebalance hint lets adaptive execution write a few evenly sized files per
        partition, splitting a partition that holds most of the batch over several tasks.
        """
        if partition_by:
            df = df.hint("rebalance", *partition_by)
            df.write.mode("append").partitionBy(*partition_by).parquet(self.path(name))
        else:
            df.write.mode("append").parquet(self.path(name))

    def overwrite_partitions(self, name: str, df: DataFrame, partition_by: list[str]) -> None:
        """Replace only the partitions present in ``df`` (idempotent re-runs of one batch)."""
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by).parquet(self.path(name)))
