"""Where published layers live, and how a job knows a layer is already published.

A warehouse holds one folder per source.  Derived layers sit under a *fingerprint* of the
input files (path, size, modification time), so a changed input never reads a stale layer and
an unchanged input reuses what an earlier (possibly interrupted) run already published.
Dimensions sit outside the fingerprint because their ids must survive input changes.

A layer counts as published when Spark's ``_SUCCESS`` marker is present: writes go through
the Hadoop output committer, so a stopped job leaves no marker and the layer is rebuilt.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakestar.session import source_key, warehouse_root


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_published(spark: SparkSession, path: str) -> bool:
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def published_parts(spark: SparkSession, folder: str) -> list[str]:
    """Published tables directly under ``folder``, by path."""
    fs, p = _fs(spark, folder)
    parts = sorted(s.getPath().toString() for s in fs.listStatus(p)) if fs.exists(p) else []
    return [part for part in parts if is_published(spark, part)]


#: Whole documents that are held in memory at once; a reader decodes thousands of short rows together.
DOCUMENTS_AT_ONCE = 64
#: Parquet settings for tables of whole documents: readers never decode more than one row group together.
DOCUMENT_ROW_GROUPS = {"parquet.block.row.count.limit": str(DOCUMENTS_AT_ONCE), "parquet.block.size": str(8 << 20)}
BATCH_ROWS = "spark.sql.parquet.columnarReaderBatchSize"
#: Whether a writer gives the members of documents columns of their own.  It holds back many whole documents to
#: choose them, and every reader has to put the documents together again.
SPLIT_DOCUMENTS = "spark.sql.variant.inferShreddingSchema"


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def few_at_once(spark: SparkSession) -> AbstractContextManager[None]:
    """What runs inside reads a few rows of a table at once, whatever row groups it was written in."""
    return _setting(spark, BATCH_ROWS, str(DOCUMENTS_AT_ONCE))


def many_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """What runs inside reads hundreds of small files in a task; a task would take 32 at most, however small they are."""
    return _setting(spark, "spark.sql.files.openCostInBytes", str(64 << 10))


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` over what is at ``path``; whole documents go into small row groups, each in one piece."""
    whole = any(isinstance(getattr(field.dataType, "elementType", field.dataType), T.VariantType) for field in df.schema)
    groups = DOCUMENT_ROW_GROUPS if whole else {}
    with _setting(df.sparkSession, SPLIT_DOCUMENTS, "false"):
        df.write.mode("overwrite").options(**groups).parquet(path)


# Bumped whenever a layer's content rules change, so layers built by older code are not reused.
LAYOUT_VERSION = "7"


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Hash of the layout version and (path, length, modification time) of every file under ``paths``.

    Files in folders are listed and hashed by Spark, as there may be very many.
    """
    h = hashlib.sha1(f"layout={LAYOUT_VERSION}".encode())
    for path in paths:
        fs, p = _fs(spark, path)
        if not fs.exists(p):
            h.update(f"missing:{path}".encode())
            continue
        status = fs.getFileStatus(p)
        entry = f"{status.getPath().toString()}|{status.getLen()}|{status.getModificationTime()}"
        if status.isDirectory():
            files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
            total = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
            with many_small_files(spark):
                entry = f"{status.getPath().toString()}|{len(files.inputFiles())}|{files.agg(total).first()[0]}"
        h.update(entry.encode())
    return h.hexdigest()[:16]


class Warehouse:
    """Folder layout of one source's published tables."""

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        root: str | None = None,
        inputs: list[str] | None = None,
        tag: str = "",
    ):
        self.spark = spark
        self.root = (root or warehouse_root(spark)).rstrip("/") + "/" + source_key(source_dir)
        self.inputs = inputs or []
        self.tag = tag
        self._fp: str | None = None

    @property
    def version(self) -> str:
        """Input fingerprint, plus the tag of any row selection applied to the inputs."""
        if self._fp is None:
            base = fingerprint(self.spark, self.inputs)
            self._fp = base if not self.tag else hashlib.sha1(f"{base}|{self.tag}".encode()).hexdigest()[:16]
        return self._fp

    def layer_path(self, name: str) -> str:
        return f"{self.root}/layers-{self.version}/{name}"

    def dimension_path(self, name: str) -> str:
        return f"{self.root}/dimensions/{name}"

    def read(self, path: str) -> DataFrame:
        return self.spark.read.parquet(path)
