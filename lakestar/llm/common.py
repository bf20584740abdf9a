"""Helpers shared by the corpus operators: reading documents, row identity, stored tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.session import checkpoint_dir

#: The white space that separates words: a space, or tab to carriage return.
SPACE = r"[\x20\x09-\x0D]+"

#: Spark setting that deletes a query's shuffle files as soon as the query has ended.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Folders that :func:`stored` has written, by the table that reads them.
_WRITTEN: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a table in the session's shared checkpoint folder, and read back.

    This cuts the lineage and lets several later steps read the rows without computing them
    again; a lost executor costs no more than the tasks it was running.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/corpus/{name}-{uuid.uuid4().hex}"
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")  # the rows are safe in the table once it is written
    try:
        df.write.parquet(path)
    finally:
        spark.conf.unset(FREE_SHUFFLES) if before is None else spark.conf.set(FREE_SHUFFLES, before)
    table = spark.read.schema(df.schema).parquet(path)
    _WRITTEN[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Remove tables that :func:`stored` has returned, when nothing will read them any more."""
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_WRITTEN.pop(table))
        path.getFileSystem(table.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def identified(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, text): a NULL text is empty, and nothing else of ``docs`` is kept.

    ``doc_id`` and ``text_key`` (a hash of the text) together name a document: rows that repeat
    both are equal in everything the operators look at, so they get equal results.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))


def same_document(left: DataFrame, right: DataFrame) -> Column:
    """Join condition on the identity that :func:`identified` gives; NULL ids match each other."""
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (left["text_key"] == right["text_key"])


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    """The maximal runs of characters other than white space, as an array."""
    return F.array_remove(F.split(text, SPACE), "")
