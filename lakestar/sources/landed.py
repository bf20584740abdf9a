"""Landed JSON files: parsing, validation, version selection and document splitting.

Input is a *landing table*: one row per landed version of a file, with columns
``file_name``, ``last_modified`` and ``content`` (the whole file text).  A file can land
several times; a later ``last_modified`` is a new version, and rows equal in
(``file_name``, ``last_modified``) are copies of one version.

Everything here is narrow (per-row) work except version selection, which needs one shuffle
on ``file_name``.  That shuffle is preceded by a map-side top-1 (``WindowGroupLimit``), so a
file with very many versions or copies is collapsed before it moves.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakestar.functions import variant as V
from lakestar.storage import many_small_files

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("last_modified", T.TimestampType()),
        T.StructField("content", T.StringType()),
    ]
)

# The three roots every match document must carry, with the JSON kind each must have.
REQUIRED_ROOTS = (("meta", "object"), ("info", "object"), ("innings", "array"))

LINEAGE = ["stg_file_name", "stg_file_row_number", "stg_file_hashkey", "stg_modified_ts"]
RAW_COLUMNS = ["meta", "info", "innings", *LINEAGE]

# Appended after the text before parsing: "[" + text + "," + marker + "]" parses to exactly
# [value, marker] only when the text is one complete value with nothing after it.
_END_MARKER = '["\\u0001lakestar-end-of-text\\u0001"]'
_END_VALUE = "\u0001lakestar-end-of-text\u0001"

# Strict JSON, with room for whatever a VARIANT can hold.
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": "3000",
    "maxNumLen": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
}


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """The landing table stored as Parquet at ``path``."""
    return spark.read.parquet(path).select(*LANDED_SCHEMA.names)


def read_folder(
    spark: SparkSession, folder: str, prefix: str = "", file_name: Callable[[Column], Column] = lambda path: path
) -> DataFrame:
    """A folder of JSON files as landing rows: name, time and text of every file.

    A file's name is its path below ``folder``, subfolders included, or what ``file_name`` makes of it where
    files are stored under other names.  Only files whose name starts with ``prefix`` are read.  An empty file
    gives a row with an empty text.  Spark lists the folder, in tasks if it has many subfolders.
    """
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    below = len(fs.makeQualified(root).toString().rstrip("/")) + 1
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    # Spark's file sources list empty files but pass over them, so these are what no row was read for.
    listed = spark.createDataFrame([(unquote(path).replace(":///", ":/", 1),) for path in files.inputFiles()], "path string")
    empty = []
    with many_small_files(spark):
        for row in listed.join(files.select("path"), "path", "left_anti").toLocalIterator():
            time = fs.getFileStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(row.path)).getModificationTime()
            empty.append((row.path, dt.datetime.fromtimestamp(time / 1000, dt.timezone.utc), ""))
    rows = files.select("path", F.col("modificationTime").alias("last_modified"), F.col("content").cast("string").alias("content"))
    rows = rows.unionAll(spark.createDataFrame(empty, "path string, last_modified timestamp, content string"))
    name = file_name(F.substring("path", F.lit(below + 1), F.length("path")))
    return rows.select(name.alias("file_name"), "last_modified", "content").filter(F.col("file_name").startswith(prefix))


def _once(df: DataFrame, keep: list[str], **exprs: Column) -> DataFrame:
    """Evaluate ``exprs`` exactly once per row.

    Catalyst inlines projected aliases into later filters and projections, which would run
    an expensive expression (a JSON parse, an array conversion) once per reference.  Values
    produced by a generator cannot be inlined, so each expression goes through a
    one-element ``inline``.
    """
    packed = F.inline(F.array(F.struct(*[e.alias(n) for n, e in exprs.items()])))
    return df.select(*keep, packed)


def parse_versions(landed: DataFrame) -> DataFrame:
    """Parse every landed row once.

    Adds ``content_md5`` (hex MD5 of the UTF-8 text), ``size`` (bytes), ``docs`` (the documents:
    the elements of a top-level array, or the value itself; NULL unless the text is exactly one
    JSON value with no repeated member names) and ``loadable``.  Every element of an array is
    parsed into a VARIANT of its own, so only a single document has to fit into one.
    Keeps ``content`` so rejected texts can still be diagnosed.
    """
    content = F.col("content")
    keep = ["file_name", "last_modified", "content", "content_md5", "size"]
    wrapped = F.concat(F.lit("["), content, F.lit(f",{_END_MARKER}]"))
    is_array = content.rlike(r"^[ \t\r\n]*\[")
    step = _once(
        landed,
        [*keep[:3], F.md5(content).alias("content_md5"), F.octet_length(content).cast("bigint").alias("size")],
        _many=F.when(is_array, F.from_json(wrapped, "array<array<variant>>", _JSON_OPTIONS)),
        _one=F.when(~is_array, F.from_json(wrapped, "array<variant>", _JSON_OPTIONS)),
    )
    many, one = F.col("_many"), F.col("_one")
    ended = lambda parsed, marker: (F.size(parsed) == 2) & (V.get(marker, "$", "string") == F.lit(_END_VALUE))
    docs = F.when(ended(many, F.get(F.get(many, 1), 0)), F.get(many, 0)).when(
        ended(one, V.get(F.get(one, 1), "$[0]")), F.array(F.get(one, 0))
    )
    step = _once(step, keep, docs=docs)
    return _once(step, [*keep, "docs"], loadable=_loadable(F.col("docs")))


def has_roots(doc: Column) -> Column:
    """True when a document is an object with an object ``meta``, object ``info`` and array ``innings``."""
    checks = [
        (V.is_object(doc, f"$.{name}") if kind == "object" else V.is_array(doc, f"$.{name}"))
        for name, kind in REQUIRED_ROOTS
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out & c
    return out


def _loadable(docs: Column) -> Column:
    return F.coalesce(docs.isNotNull() & (F.size(docs) > 0) & F.forall(docs, has_roots), F.lit(False))


def latest_per_file(versions: DataFrame, order: str = "last_modified") -> DataFrame:
    """One row per ``file_name``: its row with the greatest ``order`` value.

    Copies of a version are identical, so any of them may win.  ``row_number() = 1`` is
    planned as a partial ``WindowGroupLimit`` before the shuffle and a final one after it.
    """
    w = Window.partitionBy("file_name").orderBy(F.col(order).desc())
    return versions.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def explode_documents(versions: DataFrame) -> DataFrame:
    """Raw match rows: one per document of each given version, three roots plus lineage."""
    exploded = versions.select(
        "file_name", "last_modified", "content_md5", F.posexplode("docs").alias("_pos", "_doc")
    )
    return exploded.select(
        V.get("_doc", "$.meta").alias("meta"),
        V.get("_doc", "$.info").alias("info"),
        V.get("_doc", "$.innings").alias("innings"),
        F.col("file_name").alias("stg_file_name"),
        (F.col("_pos") + 1).cast("bigint").alias("stg_file_row_number"),
        F.col("content_md5").alias("stg_file_hashkey"),
        F.col("last_modified").alias("stg_modified_ts"),
    )


def load_raw(landed: DataFrame) -> DataFrame:
    """Bulk load: every file contributes the documents of its latest loadable version."""
    versions = parse_versions(landed).filter(F.col("loadable")).drop("content")
    return explode_documents(latest_per_file(versions))


def split_documents(landed: DataFrame) -> DataFrame:
    """Documents of each file's current version, roots unchecked.

    A current version that is not one well-formed JSON value yields nothing; a top-level
    array yields its elements (none when empty), anything else yields itself.
    """
    current = latest_per_file(parse_versions(landed).drop("content"))
    return current.select(
        "file_name", F.posexplode("docs").alias("_pos", "_doc")
    ).select(
        "file_name",
        (F.col("_pos") + 1).cast("bigint").alias("file_row_number"),
        V.json_text("_doc").alias("document"),
    )


def list_files(landed: DataFrame) -> DataFrame:
    """Stage listing: one row per file name with the current version's size, time and hash."""
    small = landed.select(
        "file_name",
        "last_modified",
        F.octet_length("content").cast("bigint").alias("size"),
        F.md5("content").alias("content_md5"),
    )
    versions = small.groupBy("file_name").agg(F.count_distinct("last_modified").alias("versions"))
    current = latest_per_file(small)
    return current.join(versions, "file_name").select(
        "file_name", "size", "last_modified", "content_md5", "versions"
    )


# The stage inventory in plain SQL over the landing table (a view named match_files), used to
# check list_files: exact repeats collapse, the newest version of a name is current.
CURRENT_FILE_INVENTORY_SQL = """
WITH versions AS (
    SELECT DISTINCT file_name, last_modified, content FROM match_files
),
ranked AS (
    SELECT file_name, last_modified, content,
           row_number() OVER (PARTITION BY file_name ORDER BY last_modified DESC) AS rn,
           count(*) OVER (PARTITION BY file_name) AS versions
    FROM versions
)
SELECT file_name,
       CAST(strlen(content) AS BIGINT) AS size,
       last_modified,
       md5(content) AS content_md5,
       CAST(versions AS BIGINT) AS versions
FROM ranked
WHERE rn = 1
"""


def preview_file(landed: DataFrame, file_name: str) -> DataFrame:
    """Query one landed file in place: its current version's documents if loadable, else nothing."""
    one = landed.filter(F.col("file_name") == F.lit(file_name))
    current = latest_per_file(parse_versions(one).drop("content"))
    return explode_documents(current.filter(F.col("loadable")))


_DIAGNOSIS = T.StructType(
    [
        T.StructField("reason", T.StringType()),
        T.StructField("error_line", T.LongType()),
        T.StructField("error_column", T.LongType()),
    ]
)


def _diagnose_udf():
    import pandas as pd
    from pyspark import cloudpickle

    from lakestar.functions import json_diagnostics
    from lakestar.functions.json_diagnostics import diagnose

    # Ship the small diagnostic module with the function, so Python workers need no install.
    cloudpickle.register_pickle_by_value(json_diagnostics)

    def diagnose_texts(texts):
        rows = [diagnose(t) if t is not None else (None, None, None) for t in texts]
        out = pd.DataFrame(rows, columns=["reason", "error_line", "error_column"])
        out["error_line"] = out["error_line"].astype("Int64")
        out["error_column"] = out["error_column"].astype("Int64")
        return out

    # Real (not postponed) annotations: Spark reads them to pick the Series -> DataFrame form.
    diagnose_texts.__annotations__ = {"texts": pd.Series, "return": pd.DataFrame}
    return F.pandas_udf(diagnose_texts, _DIAGNOSIS)


def diagnosed_versions(landed: DataFrame) -> DataFrame:
    """Every landed row parsed once, with its documents and, when rejected, what its diagnosis needs.

    The result holds the parsed documents, their number (NULL unless the text is one JSON value),
    ``loadable``, ``rejected`` (the text of a row that can't be loaded) and ``version_row``, a number of
    the row's own.  :func:`audit_of` finds the reasons from it.  That is a step of its own because rows wait
    in memory while Python looks at their texts, and here they would wait with all their documents.
    """
    return parse_versions(landed).select(
        "file_name",
        "last_modified",
        "content_md5",
        "size",
        "docs",
        F.when(F.col("docs").isNotNull(), F.size("docs")).cast("bigint").alias("documents"),
        "loadable",
        F.when(~F.col("loadable"), F.col("content")).alias("rejected"),
        F.monotonically_increasing_id().alias("version_row"),
    )


def audit_of(versions: DataFrame) -> DataFrame:
    """Load audit from diagnosed versions: one row per distinct (file_name, last_modified).

    Reads only small columns and rejected texts, so over a stored versions table the documents are never
    read.  Only rejected texts are handed to the Python diagnostic (loaded ones are NULL, which costs
    nothing to transfer), so the Python work is proportional to the number of bad files, not to the
    landing volume.

    A well-formed text with a document that no VARIANT can hold (above 128 MiB, or nested more
    than 3,000 deep) stops the load with an error that names the file; it is never left out.
    """
    staged = versions.select(
        "file_name", "last_modified", "content_md5", "documents", "loadable", _diagnose_udf()("rejected").alias("_d")
    )
    too_large = F.raise_error(F.concat(F.lit("A document is too large or too deeply nested to load: "), "file_name")).cast("string")
    other = F.when(F.col("documents").isNotNull() | F.col("content_md5").isNull(), F.lit("missing_root")).otherwise(too_large)
    reason = F.when(~F.col("loadable"), F.coalesce(F.col("_d.reason"), other))
    diagnosed = staged.withColumn("reason", reason)
    positioned = F.col("reason").isin("syntax", "trailing_text")
    per_row = diagnosed.select(
        "file_name",
        "last_modified",
        "content_md5",
        F.when(F.col("loadable"), F.lit("loaded")).otherwise(F.lit("rejected")).alias("status"),
        F.when(F.col("loadable"), F.col("documents")).otherwise(0).cast("bigint").alias("documents"),
        "reason",
        F.when(positioned, F.col("_d.error_line")).alias("error_line"),
        F.when(positioned, F.col("_d.error_column")).alias("error_column"),
    )
    # Copies of one version are identical; collapse them (partial aggregation map-side).
    distinct_versions = per_row.groupBy("file_name", "last_modified").agg(
        *[F.first(c).alias(c) for c in ("content_md5", "status", "documents", "reason", "error_line", "error_column")]
    )
    latest = F.max("last_modified").over(Window.partitionBy("file_name"))
    return distinct_versions.select(
        "file_name",
        "last_modified",
        (F.col("last_modified") == latest).alias("is_current"),
        "status",
        "documents",
        "reason",
        "error_line",
        "error_column",
        "content_md5",
    )


def raw_of(versions: DataFrame) -> DataFrame:
    """Raw rows from stored parsed versions: each file's latest loadable version, exploded.

    Superseded versions and copies are found by name and time alone and then left out, so the
    documents themselves needn't move.
    """
    loaded = versions.filter(F.col("loadable"))
    newest = Window.partitionBy("file_name").orderBy(F.col("last_modified").desc(), "version_row")
    names = loaded.select("file_name", "last_modified", "version_row")
    superseded = names.withColumn("_rn", F.row_number().over(newest)).filter(F.col("_rn") > 1).select("version_row")
    return explode_documents(loaded.join(superseded, "version_row", "left_anti"))


def load_audit(landed: DataFrame) -> DataFrame:
    """Status of every distinct landed version: loaded or rejected, documents, reason, position."""
    return audit_of(diagnosed_versions(landed))
