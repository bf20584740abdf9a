"""Mix sources to target weights by weighted sampling without replacement.

Each source has a share of the mix.  A source whose share exceeds its size is taken in complete
epochs first; only what is left of the share selects documents.  That selection follows
Efraimidis and Spirakis: every document draws an exponential key divided by its quality weight,
and documents are taken by ascending key until the budget of words is spent.

A source may hold a third of the corpus, so no task puts all of it in order: documents are sorted
in ranges of about equal size, and running totals are carried from range to range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestar.llm.common import SPACE, stored, words_of

#: No source is taken more than this many times over.
MOST_EPOCHS = 3


def prose_weight(text: Column) -> Column:
    """Quality weight of a text: 1 for plain prose, down to 0.1 as symbols crowd the words."""
    words, symbols = F.size(words_of(text)), F.regexp_count(text, F.lit("[#*$%&|<>]"))
    return F.greatest(F.lit(0.1), 1 - 2.0 * symbols / F.greatest(words, F.lit(1)))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """(source_key, source_size, target) from (source_key, size).

    Sources in order of their key weigh ``weights`` in turn and share the total size by weight.
    A target stops at ``MOST_EPOCHS`` times its source's size, and the excess is shared again
    among the others until none is above.
    """
    totals = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    ranked = stored(totals.orderBy("source_key").withColumns({"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()}), "sources")
    parts = ranked.groupBy("part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    offsets = parts.withColumn("before", F.sum("n").over(Window.orderBy("part")) - F.col("n")).drop("n")
    turn = (F.col("place") - F.col("first") + F.col("before")) % len(weights)
    weighed = ranked.join(offsets, "part").withColumn("weight", F.get(F.array(*[F.lit(w) for w in weights]), turn.cast("int")))
    most = F.col("source_size") * MOST_EPOCHS
    level, capped = 0.0, -1
    while True:
        above = F.col("weight") * level > most
        now = weighed.agg(
            F.sum("source_size").alias("total"), F.sum(F.when(above, most)).alias("held"), F.sum(F.when(~above, F.col("weight"))).alias("free"), F.count_if(above).alias("capped")
        ).first()
        if now["capped"] == capped or not now["free"]:
            break
        level, capped = (now["total"] - (now["held"] or 0)) / now["free"], now["capped"]
    return weighed.select("source_key", "source_size", F.least(F.col("weight") * F.lit(level), most.cast("double")).alias("target"))


def in_ranges(keyed: DataFrame) -> DataFrame:
    """``keyed`` with the number of its ``range``: stretches of about equal size in order of source, key and document."""
    in_order = keyed.orderBy("source_key", "key", "doc_id", "text_key")
    return stored(in_order.withColumn("range", F.spark_partition_id()), "ranges")


def mix(docs: DataFrame, seed: int = 1, weight=prose_weight) -> DataFrame:
    """How many words the mix takes of every document.

    Returns one row per row of ``docs``: ``doc_id``, ``text_key`` (a hash of the text), ``size``
    in words, ``source_size``, ``target`` (both of its source) and ``taken``: the size times the
    complete epochs, plus the part that the last, fractional epoch takes.  The document at the
    cut gives only as many words as are missing, so a source's total is its target rounded down.

    A NULL text has no words and NULL sources form one source, the last.  The draw depends on
    ``seed``, ``doc_id`` and the text alone: reruns agree, and repeated rows are interchangeable.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = stored(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.xxhash64(text).alias("text_key"),
            F.coalesce(F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1")).alias("source_key"),
            F.size(words_of(text)).cast("long").alias("size"),
            weight(text).alias("quality"),
        ),
        "sizes",
    )
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text_key"), 11) + 0.5) / float(1 << 53)
    keyed = (
        rows.join(source_targets(rows), "source_key")
        .withColumn("key", -F.log(draw) / F.col("quality"))
        .withColumn("epochs", F.when(F.col("source_size") > 0, F.least(F.floor(F.col("target") / F.col("source_size")), F.lit(MOST_EPOCHS))).otherwise(0))
        .withColumn("budget", F.floor(F.col("target") - F.col("epochs") * F.col("source_size")))
    )
    ranged = in_ranges(keyed)
    ranges = ranged.groupBy("source_key", "range").agg(F.sum("size").alias("held"))
    offsets = ranges.select("source_key", "range", (F.sum("held").over(Window.partitionBy("source_key").orderBy("range")) - F.col("held")).alias("before"))
    order = Window.partitionBy("source_key", "range").orderBy("key", "doc_id", "text_key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.col("before") + F.sum("size").over(order) - F.col("size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.col("budget") - start))
    return ranged.join(offsets, ["source_key", "range"]).select(
        "doc_id", "text_key", "size", "source_size", "target", (F.col("epochs") * F.col("size") + part).cast("long").alias("taken")
    )


def mixed_documents(docs: DataFrame, seed: int = 1) -> DataFrame:
    """The mix itself: the columns of ``docs``, one row for each time a document is taken.

    The last row of the document at a source's cut holds only the words that are taken.
    Documents of which nothing is taken, and texts without words, are left out.  Repeated rows
    count as one document that may be taken as often as all of them together.
    """
    taken = mix(docs, seed).groupBy("doc_id", "text_key").agg(F.max("size").alias("_size"), F.sum("taken").alias("_taken")).filter("_taken > 0")
    named = taken.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "_size", "_taken").hint("shuffle_hash")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    full = docs.select(F.struct("*").alias("_row"), F.col("doc_id").cast("long").alias("_doc"), F.xxhash64(text).alias("_text"))
    joined = full.join(named, F.col("_doc").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_key"))).dropDuplicates(["_doc", "_text"])
    copies = joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.ceil(F.col("_taken") / F.col("_size")).cast("int"))))
    words = F.least(F.col("_size"), F.col("_taken") - (F.col("_copy") - 1) * F.col("_size")).cast("int")
    body = F.regexp_replace(F.col("_row.text"), "^" + SPACE, "")
    rest = F.element_at(F.split(body, SPACE, words + 1), -1)
    cut = F.when(words < F.col("_size"), F.rtrim(F.left(body, F.length(body) - F.length(rest)))).otherwise(F.col("_row.text"))
    return copies.select(*[cut.alias(c) if c == "text" else F.col(f"_row.`{c}`").alias(c) for c in docs.columns])
