"""License notices in documents, found by voting on diagonals.

A notice that was copied into a document shares its word k-grams with the template, and all of
them lie on one diagonal: the distance between place in the document and place in the template
stays the same.  So every k-gram of every document is joined to the template places with the
same hash, and matches are counted per diagonal.  An added or missing word shifts the rest of a
notice to a diagonal nearby, so neighbouring diagonals are merged before a span is judged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakestar.llm.common import identified, let, same_document
from lakestar.llm.license_templates import TEMPLATES

#: Separators of words, before letters are put in lower case.
NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Phrases that name a license by themselves, and its label.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
GRAM = 4


def license_words(text: Column) -> Column:
    return F.transform(F.array_remove(F.split(text, NOT_WORD), ""), F.lower)


def _grams(words: Column) -> Column:
    """Hashes of all runs of ``GRAM`` words, in order."""
    some = F.size(words) >= GRAM
    return F.when(some, F.transform(F.sequence(F.lit(1), F.size(words) - (GRAM - 1)), lambda i: F.xxhash64(F.slice(words, i, GRAM))))


def template_places(spark: SparkSession, templates: dict[str, str]) -> DataFrame:
    """(label, template_grams, hash, place): one row for each k-gram of each template."""
    texts = spark.createDataFrame(list(templates.items()), "label string, text string")
    grams = texts.select("label", let(license_words(F.col("text")), _grams).alias("grams"))
    return grams.select("label", F.size("grams").alias("template_grams"), F.posexplode("grams").alias("place", "hash"))


def _places(words: Column, joined: Column, phrase: str, label: str) -> Column:
    parts = phrase.split()
    here = lambda i: F.slice(words, i + 1, len(parts)) == F.array(*[F.lit(w) for w in parts])
    at = F.filter(F.sequence(F.lit(0), F.size(words) - len(parts)), here)
    marked = F.transform(at, lambda i: F.struct(F.lit(label).alias("label"), i.alias("at")))
    return F.when(F.contains(joined, F.lit(f" {phrase} ")), marked).otherwise(F.array().cast("array<struct<label:string,at:int>>"))


def _phrase_places(words: Column) -> Column:
    """(label, first word) of every place where the words of a phrase stand together."""
    joined = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
    return let(joined, lambda j: F.concat(*[_places(words, j, phrase, label) for phrase, label in PHRASES.items()]))


def matched_spans(grams: DataFrame, places: DataFrame, shift: int = 3, least_share: float = 0.5) -> DataFrame:
    """Verified spans (doc_id, text_key, label, start, end, share).

    ``grams`` has (doc_id, text_key, at, hash) for every k-gram; ``places`` is small and fixed, so it
    is sent to every task.  Diagonals at most ``shift`` apart are merged; a span counts if it holds
    ``least_share`` of its template's k-grams and is no longer than that leaves room for.
    """
    document = ["doc_id", "text_key"]
    voted = (
        grams.join(F.broadcast(places), "hash")
        .withColumn("diagonal", F.col("at") - F.col("place"))
        .groupBy(*document, "label", "template_grams", "diagonal")
        .agg(F.min("at").alias("start"), F.max("at").alias("end"), F.count_distinct("at").alias("votes"))
    )
    order = Window.partitionBy(*document, "label").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > shift, F.lit(True))
    merged = (
        voted.withColumn("apart", apart)
        .withColumn("group", F.count_if("apart").over(order))
        .groupBy(*document, "label", "template_grams", "group")
        .agg(F.min("start").alias("start"), (F.max("end") + GRAM).alias("end"), F.sum("votes").alias("votes"))
    )
    share = F.least(F.lit(1.0), F.col("votes") / F.col("template_grams"))
    room = (F.col("template_grams") + GRAM - 1) * 1.5 + shift
    kept = merged.withColumn("share", share).filter((F.col("share") >= least_share) & (F.col("end") - F.col("start") <= room))
    return kept.select(*document, "label", "start", "end", "share")


def scan_licenses(docs: DataFrame, templates: dict[str, str] | None = None) -> DataFrame:
    """License phrases and license notices in every text.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``; ``n_base`` places where a phrase
    of ``PHRASES`` stands, the smallest and largest as ``first_word`` and ``last_word`` (counted
    from 0, NULL without one) and their ``base_labels``; ``labels``, those with the labels of the
    templates found; ``score``, the largest share of a template's k-grams in one span, 0
    without; and ``notices``, the spans themselves.  Labels are distinct, sorted and joined by
    commas.  A NULL text has no words.  Repeated rows get equal results.
    """
    templates = TEMPLATES if templates is None else templates
    texts = identified(docs)
    places = template_places(docs.sparkSession, templates)
    grams = texts.select("doc_id", "text_key", F.posexplode(let(license_words(F.col("text")), _grams)).alias("at", "hash"))
    notices = (
        matched_spans(grams, places)
        .groupBy("doc_id", "text_key")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end", "label", "share"))).alias("notices"))
    )
    found = lambda w: F.struct(F.size(w).cast("long").alias("n_words"), _phrase_places(w).alias("phrases"))
    rows = texts.select("doc_id", "text_key", let(license_words(F.col("text")), found).alias("x")).select("doc_id", "text_key", "x.*")
    base = F.array_distinct(F.transform("phrases", lambda p: p["label"]))
    at = F.transform("phrases", lambda p: p["at"].cast("long"))
    return rows.join(notices, same_document(rows, notices), "left").select(
        rows["doc_id"],
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(at).alias("first_word"),
        F.array_max(at).alias("last_word"),
        F.array_join(F.sort_array(base), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union(base, F.coalesce(F.col("notices.label"), F.array().cast("array<string>")))), ",").alias("labels"),
        F.coalesce(F.array_max("notices.share"), F.lit(0.0)).alias("score"),
        "notices",
    )
