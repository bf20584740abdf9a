"""Duplicate match numbers: report them, apply a curator's corrections, list stale corrections.

Corrections are keyed by document (file name and 1-based position in the file) *and* by the
number the document carried when the fix was entered, so a fix only touches the document it
was written for.  Repairs are applied to the raw documents; the clean tables are re-derived
from the repaired raw table, so other matches on the same date are never touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.functions import variant as V
from lakestar.plans.clean import DOC_ID, clean_matches, match_type_number
from lakestar.sources.landed import RAW_COLUMNS

ACTIONS = ("drop", "renumber")


def _trim(c):
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def normalized_corrections(corrections: DataFrame) -> DataFrame:
    """Corrections with a normalised action and the reason, if any, that makes one unusable."""
    action = F.lower(_trim(F.col("action")))
    unusable = (
        F.when(~action.isin(*ACTIONS) | action.isNull(), F.lit("unknown_action"))
        .when((action == "renumber") & F.col("new_match_type_number").isNull(), F.lit("missing_value"))
    )
    return corrections.select(
        "correction_id",
        F.col("file_name").alias("stg_file_name"),
        F.col("file_row_number").cast("bigint").alias("stg_file_row_number"),
        F.col("match_type_number").cast("bigint").alias("expected_number"),
        action.alias("action"),
        F.col("new_match_type_number").cast("bigint").alias("new_match_type_number"),
        "entered_at",
        unusable.alias("unusable"),
    )


def _document_numbers(raw: DataFrame) -> DataFrame:
    return raw.select(*DOC_ID, match_type_number().alias("current_number"))


def applicable_corrections(raw: DataFrame, corrections: DataFrame) -> DataFrame:
    """Per document: whether it is dropped and the number it is renumbered to.

    The fix list is small next to the raw table; the join lets the optimizer broadcast it
    when its measured size allows and fall back to a sort-merge join when it does not.
    """
    usable = normalized_corrections(corrections).filter(F.col("unusable").isNull())
    matched = usable.join(_document_numbers(raw), DOC_ID, "inner").filter(
        F.col("current_number") == F.col("expected_number")
    )
    renumber = F.col("action") == "renumber"
    return matched.groupBy(*DOC_ID).agg(
        F.max(F.col("action") == "drop").alias("dropped"),
        F.max_by(
            F.when(renumber, F.col("new_match_type_number")),
            F.when(renumber, F.struct("entered_at", "correction_id")),
        ).alias("new_match_type_number"),
    )


def repair_matches(raw: DataFrame, corrections: DataFrame) -> DataFrame:
    """The raw table with applying drops removed and applying renumbers written into ``info``.

    The applying fixes are one small row per touched document; adaptive execution picks the join
    from their measured size.
    """
    fixes = applicable_corrections(raw, corrections)
    joined = raw.join(fixes, DOC_ID, "left")
    kept = joined.filter(~F.coalesce(F.col("dropped"), F.lit(False)))
    new_number = F.col("new_match_type_number")
    info = F.when(new_number.isNotNull(), V.set_member("info", "match_type_number", new_number)).otherwise(F.col("info"))
    return kept.withColumn("info", info).select(*RAW_COLUMNS)


def stale_corrections(raw: DataFrame, corrections: DataFrame) -> DataFrame:
    """Corrections that repair ignores, with the first reason that applies."""
    norm = normalized_corrections(corrections)
    docs = _document_numbers(raw).join(norm.select(*DOC_ID).distinct(), DOC_ID, "left_semi")
    found = norm.join(docs.withColumn("_found", F.lit(True)), DOC_ID, "left")
    reason = F.coalesce(
        F.col("unusable"),
        F.when(F.col("_found").isNull(), F.lit("no_document")),
        F.when(~F.col("current_number").eqNullSafe(F.col("expected_number")), F.lit("number_changed")),
    )
    return found.select("correction_id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def duplicate_matches(raw: DataFrame) -> DataFrame:
    """Every document whose match number is also held by another document, for curation."""
    clean = clean_matches(raw).select("match_type_number", "event_name", "event_date", *DOC_ID)
    numbered = clean.filter(F.col("match_type_number").isNotNull())
    copies = numbered.groupBy("match_type_number").agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)
    return (
        numbered.join(copies, "match_type_number")
        .select("match_type_number", "event_name", "event_date", *DOC_ID, "copies")
        .orderBy("match_type_number", "stg_file_name", "stg_file_row_number")
    )
