"""Declared constraints, checked as DataFrames of violations.

Parquet tables do not enforce ``NOT NULL``, keys or widths, so each check returns the
offending values.  Checks are single aggregations (no collect to the driver); the only
blocking check, :func:`require_not_null`, is folded into the write itself so a table is read
once: a NULL in a required column makes the writing task raise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """``(table_name, column_name, nulls)`` for each column, zero counts included, in one pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in columns])).alias("_c")
    )
    return stacked.select(F.lit(table).alias("table_name"), "_c.column_name", F.col("_c.nulls").cast("bigint").alias("nulls"))


def require_not_null(df: DataFrame, columns: list[str], table: str) -> DataFrame:
    """Same rows, but evaluating a NULL in any of ``columns`` raises (fails the write)."""
    guarded = {
        c: F.when(F.col(c).isNull(), F.raise_error(F.lit(f"{table}.{c} is declared not null but holds NULL"))).otherwise(
            F.col(c)
        )
        for c in columns
    }
    return df.withColumns(guarded)


def _key_values(df: DataFrame, name: str, column: str) -> DataFrame:
    """(name, value): the values of ``column`` as text."""
    return df.select(F.lit(name).alias("name"), F.col(column).cast("string").alias("value"))


def primary_key_violations(keys: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """(table_name, key_value, rows) for key values held by more than one row, or NULL.

    ``keys`` gives each table and its key column.  Values of all tables are counted together, once
    where they are read and once after a single shuffle.
    """
    values = reduce(DataFrame.unionAll, [_key_values(df, name, column) for name, (df, column) in keys.items()])
    counted = values.groupBy("name", "value").agg(F.count("*").alias("rows"))
    bad = counted.filter((F.col("rows") > 1) | F.col("value").isNull())
    return bad.select(F.col("name").alias("table_name"), F.coalesce("value", F.lit("NULL")).alias("key_value"), "rows")


def foreign_key_orphans(keys: dict[str, tuple[DataFrame, str, DataFrame, str]]) -> DataFrame:
    """(constraint_name, value, rows): non-null child values with no equal parent key.

    ``keys`` gives each constraint's child, its column, the parent and its key.  A value's child rows and
    its parent meet in one aggregation, so no table is joined.
    """
    sides = []
    for name, (child, column, parent, key) in keys.items():
        sides += [_key_values(child, name, column).withColumn("n", F.lit(1)), _key_values(parent, name, key).withColumn("n", F.lit(None).cast("int"))]
    values = reduce(DataFrame.unionAll, sides).filter(F.col("value").isNotNull())
    met = values.groupBy(F.col("name").alias("constraint_name"), "value").agg(F.count("n").alias("rows"), F.count("*").alias("all"))
    return met.filter(F.col("rows") == F.col("all")).select("constraint_name", "value", "rows")


def width_violations(
    df: DataFrame, table: str, id_col: str, rules: list[tuple[str, Column]], value_col=None
) -> DataFrame:
    """Rows breaking a rule, as ``(table_name, column_name, <id>, value, rows)``.

    ``rules`` pairs a column name with a predicate that is true for a *bad* value.  All rules
    are evaluated in one scan: each row yields an array of its violations, which is exploded
    and counted.
    """
    hits = F.array_compact(
        F.array(
            *[
                F.when(F.coalesce(bad, F.lit(False)), F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(c).cast("string"), F.lit("NULL")).alias("value")))
                for c, bad in rules
            ]
        )
    )
    exploded = df.select(F.col(id_col).alias("match_id"), F.explode(hits).alias("_h"))
    return exploded.groupBy(F.lit(table).alias("table_name"), F.col("_h.column_name").alias("column_name"), "match_id", F.col("_h.value").alias("value")).agg(
        F.count(F.lit(1)).alias("rows")
    )
