"""Surrogate keys for dimensions, assigned without a single-task global sort.

A global ``row_number()`` runs in one task.  Instead members are hashed into buckets,
numbered within their bucket, and offset by the cumulative size of the buckets before them.
The bucket table has exactly ``buckets`` rows, so broadcasting it is safe at any data size.
Ids depend only on the member set, never on partitioning or task order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket(keys: list[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets))


def assign_ids(members: DataFrame, keys: list[str], id_col: str, start: int = 0, buckets: int = 64) -> DataFrame:
    """Give each (distinct) member an id in ``start + 1 .. start + n``."""
    b = members.withColumn("_bucket", _bucket(keys, buckets))
    within = Window.partitionBy("_bucket").orderBy(*[F.col(k).asc_nulls_first() for k in keys])
    numbered = b.withColumn("_rn", F.row_number().over(within))
    sizes = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_bucket",
        (F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    with_id = numbered.join(F.broadcast(offsets), "_bucket")
    ident = (F.lit(start) + F.col("_offset") + F.col("_rn")).cast("bigint").alias(id_col)
    return with_id.select(ident, *[c for c in members.columns])


def null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def new_members(candidates: DataFrame, existing: DataFrame | None, keys: list[str]) -> DataFrame:
    """Distinct candidate keys not yet in ``existing`` (keys compared null-safely)."""
    distinct = candidates.select(*keys).distinct()
    if existing is None:
        return distinct
    return distinct.join(existing.select(*keys), null_safe_on(distinct, existing, keys), "left_anti")


def extend_dimension(
    candidates: DataFrame, existing: DataFrame | None, keys: list[str], id_col: str, buckets: int = 64
) -> DataFrame:
    """Rows to append to a dimension: new members with ids above every existing id.

    Existing members keep their ids; a rerun over the same candidates appends nothing.
    """
    start = 0
    if existing is not None:
        start = existing.agg(F.max(id_col)).first()[0] or 0
    return assign_ids(new_members(candidates, existing, keys), keys, id_col, start=start, buckets=buckets)
