"""Flattening nested VARIANT values into rows.

All of these are ``Generate`` nodes over JVM expressions: they run inside the scan's stage
with no shuffle, so flattening a document never moves it across the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestar.functions import variant as V

ENTRY_TYPE = "struct<pos:bigint,key:string,value:variant>"


def entries(value: Column) -> Column:
    """Entries of a container as ``array<struct<pos, key, value>>``.

    Objects give one entry per member (``key`` set, ``pos`` NULL, members in name order);
    arrays one per element (``pos`` its 0-based index, ``key`` NULL).  Scalars, JSON null and
    missing values give NULL.
    """
    members = F.transform(
        F.map_entries(V.obj(value)),
        lambda e: F.struct(
            F.lit(None).cast("bigint").alias("pos"), e["key"].alias("key"), e["value"].alias("value")
        ),
    )
    elements = F.transform(
        V.array(value),
        lambda x, i: F.struct(i.cast("bigint").alias("pos"), F.lit(None).cast("string").alias("key"), x.alias("value")),
    )
    return F.coalesce(members, elements)


def explode_entries(df: DataFrame, value: Column, keep: list[str], outer: bool = True) -> DataFrame:
    """One row per entry of ``value``; with ``outer`` a row of NULLs where there is none."""
    gen = F.explode_outer if outer else F.explode
    exploded = df.select(*keep, gen(entries(value)).alias("_e"))
    return exploded.select(*keep, "_e.pos", "_e.key", "_e.value")


def root_path_column(path: str) -> tuple[str, str]:
    """Split ``$.info.officials`` into the root column ``info`` and the rest ``$.officials``."""
    if not path.startswith("$."):
        raise ValueError(f"path must start with '$.': {path!r}")
    parts = path[2:].split(".")
    rest = "$" + "".join(f"['{p}']" for p in parts[1:])
    return parts[0], rest
