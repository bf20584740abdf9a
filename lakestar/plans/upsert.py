"""Dimension merges across runs: existing ids never change, new members get fresh ids."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.pipeline import CricketPipeline
from lakestar.session import warehouse_root

# The natural key of each dimension rendered as text, parts joined by ' | '.
MEMBER_TEXT = {
    "team": ("dim_team", "team_id", lambda t: F.col("team_name")),
    "player": ("dim_player", "player_id", None),
    "date": ("dim_date", "date_id", lambda t: F.date_format("full_date", "yyyy-MM-dd")),
    "match_type": ("dim_match_type", "match_type_id", lambda t: F.col("match_type")),
    "venue": ("dim_venue", "venue_id", lambda t: F.concat_ws(" | ", F.col("venue_name"), F.col("city"))),
}


def _members(p: CricketPipeline) -> dict[str, DataFrame]:
    teams = p.dim_team()
    out = {}
    for dim, (method, id_col, text) in MEMBER_TEXT.items():
        df = getattr(p, method)()
        if dim == "player":
            names = teams.select(F.col("team_id").alias("_tid"), F.col("team_name").alias("_tname"))
            df = df.join(names, df["team_id"] == names["_tid"], "left")
            member = F.concat(F.coalesce(F.col("_tname"), F.lit("")), F.lit(" | "), F.col("player_name"))
        else:
            member = text(df)
        out[dim] = df.select(F.lit(dim).alias("dimension"), member.alias("member"), F.col(id_col).alias("member_id"))
    return out


def dimension_runs(spark: SparkSession, source_dir: str, cutoff: str, run_id: str) -> DataFrame:
    """Run 1 over landings before ``cutoff``, run 2 over everything, into one fresh warehouse.

    Returns every member after run 2 with the run that first produced it and its id.
    """
    root = f"{warehouse_root(spark)}/dimension-runs-{run_id}"
    first = CricketPipeline(spark, source_dir, warehouse_root=root, landed_before=cutoff)
    run1_max = {
        dim: df.agg(F.max("member_id")).first()[0] or 0 for dim, df in _members(first).items()
    }
    second = CricketPipeline(spark, source_dir, warehouse_root=root)
    parts = []
    for dim, df in _members(second).items():
        first_run = F.when(F.col("member_id") <= F.lit(run1_max[dim]), F.lit(1)).otherwise(F.lit(2)).cast("bigint")
        parts.append(df.select("dimension", "member", first_run.alias("first_run"), "member_id"))
    return reduce(DataFrame.unionByName, parts)
