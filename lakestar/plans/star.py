"""Consumption layer: dimensions with surrogate keys, and the match and delivery facts.

Dimension functions take the clean tables plus, optionally, the dimension as stored so far,
and return the *complete* dimension (existing rows unchanged, new members appended with
fresh ids).  Facts are plain lookups: joins on natural keys against the dimensions.  The
optimizer broadcasts a dimension when its measured size is under the broadcast threshold and
uses a sort-merge join otherwise, so no dimension is assumed small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakestar.functions import variant as V
from lakestar.operators.keys import extend_dimension

VENUE_ATTRIBUTES = [
    ("state", T.StringType()),
    ("country", T.StringType()),
    ("continent", T.StringType()),
    ("end_names", T.StringType()),
    ("capacity", T.LongType()),
    ("pitch", T.StringType()),
    ("flood_light", T.BooleanType()),
    ("established_date", T.DateType()),
    ("playing_area", T.StringType()),
    ("other_sports", T.StringType()),
    ("curator", T.StringType()),
    ("lattitude", T.DecimalType(10, 6)),
    ("longitude", T.DecimalType(10, 6)),
]

SIDE_MEASURES = [
    "overs_played",
    "bowls_played",
    "extra_bowls_played",
    "extra_runs_scored",
    "fours",
    "sixes",
    "total_score",
    "wicket_lost",
]

FACT_MATCH_COLUMNS = [
    "match_id",
    "date_id",
    "referee_id",
    "first_team_id",
    "second_team_id",
    "match_type_id",
    "venue_id",
    "city",
    "total_overs",
    "balls_per_over",
    *[f"{m}_by_first_team" for m in SIDE_MEASURES],
    *[f"{m}_by_second_team" for m in SIDE_MEASURES],
    "toss_winner_team_id",
    "toss_decision",
    "match_result",
    "winner_team_id",
]

FACT_DELIVERY_COLUMNS = [
    "match_id",
    "team_id",
    "bowler_id",
    "batter_id",
    "non_striker_id",
    "over",
    "runs",
    "extra_runs",
    "extra_type",
    "player_out",
    "player_out_kind",
]


def _complete(existing: DataFrame | None, added: DataFrame, columns: list[str]) -> DataFrame:
    added = added.select(*columns)
    return added if existing is None else existing.select(*columns).unionByName(added)


def short_venue(venue: Column) -> Column:
    """Venue text before its first comma, untrimmed (the whole text when there is none)."""
    return F.substring_index(venue, ",", 1)


# ---------------------------------------------------------------- dimension candidates


def team_names(matches: DataFrame) -> DataFrame:
    """Every non-null first team, second team and winner (one scan, one distinct)."""
    names = matches.select(F.explode(F.array("first_team", "second_team", "winner")).alias("team_name"))
    return names.filter(F.col("team_name").isNotNull()).distinct()


def player_pairs(players: DataFrame, dim_team: DataFrame, strict: bool = True) -> DataFrame:
    """Distinct (team_id, player_name); with ``strict`` a roster of an unknown team ends the job with an error that names it."""
    teams = dim_team.select(F.col("team_name").alias("country"), "team_id")
    unknown = F.raise_error(F.concat(F.lit("no team_id for the players of: "), F.coalesce("country", F.lit("NULL")))).cast("bigint")
    team_id = F.when(F.col("team_id").isNull(), unknown).otherwise(F.col("team_id")) if strict else F.col("team_id")
    pairs = players.select("country", "player_name").distinct().join(teams, "country", "left")
    return pairs.select(team_id.alias("team_id"), "player_name").distinct()


def calendar(dates: DataFrame, date_col: str = "full_date") -> DataFrame:
    """Calendar attributes of each date (Sunday = 0 ... Saturday = 6); other columns kept first."""
    d = F.col(date_col)
    dow = (F.dayofweek(d) - 1).cast("bigint")
    others = [c for c in dates.columns if c != date_col]
    return dates.select(
        *others,
        d.alias("full_date"),
        F.dayofmonth(d).cast("bigint").alias("day_num"),
        F.month(d).cast("bigint").alias("month_num"),
        F.year(d).cast("bigint").alias("year_num"),
        F.quarter(d).cast("bigint").alias("quarter_num"),
        dow.alias("day_of_week"),
        F.dayofmonth(d).cast("bigint").alias("day_of_month"),
        F.dayofyear(d).cast("bigint").alias("day_of_year"),
        F.date_format(d, "E").alias("day_of_week_name"),
        dow.isin(0, 6).alias("is_weekend"),
    )


def venue_pairs(matches: DataFrame) -> DataFrame:
    """(venue_name, city): the city is the greatest city seen with the same full venue text.

    Grouping by the full text first (partial aggregation map-side) makes the fill a plain
    aggregate; a hot ground never has to sit in one window partition.
    """
    per_text = matches.filter(F.col("venue").isNotNull()).groupBy("venue").agg(F.max("city").alias("fill"))
    return per_text.select(
        short_venue(F.col("venue")).alias("venue_name"), F.coalesce("fill", F.lit("NA")).alias("city")
    ).distinct()


def filled_city_lookup(matches: DataFrame) -> DataFrame:
    """Per short venue name, the greatest city seen with it (the fill for missing cities)."""
    return (
        matches.filter(F.col("venue").isNotNull())
        .groupBy(short_venue(F.col("venue")).alias("venue_name"))
        .agg(F.max("city").alias("fill"))
    )


def venue_pairs_filled(matches: DataFrame) -> DataFrame:
    """(venue_name, city) keeping each row's own city and filling only missing ones."""
    seen = (
        matches.filter(F.col("venue").isNotNull())
        .select(short_venue(F.col("venue")).alias("venue_name"), "city")
        .distinct()
    )
    filled = seen.join(filled_city_lookup(matches), "venue_name", "left")
    return filled.select("venue_name", F.coalesce("city", "fill", F.lit("NA")).alias("city")).distinct()


OFFICIAL_ROLES = ["match_referee", "reserve_umpire", "tv_umpire", "first_umpire", "second_umpire"]


def referee_pairs(officials: DataFrame) -> DataFrame:
    stacked = officials.select(
        F.explode(
            F.array(*[F.struct(F.col(r).alias("referee_name"), F.lit(r).alias("referee_type")) for r in OFFICIAL_ROLES])
        ).alias("_o")
    ).select("_o.referee_name", "_o.referee_type")
    return stacked.filter(F.col("referee_name").isNotNull()).distinct()


# ---------------------------------------------------------------- dimensions


def dim_team(matches: DataFrame, existing: DataFrame | None = None, buckets: int = 64) -> DataFrame:
    added = extend_dimension(team_names(matches), existing, ["team_name"], "team_id", buckets)
    return _complete(existing, added, ["team_id", "team_name"])


def dim_player(
    players: DataFrame, teams: DataFrame, existing: DataFrame | None = None, buckets: int = 64, strict: bool = True
) -> DataFrame:
    added = extend_dimension(player_pairs(players, teams, strict), existing, ["team_id", "player_name"], "player_id", buckets)
    return _complete(existing, added, ["player_id", "team_id", "player_name"])


def dim_date(matches: DataFrame, existing: DataFrame | None = None, buckets: int = 64) -> DataFrame:
    dates = matches.select(F.col("event_date").alias("full_date")).filter(F.col("full_date").isNotNull())
    added = calendar(extend_dimension(dates, existing, ["full_date"], "date_id", buckets))
    return added if existing is None else existing.select(*added.columns).unionByName(added)


def dim_match_type(matches: DataFrame, existing: DataFrame | None = None, buckets: int = 64) -> DataFrame:
    types = matches.select("match_type").filter(F.col("match_type").isNotNull())
    added = extend_dimension(types, existing, ["match_type"], "match_type_id", buckets)
    return _complete(existing, added, ["match_type_id", "match_type"])


def _with_venue_attributes(df: DataFrame) -> DataFrame:
    return df.select(
        "venue_id", "venue_name", "city", *[F.lit(None).cast(t).alias(n) for n, t in VENUE_ATTRIBUTES]
    )


def dim_venue(matches: DataFrame, existing: DataFrame | None = None, buckets: int = 64) -> DataFrame:
    added = extend_dimension(venue_pairs(matches), existing, ["venue_name", "city"], "venue_id", buckets)
    out = _with_venue_attributes(added)
    return out if existing is None else existing.select(*out.columns).unionByName(out)


def dim_venue_filled(matches: DataFrame, existing: DataFrame | None = None, buckets: int = 64) -> DataFrame:
    added = extend_dimension(venue_pairs_filled(matches), existing, ["venue_name", "city"], "venue_id", buckets)
    return _complete(existing, added, ["venue_id", "venue_name", "city"])


def dim_referee(officials: DataFrame, existing: DataFrame | None = None, buckets: int = 64) -> DataFrame:
    added = extend_dimension(referee_pairs(officials), existing, ["referee_name", "referee_type"], "referee_id", buckets)
    return _complete(existing, added, ["referee_id", "referee_name", "referee_type"])


def _norm(c: Column) -> Column:
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def venue_enrichment(venues: DataFrame, registry: DataFrame) -> DataFrame:
    """Fill the venue attributes from each ground's current registry entry.

    The registry is reference data of bounded size (one entry per ground), so it is the
    broadcast side; the current entry per normalised (name, city) is chosen before the join.
    """
    from pyspark.sql import Window

    keyed = registry.select(
        _norm(F.col("venue_name")).alias("_vn"),
        _norm(F.col("city")).alias("_vc"),
        "registry_id",
        "updated_at",
        *[c for c, _ in VENUE_ATTRIBUTES if c != "lattitude"],
        F.col("latitude").cast("decimal(10,6)").alias("lattitude"),
    )
    w = Window.partitionBy("_vn", "_vc").orderBy(F.col("updated_at").desc(), F.col("registry_id").desc())
    current = keyed.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
    current = current.select(
        "_vn", "_vc", *[F.col(n).cast(t).alias(n) for n, t in VENUE_ATTRIBUTES]
    )
    base = venues.select("venue_id", "venue_name", "city").withColumn("_vn", _norm(F.col("venue_name"))).withColumn(
        "_vc", _norm(F.col("city"))
    )
    joined = base.join(current, ["_vn", "_vc"], "left")
    return joined.select("venue_id", "venue_name", "city", *[n for n, _ in VENUE_ATTRIBUTES])


# ---------------------------------------------------------------- summaries and facts


def innings_summary(deliveries: DataFrame) -> DataFrame:
    """Per (match, batting team) over the flattened delivery rows, as the flattened table counts."""
    return deliveries.groupBy("match_type_number", "team_name").agg(
        F.max("over").cast("bigint").alias("over_played"),
        F.count(F.lit(1)).alias("total_bowls"),
        F.sum(F.col("runs").try_cast("bigint")).alias("runs"),
        F.sum(F.col("extras").try_cast("bigint")).alias("extras"),
        F.sum("extra_runs").cast("bigint").alias("extra_runs"),
        F.sum(F.col("total").try_cast("bigint")).alias("total"),
        F.count("player_out_kind").alias("wickets"),
    )


def _team_id(dim_team: DataFrame, name_col: str, id_col: str) -> DataFrame:
    return dim_team.select(F.col("team_name").alias(name_col), F.col("team_id").alias(id_col))


def _side(summary: DataFrame, team_col: str, side: str) -> DataFrame:
    return summary.select(
        F.col("match_type_number"),
        F.col("team_name").alias(team_col),
        F.col("over_played").alias(f"overs_played_by_{side}_team"),
        F.col("total_bowls").alias(f"bowls_played_by_{side}_team"),
        F.col("extra_runs").alias(f"extra_runs_scored_by_{side}_team"),
        F.col("total").alias(f"total_score_by_{side}_team"),
        F.col("wickets").alias(f"wicket_lost_by_{side}_team"),
    )


def fact_match(
    matches: DataFrame,
    dim_team_df: DataFrame,
    dim_date_df: DataFrame,
    dim_match_type_df: DataFrame,
    venue_lookup: DataFrame,
    summary: DataFrame,
    venue_city: Column | None = None,
    extra: DataFrame | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per clean match: dimension keys and five innings measures per side.

    ``venue_lookup`` has ``venue_name``, ``city`` and ``venue_id``; the match's key into it is
    its short venue name and ``venue_city`` (its own city unless a fill is given).  ``extra``,
    when given, holds per-document ``referee_id`` and the fours / sixes / extra-ball measures
    keyed by ``stg_file_name``, ``stg_file_row_number``; otherwise those columns are NULL.
    ``keep`` names columns of ``matches`` to return as well.
    """
    m = matches.select(
        "*",
        short_venue(F.col("venue")).alias("_venue_name"),
        (venue_city if venue_city is not None else F.col("city")).alias("_venue_city"),
    )
    m = m.join(dim_date_df.select(F.col("full_date").alias("event_date"), "date_id"), "event_date", "left")
    m = m.join(dim_match_type_df.select("match_type", "match_type_id"), "match_type", "left")
    for role in ("first_team", "second_team", "toss_winner", "winner"):
        id_col = f"{role}_team_id" if role in ("toss_winner", "winner") else f"{role}_id"
        m = m.join(_team_id(dim_team_df, role, id_col), role, "left")
    venues = venue_lookup.select(
        F.col("venue_name").alias("_venue_name"), F.col("city").alias("_venue_city"), "venue_id",
        F.col("city").alias("_dim_city"),
    )
    m = m.join(venues, ["_venue_name", "_venue_city"], "left")
    m = m.join(_side(summary, "first_team", "first"), ["match_type_number", "first_team"], "left")
    m = m.join(_side(summary, "second_team", "second"), ["match_type_number", "second_team"], "left")
    if extra is not None:
        m = m.join(extra, ["stg_file_name", "stg_file_row_number"], "left")
    measures = {}
    for side in ("first", "second"):
        for name in SIDE_MEASURES:
            col = f"{name}_by_{side}_team"
            if name in ("fours", "sixes", "extra_bowls_played"):
                measures[col] = F.zeroifnull(F.col(col)) if extra is not None else F.lit(None).cast("bigint")
            else:
                measures[col] = F.zeroifnull(F.col(col)).cast("bigint")
    referee = F.col("referee_id") if extra is not None else F.lit(None).cast("bigint")
    return m.select(
        F.col("match_type_number").alias("match_id"),
        "date_id",
        referee.cast("bigint").alias("referee_id"),
        "first_team_id",
        "second_team_id",
        "match_type_id",
        "venue_id",
        F.col("_dim_city").alias("city"),
        F.col("overs").try_cast("bigint").alias("total_overs"),
        F.lit(6).cast("bigint").alias("balls_per_over"),
        *[measures[f"{n}_by_first_team"].cast("bigint").alias(f"{n}_by_first_team") for n in SIDE_MEASURES],
        *[measures[f"{n}_by_second_team"].cast("bigint").alias(f"{n}_by_second_team") for n in SIDE_MEASURES],
        "toss_winner_team_id",
        "toss_decision",
        "match_result",
        "winner_team_id",
        *keep,
    )


def _delivery_measures(deliveries: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    d = deliveries.select(
        *keep,
        F.col("match_type_number").alias("match_id"),
        "team_name",
        "bowler",
        "batter",
        "non_striker",
        "over",
        F.col("runs").try_cast("bigint").alias("runs"),
        F.coalesce("extra_runs", F.lit(0)).cast("bigint").alias("extra_runs"),
        F.coalesce("extra_type", F.lit("None")).alias("extra_type"),
        F.coalesce("player_out", F.lit("None")).alias("player_out"),
        F.coalesce("player_out_kind", F.lit("None")).alias("player_out_kind"),
    )
    return d


def _with_players(d: DataFrame, players: DataFrame, member: Column, **roles: Column) -> DataFrame:
    """``d`` with the player id of each role; a role that fits several players repeats the row.

    ``member`` is what identifies a player in ``players``, the roles say what it is on a delivery.  The few
    players of a match are looked up once for all roles and brought to its deliveries together, so
    these move at most once, by match, and a name in very many matches meets one row of each.
    """
    named = d.select("match_id", F.explode(F.array_distinct(F.array(*roles.values()))).alias("_member")).distinct()
    ids = players.groupBy(member.alias("_member")).agg(F.collect_list("player_id").alias("_ids"))
    found = named.join(ids, "_member").groupBy("match_id").agg(F.map_from_entries(F.collect_list(F.struct("_member", "_ids"))).alias("_players"))
    found = found.withColumnRenamed("match_id", "_match")
    out = d.join(found, d["match_id"].eqNullSafe(found["_match"]))
    for role, value in roles.items():
        out = out.select("*", F.explode(F.try_element_at("_players", value)).alias(f"{role}_id"))
    return out


def fact_delivery(deliveries: DataFrame, dim_team_df: DataFrame, dim_player_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every clean delivery row with team and player keys; players matched by name alone.

    ``keep`` names columns of ``deliveries`` to return as well.
    """
    d = _delivery_measures(deliveries, keep)
    d = d.join(_team_id(dim_team_df, "team_name", "team_id"), "team_name", "inner")
    roles = {role: F.struct(F.col(role).alias("name")) for role in ("bowler", "batter", "non_striker")}
    return _with_players(d, dim_player_df, F.struct(F.col("player_name").alias("name")), **roles).select(*FACT_DELIVERY_COLUMNS, *keep)


def fact_delivery_by_team(
    deliveries: DataFrame, matches: DataFrame, dim_team_df: DataFrame, dim_player_df: DataFrame
) -> DataFrame:
    """As ``fact_delivery`` but batters are looked up in the batting team, bowlers in the other."""
    d = _delivery_measures(deliveries)
    sides = matches.select(F.col("match_type_number").alias("match_id"), "first_team", "second_team")
    d = d.join(sides, "match_id", "left")
    opponent = (
        F.when(F.col("team_name") == F.col("first_team"), F.col("second_team"))
        .when(F.col("team_name") == F.col("second_team"), F.col("first_team"))
    )
    d = d.withColumn("_opponent", opponent)
    d = d.join(_team_id(dim_team_df, "team_name", "team_id"), "team_name", "inner")
    d = d.join(_team_id(dim_team_df, "_opponent", "_opponent_id"), "_opponent", "inner")
    player = lambda team, name: F.struct(F.col(team).alias("team"), F.col(name).alias("name"))
    roles = {"bowler": player("_opponent_id", "bowler"), "batter": player("team_id", "batter"), "non_striker": player("team_id", "non_striker")}
    return _with_players(d, dim_player_df, player("team_id", "player_name"), **roles).select(*FACT_DELIVERY_COLUMNS)
