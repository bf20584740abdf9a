"""Clean layer: flat tables derived from the (repaired) raw match documents.

Every function here is a narrow projection or a chain of ``Generate`` nodes over the raw
rows; none shuffles.  Document values stay VARIANT until the final projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestar.functions import variant as V
from lakestar.sources.landed import LINEAGE

DOC_ID = ["stg_file_name", "stg_file_row_number"]


def iso_date(col: Column | str, path: str) -> Column:
    """A ``YYYY-MM-DD`` text at ``path`` as a date; NULL when missing, malformed or impossible."""
    s = V.get(col, path, "string")
    return F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), V.get(col, path, "date"))


def match_type_number(info: Column | str = "info") -> Column:
    return V.whole_number(info, "$.match_type_number")


def clean_matches(raw: DataFrame, **more: Column) -> DataFrame:
    """One row per document with the match attributes the star schema is built from.

    * ``match_stage``: the event's match number, else its stage, else ``'NA'``.
    * ``match_result``: ``'Result declared'`` when ``outcome.winner`` is a string, else
      ``'Tie'`` / ``'No result'`` for those results, else the result as written.
    * ``winner``: the winner or ``'NA'``; ``toss_decision`` in initial capitals.
    * Text values ``''``, ``'null'`` and backslash-n count as missing.

    ``more`` names further columns, computed from the raw row.
    """
    info = F.col("info")
    event_date = iso_date(info, "$.dates[0]")
    winner = F.when(V.is_string(info, "$.outcome.winner"), V.text(info, "$.outcome.winner"))
    result = V.text(info, "$.outcome.result")
    match_result = (
        F.when(winner.isNotNull(), F.lit("Result declared"))
        .when(result == "tie", F.lit("Tie"))
        .when(result == "no result", F.lit("No result"))
        .otherwise(result)
    )
    dated = raw.select(
        match_type_number(info).alias("match_type_number"),
        V.text(info, "$.event.name").alias("event_name"),
        F.coalesce(V.text(info, "$.event.match_number"), V.text(info, "$.event.stage"), F.lit("NA")).alias("match_stage"),
        event_date.alias("event_date"),
        V.text(info, "$.match_type").alias("match_type"),
        V.text(info, "$.season").alias("season"),
        V.text(info, "$.team_type").alias("team_type"),
        V.text(info, "$.overs").alias("overs"),
        V.text(info, "$.city").alias("city"),
        V.text(info, "$.venue").alias("venue"),
        V.text(info, "$.gender").alias("gender"),
        V.text(info, "$.teams[0]").alias("first_team"),
        V.text(info, "$.teams[1]").alias("second_team"),
        match_result.alias("match_result"),
        F.coalesce(winner, F.lit("NA")).alias("winner"),
        V.text(info, "$.toss.winner").alias("toss_winner"),
        F.initcap(V.text(info, "$.toss.decision")).alias("toss_decision"),
        *LINEAGE,
        *[c.alias(name) for name, c in more.items()],
    )
    return dated.select(
        "match_type_number",
        "event_name",
        "match_stage",
        "event_date",
        F.year("event_date").cast("bigint").alias("event_year"),
        F.month("event_date").cast("bigint").alias("event_month"),
        F.dayofmonth("event_date").cast("bigint").alias("event_day"),
        "match_type",
        "season",
        "team_type",
        "overs",
        "city",
        "venue",
        "gender",
        "first_team",
        "second_team",
        "match_result",
        "winner",
        "toss_winner",
        "toss_decision",
        *LINEAGE,
        *more,
    )


def clean_players(raw: DataFrame) -> DataFrame:
    """One row per listed player per team per match (``country`` is the team's member name)."""
    teams = raw.select(
        match_type_number().alias("match_type_number"),
        *LINEAGE,
        F.explode(V.obj("info", "$.players")).alias("country", "_names"),
    )
    players = teams.select(
        "match_type_number", "country", *LINEAGE, F.explode(V.array("_names")).alias("_name")
    )
    return players.select(
        "match_type_number",
        V.get("_name", "$", "string").alias("player_name"),
        "country",
        *LINEAGE,
    )


def delivery_rows(raw: DataFrame, positions: bool = False) -> DataFrame:
    """Innings -> overs -> deliveries, then every extras member paired with every wicket.

    A delivery gives max(1, extras members) x max(1, wickets) rows, each carrying the
    delivery's full runs.  With ``positions`` the document id and the 0-based innings, over,
    ball, extra (members in name order) and wicket positions are kept, which makes every row
    distinct.
    """
    ids = DOC_ID if positions else []
    innings = raw.select(
        match_type_number().alias("match_type_number"),
        *ids,
        F.posexplode(V.array("innings")).alias("innings_index", "_i"),
    )
    overs = innings.select(
        "match_type_number",
        *ids,
        "innings_index",
        V.get("_i", "$.team", "string").alias("team_name"),
        F.posexplode(V.array("_i", "$.overs")).alias("over_index", "_o"),
    )
    balls = overs.select(
        "match_type_number",
        *ids,
        "innings_index",
        "team_name",
        "over_index",
        (V.whole_number("_o", "$.over") + 1).alias("over"),
        F.posexplode(V.array("_o", "$.deliveries")).alias("ball_index", "_d"),
    )
    extras = balls.select(
        "*", F.posexplode_outer(V.obj("_d", "$.extras")).alias("extra_index", "extra_type", "_x")
    )
    wickets = extras.select("*", F.posexplode_outer(V.array("_d", "$.wickets")).alias("wicket_index", "_w"))
    d = F.col("_d")
    fielders = V.get("_w", "$.fielders")
    cols = [
        "match_type_number",
        "team_name",
        "over",
        V.get(d, "$.bowler", "string").alias("bowler"),
        V.get(d, "$.batter", "string").alias("batter"),
        V.get(d, "$.non_striker", "string").alias("non_striker"),
        V.get(d, "$.runs.batter", "string").alias("runs"),
        V.get(d, "$.runs.extras", "string").alias("extras"),
        V.get(d, "$.runs.total", "string").alias("total"),
        "extra_type",
        V.get("_x", "$", "bigint").alias("extra_runs"),
        V.get("_w", "$.kind", "string").alias("player_out_kind"),
        F.when(fielders.isNotNull(), V.json_text(fielders)).alias("player_out_fielders"),
        V.get("_w", "$.player_out", "string").alias("player_out"),
    ]
    if positions:
        cols += [
            *DOC_ID,
            F.col("innings_index").cast("bigint").alias("innings_index"),
            F.col("over_index").cast("bigint").alias("over_index"),
            F.col("ball_index").cast("bigint").alias("ball_index"),
            F.col("extra_index").cast("bigint").alias("extra_index"),
            F.col("wicket_index").cast("bigint").alias("wicket_index"),
        ]
    return wickets.select(*cols)


def clean_deliveries(raw: DataFrame) -> DataFrame:
    return delivery_rows(raw, positions=False)


def clean_deliveries_positions(raw: DataFrame) -> DataFrame:
    return delivery_rows(raw, positions=True)


def match_officials(raw: DataFrame) -> DataFrame:
    """First match referee, reserve umpire, TV umpire and the two on-field umpires."""
    info = F.col("info")
    return raw.select(
        *DOC_ID,
        match_type_number(info).alias("match_type_number"),
        V.get(info, "$.officials.match_referees[0]", "string").alias("match_referee"),
        V.get(info, "$.officials.reserve_umpires[0]", "string").alias("reserve_umpire"),
        V.get(info, "$.officials.tv_umpires[0]", "string").alias("tv_umpire"),
        V.get(info, "$.officials.umpires[0]", "string").alias("first_umpire"),
        V.get(info, "$.officials.umpires[1]", "string").alias("second_umpire"),
    )


def document_meta(raw: DataFrame) -> DataFrame:
    """File-format metadata per document: data version, creation date, revision."""
    return raw.select(
        *DOC_ID,
        V.get("meta", "$.data_version", "string").alias("data_version"),
        iso_date("meta", "$.created").alias("date_created"),
        V.whole_number("meta", "$.revision").alias("revision"),
    )


def late_landings(raw: DataFrame, min_lag_days: int = 365) -> DataFrame:
    """Documents that landed more than ``min_lag_days`` after the match started (UTC days)."""
    event_date = iso_date("info", "$.dates[0]")
    landed_day = F.floor(F.unix_micros("stg_modified_ts") / F.lit(86_400_000_000))
    lagged = raw.select(
        *DOC_ID,
        match_type_number().alias("match_type_number"),
        event_date.alias("event_date"),
        F.col("stg_modified_ts").alias("landed"),
        (landed_day - F.unix_date(event_date)).cast("bigint").alias("lag_days"),
    )
    return lagged.filter(F.col("lag_days") > min_lag_days)
