"""Ball-by-ball base: one row per delivery, each delivery counted once.

The clean delivery table repeats a ball once per extras kind and per wicket.  Scoring
reports instead want every ball exactly once, with its extras as a map and its wickets as an
array, plus where it sits (innings, over and ball positions) and the match attributes the
reports group by.  It is a chain of ``Generate`` nodes over the raw documents: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestar.functions import variant as V
from lakestar.plans.clean import DOC_ID, iso_date, match_type_number

WICKET_TYPE = "array<struct<kind:string,player_out:string,fielders:variant>>"

# Wicket kinds that are not credited to the bowler.
NOT_BOWLER_WICKETS = ("run out", "retired hurt", "retired out", "obstructing the field")


def _wickets(d: Column) -> Column:
    return F.transform(
        V.array(d, "$.wickets"),
        lambda w: F.struct(
            V.get(w, "$.kind", "string").alias("kind"),
            V.get(w, "$.player_out", "string").alias("player_out"),
            V.get(w, "$.fielders").alias("fielders"),
        ),
    )


def ball_by_ball(
    raw: DataFrame, keep_empty_innings: bool = False, with_rosters: bool = False, with_registry: bool = False
) -> DataFrame:
    """One row per delivery.

    Columns: document id, ``match_type_number``, ``match_type``, ``event_date``, ``year``,
    ``first_team``, ``second_team``, ``balls_per_over`` (6 when missing), ``venue``, ``overs``,
    ``innings_index``, ``team`` (batting side), ``bowling_team`` (the other listed team),
    ``over_index``, ``over`` (as written, 0-based), ``ball_index``, ``batter``, ``bowler``,
    ``non_striker``, ``runs_batter``, ``runs_extras``, ``runs_total``, ``extras``
    (``map<string,bigint>``, members in name order) and ``wickets`` (array of structs).

    With ``keep_empty_innings`` an innings without deliveries still gives one row whose
    delivery columns are NULL (``ball_index`` NULL).  With ``with_rosters`` the document's
    ``players`` map (team -> names) is carried along for roster checks, and with
    ``with_registry`` the document's ``people`` map (name -> person id).
    """
    info = F.col("info")
    doc_cols = [
        *DOC_ID,
        match_type_number(info).alias("match_type_number"),
        V.text(info, "$.match_type").alias("match_type"),
        iso_date(info, "$.dates[0]").alias("event_date"),
        V.get(info, "$.teams[0]", "string").alias("first_team"),
        V.get(info, "$.teams[1]", "string").alias("second_team"),
        F.coalesce(V.whole_number(info, "$.balls_per_over"), F.lit(6)).cast("bigint").alias("balls_per_over"),
        V.text(info, "$.venue").alias("venue"),
        V.whole_number(info, "$.overs").alias("overs"),
    ]
    if with_rosters:
        doc_cols.append(V.get(info, "$.players", "map<string,array<string>>").alias("players"))
    if with_registry:
        doc_cols.append(V.get(info, "$.registry.people", "map<string,string>").alias("people"))
    docs = raw.select(*doc_cols, F.posexplode(V.array("innings")).alias("innings_index", "_i"))
    keep = [c for c in docs.columns if c not in ("_i",)]
    gen_over = F.posexplode_outer if keep_empty_innings else F.posexplode
    overs = docs.select(
        *keep,
        V.get("_i", "$.team", "string").alias("team"),
        gen_over(V.array("_i", "$.overs")).alias("over_index", "_o"),
    )
    keep = keep + ["team", "over_index"]
    balls = overs.select(
        *keep,
        V.whole_number("_o", "$.over").alias("over"),
        gen_over(V.array("_o", "$.deliveries")).alias("ball_index", "_d"),
    )
    team = F.col("team")
    bowling_team = (
        F.when(team == F.col("first_team"), F.col("second_team")).when(team == F.col("second_team"), F.col("first_team"))
    )
    d = F.col("_d")
    extras = F.transform_values(V.obj(d, "$.extras"), lambda _k, x: V.get(x, "$", "bigint"))
    out = balls.select(
        *[c for c in keep if c not in ("team", "over_index", "innings_index")],
        F.year("event_date").cast("bigint").alias("year"),
        F.col("innings_index").cast("bigint").alias("innings_index"),
        "team",
        bowling_team.alias("bowling_team"),
        F.col("over_index").cast("bigint").alias("over_index"),
        "over",
        F.col("ball_index").cast("bigint").alias("ball_index"),
        V.get(d, "$.batter", "string").alias("batter"),
        V.get(d, "$.bowler", "string").alias("bowler"),
        V.get(d, "$.non_striker", "string").alias("non_striker"),
        V.whole_number(d, "$.runs.batter").alias("runs_batter"),
        V.whole_number(d, "$.runs.extras").alias("runs_extras"),
        V.whole_number(d, "$.runs.total").alias("runs_total"),
        extras.alias("extras"),
        _wickets(d).alias("wickets"),
    )
    return out


def ball_table(raw: DataFrame) -> DataFrame:
    """The ball-by-ball base as it is published for reports.

    Innings and overs without deliveries keep a row (``ball_index`` NULL), and the document's
    registry gives ``batter_id`` and ``bowler_id``.
    """
    person = lambda name: F.try_element_at("people", F.col(name)).alias(f"{name}_id")
    return ball_by_ball(raw, keep_empty_innings=True, with_registry=True).select("*", person("batter"), person("bowler")).drop("people")


def delivered(balls: DataFrame) -> DataFrame:
    """The rows of :func:`ball_table` that are deliveries."""
    return balls.filter(F.col("ball_index").isNotNull())


def has_extra(kind: str) -> Column:
    return F.coalesce(F.map_contains_key(F.col("extras"), F.lit(kind)), F.lit(False))


def extra_value(kind: str) -> Column:
    return F.coalesce(F.try_element_at(F.col("extras"), F.lit(kind)), F.lit(0))


def wicket_count(predicate=None) -> Column:
    """Number of wicket entries of the delivery (optionally only those matching ``predicate``)."""
    # A missing array counts as empty (size of NULL is -1 when ANSI mode is off).
    ws = F.coalesce(F.col("wickets"), F.array())
    if predicate is not None:
        ws = F.filter(ws, predicate)
    return F.size(ws).cast("bigint")


def not_kind(*kinds: str):
    """Predicate on a wicket struct: its kind is none of ``kinds`` (a missing kind qualifies)."""
    return lambda w: F.coalesce(~w["kind"].isin(*kinds), F.lit(True))


def innings_summary_per_ball(balls: DataFrame) -> DataFrame:
    """Per (match, batting team) totals counting each delivery once.

    ``over_played`` is the greatest over value + 1; ``extra_runs`` sums all extras members
    (NULL when no delivery has extras); ``wickets`` counts wicket entries.
    """
    b = delivered(balls)
    extra_sum = F.aggregate(F.map_values(F.col("extras")), F.lit(0).cast("bigint"), lambda acc, x: acc + F.coalesce(x, F.lit(0)))
    return b.groupBy("match_type_number", F.col("team").alias("team_name")).agg(
        (F.max("over") + 1).cast("bigint").alias("over_played"),
        F.count(F.lit(1)).alias("total_bowls"),
        F.sum("runs_batter").cast("bigint").alias("runs"),
        F.sum("runs_extras").cast("bigint").alias("extras"),
        F.sum(F.when(F.col("extras").isNotNull(), extra_sum)).cast("bigint").alias("extra_runs"),
        F.sum("runs_total").cast("bigint").alias("total"),
        F.sum(wicket_count()).cast("bigint").alias("wickets"),
    )
