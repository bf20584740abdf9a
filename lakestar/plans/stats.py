"""Cricket reports over the clean tables and the ball-by-ball base.

Every report is a ``groupBy().agg()`` (partial aggregation map-side, so hot teams, grounds
or years are pre-combined before the shuffle), occasionally preceded by a per-document or
per-delivery pre-aggregation so that exact distinct counts never need a single hot group in
one task.  Rankings use window functions whose ``rank() <= k`` filter is planned as a
map-side ``WindowGroupLimit``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestar.functions import variant as V
from lakestar.plans.clean import DOC_ID, clean_matches
from lakestar.plans.deliveries import (
    NOT_BOWLER_WICKETS,
    ball_by_ball,
    delivered,
    extra_value,
    has_extra,
    not_kind,
    wicket_count,
)
from lakestar.plans.star import short_venue

DECLARED = "Result declared"


# ------------------------------------------------------------------ match results


def team_results(matches: DataFrame) -> DataFrame:
    """Wins, losses, ties, no-results and others per team and match type."""
    declared = F.col("match_result") == DECLARED
    per_team = matches.select(
        "match_type",
        "match_result",
        "winner",
        "first_team",
        "second_team",
        F.explode(F.array_distinct(F.array("first_team", "second_team"))).alias("team"),
    ).filter(F.col("team").isNotNull())
    other = F.when(F.col("team") == F.col("first_team"), F.col("second_team")).otherwise(F.col("first_team"))
    other = F.when(F.col("first_team") == F.col("second_team"), F.lit(None)).otherwise(other)
    win = F.coalesce(declared & (F.col("winner") == F.col("team")), F.lit(False))
    loss = F.coalesce(declared & (F.col("winner") == other), F.lit(False))
    tie = F.coalesce(F.col("match_result") == "Tie", F.lit(False))
    no_result = F.coalesce(F.col("match_result") == "No result", F.lit(False))
    return per_team.groupBy("team", "match_type").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(win).alias("wins"),
        F.count_if(loss).alias("losses"),
        F.count_if(tie).alias("ties"),
        F.count_if(no_result).alias("no_results"),
        F.count_if(~(win | loss | tie | no_result)).alias("others"),
    )


def head_to_head(matches: DataFrame) -> DataFrame:
    """Record of every pair of teams per match type, the pair ordered by code point."""
    pairs = matches.filter(
        F.col("first_team").isNotNull() & F.col("second_team").isNotNull() & (F.col("first_team") != F.col("second_team"))
    ).select(
        F.least("first_team", "second_team").alias("team_a"),
        F.greatest("first_team", "second_team").alias("team_b"),
        "match_type",
        "match_result",
        "winner",
    )
    declared = F.col("match_result") == DECLARED
    a_win = F.coalesce(declared & (F.col("winner") == F.col("team_a")), F.lit(False))
    b_win = F.coalesce(declared & (F.col("winner") == F.col("team_b")), F.lit(False))
    return pairs.groupBy("team_a", "team_b", "match_type").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(a_win).alias("a_wins"),
        F.count_if(b_win).alias("b_wins"),
        F.count_if(~(a_win | b_win)).alias("other"),
    )


def toss_impact(matches: DataFrame) -> DataFrame:
    """How often the toss winner wins, per match type and toss decision."""
    decided = matches.filter((F.col("match_result") == DECLARED) & F.col("toss_winner").isNotNull())
    agg = decided.groupBy("match_type", "toss_decision").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.coalesce(F.col("winner") == F.col("toss_winner"), F.lit(False))).alias("toss_winner_won"),
    )
    return agg.withColumn("win_rate", (F.col("toss_winner_won") / F.col("matches")).cast("double"))


def chase_results(raw: DataFrame) -> DataFrame:
    """Batting first against chasing, per match type, over decided matches with two innings."""
    docs = clean_matches(
        raw,
        _innings=F.size(F.coalesce(V.array("innings"), F.array())),
        _bat_first=V.get("innings", "$[0].team", "string"),
        _bat_second=V.get("innings", "$[1].team", "string"),
    ).filter((F.col("_innings") >= 2) & (F.col("match_result") == DECLARED))
    first = F.coalesce(F.col("winner") == F.col("_bat_first"), F.lit(False))
    second = F.coalesce((F.col("winner") == F.col("_bat_second")) & (F.col("winner") != F.col("_bat_first")), F.lit(False))
    return docs.groupBy("match_type").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(first).alias("batting_first_wins"),
        F.count_if(second).alias("chasing_wins"),
    )


# ------------------------------------------------------------------ batting and bowling


def _dismissal_rows(balls: DataFrame, keep: list[str]) -> DataFrame:
    """One row per wicket entry, in delivery then array order."""
    return balls.select(*keep, F.posexplode("wickets").alias("wicket_index", "_w")).select(
        *keep, "wicket_index", F.col("_w.kind").alias("kind"), F.col("_w.player_out").alias("player_out")
    )


def _batting_events(b: DataFrame, keep: list[str]) -> DataFrame:
    """One pass over the deliveries: a batting event per ball plus one event per wicket entry.

    Both kinds come from the same row through one ``explode``, so the documents are scanned
    and flattened once.  Batting events carry the ball's figures; wicket events carry the
    dismissed name, the kind and the entry's position (over, ball, entry index).
    """
    wide = has_extra("wides")
    runs = F.col("runs_batter")
    batting = F.array(
        F.struct(
            F.col("batter").alias("name"),
            F.lit(True).alias("is_ball"),
            runs.alias("runs"),
            F.when(~wide, 1).otherwise(0).alias("ball"),
            F.when(runs == 4, 1).otherwise(0).alias("four"),
            F.when(runs == 6, 1).otherwise(0).alias("six"),
            F.lit(None).cast("string").alias("kind"),
            F.lit(None).cast("int").alias("wicket_index"),
        )
    )
    outs = F.transform(
        F.coalesce(F.col("wickets"), F.array()),
        lambda w, i: F.struct(
            w["player_out"].alias("name"),
            F.lit(False).alias("is_ball"),
            F.lit(None).cast("bigint").alias("runs"),
            F.lit(0).alias("ball"),
            F.lit(0).alias("four"),
            F.lit(0).alias("six"),
            w["kind"].alias("kind"),
            i.alias("wicket_index"),
        ),
    )
    events = b.select(*keep, F.explode(F.concat(batting, outs)).alias("_e"))
    return events.select(*keep, "_e.*").filter(F.col("name").isNotNull())


def batter_totals(balls: DataFrame) -> DataFrame:
    """Batting record per batter, batting team and match type."""
    b = delivered(balls)
    events = _batting_events(b, [*DOC_ID, "team", "match_type"])
    out = F.when(~F.col("is_ball") & F.coalesce(F.col("kind") != "retired hurt", F.lit(True)), 1).otherwise(0)
    # Pre-aggregate per document so the distinct match count is a plain count afterwards.
    per_doc = events.groupBy("name", "team", "match_type", *DOC_ID).agg(
        F.max("is_ball").alias("batted"),
        F.sum("ball").alias("ball"),
        F.sum("runs").alias("runs"),
        F.sum("four").alias("four"),
        F.sum("six").alias("six"),
        F.sum(out).alias("out"),
    )
    return per_doc.groupBy(F.col("name").alias("batter"), "team", "match_type").agg(
        F.count_if("batted").alias("matches"),
        F.sum("ball").cast("bigint").alias("balls_faced"),
        F.coalesce(F.sum("runs"), F.lit(0)).cast("bigint").alias("runs"),
        F.sum("four").cast("bigint").alias("fours"),
        F.sum("six").cast("bigint").alias("sixes"),
        F.sum("out").cast("bigint").alias("dismissals"),
    )


def _bowling_measures(b: DataFrame) -> list:
    legal = ~has_extra("wides") & ~has_extra("noballs")
    return [
        F.when(legal, 1).otherwise(0).alias("ball"),
        (F.coalesce("runs_batter", F.lit(0)) + extra_value("wides") + extra_value("noballs")).alias("conceded"),
        wicket_count(not_kind(*NOT_BOWLER_WICKETS)).alias("wkts"),
        F.when(has_extra("wides"), 1).otherwise(0).alias("wide"),
        F.when(has_extra("noballs"), 1).otherwise(0).alias("noball"),
    ]


def bowler_totals(balls: DataFrame) -> DataFrame:
    """Bowling record per bowler, bowling team and match type."""
    b = delivered(balls).filter(F.col("bowler").isNotNull())
    per_doc = b.select(
        "bowler", F.col("bowling_team").alias("team"), "match_type", *DOC_ID, *_bowling_measures(b)
    ).groupBy("bowler", "team", "match_type", *DOC_ID).agg(
        *[F.sum(c).alias(c) for c in ("ball", "conceded", "wkts", "wide", "noball")]
    )
    return per_doc.groupBy("bowler", "team", "match_type").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("ball").cast("bigint").alias("balls"),
        F.sum("conceded").cast("bigint").alias("runs_conceded"),
        F.sum("wkts").cast("bigint").alias("wickets"),
        F.sum("wide").cast("bigint").alias("wides"),
        F.sum("noball").cast("bigint").alias("no_balls"),
    )


def top_run_scorers(balls: DataFrame, top: int = 10) -> DataFrame:
    """Top run scorers per calendar year and match type; ties at the cut are all kept."""
    b = delivered(balls).filter(F.col("batter").isNotNull())
    runs = b.groupBy("year", "match_type", "batter", "team").agg(F.sum("runs_batter").cast("bigint").alias("runs"))
    w = Window.partitionBy("year", "match_type").orderBy(F.col("runs").desc_nulls_last())
    ranked = runs.withColumn("rank", F.rank().over(w).cast("bigint"))
    return ranked.filter(F.col("rank") <= top).select("year", "match_type", "batter", "team", "runs", "rank")


def over_phase_runs(balls: DataFrame) -> DataFrame:
    """Runs, wickets and innings per 1-based over number and match type."""
    b = delivered(balls)
    per_innings = b.groupBy("match_type", (F.col("over") + 1).alias("over"), *DOC_ID, "innings_index").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum("runs_total").alias("runs"),
        F.sum(wicket_count()).alias("wickets"),
    )
    return per_innings.groupBy("match_type", F.col("over").cast("bigint").alias("over")).agg(
        F.sum("deliveries").cast("bigint").alias("deliveries"),
        F.sum("runs").cast("bigint").alias("runs"),
        F.sum("wickets").cast("bigint").alias("wickets"),
        F.count(F.lit(1)).alias("innings"),
    )


def extras_by_kind(balls: DataFrame) -> DataFrame:
    """Deliveries and runs per kind of extra and match type."""
    b = delivered(balls)
    kinds = b.select("match_type", F.explode("extras").alias("extra_kind", "runs"))
    return kinds.groupBy("match_type", "extra_kind").agg(
        F.count(F.lit(1)).alias("deliveries"), F.sum("runs").cast("bigint").alias("runs")
    )


def dismissal_kinds(balls: DataFrame) -> DataFrame:
    """Wicket entries and deliveries carrying them, per kind and match type."""
    b = delivered(balls)
    keep = ["match_type", *DOC_ID, "innings_index", "over_index", "ball_index"]
    per_ball = _dismissal_rows(b, keep).groupBy(*keep, "kind").agg(F.count(F.lit(1)).alias("wickets"))
    return per_ball.groupBy("match_type", "kind").agg(
        F.sum("wickets").cast("bigint").alias("wickets"), F.count(F.lit(1)).alias("deliveries")
    )


def innings_totals(balls: DataFrame) -> DataFrame:
    """One row per innings element with its deliveries, legal balls, total and wickets."""
    delivered = F.col("ball_index").isNotNull()
    legal = delivered & ~has_extra("wides") & ~has_extra("noballs")
    return balls.groupBy(*DOC_ID, "innings_index").agg(
        F.first("match_type_number").alias("match_type_number"),
        F.first("match_type").alias("match_type"),
        F.first("venue").alias("venue"),
        F.first("team").alias("team"),
        F.count_if(delivered).alias("deliveries"),
        F.count_if(legal).alias("legal_balls"),
        F.coalesce(F.sum("runs_total"), F.lit(0)).cast("bigint").alias("total"),
        F.sum(F.when(delivered, wicket_count(not_kind("retired hurt"))).otherwise(0)).cast("bigint").alias("wickets"),
    )


def innings_scores(balls: DataFrame) -> DataFrame:
    """Scorecard line of every innings."""
    t = innings_totals(balls)
    return t.select(
        *DOC_ID,
        "innings_index",
        "match_type_number",
        "team",
        "deliveries",
        "legal_balls",
        "total",
        "wickets",
    )


def venue_scores(matches: DataFrame, balls: DataFrame) -> DataFrame:
    """Matches, average first-innings total and highest innings total per short ground name."""
    docs = matches.select(*DOC_ID, short_venue(F.col("venue")).alias("venue_name")).filter(
        F.col("venue_name").isNotNull()
    )
    t = innings_totals(balls)
    per_doc = t.groupBy(*DOC_ID).agg(
        F.max(F.when(F.col("deliveries") > 0, F.col("total"))).alias("_highest"),
        F.max(F.when(F.col("innings_index") == 0, F.col("total"))).alias("_first"),
        F.max(F.col("deliveries") > 0).alias("_played"),
    )
    joined = docs.join(per_doc, DOC_ID, "left")
    played = F.coalesce(F.col("_played"), F.lit(False))
    return joined.groupBy("venue_name").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(played).alias("with_innings"),
        F.avg(F.when(played, F.coalesce("_first", F.lit(0)))).cast("double").alias("first_innings_avg"),
        F.max(F.when(played, F.col("_highest"))).cast("bigint").alias("highest_total"),
    )


# ------------------------------------------------------------------ people


def player_appearances(players: DataFrame, matches: DataFrame) -> DataFrame:
    """Appearances per player and team with first and last match date."""
    per_doc = players.select("player_name", "country", *DOC_ID).distinct()
    dated = per_doc.join(matches.select(*DOC_ID, "event_date"), DOC_ID, "left")
    return dated.groupBy("player_name", "country").agg(
        F.count(F.lit(1)).alias("matches"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
    )


def official_appearances(raw: DataFrame) -> DataFrame:
    """Matches officiated per person and role, over every role listed in the documents."""
    roles = raw.select(*DOC_ID, F.explode(V.obj("info", "$.officials")).alias("role", "_names"))
    people = roles.select(*DOC_ID, "role", F.explode(V.array("_names")).alias("_n")).select(
        *DOC_ID, "role", V.get("_n", "$", "string").alias("official")
    )
    per_doc = people.filter(F.col("official").isNotNull()).distinct()
    return per_doc.groupBy("official", "role").agg(F.count(F.lit(1)).alias("matches"))


def _rosters(raw: DataFrame) -> DataFrame:
    teams = raw.select(*DOC_ID, F.explode(V.obj("info", "$.players")).alias("team", "_names"))
    return teams.select(*DOC_ID, "team", F.explode(V.array("_names")).alias("_n")).select(
        *DOC_ID, "team", V.get("_n", "$", "string").alias("player_name")
    )


def player_of_match_awards(raw: DataFrame) -> DataFrame:
    """Awards per player, with the teams that listed the player in those matches."""
    awards = raw.select(*DOC_ID, F.explode(V.array("info", "$.player_of_match")).alias("_n")).select(
        *DOC_ID, V.get("_n", "$", "string").alias("player_name")
    ).filter(F.col("player_name").isNotNull()).distinct()
    listed = _rosters(raw).distinct()
    teams = awards.join(listed, [*DOC_ID, "player_name"], "left")
    return teams.groupBy("player_name").agg(
        F.count_distinct(*DOC_ID).alias("awards"),
        F.array_sort(F.collect_set("team")).alias("teams"),
    )


def registry_players(raw: DataFrame) -> DataFrame:
    """People resolved through each document's registry: id, name, teams and matches."""
    teams = raw.select(
        *DOC_ID,
        V.get("info", "$.registry.people", "map<string,string>").alias("_people"),
        F.explode(V.obj("info", "$.players")).alias("team", "_names"),
    )
    named = teams.select(*DOC_ID, "_people", "team", F.explode(V.array("_names")).alias("_n")).select(
        *DOC_ID, "team", V.get("_n", "$", "string").alias("player_name"), "_people"
    )
    resolved = named.select(
        *DOC_ID, "team", "player_name", F.try_element_at("_people", F.col("player_name")).alias("person_id")
    ).filter(F.col("person_id").isNotNull())
    per_doc = resolved.groupBy("person_id", "player_name", *DOC_ID).agg(F.collect_set("team").alias("_teams"))
    return per_doc.groupBy("person_id", "player_name").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("_teams")))).alias("teams"),
        F.count(F.lit(1)).alias("matches"),
    )


def fielding_credits(balls: DataFrame) -> DataFrame:
    """Dismissals credited to fielders per kind; caught-and-bowled credits the bowler."""
    b = delivered(balls)
    w = b.select("bowler", F.explode("wickets").alias("_w"))
    named = F.transform(V.array(F.col("_w.fielders")), lambda f: V.get(f, "$.name", "string"))
    bowler = F.when(F.col("_w.kind") == "caught and bowled", F.array(F.col("bowler"))).otherwise(F.array())
    credits = w.select(
        F.col("_w.kind").alias("kind"),
        F.explode(F.concat(F.coalesce(named, F.array().cast("array<string>")), bowler.cast("array<string>"))).alias("fielder"),
    ).filter(F.col("fielder").isNotNull())
    return credits.groupBy("fielder", "kind").agg(F.count(F.lit(1)).alias("dismissals"))


def _partnership() -> Column:
    """Number of a delivery's partnership: one more than the wickets that fell before it in the innings."""
    before = Window.partitionBy(*DOC_ID, "innings_index").orderBy("over_index", "ball_index").rowsBetween(Window.unboundedPreceding, -1)
    return (F.coalesce(F.sum(wicket_count()).over(before), F.lit(0)) + 1).cast("bigint").alias("partnership")


def batting_partnerships(balls: DataFrame) -> DataFrame:
    """Runs and balls of every partnership, each innings split at its fallen wickets."""
    numbered = delivered(balls).select(*DOC_ID, "innings_index", "runs_total", "batter", "non_striker", _partnership())
    return numbered.groupBy(*DOC_ID, "innings_index", "partnership").agg(
        F.sum("runs_total").cast("bigint").alias("runs"),
        F.count(F.lit(1)).alias("deliveries"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.array_compact(F.array("batter", "non_striker")))))).alias(
            "batters"
        ),
    )


def bowling_partnership_breaks(balls: DataFrame) -> DataFrame:
    """Who took the wicket that ended each partnership, and how many deliveries it had lasted.

    ``bowler`` is NULL where no bowler took it, as in a run out; unbroken partnerships give no row.
    """
    taken = wicket_count(not_kind(*NOT_BOWLER_WICKETS)) > 0
    last = F.struct(F.when(taken, F.col("bowler")).alias("bowler"), (wicket_count() > 0).alias("out"))
    ended = (
        delivered(balls)
        .select(*DOC_ID, "innings_index", _partnership(), F.struct("over_index", "ball_index").alias("_at"), last.alias("_last"))
        .groupBy(*DOC_ID, "innings_index", "partnership")
        .agg(F.max_by("_last", "_at").alias("_last"), F.count("*").alias("balls"))
    )
    return ended.filter("_last.out").select(*DOC_ID, "innings_index", "partnership", "_last.bowler", "balls")


def batting_scorecard(balls: DataFrame) -> DataFrame:
    """Each batter's runs, balls, boundaries and mode of dismissal in every innings."""
    b = delivered(balls)
    events = _batting_events(b, [*DOC_ID, "innings_index", "team", "over_index", "ball_index"])
    out_order = F.when(
        ~F.col("is_ball"),
        F.struct(F.col("over_index").alias("o"), F.col("ball_index").alias("b"), F.col("wicket_index").alias("w")),
    )
    return events.groupBy(*DOC_ID, "innings_index", F.col("name").alias("batter")).agg(
        F.first("team").alias("team"),
        F.coalesce(F.sum("runs"), F.lit(0)).cast("bigint").alias("runs"),
        F.sum("ball").cast("bigint").alias("balls"),
        F.sum("four").cast("bigint").alias("fours"),
        F.sum("six").cast("bigint").alias("sixes"),
        F.min_by(F.col("kind"), out_order).alias("how_out"),
    ).select(*DOC_ID, "innings_index", "batter", "team", "runs", "balls", "fours", "sixes", "how_out")


def bowling_scorecard(balls: DataFrame) -> DataFrame:
    """Each bowler's balls, maidens, runs conceded, wickets, wides and no-balls per innings."""
    b = delivered(balls)
    per_over = b.select(
        *DOC_ID, "innings_index", "over_index", "bowler", "balls_per_over", *_bowling_measures(b)
    ).groupBy(*DOC_ID, "innings_index", "over_index", "bowler").agg(
        F.first("balls_per_over").alias("bpo"),
        *[F.sum(c).alias(c) for c in ("ball", "conceded", "wkts", "wide", "noball")],
    )
    same_over = Window.partitionBy(*DOC_ID, "innings_index", "over_index")
    maiden = (
        (F.count(F.lit(1)).over(same_over) == 1)
        & (F.col("ball") >= F.col("bpo"))
        & (F.col("conceded") == 0)
    )
    flagged = per_over.withColumn("maiden", F.when(maiden, 1).otherwise(0)).filter(F.col("bowler").isNotNull())
    return flagged.groupBy(*DOC_ID, "innings_index", "bowler").agg(
        F.sum("ball").cast("bigint").alias("balls"),
        F.sum("maiden").cast("bigint").alias("maidens"),
        F.sum("conceded").cast("bigint").alias("runs_conceded"),
        F.sum("wkts").cast("bigint").alias("wickets"),
        F.sum("wide").cast("bigint").alias("wides"),
        F.sum("noball").cast("bigint").alias("no_balls"),
    )


# ------------------------------------------------------------------ approximate dashboards


def approx_distinct_batters(balls: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct batters per year and match type (mergeable sketch)."""
    b = delivered(balls)
    return b.groupBy("year", "match_type").agg(
        F.approx_count_distinct("batter", rsd).cast("double").alias("approx_batters"),
        F.count(F.lit(1)).alias("deliveries"),
    )


def approx_innings_total_quantiles(balls: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of innings totals (innings with a delivery)."""
    t = innings_totals(balls).filter(F.col("deliveries") > 0)
    q = F.percentile_approx("total", [0.5, 0.9], accuracy)
    return t.groupBy("match_type").agg(F.count(F.lit(1)).alias("innings"), q.alias("_q")).select(
        "match_type", "innings", F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p90")
    )


# ------------------------------------------------------------------ roster checks


def shared_player_names(players: DataFrame) -> DataFrame:
    """Names listed for more than one team (they double rows in name-only lookups)."""
    per_doc = players.select("player_name", "country", *DOC_ID).distinct()
    agg = per_doc.groupBy("player_name").agg(
        F.count_distinct("country").alias("teams"),
        F.array_sort(F.collect_set("country")).alias("team_names"),
        F.count_distinct(*DOC_ID).alias("matches"),
    )
    return agg.filter(F.col("teams") > 1)


def unlisted_deliverers(raw: DataFrame) -> DataFrame:
    """Batters, non-strikers and bowlers missing from their side's roster in that match."""
    b = ball_by_ball(raw, with_rosters=True)

    def in_roster(team: str, name: str):
        listed = F.try_element_at(F.col("players"), F.col(team))
        return F.coalesce(F.array_contains(listed, F.col(name)), F.lit(False))

    checks = F.array(
        *[
            F.when(~in_roster(team, role), F.struct(F.lit(role).alias("role"), F.col(role).alias("player_name")))
            for role, team in (("batter", "team"), ("non_striker", "team"), ("bowler", "bowling_team"))
        ]
    )
    failing = b.select(
        *DOC_ID, "match_type_number", "innings_index", "over_index", "ball_index", F.explode(F.array_compact(checks)).alias("_f")
    ).select(*DOC_ID, "match_type_number", "innings_index", "over_index", "ball_index", "_f.role", "_f.player_name")
    return failing.groupBy(*DOC_ID, "role", "player_name").agg(
        F.first("match_type_number").alias("match_type_number"),
        F.count(F.lit(1)).alias("deliveries"),
    ).select(*DOC_ID, "match_type_number", "role", "player_name", "deliveries")


def venue_city_conflicts(matches: DataFrame) -> DataFrame:
    """Grounds recorded with more than one city."""
    m = matches.select(short_venue(F.col("venue")).alias("venue_name"), "city").filter(F.col("venue_name").isNotNull())
    agg = m.groupBy("venue_name").agg(
        F.array_sort(F.collect_set("city")).alias("cities"), F.count(F.lit(1)).alias("matches")
    )
    return agg.filter(F.size("cities") > 1)



# ------------------------------------------------------------------ people across teams


def player_careers(raw: DataFrame) -> DataFrame:
    """Career figures per registry person id, across every team and spelling of the name.

    Names are resolved through each document's own ``registry.people`` map, so two people who
    share a name stay apart and one person listed under two spellings is counted once.  Roster
    appearances and on-field events are stacked into one table and aggregated in a single
    shuffle keyed by person id (pre-aggregated per document first, so a prolific player's
    rows are combined map-side).
    """
    teams = raw.select(
        *DOC_ID,
        V.get("info", "$.registry.people", "map<string,string>").alias("_people"),
        F.explode(V.obj("info", "$.players")).alias("team", "_names"),
    )
    roster = teams.select(*DOC_ID, "_people", "team", F.explode(V.array("_names")).alias("_n")).select(
        *DOC_ID, "team", V.get("_n", "$", "string").alias("name"), "_people"
    )
    listed = roster.select(
        F.try_element_at("_people", F.col("name")).alias("person_id"),
        *DOC_ID,
        "name",
        "team",
        *[F.lit(0).cast("bigint").alias(c) for c in ("runs", "balls_faced", "wickets", "catches")],
    )
    b = ball_by_ball(raw, with_registry=True)
    people = F.col("people")
    wide = has_extra("wides")
    credited = F.filter(F.coalesce("wickets", F.array()), not_kind(*NOT_BOWLER_WICKETS))
    caught_by = F.flatten(
        F.transform(
            F.filter(F.coalesce("wickets", F.array()), lambda w: w["kind"] == "caught"),
            lambda w: F.transform(V.array(w["fielders"]), lambda f: V.get(f, "$.name", "string")),
        )
    )
    bowled_catches = F.size(F.filter(F.coalesce("wickets", F.array()), lambda w: w["kind"] == "caught and bowled"))
    event = "struct<person_id:string,runs:bigint,balls_faced:bigint,wickets:bigint,catches:bigint>"
    events = F.concat(
        F.array(
            F.struct(
                F.try_element_at(people, F.col("batter")).alias("person_id"),
                F.coalesce("runs_batter", F.lit(0)).cast("bigint").alias("runs"),
                F.when(~wide, 1).otherwise(0).cast("bigint").alias("balls_faced"),
                F.lit(0).cast("bigint").alias("wickets"),
                F.lit(0).cast("bigint").alias("catches"),
            ),
            F.struct(
                F.try_element_at(people, F.col("bowler")).alias("person_id"),
                F.lit(0).cast("bigint").alias("runs"),
                F.lit(0).cast("bigint").alias("balls_faced"),
                F.size(credited).cast("bigint").alias("wickets"),
                bowled_catches.cast("bigint").alias("catches"),
            ),
        ).cast(f"array<{event}>"),
        F.transform(
            caught_by,
            lambda name: F.struct(
                F.try_element_at(people, name).alias("person_id"),
                F.lit(0).cast("bigint").alias("runs"),
                F.lit(0).cast("bigint").alias("balls_faced"),
                F.lit(0).cast("bigint").alias("wickets"),
                F.lit(1).cast("bigint").alias("catches"),
            ),
        ).cast(f"array<{event}>"),
    )
    played = b.select(*DOC_ID, F.explode(events).alias("_e")).select(
        "_e.person_id",
        *DOC_ID,
        F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("string").alias("team"),
        "_e.runs",
        "_e.balls_faced",
        "_e.wickets",
        "_e.catches",
    )
    stacked = listed.unionByName(played).filter(F.col("person_id").isNotNull())
    per_doc = stacked.groupBy("person_id", *DOC_ID).agg(
        F.collect_set("name").alias("_names"),
        F.collect_set("team").alias("_teams"),
        F.max(F.col("team").isNotNull()).alias("_listed"),
        *[F.sum(c).alias(c) for c in ("runs", "balls_faced", "wickets", "catches")],
    )
    return per_doc.groupBy("person_id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("_names")))).alias("names"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("_teams")))).alias("teams"),
        F.count_if("_listed").alias("matches"),
        *[F.sum(c).cast("bigint").alias(c) for c in ("runs", "balls_faced", "wickets", "catches")],
    )


# ------------------------------------------------------------------ matchups, grounds and chases


def batter_bowler_matchups(balls: DataFrame) -> DataFrame:
    """Balls, runs and dismissals of every batter against every bowler, per match type.

    People are told apart by the document's registry id as well as by name; a missing id is NULL.
    """
    out = F.filter(
        F.coalesce("wickets", F.array()), lambda w: (w["player_out"] == F.col("batter")) & not_kind(*NOT_BOWLER_WICKETS)(w)
    )
    return delivered(balls).groupBy("match_type", "batter_id", "batter", "bowler_id", "bowler").agg(
        F.count_if(~has_extra("wides")).alias("balls"),
        F.coalesce(F.sum("runs_batter"), F.lit(0)).cast("bigint").alias("runs"),
        F.sum(F.size(out)).cast("bigint").alias("dismissals"),
    )


def ground_records(balls: DataFrame) -> DataFrame:
    """Highest and lowest completed innings totals per short ground name and match type, ties kept.

    An innings is completed if another follows it, ten wickets fell, or all its overs were bowled.
    """
    legal = ~has_extra("wides") & ~has_extra("noballs")
    ball = F.col("ball_index").isNotNull()
    innings = balls.groupBy(*DOC_ID, "innings_index").agg(
        *[F.first(c).alias(c) for c in ("venue", "match_type", "team", "overs", "balls_per_over")],
        F.count_if(ball).alias("_balls"),
        F.count_if(ball & legal).alias("_legal"),
        F.sum(wicket_count()).alias("_wickets"),
        F.coalesce(F.sum("runs_total"), F.lit(0)).cast("bigint").alias("total"),
    )
    last = F.max("innings_index").over(Window.partitionBy(*DOC_ID))
    bowled = F.coalesce(F.col("_legal") >= F.col("overs") * F.col("balls_per_over"), F.lit(False))
    completed = (
        innings.withColumn("_last", last)
        .filter((F.col("_balls") > 0) & ((F.col("innings_index") < F.col("_last")) | (F.col("_wickets") >= 10) | bowled))
        .withColumn("venue_name", short_venue(F.col("venue")))
        .filter(F.col("venue_name").isNotNull())
    )
    bounds = completed.groupBy("venue_name", "match_type").agg(F.max("total").alias("highest"), F.min("total").alias("lowest"))
    records = bounds.select(
        F.col("venue_name").alias("_venue"),
        F.col("match_type").alias("_type"),
        F.expr("stack(2, 'highest', highest, 'lowest', lowest) AS (record, _total)"),
    )
    held = (F.col("venue_name") == F.col("_venue")) & F.col("match_type").eqNullSafe(F.col("_type")) & (F.col("total") == F.col("_total"))
    return completed.join(records, held).select("venue_name", "match_type", "record", *DOC_ID, "innings_index", "team", "total")


def chase_win_rates(matches: DataFrame, balls: DataFrame) -> DataFrame:
    """How often chasing sides won from each state: overs gone, wickets lost and runs needed (by tens).

    A state is taken after each over of the second innings of a decided match with limited overs.
    """
    overs = (
        balls.filter(F.col("innings_index") < 2)
        .groupBy(*DOC_ID, "innings_index", "over_index")
        .agg(
            F.first("team").alias("team"),
            F.coalesce(F.sum("runs_total"), F.lit(0)).alias("_runs"),
            F.coalesce(F.sum(wicket_count()), F.lit(0)).alias("_out"),
        )
    )
    document = Window.partitionBy(*DOC_ID)
    so_far = document.orderBy("innings_index", "over_index").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    second = F.col("innings_index") == 1
    states = overs.select(
        *DOC_ID,
        "innings_index",
        "over_index",
        F.col("team").alias("_chasing"),
        F.max(F.when(~second, F.col("team"))).over(document).alias("_set_by"),
        (F.sum(F.when(~second, F.col("_runs")).otherwise(-F.col("_runs"))).over(so_far) + 1).alias("needed"),
        F.sum(F.when(second, F.col("_out")).otherwise(0)).over(so_far).cast("bigint").alias("wickets"),
    ).filter(second & F.col("over_index").isNotNull() & (F.col("needed") >= 1) & (F.col("_chasing") != F.col("_set_by")))
    decided = matches.filter((F.col("match_result") == DECLARED) & F.col("overs").isNotNull())
    chases = states.join(decided.select(*DOC_ID, "match_type", "winner"), DOC_ID).filter(F.col("winner").isin(F.col("_chasing"), F.col("_set_by")))
    return (
        chases.groupBy(
            "match_type",
            (F.col("over_index") + 1).alias("overs_gone"),
            "wickets",
            (F.floor(F.col("needed") / 10) * 10).cast("bigint").alias("needed_from"),
        )
        .agg(F.count("*").alias("chases"), F.count_if(F.col("winner") == F.col("_chasing")).alias("wins"))
        .withColumn("win_rate", F.col("wins") / F.col("chases"))
    )


def event_standings(matches: DataFrame, balls: DataFrame) -> DataFrame:
    """Points table of every competition with limited overs: results, points and net run rate per team.

    Two points for a win, one for a tie or no result.  The net run rate is runs scored an over less runs
    conceded an over, over all games with a result; a side that was bowled out counts as having had all its overs.
    """
    games = matches.filter(F.col("event_name").isNotNull() & F.col("overs").isNotNull() & (F.col("first_team") != F.col("second_team")))
    legal = F.count_if(~has_extra("wides") & ~has_extra("noballs"))
    innings = (
        delivered(balls)
        .groupBy(*DOC_ID, "innings_index")
        .agg(
            F.first("team").alias("_team"),
            F.coalesce(F.sum("runs_total"), F.lit(0)).alias("_runs"),
            F.when(F.sum(wicket_count()) >= 10, F.first("overs")).otherwise(F.try_divide(legal, F.first("balls_per_over"))).alias("_overs"),
        )
    )
    sides = innings.groupBy(*DOC_ID, "_team").agg(F.sum("_runs").alias("_runs"), F.sum("_overs").alias("_overs"))
    scored = sides.groupBy(*DOC_ID).agg(F.map_from_entries(F.collect_list(F.when(F.col("_team").isNotNull(), F.struct("_team", F.struct("_runs", "_overs"))))).alias("_sides"))
    played = games.join(scored, DOC_ID, "left")

    def side(team: str, other: str) -> Column:
        had = lambda name, part: F.coalesce(F.try_element_at("_sides", F.col(name))[part], F.lit(0))
        return F.struct(F.col(team).alias("team"), F.col(other).alias("other"), *[had(name, p).alias(a) for name, p, a in (
            (team, "_runs", "r"), (team, "_overs", "o"), (other, "_runs", "r_other"), (other, "_overs", "o_other"))])

    event = ["event_name", "season", "match_type", "gender"]
    rows = played.select(*event, "match_result", "winner", F.inline(F.array(side("first_team", "second_team"), side("second_team", "first_team"))))
    won, lost = ((F.col("match_result") == DECLARED) & (F.col("winner") == F.col(c)) for c in ("team", "other"))
    counted = lambda c: F.coalesce(F.sum(F.when(~F.col("match_result").eqNullSafe("No result"), F.col(c))), F.lit(0))
    rate = F.try_divide(counted("r"), counted("o")) - F.try_divide(counted("r_other"), counted("o_other"))
    table = rows.groupBy(*event, "team").agg(
        F.count("*").alias("played"),
        F.count_if(won).alias("won"),
        F.count_if(lost).alias("lost"),
        F.count_if(F.col("match_result") == "Tie").alias("tied"),
        F.count_if(F.col("match_result") == "No result").alias("no_result"),
        F.round(rate.cast("double"), 9).alias("net_run_rate"),
    )
    return table.select(*event, "team", "played", "won", "lost", "tied", "no_result", (2 * F.col("won") + F.col("tied") + F.col("no_result")).alias("points"), "net_run_rate")
