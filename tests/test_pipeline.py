"""Repair, clean tables, summaries and reports against the brute-force model."""

import json
from collections import Counter

import pytest

from lakestar import jobs
from lakestar.pipeline import CricketPipeline

import model


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def case(request, spark):
    src = request.getfixturevalue(request.param)
    raw = model.raw_matches(src)
    repaired = model.repair(raw, model.read_corrections(src))
    return src, raw, repaired


def test_repair_matches(spark, case):
    src, _, repaired = case
    got = jobs.repair_matches(spark, src).collect()
    assert len(got) == len(repaired)
    want = {(r["stg_file_name"], r["stg_file_row_number"]): r for r in repaired}
    for r in got:
        assert json.loads(r.info) == want[(r.stg_file_name, r.stg_file_row_number)]["info"]


def test_clean_matches(spark, case):
    src, _, repaired = case
    cols = [c for c in model.clean_matches(repaired)[0]]
    got = sorted(tuple(r[c] for c in cols) for r in jobs.clean_matches(spark, src).collect())
    want = sorted(tuple(m[c] for c in cols) for m in model.clean_matches(repaired))
    assert got == want


def test_clean_deliveries_multiset(spark, case):
    src, _, repaired = case
    cols = [
        "match_type_number", "team_name", "over", "bowler", "batter", "non_striker", "runs", "extras", "total",
        "extra_type", "extra_runs", "player_out_kind", "player_out",
    ]
    got = Counter(tuple(r[c] for c in cols) for r in jobs.clean_deliveries(spark, src).collect())
    assert got == Counter(model.clean_delivery_rows(repaired))


def test_positions_make_rows_distinct(spark, case):
    src, _, _ = case
    df = jobs.clean_deliveries_positions(spark, src)
    assert df.count() == df.distinct().count() == jobs.clean_deliveries(spark, src).count()


def test_innings_summaries(spark, case):
    src, _, repaired = case
    cols = ["over_played", "total_bowls", "runs", "extras", "extra_runs", "total", "wickets"]
    got = {(r.match_type_number, r.team_name): tuple(r[c] for c in cols) for r in jobs.innings_summary(spark, src).collect()}
    assert got == model.innings_summary(model.clean_delivery_rows(repaired))
    per_ball = {
        (r.match_type_number, r.team_name): tuple(r[c] for c in cols)
        for r in jobs.innings_summary_per_ball(spark, src).collect()
    }
    assert per_ball == model.innings_summary_per_ball(repaired)


def test_team_results(spark, case):
    src, _, repaired = case
    cols = ["matches", "wins", "losses", "ties", "no_results", "others"]
    got = {(r.team, r.match_type): tuple(r[c] for c in cols) for r in jobs.team_results(spark, src).collect()}
    assert got == model.team_results(model.clean_matches(repaired))


def test_innings_scores_and_partnerships(spark, case):
    src, _, repaired = case
    cols = ["match_type_number", "team", "deliveries", "legal_balls", "total", "wickets"]
    got = {
        (r.stg_file_name, r.stg_file_row_number, r.innings_index): tuple(r[c] for c in cols)
        for r in jobs.innings_scores(spark, src).collect()
    }
    assert got == model.innings_scores(repaired)
    parts = {
        (r.stg_file_name, r.stg_file_row_number, r.innings_index, r.partnership): (r.runs, r.deliveries, list(r.batters))
        for r in jobs.batting_partnerships(spark, src).collect()
    }
    assert parts == model.batting_partnerships(repaired)


def test_bowling_maidens(spark, case):
    src, _, repaired = case
    got = Counter()
    for r in jobs.bowling_scorecard(spark, src).collect():
        if r.maidens:
            got[(r.stg_file_name, r.stg_file_row_number, r.innings_index, r.bowler)] = r.maidens
    assert got == model.bowling_maidens(repaired)


def test_dimensions_unique_and_stable(spark, case):
    src, _, repaired = case
    teams = jobs.dim_team(spark, src).collect()
    names = [t.team_name for t in teams]
    assert len(names) == len(set(names))
    assert len({t.team_id for t in teams}) == len(teams)
    want = {n for m in model.clean_matches(repaired) for n in (m["first_team"], m["second_team"], m["winner"]) if n}
    assert set(names) == want
    # a second pipeline over unchanged input appends nothing and keeps every id
    again = CricketPipeline(spark, src).dim_team().collect()
    assert sorted(again) == sorted(teams)


def test_fact_match_measures(spark, case):
    src, _, repaired = case
    facts = jobs.fact_match(spark, src).collect()
    matches = model.clean_matches(repaired)
    assert len(facts) == len(matches)
    summary = model.innings_summary(model.clean_delivery_rows(repaired))
    team_ids = {r.team_name: r.team_id for r in jobs.dim_team(spark, src).collect()}
    got = Counter((f.match_id, f.first_team_id, f.total_score_by_first_team, f.wicket_lost_by_second_team) for f in facts)
    want = Counter()
    for m in matches:
        first = summary.get((m["match_type_number"], m["first_team"]))
        second = summary.get((m["match_type_number"], m["second_team"]))
        want[
            (
                m["match_type_number"],
                team_ids.get(m["first_team"]),
                (first[5] or 0) if first else 0,
                (second[6] or 0) if second else 0,
            )
        ] += 1
    assert got == want


def test_approx_quantiles_within_tolerance(spark, case):
    src, _, repaired = case
    totals = {}
    for k, v in model.innings_scores(repaired).items():
        if v[2] > 0:
            mt = next(model.text(r["info"].get("match_type")) for r in repaired if (r["stg_file_name"], r["stg_file_row_number"]) == k[:2])
            totals.setdefault(mt, []).append(v[4])
    for r in jobs.approx_innings_total_quantiles(spark, src).collect():
        assert r.innings == len(totals[r.match_type])
        assert r.p50 in model.percentile_window(totals[r.match_type], 0.5)
        assert r.p90 in model.percentile_window(totals[r.match_type], 0.9)


def test_batting_and_bowling_records(spark, case):
    src, _, repaired = case
    cols = ["matches", "balls_faced", "runs", "fours", "sixes", "dismissals"]
    got = {(r.batter, r.team, r.match_type): tuple(r[c] for c in cols) for r in jobs.batter_totals(spark, src).collect()}
    assert got == model.batter_totals(repaired)
    cols = ["matches", "balls", "runs_conceded", "wickets", "wides", "no_balls"]
    got = {(r.bowler, r.team, r.match_type): tuple(r[c] for c in cols) for r in jobs.bowler_totals(spark, src).collect()}
    assert got == model.bowler_totals(repaired)


def test_scorecard_dismissals_and_fielding(spark, case):
    src, _, repaired = case
    got = {
        (r.stg_file_name, r.stg_file_row_number, r.innings_index, r.batter): r.how_out
        for r in jobs.batting_scorecard(spark, src).collect()
    }
    assert got == model.how_out(repaired)
    credits = {(r.fielder, r.kind): r.dismissals for r in jobs.fielding_credits(spark, src).collect()}
    assert credits == model.fielding_credits(repaired)


def test_player_careers(spark, case):
    src, _, repaired = case
    got = {
        r.person_id: (list(r.names), list(r.teams), r.matches, r.runs, r.balls_faced, r.wickets, r.catches)
        for r in jobs.player_careers(spark, src).collect()
    }
    assert got == model.player_careers(repaired)


def test_dimension_merge_laws(spark, small_dir):
    from collections import defaultdict

    from lakestar.plans.upsert import _members, dimension_runs
    from lakestar.session import warehouse_root

    rows = dimension_runs(spark, small_dir, "2015-01-01T00:00:00Z", run_id="laws").collect()
    by_dim = defaultdict(list)
    for r in rows:
        by_dim[r.dimension].append(r)
    assert set(by_dim) == {"team", "player", "date", "match_type", "venue"}
    for dim, members in by_dim.items():
        ids = [m.member_id for m in members]
        assert len(ids) == len(set(ids)), dim
        assert len({m.member for m in members}) == len(members), dim
        first = [m.member_id for m in members if m.first_run == 1]
        second = [m.member_id for m in members if m.first_run == 2]
        if first and second:
            assert min(second) > max(first), dim
    # a third run over unchanged input keeps every member and id
    third = CricketPipeline(spark, small_dir, warehouse_root=f"{warehouse_root(spark)}/dimension-runs-laws")
    again = {(r.dimension, r.member, r.member_id) for df in _members(third).values() for r in df.collect()}
    assert again == {(r.dimension, r.member, r.member_id) for r in rows}


def test_matchups_records_and_chases(spark, case):
    src, _, repaired = case
    matchups = {tuple(r[:5]): tuple(r[5:]) for r in jobs.batter_bowler_matchups(spark, src).collect()}
    assert matchups == model.batter_bowler_matchups(repaired)
    records = [tuple(r) for r in jobs.ground_records(spark, src).collect()]
    assert len(records) == len(set(records)) and set(records) == model.ground_records(repaired)
    chases = {tuple(r[:4]): tuple(r[4:]) for r in jobs.chase_win_rates(spark, src).collect()}
    assert chases == model.chase_win_rates(repaired)


def test_partnership_breaks_and_standings(spark, case):
    src, _, repaired = case
    breaks = {tuple(r[:4]): tuple(r[4:]) for r in jobs.bowling_partnership_breaks(spark, src).collect()}
    assert breaks == model.bowling_partnership_breaks(repaired)
    standings, want = {tuple(r[:5]): tuple(r[5:]) for r in jobs.event_standings(spark, src).collect()}, model.event_standings(repaired)
    assert {k: v[:6] for k, v in standings.items()} == {k: v[:6] for k, v in want.items()}
    assert {k: v[6] for k, v in standings.items()} == pytest.approx({k: v[6] for k, v in want.items()}, abs=1e-8)


def test_team_ratings_solve_their_equations(spark, case):
    src, _, repaired = case
    got, want = {tuple(r[:3]): tuple(r[3:]) for r in jobs.team_ratings(spark, src).collect()}, model.team_ratings(model.clean_matches(repaired))
    assert {k: v[:2] for k, v in got.items()} == {k: v[:2] for k, v in want.items()}
    assert {k: v[2] for k, v in got.items()} == pytest.approx({k: v[2] for k, v in want.items()}, rel=1e-4)
    totals = Counter()
    for (*kind, _), (_, _, rating) in got.items():
        totals[tuple(kind)] += rating
    assert all(abs(t - 1) < 1e-9 for t in totals.values())
