"""Every column of the smaller reports, on clean and on odd rows, against plain loops over the documents."""

from collections import Counter, defaultdict
from datetime import timezone

import pytest

from lakestar import jobs

import model
from model import at, iso_date, number_of, text, whole


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def case(request, spark):
    src = request.getfixturevalue(request.param)
    raw = model.raw_matches(src)
    repaired = model.repair(raw, model.read_corrections(src))
    return src, raw, repaired, model.clean_matches(repaired), list(model.balls(repaired))


def rows(df, columns):
    plain = lambda v: tuple(v) if isinstance(v, list) else v
    return Counter(tuple(plain(r[c]) for c in columns.split()) for r in df.collect())


def doc_id(r):
    return r["stg_file_name"], r["stg_file_row_number"]


def test_documents(spark, case):
    src, raw, *_ = case
    want = [(*doc_id(r), text(at(r["meta"], "data_version")), iso_date(r["meta"].get("created")), whole(r["meta"].get("revision"))) for r in raw]
    assert rows(jobs.document_meta(spark, src), "stg_file_name stg_file_row_number data_version date_created revision") == Counter(want)
    want = []
    for r in raw:
        day, landed = iso_date(at(r["info"], "dates", 0)), r["stg_modified_ts"]
        landed = landed.replace(tzinfo=landed.tzinfo or timezone.utc).astimezone(timezone.utc).date()
        if day and (landed - day).days > 365:
            want.append((*doc_id(r), number_of(r), day, (landed - day).days))
    assert rows(jobs.late_landings(spark, src), "stg_file_name stg_file_row_number match_type_number event_date lag_days") == Counter(want)


def test_small_dimensions(spark, case):
    src, _, repaired, matches, _ = case
    types = jobs.dim_match_type(spark, src).collect()
    assert {m["match_type"] for m in matches} - {None} <= {r.match_type for r in types}
    assert len({r.match_type_id for r in types}) == len({r.match_type for r in types}) == len(types)
    places = {"match_referee": ("match_referees", 0), "reserve_umpire": ("reserve_umpires", 0), "tv_umpire": ("tv_umpires", 0), "first_umpire": ("umpires", 0), "second_umpire": ("umpires", 1)}
    people = {(at(r["info"], "officials", *at_), role) for r in repaired for role, at_ in places.items()}
    found = jobs.dim_referee(spark, src).collect()
    assert {(r.referee_name, r.referee_type) for r in found} == {p for p in people if p[0] is not None}
    assert len({r.referee_id for r in found}) == len(found)


def test_results(spark, case):
    src, _, repaired, matches, _ = case
    meetings = defaultdict(lambda: [0, 0, 0, 0])
    tosses = defaultdict(lambda: [0, 0])
    for m in matches:
        declared = m["match_result"] == "Result declared"
        teams = sorted(t for t in (m["first_team"], m["second_team"]) if t is not None)
        if len(set(teams)) == 2:
            row = meetings[(*teams, m["match_type"])]
            row[0] += 1
            row[1 + teams.index(m["winner"]) if declared and m["winner"] in teams else 3] += 1
        if declared and m["toss_winner"] is not None:
            tosses[m["match_type"], m["toss_decision"]][0] += 1
            tosses[m["match_type"], m["toss_decision"]][1] += m["toss_winner"] == m["winner"]
    assert rows(jobs.head_to_head(spark, src), "team_a team_b match_type matches a_wins b_wins other") == Counter((*k, *v) for k, v in meetings.items())
    assert rows(jobs.toss_impact(spark, src), "match_type toss_decision matches toss_winner_won win_rate") == Counter((*k, n, w, w / n) for k, (n, w) in tosses.items())
    chases = defaultdict(lambda: [0, 0, 0])
    for r, m in zip(repaired, matches):
        if len(r["innings"]) >= 2 and m["match_result"] == "Result declared":
            first, second = (i.get("team") for i in r["innings"][:2])
            row = chases[m["match_type"]]
            row[0] += 1
            row[1] += m["winner"] == first
            row[2] += m["winner"] == second != first
    assert rows(jobs.chase_results(spark, src), "match_type matches batting_first_wins chasing_wins") == Counter((k, *v) for k, v in chases.items())


def test_balls(spark, case):
    src, _, repaired, matches, balls = case
    year = {doc_id(m): m["event_year"] for m in matches}
    runs, batters, phases, extras, outs = Counter(), defaultdict(list), defaultdict(list), defaultdict(list), defaultdict(list)
    for b in balls:
        d, kind = b["d"], b["match_type"]
        runs[year[b["doc"]], kind, d.get("batter"), b["team"]] += whole(at(d, "runs", "batter")) or 0
        batters[year[b["doc"]], kind].append(d.get("batter"))
        phases[kind, None if b["over"] is None else b["over"] + 1].append(((b["doc"], b["innings"]), whole(at(d, "runs", "total")) or 0, len(d.get("wickets") or [])))
        for name, value in (d.get("extras") or {}).items():
            extras[kind, name].append(value)
        for w in d.get("wickets") or []:
            outs[kind, w.get("kind")].append((b["doc"], b["innings"], b["over_index"], b["ball"]))
    top = []
    for key, n in runs.items():
        rank = 1 + sum(other[:2] == key[:2] and m > n for other, m in runs.items())
        top += [(*key, n, rank)] * (rank <= 10)
    assert rows(jobs.top_run_scorers(spark, src), "year match_type batter team runs rank") == Counter(top)
    want = [(*k, len(v), sum(x[1] for x in v), sum(x[2] for x in v), len({x[0] for x in v})) for k, v in phases.items()]
    assert rows(jobs.over_phase_runs(spark, src), "match_type over deliveries runs wickets innings") == Counter(want)
    assert rows(jobs.extras_by_kind(spark, src), "match_type extra_kind deliveries runs") == Counter((*k, len(v), sum(v)) for k, v in extras.items())
    assert rows(jobs.dismissal_kinds(spark, src), "match_type kind wickets deliveries") == Counter((*k, len(v), len(set(v))) for k, v in outs.items())
    for r in jobs.approx_distinct_batters(spark, src).collect():
        names = batters.pop((r.year, r.match_type))
        assert r.deliveries == len(names) and r.approx_batters == pytest.approx(len(set(names) - {None}), rel=0.05)
    assert not batters


def test_grounds(spark, case):
    src, _, repaired, matches, _ = case
    grounds = defaultdict(list)
    for r, m in zip(repaired, matches):
        if m["venue"] is not None:
            balls = [model._innings_balls(i) for i in r["innings"]]
            grounds[m["venue"].split(",")[0]].append([model._total(b) if b else None for b in balls])
    want = {}
    for name, played in grounds.items():
        batted = [totals for totals in played if any(t is not None for t in totals)]
        mean = sum(t[0] or 0 for t in batted) / len(batted) if batted else None
        want[name] = (len(played), len(batted), mean, max((t for totals in batted for t in totals if t is not None), default=None))
    got = {r.venue_name: (r.matches, r.with_innings, r.first_innings_avg, r.highest_total) for r in jobs.venue_scores(spark, src).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_people(spark, case):
    src, _, repaired, matches, balls = case
    listed, officials, awards, people = defaultdict(dict), Counter(), defaultdict(list), defaultdict(list)
    for r, m in zip(repaired, matches):
        info, doc = r["info"], doc_id(r)
        rosters = info.get("players") or {}
        for team, names in rosters.items():
            for name in names:
                listed[name, team][doc] = m["event_date"]
                person = (at(info, "registry", "people") or {}).get(name)
                if person is not None:
                    people[person, name].append((team, doc))
        officials.update({(name, role) for role, names in (info.get("officials") or {}).items() if isinstance(names, list) for name in names})
        for name in set(info.get("player_of_match") or []):
            awards[name].append({team for team, names in rosters.items() if name in names})
    dates = {k: sorted(d for d in v.values() if d) for k, v in listed.items()}
    want = [(*k, len(v), *(dates[k][i] if dates[k] else None for i in (0, -1))) for k, v in listed.items()]
    assert rows(jobs.player_appearances(spark, src), "player_name country matches first_date last_date") == Counter(want)
    assert rows(jobs.official_appearances(spark, src), "official role matches") == Counter((*k, n) for k, n in officials.items())
    assert rows(jobs.player_of_match_awards(spark, src), "player_name awards teams") == Counter((k, len(v), tuple(sorted(set().union(*v)))) for k, v in awards.items())
    want = [(*k, tuple(sorted({t for t, _ in v})), len({d for _, d in v})) for k, v in people.items()]
    assert rows(jobs.registry_players(spark, src), "person_id player_name teams matches") == Counter(want)

    rosters = {doc_id(r): (number_of(r), r["info"].get("players") or {}) for r in repaired}
    missing = Counter()
    for b in balls:
        number, teams = rosters[b["doc"]]
        for role, team in (("batter", b["team"]), ("non_striker", b["team"]), ("bowler", b["bowling_team"])):
            if b["d"].get(role) not in (teams.get(team) or []):
                missing[(*b["doc"], number, role, b["d"].get(role))] += 1
    assert rows(jobs.unlisted_deliverers(spark, src), "stg_file_name stg_file_row_number match_type_number role player_name deliveries") == Counter((*k, n) for k, n in missing.items())


def test_result_model_splits_by_document_and_gives_probabilities(spark, case):
    src, _, _, matches, _ = case
    scored = jobs.result_model(spark, src).collect()
    assert len(scored) == len(matches)
    assert {r.split for r in scored} <= {"train", "test"} and all(0 <= r.p_first_team_wins <= 1 for r in scored)
    by_doc = {doc_id(m): m for m in matches}
    for r in scored:
        m = by_doc[doc_id(r)]
        known = m["match_result"] == "Result declared" and m["winner"] in (m["first_team"], m["second_team"])
        assert r.label == (float(m["winner"] == m["first_team"]) if known else None)
