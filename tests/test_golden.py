"""A small hand-made landing table (made up for the test) run through every layer.

The golden match has one ball with two extras kinds and one with two wickets, so the
flattened delivery table overcounts exactly as documented; the other files exercise the
load, repair and venue rules one at a time.
"""

import datetime as dt
import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from lakestar import jobs
from lakestar.operators import constraints
from lakestar.pipeline import CricketPipeline
from lakestar.plans import star

UTC = dt.timezone.utc


def golden(number=101, **info_changes):
    doc = {
        "meta": {"data_version": "1.0", "created": "2024-01-08", "revision": 1},
        "info": {
            "match_type_number": number, "match_type": "ODI", "season": "2023/24", "overs": 50,
            "team_type": "international", "gender": "female", "dates": ["2024-01-07"],
            "venue": "North Oval, Northtown", "city": "Northtown", "teams": ["Alpha", "Beta"],
            "event": {"name": "Sample Cup", "stage": "Final"}, "outcome": {"winner": "Alpha"},
            "toss": {"winner": "Beta", "decision": "field"},
            "officials": {"match_referees": ["R1"], "umpires": ["U1", "U2"]},
            "players": {"Alpha": ["A1", "A2"], "Beta": ["B1", "B2"]},
        },
        "innings": [
            {"team": "Alpha", "overs": [
                {"over": 0, "deliveries": [
                    {"bowler": "B1", "batter": "A1", "non_striker": "A2", "runs": {"batter": 4, "extras": 0, "total": 4}},
                    {"bowler": "B1", "batter": "A1", "non_striker": "A2", "runs": {"batter": 0, "extras": 1, "total": 1},
                     "extras": {"wides": 1}},
                    {"bowler": "B1", "batter": "A1", "non_striker": "A2", "runs": {"batter": 0, "extras": 3, "total": 3},
                     "extras": {"legbyes": 2, "noballs": 1}},
                    {"bowler": "B1", "batter": "A1", "non_striker": "A2", "runs": {"batter": 6, "extras": 0, "total": 6}}]},
                {"over": 1, "deliveries": [
                    {"bowler": "B2", "batter": "A2", "non_striker": "A1", "runs": {"batter": 0, "extras": 0, "total": 0},
                     "wickets": [{"kind": "caught", "player_out": "A2", "fielders": [{"name": "B1"}]}]}]}]},
            {"team": "Beta", "overs": [
                {"over": 0, "deliveries": [
                    {"bowler": "A1", "batter": "B1", "non_striker": "B2", "runs": {"batter": 1, "extras": 0, "total": 1}},
                    {"bowler": "A1", "batter": "B2", "non_striker": "B1", "runs": {"batter": 0, "extras": 1, "total": 1},
                     "extras": {"byes": 1},
                     "wickets": [{"kind": "run out", "player_out": "B2"}, {"kind": "retired hurt", "player_out": "B1"}]}]}]},
        ],
    }
    for path, value in info_changes.items():
        target = doc["info"]
        keys = path.split("__")
        for k in keys[:-1]:
            target = target[k]
        if value is None:
            target.pop(keys[-1], None)
        else:
            target[keys[-1]] = value
    return doc


def ts(day):
    return dt.datetime(2024, 2, day, tzinfo=UTC)


def write_source(root, files, corrections=()):
    pq.write_table(
        pa.table(
            {
                "file_name": [f[0] for f in files],
                "last_modified": pa.array([f[1] for f in files], pa.timestamp("us", tz="UTC")),
                "content": [f[2] for f in files],
            }
        ),
        f"{root}/match_files.parquet",
    )
    cols = ["correction_id", "file_name", "file_row_number", "match_type_number", "action", "new_match_type_number", "note", "entered_at"]
    rows = list(corrections)
    pq.write_table(
        pa.table(
            {
                "correction_id": pa.array([r[0] for r in rows], pa.int64()),
                "file_name": pa.array([r[1] for r in rows], pa.string()),
                "file_row_number": pa.array([r[2] for r in rows], pa.int64()),
                "match_type_number": pa.array([r[3] for r in rows], pa.int64()),
                "action": pa.array([r[4] for r in rows], pa.string()),
                "new_match_type_number": pa.array([r[5] for r in rows], pa.int64()),
                "note": pa.array([None for _ in rows], pa.string()),
                "entered_at": pa.array([r[6] for r in rows], pa.timestamp("us", tz="UTC")),
            }
        ).select(cols),
        f"{root}/match_corrections.parquet",
    )
    pq.write_table(
        pa.table(
            {
                "registry_id": pa.array([1, 2], pa.int64()),
                "venue_name": [" north oval ", "North Oval"],
                "city": ["NORTHTOWN", "Northtown"],
                "capacity": pa.array([1000, 2000], pa.int64()),
                "latitude": pa.array([None, None], pa.decimal128(10, 6)),
                "updated_at": pa.array([ts(1), ts(2)], pa.timestamp("us", tz="UTC")),
                **{c: pa.array([None, None], pa.string()) for c in ("state", "country", "continent", "end_names", "pitch", "playing_area", "other_sports", "curator")},
                "flood_light": pa.array([None, None], pa.bool_()),
                "established_date": pa.array([None, None], pa.date32()),
                "longitude": pa.array([None, None], pa.decimal128(10, 6)),
            }
        ),
        f"{root}/venue_registry.parquet",
    )
    return root


@pytest.fixture()
def golden_only(scratch_dir):
    return write_source(scratch_dir, [("g/101.json", ts(1), json.dumps(golden(), indent=2))])


def test_golden_layers(spark, golden_only):
    src = golden_only
    m = jobs.clean_matches(spark, src).collect()
    assert len(m) == 1
    assert (m[0].match_stage, m[0].match_result, m[0].toss_decision, m[0].winner) == ("Final", "Result declared", "Field", "Alpha")
    assert jobs.clean_players(spark, src).count() == 4
    assert jobs.clean_deliveries(spark, src).count() == 9
    assert jobs.fact_delivery(spark, src).count() == 9
    cols = ["over_played", "total_bowls", "extra_runs", "total", "wickets"]
    flat = {r.team_name: tuple(r[c] for c in cols) for r in jobs.innings_summary(spark, src).collect()}
    assert flat == {"Alpha": (2, 6, 4, 17, 1), "Beta": (1, 3, 2, 3, 2)}
    per_ball = {r.team_name: tuple(r[c] for c in cols) for r in jobs.innings_summary_per_ball(spark, src).collect()}
    assert per_ball == {"Alpha": (2, 5, 4, 14, 1), "Beta": (1, 2, 1, 2, 2)}
    d = jobs.dim_date(spark, src).collect()[0]
    assert (d.day_of_week, d.day_of_week_name, d.is_weekend, d.quarter_num, d.day_of_year) == (0, "Sun", True, 1, 7)
    v = jobs.dim_venue(spark, src).collect()[0]
    assert (v.venue_name, v.city) == ("North Oval", "Northtown")
    o = jobs.match_officials(spark, src).collect()[0]
    assert (o.match_referee, o.reserve_umpire, o.tv_umpire, o.first_umpire, o.second_umpire) == ("R1", None, None, "U1", "U2")
    f = jobs.fact_match(spark, src).collect()[0]
    assert (f.total_score_by_first_team, f.total_score_by_second_team, f.balls_per_over, f.total_overs) == (17, 3, 6, 50)
    assert f.venue_id is not None and f.fours_by_first_team is None
    c = jobs.fact_match_complete(spark, src).collect()[0]
    assert (c.fours_by_first_team, c.sixes_by_first_team, c.extra_bowls_played_by_first_team) == (1, 1, 2)
    assert c.referee_id is not None
    e = jobs.venue_enrichment(spark, src).collect()[0]
    assert e.capacity == 2000  # the later registry entry is current


def test_load_rules(spark, scratch_dir):
    g = json.dumps(golden(), indent=2)
    files = [
        ("f/trunc.json", ts(1), g[: len(g) // 2]),
        ("f/trunc.json", ts(3), json.dumps(golden(102))),
        ("f/trunc.json", ts(3), json.dumps(golden(102))),  # an exact repeat of a version
        ("f/pair.json", ts(1), json.dumps([golden(103), golden(104)])),
        ("f/noinn.json", ts(1), json.dumps({k: v for k, v in golden(105).items() if k != "innings"})),
        ("f/trail.json", ts(1), json.dumps(golden(106)) + "\n}"),
        ("f/empty.json", ts(1), ""),
        ("f/later_bad.json", ts(1), json.dumps(golden(107))),
        ("f/later_bad.json", ts(4), '{"meta": {}, "meta": {}}'),
    ]
    src = write_source(scratch_dir, files)
    raw = {(r.stg_file_name, r.stg_file_row_number): json.loads(r.info)["match_type_number"] for r in jobs.raw_matches(spark, src).collect()}
    assert raw == {("f/trunc.json", 1): 102, ("f/pair.json", 1): 103, ("f/pair.json", 2): 104, ("f/later_bad.json", 1): 107}
    audit = {(r.file_name, r.last_modified.day): (r.status, r.reason, r.is_current) for r in jobs.load_audit(spark, src).collect()}
    assert audit[("f/trunc.json", 1)] == ("rejected", "syntax", False)
    assert audit[("f/trunc.json", 3)] == ("loaded", None, True)
    assert audit[("f/noinn.json", 1)] == ("rejected", "missing_root", True)
    assert audit[("f/trail.json", 1)] == ("rejected", "trailing_text", True)
    assert audit[("f/empty.json", 1)] == ("rejected", "empty", True)
    assert audit[("f/later_bad.json", 4)] == ("rejected", "duplicate_key", True)
    assert len(audit) == 8
    listed = {r.file_name: (r.size, r.versions) for r in jobs.list_files(spark, src).collect()}
    assert listed["f/empty.json"] == (0, 1) and listed["f/trunc.json"][1] == 2


def test_clean_rules(spark, scratch_dir):
    docs = [
        golden(201, city=""),
        golden(202, city="null", event={"name": "Cup", "match_number": 7, "stage": "Final"}),
        golden(203, event={"name": "Cup"}, outcome={"result": "tie"}),
        golden(204, outcome={"result": "no result"}),
        golden(205, outcome={"result": "draw", "winner": None}),
    ]
    src = write_source(scratch_dir, [(f"c/{i}.json", ts(1), json.dumps(d)) for i, d in enumerate(docs)])
    rows = {r.match_type_number: r for r in jobs.clean_matches(spark, src).collect()}
    assert rows[201].city is None and rows[202].city is None
    assert rows[202].match_stage == "7" and rows[203].match_stage == "NA"
    assert (rows[203].match_result, rows[203].winner) == ("Tie", "NA")
    assert (rows[204].match_result, rows[205].match_result) == ("No result", "draw")
    teams = {r.team_name for r in jobs.dim_team(spark, src).collect()}
    assert teams == {"Alpha", "Beta", "NA"}


def test_repair_rules(spark, scratch_dir):
    twin = golden(301, event={"stage": "Final"})  # the copy without an event name
    later = golden(302, dates=["2024-03-01"])
    bystander = golden(400, dates=["2024-03-01"], teams=["Gamma", "Delta"])
    files = [
        ("r/a.json", ts(1), json.dumps(golden(301))),
        ("r/b.json", ts(1), json.dumps(twin)),
        ("r/c.json", ts(1), json.dumps(golden(302))),
        ("r/d.json", ts(1), json.dumps(later)),
        ("r/e.json", ts(1), json.dumps(bystander)),
    ]
    corrections = [
        (1, "r/b.json", 1, 301, " DROP ", None, ts(5)),
        (2, "r/d.json", 1, 302, "renumber", 9302, ts(5)),
        (3, "r/d.json", 1, 302, "Renumber", 9302, ts(6)),  # entered twice
        (4, "r/e.json", 1, 999, "drop", None, ts(5)),  # number no longer matches
        (5, "r/x.json", 1, 1, "drop", None, ts(5)),  # no such document
        (6, "r/a.json", 1, 301, "hold", None, ts(5)),
        (7, "r/a.json", 1, 301, "renumber", None, ts(5)),
    ]
    src = write_source(scratch_dir, files, corrections)
    dup = jobs.duplicate_matches(spark, src).collect()
    assert [(r.match_type_number, r.stg_file_name, r.copies) for r in dup] == [
        (301, "r/a.json", 2), (301, "r/b.json", 2), (302, "r/c.json", 2), (302, "r/d.json", 2)
    ]
    numbers = sorted(r.match_type_number for r in jobs.clean_matches(spark, src).collect())
    assert numbers == [301, 302, 400, 9302]
    stale = {r.correction_id: r.reason for r in jobs.stale_corrections(spark, src).collect()}
    assert stale == {4: "number_changed", 5: "no_document", 6: "unknown_action", 7: "missing_value"}
    recon = {r.layer: r for r in jobs.layer_reconciliation(spark, src).collect()}
    assert recon["matches"].repeated == 0 and recon["deliveries"].missing == 0


def test_venue_and_player_lookups(spark, scratch_dir):
    docs = [
        golden(501, venue="East Park", city="X"),
        golden(502, venue="East Park", city=None),
        golden(503, venue="West Park", city="X"),
        golden(504, venue="West Park", city="Y"),
        golden(505, venue="Lonely Ground", city=None),
    ]
    docs[4]["innings"] = []
    shared = golden(506, players={"Alpha": ["A1", "A2"], "Beta": ["B1", "B2", "A1"]})
    docs.append(shared)
    src = write_source(scratch_dir, [(f"v/{i}.json", ts(1), json.dumps(d)) for i, d in enumerate(docs)])
    venues = {(r.venue_name, r.city) for r in jobs.dim_venue(spark, src).collect()}
    assert {("East Park", "X"), ("West Park", "Y"), ("Lonely Ground", "NA")} <= venues
    assert ("West Park", "X") not in venues
    filled = {(r.venue_name, r.city) for r in jobs.dim_venue_filled(spark, src).collect()}
    assert {("West Park", "X"), ("West Park", "Y"), ("East Park", "X")} <= filled
    facts = {r.match_id: r for r in jobs.fact_match(spark, src).collect()}
    assert facts[501].venue_id is not None and facts[502].venue_id is None and facts[505].venue_id is None
    assert facts[505].total_score_by_first_team == 0 and facts[505].bowls_played_by_second_team == 0
    filled_facts = {r.match_id: r for r in jobs.fact_match_filled_venue(spark, src).collect()}
    assert all(r.venue_id is not None for r in filled_facts.values())
    conflicts = {r.venue_name: list(r.cities) for r in jobs.venue_city_conflicts(spark, src).collect()}
    assert conflicts == {"West Park": ["X", "Y"]}
    recon = {r.layer: r for r in jobs.layer_reconciliation(spark, src).collect()}
    assert recon["deliveries"].missing == 1
    # A1 is listed for both teams in one match: name-only lookups double those rows
    by_name = jobs.fact_delivery(spark, src).count()
    by_team = jobs.fact_delivery_by_team(spark, src).count()
    assert by_team == jobs.clean_deliveries(spark, src).count()
    assert by_name > by_team
    shared_names = {r.player_name: list(r.team_names) for r in jobs.shared_player_names(spark, src).collect()}
    assert shared_names == {"A1": ["Alpha", "Beta"]}


def test_fact_write_fails_on_out_of_range_total(spark, scratch_dir):
    big = golden(601)
    over = big["innings"][0]["overs"][0]["deliveries"][0]
    over["runs"] = {"batter": 4, "extras": 0, "total": 1000}
    src = write_source(scratch_dir, [("w/big.json", ts(1), json.dumps(big))])
    report = jobs.conform_fact_schema(spark, src).collect()
    assert [(r.column_name, r.value) for r in report] == [("total_score_by_first_team", "1013")]
    with pytest.raises(Exception, match="fact_match breaks its declaration"):
        jobs.fact_match(spark, src)
    # earlier layers stay published; a rerun resumes from the first unpublished layer
    p = CricketPipeline(spark, src)
    assert p.wh_published(p.wh.layer_path("clean_deliveries"))
    assert not p.wh_published(p.wh.layer_path("fact_match"))


def test_missing_toss_winner_fails_not_null(spark, scratch_dir):
    doc = golden(701)
    doc["info"]["toss"] = {"decision": "bat"}
    src = write_source(scratch_dir, [("n/a.json", ts(1), json.dumps(doc))])
    with pytest.raises(Exception, match="toss_winner_team_id"):
        jobs.fact_match(spark, src)


def test_null_report_runs_where_publishing_fails(spark, scratch_dir):
    doc = golden(801)
    doc["info"]["toss"] = {"decision": "bat"}
    doc["innings"][0]["overs"][0]["deliveries"][0].pop("bowler")
    src = write_source(scratch_dir, [("n/b.json", ts(1), json.dumps(doc))])
    nulls = {(r.table_name, r.column_name): r.nulls for r in jobs.not_null_violations(spark, src).collect()}
    assert nulls[("clean_deliveries", "bowler")] == 1
    assert nulls[("fact_match", "toss_winner_team_id")] == 1
    assert nulls[("raw_matches", "info")] == 0
    with pytest.raises(Exception, match="bowler"):
        jobs.clean_deliveries(spark, src)


def test_results_do_not_depend_on_ansi_mode(spark, golden_only):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        outs = []
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            outs.append(sorted(tuple(r) for r in jobs.innings_scores(spark, golden_only).collect()))
        assert outs[0] == outs[1]
        assert all(r[-1] >= 0 for r in outs[1])
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_key_reports_run_where_publishing_fails(spark, scratch_dir):
    doc, twin = golden(811), golden(811)
    doc["info"]["toss"] = {"decision": "bat"}
    twin["info"]["toss"]["winner"] = "Nobody"  # names no team that plays
    src = write_source(scratch_dir, [("k/a.json", ts(1), json.dumps(doc)), ("k/b.json", ts(1), json.dumps(twin))])
    repeated = {(r.table_name, r.key_value): r.rows for r in jobs.primary_key_violations(spark, src).collect()}
    balls = jobs.clean_deliveries(spark, src).count()
    assert repeated == {("clean_matches", "811"): 2, ("fact_match", "811"): 2, ("fact_delivery", "811"): balls}
    assert jobs.foreign_key_orphans(spark, src).count() == 0
    with pytest.raises(Exception, match="toss_winner_team_id"):
        jobs.star_schema_refresh(spark, src)
    report = CricketPipeline(spark, src).key_report().collect()  # was written before the facts failed
    assert [tuple(r) for r in report] == [("clean_matches", "811", 2)]


def test_orphans_and_absent_keys(spark):
    child = spark.createDataFrame([(1,), (1,), (2,), (None,), (3,)], "k long")
    parent = spark.createDataFrame([(2,), (2,), (None,), (4,)], "p long")
    orphans = constraints.foreign_key_orphans({"child.k": (child, "k", parent, "p"), "parent.p": (parent, "p", child, "k")})
    assert {tuple(r) for r in orphans.collect()} == {("child.k", "1", 2), ("child.k", "3", 1), ("parent.p", "4", 1)}
    absent = constraints.primary_key_violations({"child": (child, "k"), "parent": (parent, "p")})
    assert {tuple(r) for r in absent.collect()} == {("child", "1", 2), ("child", "NULL", 1), ("parent", "2", 2), ("parent", "NULL", 1)}


def test_a_refresh_writes_the_facts_anew(spark, scratch_dir, monkeypatch):
    src = write_source(scratch_dir, [("r/a.json", ts(1), json.dumps(golden(821)))])
    assert [r.balls_per_over for r in jobs.star_schema_refresh(spark, src).collect()] == [6]
    build = star.fact_match
    monkeypatch.setattr(star, "fact_match", lambda *a, **k: build(*a, **k).withColumn("balls_per_over", F.lit(8).cast("bigint")))
    jobs.star_schema_refresh(spark, src)
    assert [r.balls_per_over for r in jobs.fact_match(spark, src).collect()] == [8]


def test_a_roster_of_an_unknown_team_is_named(spark, scratch_dir):
    doc = golden(831)
    doc["info"]["players"]["Gamma"] = ["G1"]
    src = write_source(scratch_dir, [("u/a.json", ts(1), json.dumps(doc))])
    with pytest.raises(Exception, match="no team_id for the players of: Gamma"):
        jobs.dim_player(spark, src)
    p = CricketPipeline(spark, src)
    assert not p.wh_published(p.wh.dimension_path("dim_player"))
    nulls = {(r.table_name, r.column_name): r.nulls for r in jobs.not_null_violations(spark, src).collect()}
    assert nulls["dim_player", "team_id"] == 1
