"""Physical-plan properties the jobs rely on to scale."""

import pytest

from lakestar.pipeline import CricketPipeline
from lakestar.plans import clean, star, stats
from lakestar.plans.deliveries import innings_summary_per_ball
from lakestar.sources import landed


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def repaired(spark, small_dir):
    return CricketPipeline(spark, small_dir).repaired()


@pytest.fixture(scope="module")
def balls(spark, small_dir):
    return CricketPipeline(spark, small_dir).balls()


def test_flattening_stays_in_the_scan_stage(repaired):
    for df in (clean.clean_deliveries(repaired), clean.clean_players(repaired), clean.clean_deliveries_positions(repaired)):
        p = plan(df)
        assert "Exchange" not in p
        assert "ArrowEvalPython" not in p and "BatchEvalPython" not in p
        assert p.count("Generate") >= 2


def test_json_parsed_once_per_row(spark, small_dir):
    files = landed.read_landed(spark, f"{small_dir}/match_files.parquet")
    for df in (landed.load_raw(files), landed.load_audit(files)):  # arrays and other texts each have a parser
        assert plan(df).count("from_json") + plan(df).count("JsonToStructsEvaluator") == 2


def test_no_documents_wait_for_python(spark, small_dir):
    files = landed.read_landed(spark, f"{small_dir}/match_files.parquet")
    assert "ArrowEvalPython" not in plan(landed.diagnosed_versions(files))
    audit = plan(landed.audit_of(CricketPipeline(spark, small_dir).versions()))
    assert "ArrowEvalPython" in audit and "docs:" not in audit


def test_version_choice_collapses_before_the_shuffle(spark, small_dir):
    files = landed.read_landed(spark, f"{small_dir}/match_files.parquet")
    p = plan(landed.load_raw(files))
    partial, exchange = p.find("WindowGroupLimit"), p.rfind("Exchange")
    assert "Partial" in p and "Final" in p
    assert p.count("Exchange") == 1
    assert partial < exchange  # the final limit sits above the exchange, the partial one below it


@pytest.mark.parametrize(
    "job",
    [innings_summary_per_ball, stats.batter_totals, stats.batting_scorecard, stats.fielding_credits, stats.over_phase_runs],
)
def test_reports_scan_the_balls_once_and_no_documents(balls, job):
    p = plan(job(balls))
    assert p.count("FileScan parquet") == 1
    assert "innings:variant" not in p


def test_chase_results_scan_the_documents_once(repaired):
    assert plan(stats.chase_results(repaired)).count("FileScan parquet") == 1


def test_documents_stay_where_they_are_when_versions_are_chosen(spark, small_dir):
    p = plan(landed.raw_of(CricketPipeline(spark, small_dir).versions()))
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p


def test_aggregates_are_partial_first(balls):
    p = plan(stats.batter_totals(balls))
    assert "partial_sum" in p


def test_deliveries_move_once_for_all_player_roles(spark, small_dir):
    p = CricketPipeline(spark, small_dir)
    deliveries = p.clean_deliveries()
    with_settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in with_settings}
    try:
        for k, v in with_settings.items():
            spark.conf.set(k, v)
        teams = p.dim_team().hint("broadcast")
        lines = plan(star.fact_delivery(deliveries, teams, p.dim_player())).split("\n")
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    # The measures of a delivery pass one exchange; the others carry names and ids alone.
    scans = [line for line in lines if "FileScan parquet" in line and "player_out_kind" in line]
    wide = [line for line in lines if "Exchange hashpartitioning(coalesce(match_id" in line or "Exchange hashpartitioning(match_id" in line]
    by_name = [line for line in lines if any(f"hashpartitioning({role}#" in line for role in ("bowler", "batter", "non_striker"))]
    assert len(scans) == 1 and wide and not by_name
