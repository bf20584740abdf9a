"""Incremental refresh of the star schema against the brute-force model of every run's inputs."""

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lakestar import jobs
from lakestar.pipeline import CricketPipeline
from lakestar.plans import star
from lakestar.plans.refresh import StarRefresh

import model

CUTOFFS = ("2015-01-01T00:00:00Z", "2020-01-01T00:00:00Z", "2100-01-01T00:00:00Z")
TABLES = {"match_files": "last_modified", "match_corrections": "entered_at"}


def tables_of(source_dir):
    """Rows of the four logged tables, each with how often it occurs, as the model derives them."""
    repaired = model.repair(model.raw_matches(source_dir), model.read_corrections(source_dir))
    deliveries = model.clean_delivery_rows(repaired)
    players = [(model.number_of(r), name, team) for r in repaired for team, names in r["info"].get("players", {}).items() for name in names]
    return {
        "clean_matches": Counter(tuple(v for k, v in m.items() if not k.startswith("stg_")) for m in model.clean_matches(repaired)),
        "clean_players": Counter(players),
        "clean_deliveries": Counter(deliveries),
        "innings_summary": Counter(model.innings_summary(deliveries).items()),
    }


@pytest.fixture(scope="module")
def expected(small_dir, tmp_path_factory):
    """The tables after each run, and the log that follows from them."""
    before, log = {name: Counter() for name in ("clean_matches", "clean_players", "clean_deliveries", "innings_summary")}, set()
    for run, cutoff in enumerate(CUTOFFS, 1):
        folder = str(tmp_path_factory.mktemp("cut"))
        for table, column in TABLES.items():
            rows = pq.read_table(os.path.join(small_dir, f"{table}.parquet")).to_pandas()
            times = rows[column].dt.tz_localize("UTC") if rows[column].dt.tz is None else rows[column]
            rows[times < cutoff].to_parquet(os.path.join(folder, f"{table}.parquet"))
        after = tables_of(folder)
        log |= {(run, t, after[t].total(), (after[t] - before[t]).total(), (before[t] - after[t]).total()) for t in after}
        before = after
    return log


def inputs(spark, source_dir, cutoff):
    p = CricketPipeline(spark, source_dir)
    before = lambda column: F.col(column) < F.lit(cutoff).cast("timestamp")
    return p.landed().filter(before("last_modified")), p.corrections().filter(before("entered_at"))


def rows_of(df):
    return Counter(map(repr, df.select(*sorted(df.columns)).collect()))


def test_every_run_changes_what_the_model_changes(spark, small_dir, expected):
    assert {tuple(r) for r in jobs.incremental_star_refresh(spark, small_dir).collect()} == expected


def test_stopped_run_is_done_again_and_an_unchanged_input_changes_nothing(spark, small_dir, expected, scratch_dir, monkeypatch):
    refresh = StarRefresh(spark, scratch_dir + "/star")
    refresh.run(1, *inputs(spark, small_dir, CUTOFFS[0]))

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as m:
        m.setattr(refresh, "_report_keys", stop)
        with pytest.raises(InterruptedError):
            refresh.run(2, *inputs(spark, small_dir, CUTOFFS[2]))
    assert refresh.runs() == [1]
    refresh.run(2, *inputs(spark, small_dir, CUTOFFS[2]))
    assert {(r.table_name, r.rows) for r in refresh.log().filter("run = 2").collect()} == {(t, n) for run, t, n, _, _ in expected if run == 3}

    names = ["clean_matches", "clean_deliveries", "innings_summary", "dim_team", "dim_player", "dim_venue", "fact_match", "fact_delivery"]
    stored = {name: rows_of(refresh.table(name)) for name in names}
    p = CricketPipeline(spark, small_dir)
    dims = [refresh.table(name) for name in ("dim_team", "dim_date", "dim_match_type", "dim_venue")]
    assert stored["fact_match"] == rows_of(star.fact_match(p.clean_matches(), *dims, p.innings_summary(), keep=["stg_file_name"]))
    deliveries = star.fact_delivery(p.clean_deliveries(), refresh.table("dim_team"), refresh.table("dim_player"))
    assert rows_of(refresh.table("fact_delivery").drop("stg_file_name")) == rows_of(deliveries)

    refresh.run(3, *inputs(spark, small_dir, CUTOFFS[2]))
    assert {(r.added, r.removed) for r in refresh.log().filter("run = 3").collect()} == {(0, 0)}
    assert {name: rows_of(refresh.table(name)) for name in names} == stored
    assert refresh._read("parsed", [3]).isEmpty()
    repeated = {r.value for r in refresh.key_report().filter("run = 3 and name = 'clean_matches'").collect()}
    assert repeated == {str(r.key_value) for r in jobs.primary_key_violations(spark, small_dir).filter("table_name = 'clean_matches'").collect()}
