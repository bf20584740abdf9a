"""Runnable jobs: each takes ``(spark, source_dir)`` and returns its result DataFrame.

``source_dir`` holds the landing table (``match_files.parquet``), the curator's corrections
(``match_corrections.parquet``) and the ground registry (``venue_registry.parquet``).  Jobs
that publish a layer do so through :class:`~lakestar.pipeline.CricketPipeline`, so the
layers they depend on are built once and then read back from the warehouse.
Results never contain VARIANT values: documents are handed out as JSON text.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.functions import variant as V
from lakestar.operators.flatten import explode_entries, root_path_column
from lakestar.pipeline import CricketPipeline
from lakestar.plans import clean, quality, repair, stats
from lakestar.plans.deliveries import innings_summary_per_ball as _per_ball
from lakestar.sources import landed
from lakestar.sources.landed import LINEAGE


def _pipe(spark: SparkSession, source_dir: str) -> CricketPipeline:
    return CricketPipeline(spark, source_dir)


def _raw_text(df: DataFrame) -> DataFrame:
    return df.select(
        V.json_text("meta").alias("meta"), V.json_text("info").alias("info"), V.json_text("innings").alias("innings"), *LINEAGE
    )


def _whole_document() -> Column:
    members = F.create_map(F.lit("meta"), "meta", F.lit("info"), "info", F.lit("innings"), "innings")
    return F.to_variant_object(members)


# ---------------------------------------------------------------- landing and raw


def list_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage inventory: one row per file name with its current size, time and hash."""
    return landed.list_files(_pipe(spark, source_dir).landed())


def preview_file(spark: SparkSession, source_dir: str, file_name: str | None = None) -> DataFrame:
    """One landed file queried in place, as raw rows, before anything is loaded.

    Without a ``file_name`` the first file name in the landing table is previewed.
    """
    files = _pipe(spark, source_dir).landed()
    if file_name is None:
        first = files.agg(F.min("file_name")).first()
        file_name = first[0] if first else ""
    return _raw_text(landed.preview_file(files, file_name))


def split_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each file's current version split into its documents."""
    return landed.split_documents(_pipe(spark, source_dir).landed())


def raw_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bulk load into the raw match table (published), unloadable versions quarantined."""
    return _raw_text(_pipe(spark, source_dir).raw())


def load_stage_folder(
    spark: SparkSession, folder: str, prefix: str = "", file_name: Callable[[Column], Column] = lambda path: path
) -> DataFrame:
    """Load a folder of JSON match files into the raw match table of its own warehouse.

    The warehouse also gets the folder's listing and the quarantine of files that can't be loaded.
    ``prefix`` and ``file_name`` are those of :func:`lakestar.sources.landed.read_folder`.
    """
    p = CricketPipeline(spark, folder, landed_files=lambda: landed.read_folder(spark, folder, prefix, file_name), selection=f"prefix={prefix}|")
    p.listing()
    return _raw_text(p.raw())


def load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status, documents and first error position of every landed version (published)."""
    return _pipe(spark, source_dir).load_audit().drop("content_md5")


def document_meta(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.document_meta(_pipe(spark, source_dir).raw())


def late_landings(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.late_landings(_pipe(spark, source_dir).raw())


def explode_path(spark: SparkSession, source_dir: str, path: str = "$.info.officials") -> DataFrame:
    """Generic one-level flatten of ``path`` in every raw document (outer: never drops one).

    ``$`` is the document itself, with the members meta, info and innings; a path that no
    document has gives one row of NULLs for each.
    """
    raw = _pipe(spark, source_dir).raw()
    root, rest = root_path_column(path) if path != "$" else ("", "$")
    if path == "$":
        value = _whole_document()
    elif root in ("meta", "info", "innings"):
        value = V.get(root, rest)
    else:
        value = F.lit(None).cast("variant")
    rows = explode_entries(raw, value, ["stg_file_name", "stg_file_row_number"], outer=True)
    full = F.when(F.col("key").isNotNull(), F.concat(F.lit(path + "."), F.col("key"))).when(
        F.col("pos").isNotNull(), F.concat(F.lit(path + "["), F.col("pos").cast("string"), F.lit("]"))
    )
    return rows.select(
        "stg_file_name",
        "stg_file_row_number",
        "pos",
        "key",
        V.json_text("value").alias("value"),
        full.alias("full_path"),
    )


def profile_json(spark: SparkSession, source_dir: str) -> DataFrame:
    from lakestar.operators.profile import profile_documents

    raw = _pipe(spark, source_dir).raw()
    docs = raw.select(
        "stg_file_name",
        "stg_file_row_number",
        _whole_document().alias("doc"),
    )
    return profile_documents(docs, ["stg_file_name", "stg_file_row_number"], "doc")


def incremental_reload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarterly re-runnable loads from 2005-04-01 to 2025-07-01; returns every handled version.

    Runs already committed in the warehouse are skipped, so calling this again (after a stop, or
    once more files have landed) resumes instead of reloading.
    """
    from lakestar.sources.incremental import IncrementalLoader, quarter_starts

    p = _pipe(spark, source_dir)
    loader = IncrementalLoader(spark, p.landed(), f"{p.wh.root}/incremental")
    log = loader.run_all(quarter_starts("2005-04-01", "2025-07-01"))
    return log.select("cutoff", "file_name", "last_modified", "action", "documents")


# ---------------------------------------------------------------- repair


def duplicate_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    return repair.duplicate_matches(_pipe(spark, source_dir).raw())


def repair_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Corrections applied to the raw table, written to a new location (published)."""
    return _raw_text(_pipe(spark, source_dir).repaired())


def stale_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _pipe(spark, source_dir)
    return repair.stale_corrections(p.raw(), p.corrections())


# ---------------------------------------------------------------- clean layer


def clean_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    return _pipe(spark, source_dir).clean_matches()


def clean_players(spark: SparkSession, source_dir: str) -> DataFrame:
    return _pipe(spark, source_dir).clean_players()


def clean_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    return _pipe(spark, source_dir).clean_deliveries()


def clean_deliveries_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.clean_deliveries_positions(_pipe(spark, source_dir).repaired())


def match_officials(spark: SparkSession, source_dir: str) -> DataFrame:
    return _pipe(spark, source_dir).match_officials()


def layer_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _pipe(spark, source_dir)
    return quality.layer_reconciliation(p.repaired(), p.clean_matches(), p.clean_players(), p.clean_deliveries())


# ---------------------------------------------------------------- dimensions and facts


def dim_team(spark: SparkSession, source_dir: str) -> DataFrame:
    return _pipe(spark, source_dir).dim_team()


def dim_player(spark: SparkSession, source_dir: str) -> DataFrame:
    return _pipe(spark, source_dir).dim_player()


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return _pipe(spark, source_dir).dim_date()


def dim_match_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return _pipe(spark, source_dir).dim_match_type()


def dim_venue(spark: SparkSession, source_dir: str) -> DataFrame:
    return _pipe(spark, source_dir).dim_venue()


def dim_venue_filled(spark: SparkSession, source_dir: str) -> DataFrame:
    return _pipe(spark, source_dir).dim_venue_filled()


def dim_referee(spark: SparkSession, source_dir: str) -> DataFrame:
    return _pipe(spark, source_dir).dim_referee()


def venue_enrichment(spark: SparkSession, source_dir: str) -> DataFrame:
    from lakestar.plans.star import venue_enrichment as enrich

    p = _pipe(spark, source_dir)
    return enrich(p.dim_venue(), p.registry())


def innings_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return _pipe(spark, source_dir).innings_summary()


def innings_summary_per_ball(spark: SparkSession, source_dir: str) -> DataFrame:
    return _per_ball(_balls(spark, source_dir))


def fact_match(spark: SparkSession, source_dir: str) -> DataFrame:
    return _pipe(spark, source_dir).fact_match()


def fact_match_complete(spark: SparkSession, source_dir: str) -> DataFrame:
    return _pipe(spark, source_dir).fact_match_complete()


def fact_match_filled_venue(spark: SparkSession, source_dir: str) -> DataFrame:
    return _pipe(spark, source_dir).fact_match_filled_venue()


def fact_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    return _pipe(spark, source_dir).fact_delivery()


def fact_delivery_by_team(spark: SparkSession, source_dir: str) -> DataFrame:
    from lakestar.plans.star import fact_delivery_by_team as by_team

    p = _pipe(spark, source_dir)
    return by_team(p.clean_deliveries(), p.clean_matches(), p.dim_team(), p.dim_player())


def star_schema_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build every layer in order (resuming after a stop) and return the match fact."""
    return _pipe(spark, source_dir).refresh()


def conform_fact_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every offending value of both facts, computed without enforcing the rules."""
    p = CricketPipeline(spark, source_dir, enforce=False)
    return quality.conform_fact_schema(p.fact_match(), p.fact_delivery())


def not_null_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null counts of every declared not-null column, taken before the rules are enforced."""
    return quality.not_null_violations(CricketPipeline(spark, source_dir, enforce=False).tables())


def primary_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared key values that are repeated or absent, taken before any rule is enforced."""
    return quality.primary_key_report(CricketPipeline(spark, source_dir, enforce=False).tables())


def foreign_key_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child keys without a parent, taken before any rule is enforced."""
    return quality.foreign_key_report(CricketPipeline(spark, source_dir, enforce=False).tables())


def incremental_star_refresh(
    spark: SparkSession, source_dir: str, cutoffs: tuple[str, ...] = ("2015-01-01T00:00:00Z", "2020-01-01T00:00:00Z")
) -> DataFrame:
    """What each of several runs changed: one over everything before each cutoff, and one over all."""
    from lakestar.plans.refresh import StarRefresh

    p = _pipe(spark, source_dir)
    refresh = StarRefresh(spark, p.wh.layer_path("star_refresh"))
    for number, cutoff in enumerate([*cutoffs, None], 1):
        known = lambda column: F.lit(True) if cutoff is None else F.col(column) < F.lit(cutoff).cast("timestamp")
        refresh.run(number, p.landed().filter(known("last_modified")), p.corrections().filter(known("entered_at")))
    return refresh.log()


def dimension_upsert(spark: SparkSession, source_dir: str, cutoff: str = "2015-01-01T00:00:00Z") -> DataFrame:
    """Two dimension runs into a fresh warehouse: landings before ``cutoff``, then everything."""
    from lakestar.plans.upsert import dimension_runs

    return dimension_runs(spark, source_dir, cutoff, run_id=uuid.uuid4().hex[:12])


# ---------------------------------------------------------------- reports


def _matches(spark, source_dir):
    return _pipe(spark, source_dir).clean_matches()


def _repaired(spark, source_dir):
    return _pipe(spark, source_dir).repaired()


def _balls(spark, source_dir):
    return _pipe(spark, source_dir).balls()


def team_results(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.team_results(_matches(spark, source_dir))


def head_to_head(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.head_to_head(_matches(spark, source_dir))


def toss_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.toss_impact(_matches(spark, source_dir))


def chase_results(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.chase_results(_repaired(spark, source_dir))


def batter_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.batter_totals(_balls(spark, source_dir))


def bowler_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.bowler_totals(_balls(spark, source_dir))


def top_run_scorers(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.top_run_scorers(_balls(spark, source_dir))


def over_phase_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.over_phase_runs(_balls(spark, source_dir))


def extras_by_kind(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.extras_by_kind(_balls(spark, source_dir))


def dismissal_kinds(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.dismissal_kinds(_balls(spark, source_dir))


def venue_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.venue_scores(_matches(spark, source_dir), _balls(spark, source_dir))


def player_appearances(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _pipe(spark, source_dir)
    return stats.player_appearances(p.clean_players(), p.clean_matches())


def official_appearances(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.official_appearances(_repaired(spark, source_dir))


def player_of_match_awards(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.player_of_match_awards(_repaired(spark, source_dir))


def fielding_credits(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.fielding_credits(_balls(spark, source_dir))


def batting_partnerships(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.batting_partnerships(_balls(spark, source_dir))


def approx_distinct_batters(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.approx_distinct_batters(_balls(spark, source_dir))


def approx_innings_total_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.approx_innings_total_quantiles(_balls(spark, source_dir))


def innings_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.innings_scores(_balls(spark, source_dir))


def batting_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.batting_scorecard(_balls(spark, source_dir))


def bowling_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.bowling_scorecard(_balls(spark, source_dir))


def registry_players(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.registry_players(_repaired(spark, source_dir))


def shared_player_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.shared_player_names(_pipe(spark, source_dir).clean_players())


def unlisted_deliverers(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.unlisted_deliverers(_repaired(spark, source_dir))


def venue_city_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.venue_city_conflicts(_matches(spark, source_dir))


def result_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per match: probability that the first-listed team wins, from pre-match attributes."""
    from lakestar.plans.model import result_model as fit_and_score

    return fit_and_score(_matches(spark, source_dir))


def player_careers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Career figures per registry person id, across teams and name spellings."""
    return stats.player_careers(_repaired(spark, source_dir))


def batter_bowler_matchups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Record of every batter against every bowler, with namesakes kept apart."""
    return stats.batter_bowler_matchups(_balls(spark, source_dir))


def ground_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Highest and lowest completed innings at each ground."""
    return stats.ground_records(_balls(spark, source_dir))


def chase_win_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often chasing sides won from each state of the chase."""
    return stats.chase_win_rates(_matches(spark, source_dir), _balls(spark, source_dir))


def event_standings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Points table of every competition with limited overs."""
    return stats.event_standings(_matches(spark, source_dir), _balls(spark, source_dir))


def bowling_partnership_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Who took the wicket that ended each batting partnership."""
    return stats.bowling_partnership_breaks(_balls(spark, source_dir))


def team_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ratings of teams by whom they beat."""
    from lakestar.plans import ratings

    return ratings.team_ratings(_matches(spark, source_dir))
