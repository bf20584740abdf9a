"""The layered cricket pipeline: landed files -> raw -> repaired raw -> clean -> star schema.

:class:`CricketPipeline` publishes each layer once per input version and hands later layers
the *stored* table, so JSON is parsed once and every downstream job starts from columnar
Parquet.  Each layer's declared not-null and width rules are folded into its write: a bad
value fails that write, earlier layers stay published, and a rerun resumes at the first
layer without a ``_SUCCESS`` marker.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.operators.constraints import require_not_null
from lakestar.plans import clean, quality, repair, star
from lakestar.plans.deliveries import ball_table, delivered, has_extra
from lakestar.sources import landed
from lakestar.storage import LAYOUT_VERSION, Warehouse, exists, few_at_once, is_published, many_small_files, published_parts, write_table

LANDED_TABLE = "match_files.parquet"
LANDED_FOLDER = "match_files"
CORRECTIONS_TABLE = "match_corrections.parquet"
REGISTRY_TABLE = "venue_registry.parquet"

DIMENSIONS = ("dim_team", "dim_player", "dim_date", "dim_match_type", "dim_venue", "dim_referee")


class CricketPipeline:
    """All layers of one source folder (holding the landing, corrections and registry tables)."""

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        warehouse_root: str | None = None,
        buckets: int | None = None,
        landed_before: str | None = None,
        enforce: bool = True,
        landed_files: Callable[[], DataFrame] | None = None,
        selection: str = "",
    ):
        """``landed_before`` (an ISO timestamp with its zone, e.g. ``2015-01-01T00:00:00Z``) restricts
        the landing table to earlier versions.

        ``landed_files`` reads the landed files where they aren't a table or folder in ``source_dir``, and
        ``selection`` says which of them it takes, so that another selection gets tables of its own.

        With ``enforce=False`` the declared not-null and width rules are not applied, so that tables can be
        inspected *before* publishing.  Layers without rules are shared, and so are tables that have
        been published, as these keep their rules; only what is left is built apart from them.
        """
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        self.landed_before = landed_before
        self.enforce = enforce
        self.landed_files = landed_files
        inputs = [self.path(LANDED_TABLE), self.path(LANDED_FOLDER), self.path(CORRECTIONS_TABLE)]
        if landed_files:
            inputs.append(self.source_dir)
        tag = selection + (f"landed_before={landed_before}" if landed_before else "")
        self.wh = Warehouse(spark, self.source_dir, warehouse_root, inputs, tag)
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions", "64"))
        self._memo: dict[str, DataFrame] = {}
        self._landed: DataFrame | None = None

    def path(self, table: str) -> str:
        return f"{self.source_dir}/{table}"

    # -------------------------------------------------------------- inputs

    def landed(self) -> DataFrame:
        """The landing table, or the files of the landing folder where there is no table.

        A folder is listed once, however many layers are built from it.
        """
        if self._landed is None:
            self._landed = self._read_landed()
        return self._landed

    def _read_landed(self) -> DataFrame:
        if self.landed_files:
            files = self.landed_files()
        elif exists(self.spark, self.path(LANDED_TABLE)):
            files = landed.read_landed(self.spark, self.path(LANDED_TABLE))
        else:
            files = landed.read_folder(self.spark, self.path(LANDED_FOLDER))
        if self.landed_before:
            files = files.filter(F.col("last_modified") < F.lit(self.landed_before).cast("timestamp"))
        return files

    def corrections(self) -> DataFrame:
        return self.spark.read.parquet(self.path(CORRECTIONS_TABLE))

    def registry(self) -> DataFrame:
        return self.spark.read.parquet(self.path(REGISTRY_TABLE))

    # -------------------------------------------------------------- layer helper

    def _layer(self, name: str, build, not_null: list[str] | None = None, rules=None, again: bool = False) -> DataFrame:
        """The stored layer; it is built if it isn't published yet, or anyway with ``again``."""
        if name in self._memo and not again:
            return self._memo[name]
        path = self.wh.layer_path(name)
        if not self.enforce and (not_null or rules) and not self.wh_published(path):
            path = self.wh.layer_path(f"unchecked/{name}")
        if again or not self.wh_published(path):
            df = build()
            if not_null and self.enforce:
                df = require_not_null(df, not_null, name)
            if rules and self.enforce:
                df = quality.guard(df, rules, name)
            write_table(df, path)
        out = self.wh.read(path)
        self._memo[name] = out
        return out

    def wh_published(self, path: str) -> bool:
        return is_published(self.spark, path)

    # -------------------------------------------------------------- raw layer

    def listing(self) -> DataFrame:
        """Every landed file with its current size and time, empty and unloadable ones included."""
        with few_at_once(self.spark), many_small_files(self.spark):
            return self._layer("listing", lambda: landed.list_files(self.landed()))

    def versions(self) -> DataFrame:
        """Every landed version with its documents, loadability and, when rejected, its text.

        Parsed versions are kept while the input changes: each load parses only versions that no earlier
        one has, and adds them as a part of their own.
        """
        if "versions" in self._memo:
            return self._memo["versions"]
        store, version = f"{self.wh.root}/parsed-{LAYOUT_VERSION}", ["file_name", "last_modified"]
        names = self.landed().select(*version)
        parts = published_parts(self.spark, store)
        part = f"{store}/{self.wh.version}"
        if not is_published(self.spark, part):
            files = self.landed()
            if parts:
                files = files.join(self.spark.read.parquet(*parts).select(*version), version, "left_anti")
            with few_at_once(self.spark), many_small_files(self.spark):
                write_table(landed.diagnosed_versions(files), part)
            parts = published_parts(self.spark, store)
        rows = [self.wh.read(p).withColumn("version_row", F.struct(F.lit(i).alias("part"), "version_row")) for i, p in enumerate(parts)]
        every = reduce(DataFrame.unionAll, rows)
        if len(parts) > 1:  # only names are compared, and few versions have left the input, so documents stay where they are
            gone = every.select(*version).distinct().join(names, version, "left_anti")
            every = every.join(gone, version, "left_anti")
        self._memo["versions"] = every
        return every

    def load_audit(self) -> DataFrame:
        """Status of every landed version; later loads consult it."""
        return self._layer("load_audit", lambda: landed.audit_of(self.versions()))

    def quarantine(self) -> DataFrame:
        """Unloadable versions with file name, time and reason."""
        return self._layer(
            "quarantine",
            lambda: self.load_audit()
            .filter(F.col("status") == "rejected")
            .select("file_name", "last_modified", "reason", "error_line", "error_column", "content_md5"),
        )

    def raw(self) -> DataFrame:
        """Raw match table: latest loadable version of every file, three roots plus lineage."""
        self.quarantine()
        return self._layer("raw_matches", lambda: landed.raw_of(self.versions()), quality.NOT_NULL["raw_matches"])

    def repaired(self) -> DataFrame:
        """Raw table after the curator's corrections, written to its own location."""
        return self._layer("repaired_raw", lambda: repair.repair_matches(self.raw(), self.corrections()))

    def balls(self) -> DataFrame:
        """Every delivery once, as a columnar table that the reports read."""
        return self._layer("balls", lambda: ball_table(self.repaired()))

    # -------------------------------------------------------------- clean layer

    def clean_matches(self) -> DataFrame:
        return self._layer("clean_matches", lambda: clean.clean_matches(self.repaired()))

    def clean_players(self) -> DataFrame:
        return self._layer(
            "clean_players", lambda: clean.clean_players(self.repaired()), quality.NOT_NULL["clean_players"]
        )

    def clean_deliveries(self) -> DataFrame:
        return self._layer(
            "clean_deliveries", lambda: clean.clean_deliveries(self.repaired()), quality.NOT_NULL["clean_deliveries"]
        )

    def match_officials(self) -> DataFrame:
        return self._layer("match_officials", lambda: clean.match_officials(self.repaired()))

    # -------------------------------------------------------------- dimensions

    def _dimension(self, name: str, build) -> DataFrame:
        """Merge new members into the stored dimension; existing ids never change."""
        if name in self._memo:
            return self._memo[name]
        path = self.wh.dimension_path(name)
        existing = self.wh.read(path) if self.wh_published(path) else None
        if not self.enforce:
            return self._layer(f"unchecked/{name}", lambda: build(existing))
        complete = build(existing)
        checked = self.enforce and name in quality.NOT_NULL
        if existing is None:
            if checked:
                complete = require_not_null(complete, quality.NOT_NULL[name], name)
            complete.write.mode("overwrite").parquet(path)
        else:
            added = complete.join(existing.select(complete.columns[0]), complete.columns[0], "left_anti")
            if checked:
                added = require_not_null(added, quality.NOT_NULL[name], name)
            added.write.mode("append").parquet(path)
        out = self.wh.read(path)
        self._memo[name] = out
        return out

    def dim_team(self) -> DataFrame:
        return self._dimension("dim_team", lambda ex: star.dim_team(self.clean_matches(), ex, self.buckets))

    def dim_player(self) -> DataFrame:
        return self._dimension(
            "dim_player", lambda ex: star.dim_player(self.clean_players(), self.dim_team(), ex, self.buckets, strict=self.enforce)
        )

    def dim_date(self) -> DataFrame:
        return self._dimension("dim_date", lambda ex: star.dim_date(self.clean_matches(), ex, self.buckets))

    def dim_match_type(self) -> DataFrame:
        return self._dimension("dim_match_type", lambda ex: star.dim_match_type(self.clean_matches(), ex, self.buckets))

    def dim_venue(self) -> DataFrame:
        return self._dimension("dim_venue", lambda ex: star.dim_venue(self.clean_matches(), ex, self.buckets))

    def dim_venue_filled(self) -> DataFrame:
        return self._dimension(
            "dim_venue_filled", lambda ex: star.dim_venue_filled(self.clean_matches(), ex, self.buckets)
        )

    def dim_referee(self) -> DataFrame:
        return self._dimension("dim_referee", lambda ex: star.dim_referee(self.match_officials(), ex, self.buckets))

    # -------------------------------------------------------------- facts

    def innings_summary(self) -> DataFrame:
        # What holds for the deliveries holds for their totals.
        return self._layer("innings_summary", lambda: star.innings_summary(self.clean_deliveries()), ["match_type_number"])

    def fact_match(self, again: bool = False) -> DataFrame:
        def build():
            return star.fact_match(
                self.clean_matches(),
                self.dim_team(),
                self.dim_date(),
                self.dim_match_type(),
                self.dim_venue(),
                self.innings_summary(),
            )

        return self._layer("fact_match", build, rules=quality.fact_match_rules(), again=again)

    def fact_delivery(self, again: bool = False) -> DataFrame:
        return self._layer(
            "fact_delivery",
            lambda: star.fact_delivery(self.clean_deliveries(), self.dim_team(), self.dim_player()),
            rules=quality.fact_delivery_rules(),
            again=again,
        )

    def fact_match_complete(self) -> DataFrame:
        return self._layer(
            "fact_match_complete",
            lambda: star.fact_match(
                self.clean_matches(),
                self.dim_team(),
                self.dim_date(),
                self.dim_match_type(),
                self.dim_venue(),
                self.innings_summary(),
                extra=self.match_extras(),
            ),
        )

    def fact_match_filled_venue(self) -> DataFrame:
        matches = self.clean_matches()
        fill = star.filled_city_lookup(matches).withColumnRenamed("venue_name", "_fill_venue")
        with_fill = matches.join(fill, star.short_venue(F.col("venue")) == F.col("_fill_venue"), "left")
        city = F.coalesce(F.col("city"), F.col("fill"), F.lit("NA"))
        return star.fact_match(
            with_fill.withColumn("_filled_city", city).drop("_fill_venue", "fill"),
            self.dim_team(),
            self.dim_date(),
            self.dim_match_type(),
            self.dim_venue_filled(),
            self.innings_summary(),
            venue_city=F.col("_filled_city"),
        )

    def match_extras(self) -> DataFrame:
        """Per document: referee key and, per side, fours, sixes and extra balls (each ball once)."""
        officials = self.match_officials().select(*clean.DOC_ID, "match_referee")
        refs = self.dim_referee().filter(F.col("referee_type") == "match_referee").select(
            F.col("referee_name").alias("match_referee"), "referee_id"
        )
        referee = officials.join(refs, "match_referee", "left").select(*clean.DOC_ID, "referee_id")
        b = delivered(self.balls())
        side = F.when(F.col("team") == F.col("first_team"), F.lit("first")).when(
            F.col("team") == F.col("second_team"), F.lit("second")
        )
        extra_ball = has_extra("wides") | has_extra("noballs")
        per_side = b.select(*clean.DOC_ID, side.alias("side"), "runs_batter", extra_ball.alias("xb")).filter(
            F.col("side").isNotNull()
        )
        agg = per_side.groupBy(*clean.DOC_ID).agg(
            *[
                F.count_if((F.col("side") == s) & cond).alias(f"{name}_by_{s}_team")
                for s in ("first", "second")
                for name, cond in (
                    ("fours", F.col("runs_batter") == 4),
                    ("sixes", F.col("runs_batter") == 6),
                    ("extra_bowls_played", F.col("xb")),
                )
            ]
        )
        return referee.join(agg, clean.DOC_ID, "left")

    # -------------------------------------------------------------- whole refresh

    def key_report(self) -> DataFrame:
        """Match numbers that are repeated, absent or without a match in the clean tables; it never stops a run."""
        tables = {"clean_matches": self.clean_matches(), "clean_players": self.clean_players(), "clean_deliveries": self.clean_deliveries()}
        return self._layer("key_report", lambda: quality.key_report(tables))

    def refresh(self) -> DataFrame:
        """Build every layer in order, report on its keys, write both facts anew and return the match fact."""
        self.raw()
        self.repaired()
        self.key_report()
        self.match_officials()
        self.dim_team()
        self.dim_player()
        self.dim_date()
        self.dim_match_type()
        self.dim_venue()
        self.innings_summary()
        fm = self.fact_match(again=True)
        self.fact_delivery(again=True)
        return fm

    def tables(self) -> dict[str, DataFrame]:
        """Every published table by job name (building what is missing)."""
        return {
            "raw_matches": self.raw(),
            "clean_matches": self.clean_matches(),
            "clean_players": self.clean_players(),
            "clean_deliveries": self.clean_deliveries(),
            "dim_team": self.dim_team(),
            "dim_player": self.dim_player(),
            "dim_date": self.dim_date(),
            "dim_match_type": self.dim_match_type(),
            "dim_venue": self.dim_venue(),
            "dim_referee": self.dim_referee(),
            "fact_match": self.fact_match(),
            "fact_delivery": self.fact_delivery(),
        }
