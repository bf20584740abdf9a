"""Keep the clean tables and the star schema current as files and corrections arrive.

Each run takes the landed versions and corrections that no earlier run has seen, and derives anew only
the rows that depend on them.  Tables are never rewritten: a run adds its rows under
``<table>/run=<n>`` and lists in a small ledger whose rows they replace.  A table is then the rows of all
runs without those that a later run has replaced.

* Clean tables change by file: files with a new version and files named by a new correction.
* Innings totals change by match number, as two files may share one.
* Dimensions only grow; ids stay.
* Facts change with their file, with the totals of its match, and when a team, player or ground that
  the file names becomes a member.

The log of a run is written last and is its commit.  A run that was stopped has no log; it is done
again from the same inputs and overwrites what it had left.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakestar.plans import clean, quality, repair, star
from lakestar.sources import landed
from lakestar.storage import is_published, write_table

FILE, NUMBER = "stg_file_name", "match_type_number"
#: Tables whose changes the log counts.
LOGGED = ("clean_matches", "clean_players", "clean_deliveries", "innings_summary")


class StarRefresh:
    def __init__(self, spark: SparkSession, state_dir: str, buckets: int | None = None):
        self.spark = spark
        self.state = state_dir.rstrip("/")
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions", "64"))

    # ------------------------------------------------------------ stored runs

    def runs(self) -> list[int]:
        """Numbers of the committed runs."""
        number = 1
        while is_published(self.spark, f"{self.state}/log/run={number}"):
            number += 1
        return list(range(1, number))

    def _read(self, kind: str, runs: list[int]) -> DataFrame:
        base = f"{self.state}/{kind}"
        return self.spark.read.option("basePath", base).parquet(*[f"{base}/run={n}" for n in runs])

    def _write(self, kind: str, run: int, rows: DataFrame) -> DataFrame:
        write_table(rows, f"{self.state}/{kind}/run={run}")
        return self._read(kind, [run])

    def _write_all(self, run: int, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Write tables that don't depend on each other side by side, so that small ones don't wait for their turn."""
        with ThreadPoolExecutor(len(tables)) as pool:
            written = [pool.submit(inheritable_thread_target(self.spark)(self._write), name, run, rows) for name, rows in tables.items()]
            return {name: w.result().drop("run") for name, w in zip(tables, written)}

    def _current(self, kind: str, ledger: str, key: str, runs: list[int]) -> DataFrame:
        """Rows of ``kind`` that no later run in ``runs`` has replaced; only the ledger is shuffled for it."""
        last = F.max("run").over(Window.partitionBy(key))
        replaced = self._read(ledger, runs).select(F.col(key).alias("_key"), "run", last.alias("_last")).filter("run < _last")
        rows = self._read(kind, runs)
        replaced = replaced.select("_key", F.col("run").alias("_run"))
        return rows.join(replaced, rows[key].eqNullSafe(replaced["_key"]) & (rows["run"] == replaced["_run"]), "left_anti")

    def table(self, name: str, runs: list[int] | None = None) -> DataFrame:
        """A stored table as of the last run, or of the last of ``runs``."""
        runs = self.runs() if runs is None else runs
        if name.startswith("dim_"):
            rows = self._read(name, runs)
        elif name == "innings_summary":
            rows = self._current(name, "changed_numbers", NUMBER, runs)
        else:
            rows = self._current(name, "changed_facts" if name.startswith("fact_") else "changed_files", FILE, runs)
        return rows.drop("run")

    def log(self) -> DataFrame:
        """(run, table_name, rows, added, removed) for every run and logged table."""
        return self._read("log", self.runs()).select(F.col("run").cast("bigint").alias("run"), "table_name", "rows", "added", "removed")

    def key_report(self) -> DataFrame:
        """Repeated, absent and orphaned keys as each run found them before it was committed."""
        return self._read("key_report", self.runs())

    # ------------------------------------------------------------ landed files

    def _load(self, files: DataFrame, run: int, before: list[int]) -> DataFrame:
        """Parse versions that are new, and record for each file that has one what is loaded now.

        A text that is already loaded for its file isn't parsed again.  Returns the changed entries of
        the file ledger: name, hash and time of the loaded version, and the run that holds its rows.
        """
        stamped = files.withColumn("content_md5", F.md5("content"))
        known = None
        if before:
            stamped = stamped.join(self._read("versions", before).select("file_name", "last_modified"), ["file_name", "last_modified"], "left_anti")
            known = self._current("loaded", "loaded", "file_name", before).drop("run")
            stamped = stamped.join(known.select("file_name", F.col("content_md5").alias("_loaded"), "rows_run"), "file_name", "left")
            again = stamped.filter(F.col("content_md5") == F.col("_loaded"))
            stamped = stamped.filter(~F.col("content_md5").eqNullSafe(F.col("_loaded")))
        parsed = self._write("parsed", run, landed.diagnosed_versions(stamped.select("file_name", "last_modified", "content"))).drop("run")
        versions = landed.audit_of(parsed).select("file_name", "last_modified", "status", "reason")
        rows = self._write("raw", run, landed.raw_of(parsed))
        loaded = rows.select(F.col(FILE).alias("file_name"), F.col("stg_file_hashkey").alias("content_md5"), F.col("stg_modified_ts").alias("last_modified"), F.col("run").alias("rows_run")).distinct()
        if known is not None:
            again = again.select("file_name", "content_md5", "last_modified", "rows_run").distinct()
            versions = versions.unionAll(again.select("file_name", "last_modified", F.lit("loaded"), F.lit(None)))
            newest = Window.partitionBy("file_name").orderBy(F.desc("last_modified"))
            known = known.join(loaded.unionAll(again).select("file_name").distinct(), "file_name", "left_semi")
            candidates = loaded.unionAll(again).withColumn("_new", F.lit(True)).unionAll(known.select(*loaded.columns, F.lit(False)))
            loaded = candidates.withColumn("_rn", F.row_number().over(newest)).filter("_rn = 1 and _new").drop("_rn", "_new")
        self._write("versions", run, versions)
        return self._write("loaded", run, loaded)

    def raw(self, runs: list[int] | None = None, files: DataFrame | None = None) -> DataFrame:
        """The raw match table, or the part of it from ``files`` (stg_file_name)."""
        runs = self.runs() if runs is None else runs
        loaded = self._current("loaded", "loaded", "file_name", runs).select(
            F.col("file_name").alias(FILE), F.col("rows_run").alias("run"), F.col("last_modified").alias("stg_modified_ts")
        )
        if files is not None:
            loaded = loaded.join(files, FILE, "left_semi")
            runs = sorted(r.run for r in loaded.select("run").distinct().collect()) or runs[-1:]  # one number per run at most
        return self._read("raw", runs).drop("stg_modified_ts").join(loaded, [FILE, "run"]).select(*landed.RAW_COLUMNS)

    # ------------------------------------------------------------ one run

    def run(self, number: int, files: DataFrame, corrections: DataFrame) -> None:
        """Bring all tables up to date with ``files`` and ``corrections``, both as they are by now.

        Runs are numbered from 1; one that is committed is left as it is.
        """
        before = self.runs()
        if number <= len(before):
            return
        if number != len(before) + 1:
            raise ValueError(f"run {number} can't follow run {len(before)}")
        runs = [*before, number]
        loaded = self._load(files, number, before)

        entries = self._write("corrections", number, self._unseen(corrections, before)).drop("run")
        named = loaded.select(F.col("file_name").alias(FILE)).union(entries.select("file_name"))
        changed = self._write("changed_files", number, named.distinct()).drop("run")
        raw = self.raw(runs, changed)
        repaired = self._write("repaired", number, repair.repair_matches(raw, corrections)).drop("run")

        positions = ("stg_file_row_number", "innings_index", "over_index", "ball_index", "extra_index", "wicket_index")
        built = {
            "clean_matches": clean.clean_matches(repaired),
            "clean_players": clean.clean_players(repaired),
            "clean_deliveries": clean.clean_deliveries_positions(repaired).drop(*positions),
            "match_officials": clean.match_officials(repaired),
        }
        new = self._write_all(number, built)
        old = {name: self.table(name, before).join(changed, FILE, "left_semi") for name in new if before}

        deliveries = [t["clean_deliveries"].select(NUMBER) for t in (new, old) if t]
        numbers = self._write("changed_numbers", number, reduce(DataFrame.union, deliveries).distinct()).drop("run")
        affected = self._of_numbers(self.table("clean_deliveries", runs), numbers)
        new["innings_summary"] = self._write("innings_summary", number, star.innings_summary(affected)).drop("run")
        if before:
            old["innings_summary"] = self._of_numbers(self.table("innings_summary", before), numbers)

        members = self._extend_dimensions(number, before, runs, new)
        self._refresh_facts(number, before, runs, changed, numbers, members, new)
        self._report_keys(number, runs)
        self._write("log", number, self._changes(new, old, before))

    def _unseen(self, corrections: DataFrame, before: list[int]) -> DataFrame:
        if not before:
            return corrections
        return corrections.join(self._read("corrections", before).select("correction_id"), "correction_id", "left_anti").select(*corrections.columns)

    @staticmethod
    def _of_numbers(rows: DataFrame, numbers: DataFrame) -> DataFrame:
        return rows.join(numbers, rows[NUMBER].eqNullSafe(numbers[NUMBER]), "left_semi")

    def _extend_dimensions(self, number: int, before: list[int], runs: list[int], new: dict[str, DataFrame]) -> DataFrame:
        """Store new members of every dimension; returns the names that became members."""
        matches = new["clean_matches"]
        # A ground's city comes from all matches with the same venue text, so these are looked at again.
        grounds = self.table("clean_matches", runs).join(matches.select("venue").distinct(), "venue", "left_semi")
        build = {
            "dim_team": ("team_name", lambda old: star.dim_team(matches, old, self.buckets)),
            "dim_player": ("player_name", lambda old: star.dim_player(new["clean_players"], self.table("dim_team", runs), old, self.buckets)),
            "dim_date": (None, lambda old: star.dim_date(matches, old, self.buckets)),
            "dim_match_type": (None, lambda old: star.dim_match_type(matches, old, self.buckets)),
            "dim_venue": ("venue_name", lambda old: star.dim_venue(grounds, old, self.buckets)),
            "dim_referee": (None, lambda old: star.dim_referee(new["match_officials"], old, self.buckets)),
        }

        def added(name: str) -> DataFrame:
            old = self.table(name, before) if before else None
            rows = build[name][1](old)
            return rows if old is None else rows.filter(F.col(rows.columns[0]) > (old.agg(F.max(rows.columns[0])).first()[0] or 0))

        stored = self._write_all(number, {"dim_team": added("dim_team")})  # players refer to it
        stored |= self._write_all(number, {name: added(name) for name in build if name != "dim_team"})
        return reduce(DataFrame.union, [stored[name].select(F.col(text).alias("name")) for name, (text, _) in build.items() if text]).distinct()

    def _refresh_facts(
        self, number: int, before: list[int], runs: list[int], changed: DataFrame, numbers: DataFrame, members: DataFrame, new: dict[str, DataFrame]
    ) -> None:
        matches, deliveries = new["clean_matches"], new["clean_deliveries"]
        in_match = F.array("first_team", "second_team", "toss_winner", "winner", star.short_venue(F.col("venue")))
        on_ball = F.array("team_name", "bowler", "batter", "non_striker")
        named = matches.select(FILE, F.explode(in_match).alias("name")).union(deliveries.select(FILE, F.explode(on_ball).alias("name"))).distinct()
        self._write("named", number, named)
        redo = changed
        if before:
            of_members = self._current("named", "changed_files", FILE, runs).join(members, "name", "left_semi").select(FILE)
            redo = changed.union(of_members).union(self._of_numbers(self.table("clean_matches", runs), numbers).select(FILE)).distinct()
        redo = self._write("changed_facts", number, redo).drop("run")
        now = lambda name: self.table(name, runs)
        fact = star.fact_match(
            now("clean_matches").join(redo, FILE, "left_semi"),
            *(now(name) for name in ("dim_team", "dim_date", "dim_match_type", "dim_venue", "innings_summary")),
            keep=[FILE],
        )
        balls = now("clean_deliveries").join(redo, FILE, "left_semi")
        self._write_all(number, {"fact_match": fact, "fact_delivery": star.fact_delivery(balls, now("dim_team"), now("dim_player"), keep=[FILE])})

    def _report_keys(self, number: int, runs: list[int]) -> None:
        """Match numbers that are repeated, absent or without a match, as the tables will hold them."""
        tables = {name: self.table(name, runs) for name in ("clean_matches", "clean_players", "clean_deliveries", "fact_match")}
        self._write("key_report", number, quality.key_report(tables))

    def _changes(self, new: dict[str, DataFrame], old: dict[str, DataFrame], before: list[int]) -> DataFrame:
        """Rows that each logged table has gained and lost, equal rows being counted, and has now."""
        parts = []
        for name in LOGGED:
            columns = [c for c in new[name].columns if not c.startswith("stg_")]
            sides = new[name].select(*columns, F.lit(1).alias("_n"))
            if old:
                sides = sides.unionAll(old[name].select(*columns, F.lit(-1)))
            more = sides.groupBy(*columns).agg(F.sum("_n").alias("_n")).agg(_total(F.greatest("_n", F.lit(0))).alias("added"), _total(F.greatest(-F.col("_n"), F.lit(0))).alias("removed"))
            parts.append(more.select(F.lit(name).alias("table_name"), "added", "removed"))
        changes = reduce(DataFrame.unionAll, parts)
        if before:
            changes = changes.join(self._read("log", before[-1:]).select("table_name", F.col("rows").alias("_before")), "table_name")
        else:
            changes = changes.withColumn("_before", F.lit(0))
        return changes.select("table_name", (F.col("_before") + F.col("added") - F.col("removed")).cast("bigint").alias("rows"), "added", "removed")


def _total(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0)).cast("bigint")
