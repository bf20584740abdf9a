"""Declared constraints of the cricket tables and the reports that check them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestar.operators.constraints import foreign_key_orphans, null_counts, primary_key_violations, width_violations
from lakestar.plans.star import SIDE_MEASURES
from lakestar.sources.landed import RAW_COLUMNS

# Declared NOT NULL columns per table; a table is published only when none holds a NULL.
NOT_NULL = {
    "raw_matches": RAW_COLUMNS,
    "clean_players": ["match_type_number", "player_name", "country"],
    "clean_deliveries": ["match_type_number", "team_name", "over", "bowler", "batter", "non_striker"],
    "dim_team": ["team_name"],
    "dim_player": ["team_id", "player_name"],
    "dim_venue": ["venue_name", "city"],
    "dim_match_type": ["match_type"],
    "dim_referee": ["referee_name", "referee_type"],
    "fact_match": [
        "date_id",
        "first_team_id",
        "second_team_id",
        "match_type_id",
        "toss_winner_team_id",
        "toss_decision",
        "match_result",
        "winner_team_id",
    ],
}

# Declared primary keys (reported, never blocking).
PRIMARY_KEYS = {
    "clean_matches": "match_type_number",
    "dim_team": "team_id",
    "dim_player": "player_id",
    "dim_date": "date_id",
    "dim_match_type": "match_type_id",
    "dim_venue": "venue_id",
    "dim_referee": "referee_id",
    "fact_match": "match_id",
    "fact_delivery": "match_id",
}

# Declared foreign keys: (child table, column, parent table, parent key).
FOREIGN_KEYS = [
    ("clean_players", "match_type_number", "clean_matches", "match_type_number"),
    ("clean_deliveries", "match_type_number", "clean_matches", "match_type_number"),
    ("dim_player", "team_id", "dim_team", "team_id"),
    ("fact_match", "date_id", "dim_date", "date_id"),
    ("fact_match", "first_team_id", "dim_team", "team_id"),
    ("fact_match", "second_team_id", "dim_team", "team_id"),
    ("fact_match", "toss_winner_team_id", "dim_team", "team_id"),
    ("fact_match", "winner_team_id", "dim_team", "team_id"),
    ("fact_match", "match_type_id", "dim_match_type", "match_type_id"),
    ("fact_match", "venue_id", "dim_venue", "venue_id"),
    ("fact_match", "referee_id", "dim_referee", "referee_id"),
    ("fact_delivery", "match_id", "fact_match", "match_id"),
    ("fact_delivery", "team_id", "dim_team", "team_id"),
    ("fact_delivery", "bowler_id", "dim_player", "player_id"),
    ("fact_delivery", "batter_id", "dim_player", "player_id"),
    ("fact_delivery", "non_striker_id", "dim_player", "player_id"),
]

# Digit limits of the match fact's narrow numeric columns, and the text width of the
# delivery fact's descriptive columns.
FACT_MATCH_DIGITS = {
    "total_overs": 3,
    "balls_per_over": 1,
    **{f"{m}_by_{s}_team": (2 if m in ("overs_played", "wicket_lost") else 3) for m in SIDE_MEASURES for s in ("first", "second")},
}
FACT_DELIVERY_WIDTH = {"extra_type": 300, "player_out": 300, "player_out_kind": 300}


def fact_match_rules() -> list[tuple[str, Column]]:
    rules = [(c, (F.col(c) > 10**d - 1) | (F.col(c) < 0)) for c, d in FACT_MATCH_DIGITS.items()]
    rules += [(c, F.col(c).isNull()) for c in NOT_NULL["fact_match"]]
    return rules


def fact_delivery_rules() -> list[tuple[str, Column]]:
    return [(c, F.length(c) > w) for c, w in FACT_DELIVERY_WIDTH.items()]


def conform_fact_schema(fact_match: DataFrame, fact_delivery: DataFrame) -> DataFrame:
    """Every value of either fact that breaks a declared width, range or not-null rule."""
    return width_violations(fact_match, "fact_match", "match_id", fact_match_rules()).unionByName(
        width_violations(fact_delivery, "fact_delivery", "match_id", fact_delivery_rules())
    )


def guard(df: DataFrame, rules: list[tuple[str, Column]], table: str) -> DataFrame:
    """Same rows; a row breaking any rule makes the writing task raise."""
    bad = reduce(lambda a, b: a | b, [F.coalesce(r, F.lit(False)) for _, r in rules])
    names = F.concat_ws(", ", *[F.when(F.coalesce(r, F.lit(False)), F.lit(c)) for c, r in rules])
    return df.filter(
        F.when(bad, F.raise_error(F.concat(F.lit(f"{table} breaks its declaration in: "), names))).otherwise(F.lit(True))
    )


def not_null_violations(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [null_counts(tables[name], name, cols) for name, cols in NOT_NULL.items() if name in tables]
    return reduce(DataFrame.unionByName, parts)


def primary_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Declared key values held by several rows, or NULL, of all ``tables`` in one aggregation."""
    return primary_key_violations({name: (tables[name], key) for name, key in PRIMARY_KEYS.items() if name in tables})


def foreign_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Child values without a parent for all declared keys between ``tables``, in one aggregation."""
    keys = [k for k in FOREIGN_KEYS if k[0] in tables and k[2] in tables]
    return foreign_key_orphans({f"{child}.{col}": (tables[child], col, tables[parent], key) for child, col, parent, key in keys})


def key_report(tables: dict[str, DataFrame]) -> DataFrame:
    """(name, value, rows) of both reports; ``name`` is the table or the constraint."""
    repeated = primary_key_report(tables).toDF("name", "value", "rows")
    return repeated.unionAll(foreign_key_report(tables))


def layer_reconciliation(raw: DataFrame, matches: DataFrame, players: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Row counts and match coverage of each layer against the match table."""
    from lakestar.plans.clean import match_type_number

    layers = {
        "raw": (raw.select(match_type_number().alias("n")), True),
        "matches": (matches.select(F.col("match_type_number").alias("n")), True),
        "players": (players.select(F.col("match_type_number").alias("n")), False),
        "deliveries": (deliveries.select(F.col("match_type_number").alias("n")), False),
    }
    # Per layer and number, pre-aggregated; everything after is over distinct numbers only.
    per_number = reduce(
        DataFrame.unionByName,
        [df.groupBy("n").agg(F.count(F.lit(1)).alias("c")).select(F.lit(name).alias("layer"), "n", "c") for name, (df, _) in layers.items()],
    )
    in_matches = per_number.filter((F.col("layer") == "matches") & F.col("n").isNotNull()).select("n", F.lit(True).alias("in_matches"))
    present = per_number.join(in_matches, "n", "left")
    stats = present.groupBy("layer").agg(
        F.sum("c").cast("bigint").alias("rows"),
        F.count("n").alias("matches"),
        F.count_if(F.col("n").isNotNull() & F.col("in_matches").isNull()).alias("extra"),
        F.count_if(F.col("n").isNotNull() & (F.col("c") > 1)).alias("repeated"),
    )
    layer_names = F.array(*[F.lit(n) for n in layers])
    coverage = per_number.filter(F.col("n").isNotNull()).select("layer", "n")
    all_layers = in_matches.select("n", F.explode(layer_names).alias("layer"))
    missing = all_layers.join(coverage, ["layer", "n"], "left_anti").groupBy("layer").agg(F.count(F.lit(1)).alias("missing"))
    names = raw.sparkSession.createDataFrame([(n,) for n in layers], "layer string")
    out = names.join(stats, "layer", "left").join(missing, "layer", "left")
    repeated_applies = F.col("layer").isin(*[n for n, (_, r) in layers.items() if r])
    return out.select(
        "layer",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"),
        F.coalesce("missing", F.lit(0)).cast("bigint").alias("missing"),
        F.coalesce("extra", F.lit(0)).cast("bigint").alias("extra"),
        F.when(repeated_applies, F.coalesce("repeated", F.lit(0))).cast("bigint").alias("repeated"),
    )
