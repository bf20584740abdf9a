"""Ratings of teams by whom they beat: a win over a strong side counts for more.

Every team hands its rating on to the teams that beat it, in proportion to how often they did; a team that never lost
hands it on to all.  Damping mixes in an equal share for everyone, so that the ratings exist, are unique and
add up to 1 within each kind of match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.session import checkpoint_dir

#: Rounds between two looks at the error; each is a join of the few team pairs, none reads matches.
ROUNDS = 8


def team_ratings(matches: DataFrame, damping: float = 0.85, error: float = 1e-5) -> DataFrame:
    """(match_type, gender, team, wins, losses, rating), from decided clean matches.

    The calculation is repeated until no rating can be further than the share ``error`` from the exact
    solution: ratings that still change by d in all are at most damping / (1 - damping) * d away.
    """
    checkpoint_dir(matches.sparkSession)
    first, second = F.col("first_team"), F.col("second_team")
    decided = matches.filter((F.col("match_result") == "Result declared") & (first != second) & F.col("winner").isin(first, second))
    kind = F.struct("match_type", "gender").alias("kind")  # a struct, so that missing values are equal
    beaten = decided.groupBy(kind, "winner", F.when(F.col("winner") == first, second).otherwise(first).alias("loser")).agg(F.count("*").alias("n"))
    beaten = beaten.checkpoint()
    result = lambda team, won, lost: F.struct(F.col(team).alias("team"), won.cast("bigint").alias("w"), lost.cast("bigint").alias("l"))
    record = F.inline(F.array(result("winner", F.col("n"), F.lit(0)), result("loser", F.lit(0), F.col("n"))))
    teams = beaten.select("kind", record).groupBy("kind", "team").agg(F.sum("w").alias("wins"), F.sum("l").alias("losses"))
    teams = teams.join(teams.groupBy("kind").agg(F.count("*").alias("teams")), "kind").checkpoint()
    losses = teams.select("kind", F.col("team").alias("loser"), "losses", "teams")
    # Teams that never lost hand on the same to everyone, as damping does, so both only scale all ratings of a kind:
    # they are left out until the end.  Each team also hands nothing to itself, which keeps it in the table.
    edges = beaten.select("kind", "loser", F.col("winner").alias("team"), "n").unionAll(teams.select("kind", "team", "team", F.lit(0)))
    shares = edges.join(losses, ["kind", "loser"]).select("kind", "loser", "team", F.coalesce(F.try_divide("n", "losses"), F.lit(0.0)).alias("share"), "teams").checkpoint()

    def handed_on(rated: DataFrame) -> DataFrame:
        given = rated.withColumnRenamed("team", "loser").join(shares, ["kind", "loser"])
        return given.groupBy("kind", "team").agg((1 / F.max("teams") + damping * F.sum(F.col("share") * F.col("rating"))).alias("rating"))

    rated = teams.select("kind", "team", (1 / F.col("teams")).alias("rating"))
    while True:
        for _ in range(ROUNDS):
            rated = handed_on(rated)
        rated = rated.checkpoint()
        compared = rated.withColumnRenamed("rating", "before").join(handed_on(rated), ["kind", "team"])
        off = damping / (1 - damping) * F.sum(F.abs(F.col("rating") - F.col("before"))) / F.min("rating")
        if (compared.groupBy("kind").agg(off.alias("off")).agg(F.max("off")).first()[0] or 0) <= error:
            break
    total = rated.groupBy("kind").agg(F.sum("rating").alias("total"))
    scaled = rated.join(total, "kind").select("kind", "team", (F.col("rating") / F.col("total")).alias("rating"))
    return teams.join(scaled, ["kind", "team"]).select("kind.*", "team", "wins", "losses", "rating")
