"""Season profiles of what teams produce and allow at each position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.operators.rolling import sum_or_zero
from courtline.schema import COUNTS

OFFENSE_STATS = ["fg3m", "reb", "ast", "stl", "blk", "turnover", "pf", "pts"]
GAME = ["game_season", "team_id", "player_position", "game_id"]


def _totals(rows: DataFrame, *more: str) -> DataFrame:
    return rows.groupBy(*more, *GAME).agg(*[sum_or_zero(c).alias(c) for c in COUNTS])


def season_box_totals(clean: DataFrame) -> DataFrame:
    """Per side ('own' by team, 'opponent' by conceding team), season, team,
    position and game: the summed 15 counts.

    Player games are moved once, by game. Both sides are added up where a game's rows lie.
    """
    sides = F.inline(F.array(*(F.struct(F.lit(name).alias("side"), F.col(team).alias("team_id"))
                               for name, team in (("own", "team_id"), ("opponent", "opponent_team_id")))))
    dealt = clean.select(*GAME, "opponent_team_id", *COUNTS).repartition("game_id")
    return _totals(dealt.select("game_season", "player_position", "game_id", *COUNTS, sides), "side").select("side", *GAME, *COUNTS)


def _profile(totals: DataFrame, keys, stats) -> DataFrame:
    # A team has one row a game. Only among several teams do games need a distinct
    # count, which keeps the sums of all counts for every single game.
    aggs = [(F.count if "team_id" in keys else F.count_distinct)("game_id").alias("games")]
    for c in stats:
        aggs += [F.avg(c).alias(f"{c}_mean"), F.stddev_samp(c).alias(f"{c}_std")]
    return totals.groupBy(*keys).agg(*aggs)


def season_defense_profile(clean: DataFrame) -> DataFrame:
    """Games faced, mean and deviation per game of each count allowed."""
    allowed = clean.withColumn("team_id", F.col("opponent_team_id"))
    return _profile(_totals(allowed), ["game_season", "player_position", "team_id"], COUNTS)


def season_offense_profile(clean: DataFrame) -> DataFrame:
    """Games, mean and deviation per game of eight counts produced."""
    return _profile(_totals(clean), ["game_season", "player_position", "team_id"], OFFENSE_STATS)


def season_league_profile(clean: DataFrame) -> DataFrame:
    """League-wide per-game output at each position, over all team-games."""
    return _profile(_totals(clean), ["game_season", "player_position"], OFFENSE_STATS)


def mean_of_team_means(clean: DataFrame) -> DataFrame:
    """Unweighted mean over teams of each team's per-game mean."""
    prof = season_offense_profile(clean)
    return prof.groupBy("game_season", "player_position").agg(
        F.count(F.lit(1)).alias("teams"),
        *[F.avg(f"{c}_mean").alias(f"{c}_mean_of_means") for c in OFFENSE_STATS])


def position_value_counts(clean: DataFrame) -> DataFrame:
    """Rows per position, most frequent first."""
    return clean.groupBy("player_position").agg(F.count(F.lit(1)).alias("rows")) \
        .orderBy(F.col("rows").desc(), "player_position")
