"""Features of games that have just arrived, without rolling over the whole history again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.scalar import fantasy_points, minmax, opponent_team
from courtline.plans.cleaning import distinct_games, impute_positions, one_per_day, with_minutes
from courtline.plans.features import build_features
from courtline.plans.ingest import feed_games, latest_lines

LINE = ["id", "game_date", "player_id", "player_position", "team_id", "opponent_team_id", "min", "fpts"]


def merged_fact(lines: DataFrame, games: DataFrame, players: DataFrame, pages: DataFrame) -> DataFrame:
    """The cleaned player games of the stored lines and the feed together.

    A game's teams come from the stored games, or from the feed if it isn't stored.
    """
    sides = ["game_id", "game_home_team_id", "game_visitor_team_id"]
    stored = distinct_games(games).select(*sides)
    both = stored.unionByName(feed_games(pages).select(*sides).join(stored, "game_id", "left_anti"))
    positions = impute_positions(players).select("player_id", F.col("position").alias("player_position"))
    rows = with_minutes(latest_lines(lines, games, pages).filter(F.col("game_date").isNotNull())).join(both, "game_id", "left") \
        .join(positions, "player_id", "left").withColumns({
            "fpts": fantasy_points(), "opponent_team_id": opponent_team(), "player_position": F.coalesce("player_position", F.lit("UNK"))})
    return one_per_day(rows.select(*LINE))


def recent_history(clean: DataFrame, n: int, since: Column) -> DataFrame:
    """The rows that features of games after ``since`` depend on.

    These are the games after it; before it, the last ``n`` + 1 games of each player,
    and all lines of the games in which a team fielded or faced a position for one of
    the last ``n`` + 1 times. (One more than the frame, as features are lagged.)
    """
    old = clean.filter(F.col("game_date") <= since)
    latest = Window.partitionBy("player_id").orderBy(F.desc("game_date"))
    players = old.withColumn("_back", F.row_number().over(latest)).filter(F.col("_back") <= n + 1).select("player_id", "game_date")
    dates = []
    for side in ("team_id", "opponent_team_id"):
        back = Window.partitionBy("team", "player_position").orderBy(F.desc("game_date"))
        dates.append(old.select(F.col(side).alias("team"), "player_position", "game_date").distinct()
                     .withColumn("_back", F.row_number().over(back)).filter(F.col("_back") <= n + 1).select("team", "game_date", F.lit(side).alias("side")))
    needed = dates[0].unionByName(dates[1]).distinct()
    kept = [old.join(players, ["player_id", "game_date"], "left_semi")]
    for side in ("team_id", "opponent_team_id"):
        own = needed.filter(F.col("side") == side).select(F.col("team").alias(side), "game_date")
        kept.append(old.join(own, [side, "game_date"], "left_semi"))
    return kept[0].unionByName(kept[1]).unionByName(kept[2]).dropDuplicates(["player_id", "game_date"]).unionByName(
        clean.filter(F.col("game_date") > since))


def new_game_features(clean: DataFrame, n: int, since: Column) -> DataFrame:
    """Standardized fantasy-point features of the player games after ``since``.

    They equal those of the whole table; minutes are scaled by its extremes.
    """
    spread = clean.select(F.struct(F.min("min").alias("lo"), F.max("min").alias("hi"))).scalar()
    rows = build_features(recent_history(clean, n, since), n, ["fpts"]).filter(F.col("game_date") > since)
    return rows.withColumn("min_stand", minmax("min", spread.getField("lo"), spread.getField("hi")))
