"""From stored stat lines, games and players to the cleaned player-game fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.scalar import (blank_to_null, canonical_position, coerce_minutes,
                                        fantasy_points, full_name, opponent_team, preseason_flag)
from courtline.operators.dedupe import latest_by_key
from courtline.schema import COUNTS


def latest_records(lines: DataFrame) -> DataFrame:
    """One row per record id: the version with the latest ``ingested_at``.

    Rows equal in (id, ingested_at) are copies, so exact repeats collapse too.
    """
    return latest_by_key(lines, "id", [F.col("ingested_at")])


def latest_record_versions(lines: DataFrame) -> DataFrame:
    """Latest version per id, with the number of versions seen and whether
    any two versions differ in a count or in the minutes text.

    One shuffle on the id: the version count and the value range are window
    aggregates over the id's rows, and the latest row is the one with no row
    before it in descending ``ingested_at`` order.
    """
    value = F.struct(F.col("min"), *[F.col(c) for c in COUNTS])
    every = Window.partitionBy("id")
    latest_first = every.orderBy(F.col("ingested_at").desc())
    rest = [c for c in lines.columns if c != "id"]
    marked = lines.select(
        "id", *rest,
        F.lag(F.lit(1)).over(latest_first).isNull().alias("_first"),
        F.size(F.collect_set("ingested_at").over(every)).cast("long").alias("versions"),
        # NULLs compare equal because the comparison is over whole structs.
        F.min(value).over(every).alias("_lo"),
        F.max(value).over(every).alias("_hi"),
    )
    return marked.filter("_first").select(
        "id", *rest, "versions", (~F.expr("_lo <=> _hi")).alias("corrected"))


def distinct_games(games: DataFrame) -> DataFrame:
    """One row per game id; stored repeats of a game are identical."""
    return games.dropDuplicates(["game_id"])


def flag_preseason_games(games: DataFrame) -> DataFrame:
    """Each distinct game with ``game_preseason`` 'N' inside a season range."""
    return distinct_games(games).select(
        "game_id", "game_date", "game_season", "game_postseason",
        preseason_flag("game_date").alias("game_preseason"))


def impute_positions(players: DataFrame) -> DataFrame:
    """Fill missing positions from players with the same full name.

    The donor is the player with the largest id among same-name players that
    have a position; labels are then normalised (F-G to G-F, C-F to F-C) and
    anything still missing becomes UNK.
    """
    base = players.select("player_id", full_name().alias("full_name"),
                          blank_to_null("position").alias("_pos"))
    donors = base.filter(F.col("full_name").isNotNull() & F.col("_pos").isNotNull()) \
        .groupBy("full_name").agg(F.max_by("_pos", "player_id").alias("_donor"))
    joined = base.join(donors, "full_name", "left")
    filled = F.coalesce("_pos", "_donor")
    return joined.select(
        "player_id", "full_name",
        canonical_position(filled).alias("position"),
        (F.col("_pos").isNull() & F.col("_donor").isNotNull()).alias("filled"),
    )


def played_lines(latest: DataFrame, games: DataFrame) -> DataFrame:
    """Lines with minutes, as numbers, beside their game's date, season and teams."""
    g = distinct_games(games).select("game_id", "game_date", "game_season",
                                     "game_home_team_id", "game_visitor_team_id")
    return with_minutes(latest).join(g, "game_id", "inner")


def with_minutes(latest: DataFrame) -> DataFrame:
    """Lines whose minutes, read as a number, aren't 0."""
    return latest.withColumn("min", coerce_minutes("min")).filter(F.col("min") != 0)


def one_per_day(rows: DataFrame) -> DataFrame:
    """One row per (player, date): the larger id wins.

    Partitioned by (player, date), not by player alone, so that no single
    player's rows (the team line, or any hot key) land in one task.
    """
    return latest_by_key(rows, ["player_id", "game_date"], [F.col("id")])


def clean_lines(lines: DataFrame, games: DataFrame, players: DataFrame, by_player: bool = False) -> DataFrame:
    """The cleaned player-game fact, ready for rolling features.

    Latest version per record; minutes parsed (non-numeric becomes 0) and
    rows without minutes dropped before anything else; game date, season and
    opponent from the game; canonical position from the imputed players;
    fantasy points. One row per (player, date): the larger id wins.
    ``by_player`` keeps each player's rows together, which spares a shuffle if
    windows over a player's games come next.
    """
    pos = impute_positions(players).select("player_id", F.col("position").alias("player_position"))
    # Fantasy points first, so that the counts they come from needn't be moved along.
    played = played_lines(latest_records(lines.withColumn("fpts", fantasy_points())), games)
    joined = (played.repartition("player_id") if by_player else played).join(pos, "player_id", "left")
    shaped = joined.select(
        "id", "game_id", "game_date", "game_season", "player_id",
        F.coalesce("player_position", F.lit("UNK")).alias("player_position"),
        "team_id", opponent_team().alias("opponent_team_id"), "min", *COUNTS, "fpts")
    return one_per_day(shaped)
