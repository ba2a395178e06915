"""Data-quality checks and the refetch worklist."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions.scalar import blank_to_null
from courtline.plans.cleaning import distinct_games, flag_preseason_games, impute_positions
from courtline.schema import COUNTS


def incomplete_games(lines: DataFrame, games: DataFrame) -> DataFrame:
    """Games whose stat lines do not come from exactly two teams."""
    per_game = lines.groupBy("game_id").agg(F.count_distinct("team_id").alias("teams"),
                                            F.count(F.lit(1)).alias("lines"))
    bad = per_game.filter(F.col("teams") != 2)
    dates = distinct_games(games).select("game_id", "game_date")
    return bad.join(dates, "game_id", "left").select("game_id", "game_date", "teams", "lines")


def season_completeness(lines: DataFrame, games: DataFrame, expected: int = 82) -> DataFrame:
    """Team-seasons whose number of distinct in-season games is not ``expected``."""
    in_season = flag_preseason_games(games).filter(F.col("game_preseason") == "N") \
        .select("game_id", "game_season")
    pairs = lines.select("team_id", "game_id").distinct()
    counted = pairs.join(in_season, "game_id", "inner").groupBy("team_id", "game_season") \
        .agg(F.count(F.lit(1)).alias("games"))
    return counted.filter(F.col("games") != expected)


def missing_position_report(players: DataFrame, lines: DataFrame) -> DataFrame:
    """Players lacking a position before and after imputation, unnamed
    players, and stat lines of players not in the roster.

    Lines are counted per player first, so the join to the roster moves one
    row per player, not one per line (the team line alone is a large share
    of all lines).
    """
    before = players.agg(
        F.count_distinct("player_id").alias("players"),
        F.count_if(blank_to_null("position").isNull()).alias("missing_before"),
        F.count_if(F.col("first_name").isNull() | F.col("last_name").isNull()).alias("unnamed_players"))
    after = impute_positions(players).agg(F.count_if(F.col("position") == "UNK").alias("missing_after"))
    per_player = lines.groupBy("player_id").agg(F.count(F.lit(1)).alias("_n"))
    unknown = per_player.join(players.select("player_id"), "player_id", "left_anti") \
        .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("lines_unknown_player"))
    b = before.select(F.struct("*").alias("s")).scalar()
    a = after.select("missing_after").scalar()
    u = unknown.select("lines_unknown_player").scalar()
    spark = players.sparkSession
    return spark.range(1).select(b.getField("players").alias("players"),
                                 b.getField("missing_before").alias("missing_before"),
                                 a.alias("missing_after"),
                                 b.getField("unnamed_players").alias("unnamed_players"),
                                 u.alias("lines_unknown_player"))


def table_extents(lines: DataFrame, games: DataFrame) -> DataFrame:
    """Row counts, distinct rows and ids, and time ranges of lines and games."""
    l = lines.agg(F.count(F.lit(1)).alias("line_rows"), F.count_distinct("id").alias("line_ids"),
                  F.min("ingested_at").alias("first_ingested"), F.max("ingested_at").alias("last_ingested"))
    d = lines.distinct().agg(F.count(F.lit(1)).alias("n"))
    g = games.agg(F.count(F.lit(1)).alias("game_rows"), F.count_distinct("game_id").alias("game_ids"),
                  F.min("game_date").alias("first_date"), F.max("game_date").alias("last_date"))
    ls = l.select(F.struct("*").alias("s")).scalar()
    gs = g.select(F.struct("*").alias("s")).scalar()
    spark = lines.sparkSession
    return spark.range(1).select(
        ls.getField("line_rows").alias("line_rows"), d.select("n").scalar().alias("line_distinct_rows"),
        ls.getField("line_ids").alias("line_ids"), ls.getField("first_ingested").alias("first_ingested"),
        ls.getField("last_ingested").alias("last_ingested"), gs.getField("game_rows").alias("game_rows"),
        gs.getField("game_ids").alias("game_ids"), gs.getField("first_date").alias("first_date"),
        gs.getField("last_date").alias("last_date"))


def overtime_games(games: DataFrame) -> DataFrame:
    """Distinct stored games that went past four periods."""
    return distinct_games(games).filter(F.col("game_period") > 4).select(
        "game_id", "game_date", "game_period", (F.col("game_period") - 4).alias("overtimes"))


def broken_rules(records: DataFrame, games: DataFrame, players: DataFrame) -> DataFrame:
    """Each record with ``broken``, the names of the box-score rules that it breaks.

    A comparison with a NULL breaks no rule, and neither do minutes, since players
    who didn't play have records too.
    """
    c = {name: F.col(name) for name in COUNTS}
    home, visitor = F.col("_game.game_home_team_id"), F.col("_game.game_visitor_team_id")
    rules = {
        "missing_count": F.array_contains(F.array(*(x.isNull() for x in c.values())), True),
        "negative_count": F.least(*c.values()) < 0,
        "made_over_attempted": (c["fgm"] > c["fga"]) | (c["ftm"] > c["fta"]) | (c["fg3m"] > c["fg3a"]),
        "rebounds": c["reb"] != c["oreb"] + c["dreb"],
        "points": c["pts"] != 2 * c["fgm"] + c["fg3m"] + c["ftm"],
        "unknown_game": F.col("_game").isNull(),
        "unknown_player": F.col("_known").isNull(),
        "foreign_team": (F.col("team_id") != home) & (F.col("team_id") != visitor),
    }
    known_games = distinct_games(games).select("game_id", F.struct("game_home_team_id", "game_visitor_team_id").alias("_game"))
    known_players = players.select("player_id").distinct().withColumn("_known", F.lit(True))
    joined = records.join(known_games, "game_id", "left").join(known_players, "player_id", "left")
    return joined.select(*records.columns, F.array_compact(F.array(*(F.when(broken, name) for name, broken in rules.items()))).alias("broken"))
