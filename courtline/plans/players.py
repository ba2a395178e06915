"""Player views: form going into each game."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.functions.scalar import average_met, fantasy_points
from courtline.operators.rolling import per36, series_window, trailing_frame
from courtline.plans.cleaning import latest_records, one_per_day, played_lines, with_minutes

#: What the stored form table holds for each player and game date.
FORM = ["min", "fpts", "player_fpts_mean", "player_fpts_per36", "player_avg_min"]
FORM_SCHEMA = T.StructType([T.StructField("player_id", T.LongType()), T.StructField("game_date", T.DateType()),
                            *(T.StructField(c, T.DoubleType()) for c in FORM), T.StructField("month", T.DateType())])


def player_rolling(clean: DataFrame, n: int, stats) -> DataFrame:
    """Lagged player features over the previous ``n`` games, across seasons.

    ``player_{c}_mean`` and ``player_avg_min`` are means over the frame,
    ``player_{c}_per36`` a ratio of frame sums; the current game is excluded
    (rolling then shifting one game, fused into one frame), so a debut is NULL.
    """
    w = trailing_frame("player_id", n, lagged=True)
    min_sum = F.sum("min").over(w)
    cols = {}
    for c in stats:
        cols[f"player_{c}_per36"] = per36(F.sum(c).over(w), min_sum)
        cols[f"player_{c}_mean"] = F.avg(c).over(w)
    cols["player_avg_min"] = F.avg("min").over(w)
    return clean.withColumns(cols)


def player_rolling_form(clean: DataFrame, n: int = 15) -> DataFrame:
    """Going into each game: fantasy-point mean, per-36 rate and minutes over
    the previous ``n`` games, and whether the game met that mean."""
    rolled = player_rolling(clean, n, ["fpts"])
    return rolled.select(
        "game_date", "player_id", "player_position", "team_id", "opponent_team_id", "min", "fpts",
        "player_fpts_mean", "player_fpts_per36", "player_avg_min",
        average_met("fpts", "player_fpts_mean").alias("fpts_avg_met"),
    )


def minutes_trend(lines: DataFrame, games: DataFrame, n: int = 15) -> DataFrame:
    """Going into each game: the player's games so far this season and the mean
    minutes of the last ``n`` of them."""
    season = ["player_id", "game_season"]
    before = series_window(season).rowsBetween(Window.unboundedPreceding, -1)
    return one_per_day(played_lines(latest_records(lines), games)).select(
        *season, "game_date", "min", F.count(F.lit(1)).over(before).alias("games_played"),
        F.avg("min").over(trailing_frame(season, n, lagged=True)).alias("avg_min"))


def played_games(versions: DataFrame) -> DataFrame:
    """The dated records with minutes, one per player and date, with fantasy points."""
    return one_per_day(with_minutes(versions.filter(F.col("game_date").isNotNull())).withColumn("fpts", fantasy_points()))


def current_form(versions: DataFrame, n: int = 15) -> DataFrame:
    """Each player's form going into the next game: the last ``n`` games played.

    ``versions`` holds the latest version of each record with its game date;
    records without a date don't count.
    """
    latest_first = Window.partitionBy("player_id").orderBy(F.col("game_date").desc())
    last = played_games(versions).withColumn("_back", F.row_number().over(latest_first)).filter(F.col("_back") <= n)
    return last.groupBy("player_id").agg(
        F.max_by("team_id", "game_date").alias("team_id"), F.max("game_date").alias("last_game_date"),
        F.count(F.lit(1)).alias("games"), F.avg("fpts").alias("fpts_mean"),
        per36(F.sum("fpts"), F.sum("min")).alias("fpts_per36"), F.avg("min").alias("avg_min"))


def form_table(versions: DataFrame, n: int = 15) -> DataFrame:
    """Form going into each game, from the latest version of each record with its game date."""
    return player_rolling(played_games(versions), n, ["fpts"]).select(
        "player_id", "game_date", *FORM, F.trunc("game_date", "month").cast("date").alias("month"))


def form_changes(old: DataFrame, new: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Player games that differ between two form tables, with the new values.

    ``change`` is 'new', 'removed' or 'changed'; removed games have no values.
    """
    keys = ["player_id", "game_date", "month"]
    both = new.select(*keys, F.struct(*FORM).alias("_new")).join(old.select(*keys, F.struct(*FORM).alias("_old")), keys, "full")
    differs = F.lit(False)
    for c in FORM:
        a, b = F.col(f"_new.{c}"), F.col(f"_old.{c}")
        differs = differs | F.coalesce(F.abs(a - b) > tolerance, a.isNull() != b.isNull())
    change = F.when(F.col("_old").isNull(), "new").when(F.col("_new").isNull(), "removed").when(differs, "changed")
    return both.withColumn("change", change).filter(F.col("change").isNotNull()).select(*keys, "change", "_new.*")
