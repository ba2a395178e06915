"""Rankings, lookups and per-row transforms over the cleaned fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.scalar import full_name, minmax, position_dummy_name, root_value, safe_ratio, zscore
from courtline.operators.ordered import rank_quantiles
from courtline.operators.panel import daily_fill
from courtline.schema import POSITIONS


def daily_defense_rank(defense: DataFrame, value: str = "opp_pos_pts_pg") -> DataFrame:
    """Rank teams per calendar day and position by a padded defence figure,
    lowest first; ties share the smallest rank; NULL ranks last."""
    daily = daily_fill(defense, ["team_id", "player_position"], [value])
    w = Window.partitionBy("day", "player_position").orderBy(F.col(value).asc_nulls_last())
    return daily.select("day", "player_position", "team_id", value,
                        F.rank().over(w).cast("int").alias("rank"))


def defensive_rank_pivot(ranks: DataFrame) -> DataFrame:
    """Mean daily rank per (position, team), long form, with the day count."""
    return ranks.groupBy("player_position", "team_id").agg(
        F.avg("rank").alias("mean_rank"), F.count(F.lit(1)).alias("days"))


def opponent_matchup_report(defense: DataFrame, teams: DataFrame, as_of: str,
                            value: str = "opp_pos_pts_pg") -> DataFrame:
    """As of a date: each (team, position)'s latest defence figure, ranked
    within the position, with the team name."""
    upto = defense.filter(F.col("game_date") <= F.lit(as_of).cast("date"))
    latest = upto.groupBy("team_id", "player_position").agg(
        F.max_by(F.struct("game_date", value), "game_date").alias("_r"))
    latest = latest.select("team_id", "player_position", F.col("_r.game_date").alias("last_date"),
                           F.col(f"_r.{value}").alias(value))
    w = Window.partitionBy("player_position").orderBy(F.col(value).asc_nulls_last())
    names = teams.select("team_id", F.col("name").alias("team_name"))
    return latest.join(names, "team_id", "left").select(
        "player_position", "team_id", "team_name", "last_date", value,
        F.rank().over(w).cast("int").alias("rank"))


def season_high_games(clean: DataFrame, players: DataFrame) -> DataFrame:
    """All player games that reached their season's maximum points."""
    tops = clean.groupBy("game_season").agg(F.max("pts").alias("_top"))
    # One row a season.
    hits = clean.join(F.broadcast(tops), "game_season", "inner").filter(F.col("pts") == F.col("_top"))
    names = players.select("player_id", "first_name", "last_name")
    return hits.join(names, "player_id", "left").select(
        "game_season", "player_id", "game_date", "first_name", "last_name", "pts")


def search_players(players: DataFrame, pattern: str, surname: str) -> DataFrame:
    """Players whose full name matches a regular expression (case-sensitive)
    or whose last name equals a text exactly."""
    name = full_name()
    by_pattern = F.coalesce(name.rlike(pattern), F.lit(False))
    by_surname = F.coalesce(F.col("last_name") == F.lit(surname), F.lit(False))
    return players.select("player_id", name.alias("full_name"), by_pattern.alias("by_pattern"),
                          by_surname.alias("by_surname")) \
        .filter(F.col("by_pattern") | F.col("by_surname"))


def opponent_daily_series(clean: DataFrame) -> DataFrame:
    """Per opponent and date: mean fantasy points of the players who faced it."""
    return clean.groupBy("opponent_team_id", "game_date").agg(
        F.avg("fpts").alias("mean_fpts"), F.count(F.lit(1)).alias("players"))


def matchup_differences(form: DataFrame, offense: DataFrame, defense: DataFrame) -> DataFrame:
    """Actual minus expected fantasy points, and own team's trailing output
    minus the opponent's trailing concessions on that date."""
    own = offense.select("team_id", "game_date", F.col("fpts_pg").alias("_own"))
    opp = defense.select(F.col("team_id").alias("opponent_team_id"), "game_date",
                         F.col("opp_fpts_pg").alias("_opp"))
    joined = form.join(own, ["team_id", "game_date"], "left").join(opp, ["opponent_team_id", "game_date"], "left")
    return joined.select("player_id", "game_date",
                         (F.col("fpts") - F.col("player_fpts_mean")).alias("fpts_vs_mean"),
                         (F.col("_own") - F.col("_opp")).alias("team_vs_opp"))


def position_baseline_zscores(form: DataFrame) -> DataFrame:
    """Same-day z-score of each player's lagged rolling mean against
    same-position players of that date."""
    peers = form.groupBy("player_position", "game_date").agg(
        F.avg("player_fpts_mean").alias("peer_mean"), F.stddev_samp("player_fpts_mean").alias("peer_std"))
    # One row a position and date, so the calendar bounds it.
    joined = form.join(F.broadcast(peers), ["player_position", "game_date"], "inner")
    return joined.select("player_id", "game_date", "player_position", "peer_mean", "peer_std",
                         zscore("player_fpts_mean", "peer_mean", "peer_std").alias("fpts_mean_z"))


def root_scaled_targets(clean: DataFrame) -> DataFrame:
    """Square-root fantasy points, cube-root points and minutes, each min-max
    scaled over the whole table."""
    base = clean.select("player_id", "game_date", "min",
                        root_value("fpts", "sqrt").alias("fpts_root"),
                        root_value("pts", "cbrt").alias("pts_root"))
    cols = ["fpts_root", "pts_root", "min"]
    ext = base.select(F.struct(*[F.min(c).alias(f"lo_{c}") for c in cols],
                               *[F.max(c).alias(f"hi_{c}") for c in cols]).alias("e")).scalar()

    def scaled(c):
        return minmax(c, ext.getField(f"lo_{c}"), ext.getField(f"hi_{c}"))
    return base.select("player_id", "game_date", "fpts_root", scaled("fpts_root").alias("fpts_root_scaled"),
                       "pts_root", scaled("pts_root").alias("pts_root_scaled"), scaled("min").alias("min_scaled"))


def standard_scale_minutes(clean: DataFrame) -> DataFrame:
    """Global z-score of minutes, by sample and by population deviation."""
    ext = clean.select(F.struct(F.avg("min").alias("m"), F.stddev_samp("min").alias("s"),
                                F.stddev_pop("min").alias("sp")).alias("e")).scalar()
    centred = F.col("min") - ext.getField("m")
    return clean.select("player_id", "game_date", "min",
                        safe_ratio(centred, ext.getField("s")).alias("min_z_sample"),
                        safe_ratio(centred, ext.getField("sp")).alias("min_z_pop"))


def one_hot(df: DataFrame, column: str = "player_position", values=POSITIONS) -> DataFrame:
    """Replace a column by one 0/1 indicator per value; none is dropped."""
    dummies = {position_dummy_name(v): (F.col(column) == v).cast("int") for v in values}
    return df.withColumns({k: F.coalesce(c, F.lit(0)) for k, c in dummies.items()}).drop(column)


def upper_fence(df: DataFrame, value: str, k: float = 1.5) -> "F.Column":
    """q3 + k (q3 - q1) with midpoint quartiles of all non-NULL values, as a
    scalar subquery."""
    q = rank_quantiles(df, value, [0.25, 0.75], rule="midpoint")
    wide = q.agg(F.max(F.when(F.col("p") == 0.25, F.col("value"))).alias("q1"),
                 F.max(F.when(F.col("p") == 0.75, F.col("value"))).alias("q3"))
    return wide.select(F.col("q3") + F.lit(float(k)) * (F.col("q3") - F.col("q1"))).scalar()


def trim_outliers(df: DataFrame, value: str = "fpts", k: float = 1.5) -> DataFrame:
    """Drop rows above the upper fence (and NULL values); the lower fence is
    never applied. The fence is kept as a column."""
    fence = upper_fence(df, value, k)
    return df.withColumn("fence", fence).filter(F.col(value) <= F.col("fence"))
