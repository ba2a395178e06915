"""Cleaning, rolling views, league baselines and the matchup feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtline.plans import cleaning, features, identity, league, players, teams
from courtline.session import materialize, scratch_path
from courtline.sources.files import write_table
from courtline.sources.tables import LeagueTables

DEFAULT_PERIOD = 15
DEFAULT_STATS = ["pts", "fpts"]
#: What totals by team and position, and a player's form, are computed from.
TEAM_COLUMNS = ["team_id", "opponent_team_id", "player_position", "game_date"]
FORM_COLUMNS = [*TEAM_COLUMNS, "player_id", "min", "fpts"]


def clean_fact(spark: SparkSession, root: str, by_player: bool = False) -> DataFrame:
    t = LeagueTables(spark, root)
    return cleaning.clean_lines(t.box_lines, t.box_games, t.roster_players, by_player)


def clean_box_lines(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned player-game fact with date, season, position, opponent, fantasy points."""
    return clean_fact(spark, root).select(
        "id", "game_id", "game_date", "game_season", "player_id", "player_position", "team_id",
        "opponent_team_id", "min", "fga", "fgm", "fta", "ftm", "fg3a", "fg3m", "dreb", "oreb",
        "reb", "ast", "stl", "blk", "turnover", "pf", "pts", "fpts")


def latest_record_versions(spark: SparkSession, root: str) -> DataFrame:
    """Latest version of each stored stat record, with version count and correction flag."""
    return cleaning.latest_record_versions(LeagueTables(spark, root).box_lines)


def flag_preseason_games(spark: SparkSession, root: str) -> DataFrame:
    """Each stored game marked off-season ('Y') or in-season ('N')."""
    return cleaning.flag_preseason_games(LeagueTables(spark, root).box_games)


def impute_positions(spark: SparkSession, root: str) -> DataFrame:
    """Player positions filled from same-name players and normalised."""
    return cleaning.impute_positions(LeagueTables(spark, root).roster_players)


def merge_player_ids(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Find players registered under several ids, and write the stat lines under one id each to a new folder."""
    t = LeagueTables(spark, root)
    days = materialize(identity.records_per_day(t.box_lines, t.box_games), "player-days")
    ids = materialize(identity.main_ids(t.roster_players, days), "player-ids")
    write_table(identity.under_main_ids(t.box_lines, ids), path or scratch_path(spark, "merged-players"), mode="error")
    return ids


def player_rolling_form(spark: SparkSession, root: str, n: int = DEFAULT_PERIOD) -> DataFrame:
    """Fantasy-point mean, per-36 rate and minutes over the previous n games."""
    return players.player_rolling_form(clean_fact(spark, root), n)


def player_minutes_trend(spark: SparkSession, root: str, n: int = DEFAULT_PERIOD) -> DataFrame:
    """Games played this season and mean minutes of the last n of them, going into each game."""
    t = LeagueTables(spark, root)
    return players.minutes_trend(t.box_lines, t.box_games, n)


def team_rolling_offense(spark: SparkSession, root: str, n: int = DEFAULT_PERIOD) -> DataFrame:
    """Each team's trailing per-game points and fantasy points."""
    return teams.team_rolling_offense(clean_fact(spark, root), n)


def team_rolling_defense(spark: SparkSession, root: str, n: int = DEFAULT_PERIOD) -> DataFrame:
    """What each team concedes per game over its last n games."""
    return teams.team_rolling_defense(clean_fact(spark, root), n)


def position_rolling_offense(spark: SparkSession, root: str, n: int = DEFAULT_PERIOD) -> DataFrame:
    """Each team's trailing per-game output at each position."""
    return teams.position_rolling_offense(clean_fact(spark, root), n)


def position_rolling_defense(spark: SparkSession, root: str, n: int = DEFAULT_PERIOD) -> DataFrame:
    """What each team concedes per game to each position."""
    return teams.position_rolling_defense(clean_fact(spark, root), n)


def team_game_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per team and date, summed points scored and conceded."""
    return teams.team_game_totals(shared_fact(spark, root, "team_id", "opponent_team_id", "game_date", "pts", "fpts"))


def position_game_totals(spark: SparkSession, root: str) -> DataFrame:
    """The position grid: points scored by and conceded to each position."""
    grid = teams.position_grid(shared_fact(spark, root, *TEAM_COLUMNS, "pts"), ["pts"])
    return grid.select("team_id", "game_date", "player_position", "pos_pts", "opp_pos_pts")


def league_team_baseline(spark: SparkSession, root: str, n: int = DEFAULT_PERIOD,
                         stats=None) -> DataFrame:
    """Per position and date, league mean and deviation of teams' lagged rolling figures."""
    stats = stats or DEFAULT_STATS
    return league.league_team_baseline(shared_fact(spark, root, *TEAM_COLUMNS, *stats), n, stats)


def league_player_baseline(spark: SparkSession, root: str, n: int = DEFAULT_PERIOD,
                           stats=None) -> DataFrame:
    """Per position and date, league mean and deviation of players' lagged rolling figures."""
    stats = stats or DEFAULT_STATS
    rows = players.player_rolling(shared_fact(spark, root, "player_id", "player_position", "game_date", "min", *stats), n, stats)
    return league.league_player_baseline(rows, stats)


def build_matchup_features(spark: SparkSession, root: str, n: int = DEFAULT_PERIOD,
                           stats=None) -> DataFrame:
    """The lagged matchup feature table for period n and the chosen stats."""
    return features.matchup_features(clean_fact(spark, root, by_player=True), n, stats or ["fpts"])


def standardize_features(spark: SparkSession, root: str, n: int = DEFAULT_PERIOD,
                         stats=None) -> DataFrame:
    """The matchup feature table with root targets, scaled values and z-scores."""
    return features.build_features(clean_fact(spark, root, by_player=True), n, stats or ["fpts"])


def export_features(spark: SparkSession, root: str, path: str | None = None, n: int = DEFAULT_PERIOD,
                    stats=None) -> DataFrame:
    """The standardized feature table written to a new folder and read back."""
    path = path or scratch_path(spark, "features")
    write_table(standardize_features(spark, root, n, stats), path, mode="error")
    return spark.read.parquet(path)


def write_features_by_stat(spark: SparkSession, root: str, n: int = DEFAULT_PERIOD,
                           stats=None, path: str | None = None) -> DataFrame:
    """One output per stat category: the six key columns plus that stat's
    features under stat-free names, written partitioned by category and read
    back whole."""
    stats = stats or ["pts", "reb", "ast", "fpts"]
    path = path or scratch_path(spark, "features-by-stat")
    table = features.build_features(clean_fact(spark, root, by_player=True), n, stats)
    write_table(features.features_by_stat(table, stats), path, partition_by="category")
    return spark.read.parquet(path)


def shared_fact(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """The named columns of the cleaned fact written once and read back, for jobs that make
    several passes over it (global moments, fences, quantile ranges, both
    sides of a game): each pass then scans a columnar copy instead of
    re-running the deduplicating shuffles of the stored lines."""
    return materialize(clean_fact(spark, root).select(*columns), "clean-fact")
