"""Column names and declared schemas of the box-score data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The 15 box-score counts, as stored.
COUNTS = ["fga", "fgm", "fta", "ftm", "fg3a", "fg3m", "dreb", "oreb", "reb",
          "ast", "stl", "blk", "turnover", "pf", "pts"]

# Stats a rolling feature may be built for; "fpts" is derived (fantasy points).
STAT_CATEGORIES = COUNTS + ["fpts"]

# Canonical player positions, "UNK" for unknown.
POSITIONS = ["G", "G-F", "F", "F-C", "C", "UNK"]

# Season date ranges of regular and postseason play; other dates are off-season.
# Start, end (inclusive); an end of None is open.
SEASON_RANGES = [("2021-10-19", "2022-04-10"), ("2022-10-18", "2023-04-09"), ("2023-10-24", None)]

# Fantasy-point weights: pts + 1.2 reb + 1.5 ast + 3 blk + 3 stl - turnover.
FANTASY_WEIGHTS = [("pts", 1.0), ("reb", 1.2), ("ast", 1.5), ("blk", 3.0), ("stl", 3.0), ("turnover", -1.0)]

LINE_KEYS = ["id", "game_id", "player_id", "team_id"]

BOX_LINES = T.StructType(
    [T.StructField(c, T.LongType()) for c in LINE_KEYS]
    + [T.StructField("min", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in COUNTS]
    + [T.StructField("ingested_at", T.TimestampType())]
)

BOX_GAMES = T.StructType([
    T.StructField("game_id", T.LongType()),
    T.StructField("game_date", T.DateType()),
    T.StructField("game_season", T.IntegerType()),
    T.StructField("game_period", T.IntegerType()),
    T.StructField("game_home_team_id", T.LongType()),
    T.StructField("game_visitor_team_id", T.LongType()),
    T.StructField("game_postseason", T.BooleanType()),
])

ROSTER_PLAYERS = T.StructType([
    T.StructField("player_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("position", T.StringType()),
    T.StructField("height", T.StringType()),
    T.StructField("team_id", T.LongType()),
])

LEAGUE_TEAMS = T.StructType([
    T.StructField("team_id", T.LongType()),
    T.StructField("abbreviation", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("conference", T.StringType()),
    T.StructField("division", T.StringType()),
    T.StructField("league_id", T.LongType()),
])

FEED_GAME = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("period", T.IntegerType()),
    T.StructField("home_team_id", T.LongType()),
    T.StructField("visitor_team_id", T.LongType()),
    T.StructField("postseason", T.BooleanType()),
])

FEED_PLAYER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("position", T.StringType()),
])

FEED_TEAM = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("abbreviation", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("conference", T.StringType()),
    T.StructField("division", T.StringType()),
])

FEED_RECORD = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("min", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in COUNTS]
    + [T.StructField("game", FEED_GAME), T.StructField("player", FEED_PLAYER),
       T.StructField("team", FEED_TEAM)]
)

API_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("pull_id", T.LongType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("next_cursor", T.LongType()),
    T.StructField("data", T.ArrayType(FEED_RECORD)),
])

TABLE_SCHEMAS = {
    "box_lines": BOX_LINES,
    "box_games": BOX_GAMES,
    "roster_players": ROSTER_PLAYERS,
    "league_teams": LEAGUE_TEAMS,
    "api_pages": API_PAGES,
}


def validate_stats(stats) -> list[str]:
    """Check requested stat names; ``to`` is accepted for ``turnover``."""
    if isinstance(stats, str):
        stats = [s.strip() for s in stats.split(",") if s.strip()]
    out = []
    for s in stats:
        s = "turnover" if s == "to" else s
        if s not in STAT_CATEGORIES:
            raise ValueError(f"invalid stat category: {s!r}")
        if s not in out:
            out.append(s)
    if not out:
        raise ValueError("at least one stat category is required")
    return out


def validate_period(n) -> int:
    """A rolling period is a positive whole number of games."""
    if isinstance(n, bool) or int(n) != n or int(n) < 1:
        raise ValueError(f"rolling period must be a positive integer, got {n!r}")
    return int(n)
