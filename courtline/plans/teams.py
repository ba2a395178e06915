"""Team views: game totals, the position grid and trailing per-game means."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.operators.rolling import dealt, sum_or_zero, trailing_means


def _sums(clean: DataFrame, keys, stats, prefix: str) -> DataFrame:
    return clean.groupBy(*keys).agg(*[sum_or_zero(c).alias(prefix + c) for c in stats])


def scored_totals(clean: DataFrame, stats, by_position=False, prefix="") -> DataFrame:
    """What each team scored per date (and position)."""
    keys = ["team_id", "game_date"] + (["player_position"] if by_position else [])
    return _sums(clean, keys, stats, prefix)


def allowed_totals(clean: DataFrame, stats, by_position=False, prefix="opp_") -> DataFrame:
    """What each team conceded per date (and position): rows of its opponents."""
    keys = ["opponent_team_id", "game_date"] + (["player_position"] if by_position else [])
    return _sums(clean, keys, stats, prefix).withColumnRenamed("opponent_team_id", "team_id")


def team_game_totals(clean: DataFrame, stats=("pts", "fpts")) -> DataFrame:
    """Scored and allowed sums side by side, for team-dates with both."""
    scored = scored_totals(clean, stats, prefix="scored_")
    allowed = allowed_totals(clean, stats, prefix="allowed_")
    return scored.join(allowed, ["team_id", "game_date"], "inner")


def position_grid(clean: DataFrame, stats, pos_prefix="pos_", opp_prefix="opp_pos_", dealt_by=None) -> DataFrame:
    """Per (team, date, position): what the team's players at the position
    scored and what the team conceded to the position. A row exists when
    either side fielded the position; the other side is NULL.

    Each row counts for its own team and for the opponent, so both sides are added
    up in one pass. ``dealt_by`` names those of the keys by which rows are kept
    together, so that windows over them need no further shuffle.
    """
    def side(team, *values):
        return F.struct(F.col(team).alias("team_id"), *values)

    names = [pos_prefix + c for c in stats], [opp_prefix + c for c in stats]
    values = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in stats]
    none = [F.lit(None).cast("double")] * len(stats)
    own, opp = ([v.alias(c) for v, c in zip(x + y, names[0] + names[1])] for x, y in ((values, none), (none, values)))
    sides = clean.select("game_date", "player_position", F.inline(F.array(side("team_id", *own), side("opponent_team_id", *opp))))
    if dealt_by:
        sides = dealt(sides, dealt_by, 2 * clean.count())
    return sides.groupBy("team_id", "game_date", "player_position").agg(*(F.sum(c).alias(c) for c in names[0] + names[1]))


def team_rolling_offense(clean: DataFrame, n: int = 15, stats=("pts", "fpts")) -> DataFrame:
    """Trailing mean of each team's per-date sums over its last ``n`` dates."""
    sums = scored_totals(clean, stats)
    return trailing_means(sums, "team_id", list(stats), n)


def team_rolling_defense(clean: DataFrame, n: int = 15, stats=("pts", "fpts")) -> DataFrame:
    """Trailing mean of what each team conceded over its last ``n`` dates."""
    sums = allowed_totals(clean, stats)
    return trailing_means(sums, "team_id", [f"opp_{c}" for c in stats], n)


def position_rolling_offense(clean: DataFrame, n: int = 15, stats=("pts", "fpts")) -> DataFrame:
    """Trailing per-game output at each position, over the dates on which
    the team fielded that position."""
    sums = scored_totals(clean, stats, by_position=True, prefix="pos_")
    out = trailing_means(sums, ["team_id", "player_position"], [f"pos_{c}" for c in stats], n)
    return out.select("team_id", "player_position", "game_date",
                      *[c for c in out.columns if c not in ("team_id", "player_position", "game_date")])


def position_rolling_defense(clean: DataFrame, n: int = 15, stats=("pts", "fpts")) -> DataFrame:
    """Trailing mean of what each team conceded to each position, over the
    dates on which it faced that position."""
    sums = allowed_totals(clean, stats, by_position=True, prefix="opp_pos_")
    out = trailing_means(sums, ["team_id", "player_position"], [f"opp_pos_{c}" for c in stats], n)
    return out.select("team_id", "player_position", "game_date",
                      *[c for c in out.columns if c not in ("team_id", "player_position", "game_date")])
