"""League baselines: per position and date, the mean and deviation across
teams (of their rolling output and concessions) and across players (of their
lagged rolling mean and per-36 rate)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.operators.panel import carried_cross_section
from courtline.operators.rolling import endings, trailing_means
from courtline.plans.teams import position_grid

#: Whose latest figures are carried along in the players' baseline.
PLAYER = ["player_id", "player_position"]


def league_team_baseline(clean: DataFrame, n, stats) -> DataFrame:
    """Baseline of teams' trailing per-game output and concessions.

    The position grid is rolled as a whole (a one-sided row takes a frame
    slot), each team's latest value is carried over the position's active
    dates until its last grid row, summarised across teams, and then shifted
    one active date so that a date sees only earlier games.
    Columns: player_position, game_date, league_{c}_pg_mean/std and
    league_opp_{c}_pg_mean/std. ``n`` may name several periods (see :func:`endings`).
    """
    grid = position_grid(clean, stats, pos_prefix="", opp_prefix="opp_", dealt_by=["team_id", "player_position"])
    raw = list(stats) + [f"opp_{c}" for c in stats]
    cols, rolled = [], grid
    for end, period in endings(n).items():
        names = {c: f"{c}_pg{end}" for c in raw}
        rolled = trailing_means(rolled, ["team_id", "player_position"], raw, period, names=names)
        cols += names.values()
    section = carried_cross_section(rolled.drop(*raw), ["team_id", "player_position"], "player_position", cols)
    out_cols = [c for c in section.columns if c not in ("player_position", "game_date")]
    w = Window.partitionBy("player_position").orderBy("game_date")
    return section.select("player_position", "game_date",
                          *[F.lag(c).over(w).alias("league_" + c) for c in out_cols])


def player_figures(stats) -> list[str]:
    """The players' rolling figures that the league's baseline sums up."""
    return [f"player_{c}_per36" for c in stats] + [f"player_{c}_mean" for c in stats]


def league_player_baseline(player_rows: DataFrame, stats) -> DataFrame:
    """Baseline of players' lagged per-36 rates and rolling means.

    ``player_rows`` are the already shifted player features; a player's
    latest value is carried over the position's active dates until the
    player's last game and summarised across players, with no further shift.
    Columns: player_position, game_date, league_player_{c}_per36_mean/std,
    {c}_mean_mean/std.
    """
    section = carried_cross_section(player_rows, PLAYER, "player_position", player_figures(stats))
    renames = {}
    for c in stats:
        for s in ("mean", "std"):
            renames[f"player_{c}_per36_{s}"] = f"league_player_{c}_per36_{s}"
            renames[f"player_{c}_mean_{s}"] = f"{c}_mean_{s}"
    return section.withColumnsRenamed(renames)
