"""The matchup feature table: a player's game beside lagged rolling views of
the player, the player's team, the opponent and the league."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.scalar import minmax, root_value, zscore
from courtline.operators.panel import with_held
from courtline.operators.rolling import dealt, endings, lag_columns, over_period, sum_or_zero, trailing_frame
from courtline.plans.league import PLAYER, league_player_baseline, league_team_baseline, player_figures
from courtline.plans.players import player_rolling
from courtline.plans.teams import position_grid
from courtline.schema import validate_period, validate_stats
from courtline.session import materialize

ACTUAL_COLUMNS = ["game_date", "player_id", "player_position", "team_id", "opponent_team_id", "min"]
KEY_COLUMNS = ACTUAL_COLUMNS


def feature_columns(c: str) -> list[str]:
    """The 15 rolling feature columns built for one stat (before scaling)."""
    return [f"player_{c}_per36", f"player_{c}_mean", "player_avg_min",
            f"league_player_{c}_per36_mean", f"league_player_{c}_per36_std",
            f"{c}_mean_mean", f"{c}_mean_std",
            f"team_{c}_pg", f"team_pos_{c}_pg", f"league_{c}_pg_mean", f"league_{c}_pg_std",
            f"opponent_team_opp_{c}_pg", f"opponent_team_opp_pos_{c}_pg",
            f"league_opp_{c}_pg_mean", f"league_opp_{c}_pg_std"]


def standardized_columns(c: str) -> list[str]:
    extra = [f"{c}_normed"] + ([f"{c}_normed_scaled"] if c in ("pts", "fpts") else [])
    return extra + [f"team_{c}_pg_stand", f"opponent_team_opp_pos_{c}_pg_stand",
                    f"player_{c}_per36_stand", f"{c}_mean_stand"]


def team_features(clean: DataFrame, n, stats) -> DataFrame:
    """Per (team, position, date) of the grid: whole-team and position
    trailing means of output and concessions, shifted one grid row.

    Whole-team figures exist on dates the team both scored and conceded;
    position figures on dates either side fielded the position; the shift runs
    over these rows. All of them are worked out where the team's rows lie: the
    positions of a date (a handful) stand in one row while whole teams are rolled.
    ``n`` may name several periods (see :func:`endings`).
    """
    ends = endings(n)

    def rolled(keys, sums):
        """Trailing means over the rows in which that side played."""
        return {f"{c}_pg{end}": F.when(F.col(c).isNotNull(), F.avg(c).over(trailing_frame([*keys, F.col(c).isNull()], period)))
                for end, period in ends.items() for c in sums}

    grid = position_grid(clean, stats, dealt_by=["team_id"])
    by_position = [f"{x}pos_{c}" for x in ("", "opp_") for c in stats]
    whole = [f"{x}{c}" for x in ("", "opp_") for c in stats]
    grid = grid.withColumns(rolled(["team_id", "player_position"], by_position))
    dates = grid.groupBy("team_id", "game_date").agg(
        *(F.sum(p).alias(c) for p, c in zip(by_position, whole)),
        F.collect_list(F.struct("player_position", *(f"{c}_pg{end}" for end in ends for c in by_position))).alias("_positions"))
    dates = dates.withColumns(rolled(["team_id"], whole)).filter(F.col(whole[0]).isNotNull() & F.col(whole[-1]).isNotNull())
    joined = dates.select("team_id", "game_date", *(f"{c}_pg{end}" for end in ends for c in whole), F.inline("_positions"))
    cols = [f"{c}_pg{end}" for end in ends for c in whole + by_position]
    lagged = lag_columns(joined, ["team_id", "player_position"], cols)
    return lagged.withColumnsRenamed({c: "team_" + c for c in cols})


def player_rows(clean: DataFrame, n: int, stats) -> DataFrame:
    """The cleaned player games beside the players' lagged rolling figures, written once.

    All other views are computed from this copy.
    """
    rolled = player_rolling(clean.select(*ACTUAL_COLUMNS, *stats), validate_period(n), stats)
    return materialize(with_held(rolled, PLAYER, player_figures(stats)), "player-rolling")


def player_rows_over(clean: DataFrame, periods, stats) -> DataFrame:
    """:func:`player_rows` for several periods side by side (see :func:`over_period`).

    The games are moved and written once for all of them.
    """
    rows = clean.select(*ACTUAL_COLUMNS, *stats)
    for n in periods:
        rolled = with_held(player_rolling(rows, validate_period(n), stats), PLAYER, player_figures(stats))
        rows = rolled.withColumnsRenamed({c: f"{c}_over_{n}" for c in rolled.columns if c not in rows.columns})
    return materialize(rows, "player-rolling")


def player_rows_by_period(clean: DataFrame, periods, stats) -> dict[int, DataFrame]:
    """:func:`player_rows` for each of several periods, from one copy of the games."""
    stored = player_rows_over(clean, periods, stats)
    return {n: over_period(stored, n) for n in periods}


def line_ups(players: DataFrame, stats) -> DataFrame:
    """Sums per team, opponent, position and date, written once: what all team views add up.

    Fewer rows than there are player games are then moved to the views.
    """
    sums = players.select("team_id", "opponent_team_id", "player_position", "game_date", *stats).repartition("game_date") \
        .groupBy("team_id", "opponent_team_id", "player_position", "game_date").agg(*(sum_or_zero(c).alias(c) for c in stats))
    return materialize(sums, "line-ups")


def matchup_features(clean: DataFrame, n: int, stats) -> DataFrame:
    """The lagged matchup feature table for rolling period ``n``.

    One row per cleaned player game, keyed by (game_date, player_id,
    opponent_team_id), with 22 columns for one stat.
    """
    stats = validate_stats(stats)
    return beside_views(player_rows(clean, n, stats), n, stats)


def beside_views(players: DataFrame, n: int, stats, sums: DataFrame | None = None) -> DataFrame:
    """:func:`player_rows` beside the views of the team, the opponent and the league.

    ``sums`` are the games' :func:`line_ups`, if they are stored already.
    """
    sums = line_ups(players, stats) if sums is None else sums
    # The league's figures have a row per position and date. Written first, they are
    # known to be small, and join the player games where these lie.
    league_players = materialize(league_player_baseline(players, stats), "league-players")
    league_teams = materialize(league_team_baseline(sums, n, stats), "league-teams")
    team_side = materialize(team_features(sums, n, stats), "team-side")

    place = ["player_position", "game_date"]
    out = beside_teams(players.select(*ACTUAL_COLUMNS, *stats, *player_figures(stats), "player_avg_min"), team_side, stats) \
        .join(league_players, place, "left").join(league_teams, place, "left")
    # The league's team figures stand beside those of a team, and are NULL without them.
    out = out.withColumns({f"league_{x}{c}_pg_{s}": F.when(F.col(side), F.col(f"league_{x}{c}_pg_{s}"))
                           for x, side in (("", "_own"), ("opp_", "_opp")) for c in stats for s in ("mean", "std")})
    ordered = list(ACTUAL_COLUMNS) + list(stats)
    for c in stats:
        ordered += [x for x in feature_columns(c) if x not in ordered]
    return out.select(*ordered)


def beside_teams(players: DataFrame, team_side: DataFrame, stats) -> DataFrame:
    """Player games beside the figures of their team and of the opponent at the position on that date.

    ``_own`` and ``_opp`` tell whether there are any.
    """
    own = {"_own": F.lit(True)} | {f"team_{x}{c}_pg": F.col(f"team_{x}{c}_pg") for c in stats for x in ("", "pos_")}
    opp = {"_opp": F.lit(True)} | {f"opponent_team_{x}_{c}_pg": F.col(f"team_{x}_{c}_pg") for c in stats for x in ("opp", "opp_pos")}
    return with_team_figures(players, team_side, own, opp, players.count())


def with_team_figures(players: DataFrame, team_side: DataFrame, own: dict, opp: dict, games: int) -> DataFrame:
    """Player games with columns of ``team_side``: ``own`` from the row of their team, ``opp`` from that of the opponent.

    Two joins would move all player games twice, by team and by opponent. Here they
    are moved once, together with the teams' rows, by position and date, and take the
    figures over from the team's row. There are up to ``games`` player games.
    """
    place = ["player_position", "game_date"]
    sides = team_side.select(*place, "team_id", F.col("team_id").alias("opponent_team_id"), *(v.alias(k) for k, v in (own | opp).items()))
    both = players.withColumn("_game", F.lit(True)).unionByName(sides, allowMissingColumns=True)
    both = dealt(both, place, games + team_side.count())
    # Only the team's row has values in these columns.
    for key, figures in (("team_id", own), ("opponent_team_id", opp)):
        both = both.withColumns({c: F.max(c).over(Window.partitionBy(*place, key)) for c in figures})
    return both.filter("_game").drop("_game")


def standardize(features: DataFrame, stats, games: DataFrame | None = None) -> DataFrame:
    """Root-transformed targets, min-max scaled values and league z-scores.

    fpts takes the square root (0 for negative values), pts the cube root,
    both also min-max scaled; other stats are min-max scaled. Global extremes
    come from one aggregate evaluated as a scalar subquery (no join, nothing
    collected). ``min_stand`` min-max scales this game's minutes. ``games`` holds
    the same player games, if there is a table that is quicker to read.
    """
    stats = validate_stats(stats)
    normed = {}
    for c in stats:
        if c == "fpts":
            normed[f"{c}_normed"] = root_value(c, "sqrt")
        elif c == "pts":
            normed[f"{c}_normed"] = root_value(c, "cbrt")
    base = features.withColumns(normed) if normed else features
    targets = {"min": "min"}
    for c in stats:
        targets[c] = f"{c}_normed" if c in ("pts", "fpts") else c
    extremes = (base if games is None else games.withColumns(normed)).select(F.struct(*[F.min(src).alias(f"lo_{k}") for k, src in targets.items()],
                                    *[F.max(src).alias(f"hi_{k}") for k, src in targets.items()])
                           .alias("x"))
    ext = extremes.select("x").scalar()

    def scaled_of(key):
        src = targets[key]
        return minmax(src, ext.getField(f"lo_{key}"), ext.getField(f"hi_{key}"))

    cols = {}
    for c in stats:
        if c in ("pts", "fpts"):
            cols[f"{c}_normed_scaled"] = scaled_of(c)
        else:
            cols[f"{c}_normed"] = scaled_of(c)
        cols[f"team_{c}_pg_stand"] = zscore(f"team_{c}_pg", f"league_{c}_pg_mean", f"league_{c}_pg_std")
        cols[f"opponent_team_opp_pos_{c}_pg_stand"] = zscore(
            f"opponent_team_opp_pos_{c}_pg", f"league_opp_{c}_pg_mean", f"league_opp_{c}_pg_std")
        cols[f"player_{c}_per36_stand"] = zscore(
            f"player_{c}_per36", f"league_player_{c}_per36_mean", f"league_player_{c}_per36_std")
        cols[f"{c}_mean_stand"] = zscore(f"player_{c}_mean", f"{c}_mean_mean", f"{c}_mean_std")
    cols["min_stand"] = scaled_of("min")
    out = base.withColumns(cols)
    ordered = list(features.columns)
    for c in stats:
        ordered += [x for x in standardized_columns(c) if x not in ordered]
    ordered.append("min_stand")
    return out.select(*ordered)


def build_features(clean: DataFrame, n: int, stats) -> DataFrame:
    """Matchup features for period ``n`` and stats, standardized."""
    stats = validate_stats(stats)
    return standardized_views(player_rows(clean, n, stats), n, stats)


def standardized_views(players: DataFrame, n: int, stats, sums: DataFrame | None = None) -> DataFrame:
    """:func:`player_rows` beside all views, standardized. The extremes are read off ``players``, before any join."""
    return standardize(beside_views(players, n, stats, sums), stats, players)


def generic_name(name: str, stat: str) -> str:
    """A stat's column name with the stat token replaced by ``stat``."""
    parts = name.split("_")
    out, i, token = [], 0, stat.split("_")
    while i < len(parts):
        if parts[i:i + len(token)] == token:
            out.append("stat")
            i += len(token)
        else:
            out.append(parts[i])
            i += 1
    return "_".join(out)


def features_by_stat(standardized: DataFrame, stats) -> DataFrame:
    """Long form for per-stat outputs: the six key columns, ``category``, and
    each stat's own columns under stat-free names (``player_stat_mean`` ...).

    Built as one struct per stat, inlined, so a single pass feeds a write
    partitioned by category.
    """
    stats = validate_stats(stats)
    def own(c):
        return [c] + [x for x in feature_columns(c) if x != "player_avg_min"] + standardized_columns(c)

    # Every category carries the same fields; a stat without a column of
    # another (only pts and fpts have a scaled root) gets NULL there.
    names = []
    for c in stats:
        names += [g for g in (generic_name(x, c) for x in own(c)) if g not in names]
    structs = []
    for c in stats:
        have = {generic_name(x, c): x for x in own(c)}
        fields = [F.lit(c).alias("category")]
        fields += [(F.col(have[g]).cast("double") if g in have else F.lit(None).cast("double")).alias(g)
                   for g in names]
        structs.append(F.struct(*fields))
    return standardized.select(*KEY_COLUMNS, "player_avg_min", F.inline(F.array(*structs)))
