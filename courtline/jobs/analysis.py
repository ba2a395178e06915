"""Quality checks, season profiles, distribution summaries and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.jobs.core import FORM_COLUMNS, clean_fact, shared_fact
from courtline.operators import moments
from courtline.operators.ordered import rank_quantiles
from courtline.plans import players, profiles, quality, reports, teams
from courtline.plans.cleaning import latest_records
from courtline.schema import BOX_LINES
from courtline.session import materialize, scratch_path
from courtline.sources.files import read_stored, write_table
from courtline.sources.tables import LeagueTables

QUARTILES = [0.25, 0.5, 0.75]
PERCENTILES = [0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99]


def incomplete_games(spark: SparkSession, root: str) -> DataFrame:
    """Refetch worklist: stored games whose lines do not come from two teams."""
    t = LeagueTables(spark, root)
    return quality.incomplete_games(t.box_lines, t.box_games)


def season_completeness(spark: SparkSession, root: str, expected: int = 82) -> DataFrame:
    """Team-seasons whose in-season game count differs from the expected one."""
    t = LeagueTables(spark, root)
    return quality.season_completeness(t.box_lines, t.box_games, expected)


def missing_position_report(spark: SparkSession, root: str) -> DataFrame:
    """Players lacking a position before and after imputation; unnamed players."""
    t = LeagueTables(spark, root)
    return quality.missing_position_report(t.roster_players, t.box_lines)


def table_extents(spark: SparkSession, root: str) -> DataFrame:
    """Size and range checks on the stored lines and games."""
    t = LeagueTables(spark, root)
    return quality.table_extents(t.box_lines, t.box_games)


def quarantine_faulty_lines(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Set faulty stat records aside, and tell which rules of a box score each one breaks.

    The latest version of each record goes, as it is, either to the table
    ``faulty=true`` or to ``faulty=false`` in the new folder ``base``; both are written
    in one pass. The faulty ones are then read back and listed, one row per rule broken.
    """
    t = LeagueTables(spark, root)
    base = base or scratch_path(spark, "checked-lines")
    checked = quality.broken_rules(latest_records(t.box_lines), t.box_games, t.roster_players)
    write_table(checked.withColumn("faulty", F.size("broken") > 0).drop("broken"), base, "error", "faulty")
    faulty = read_stored(spark, f"{base.rstrip('/')}/faulty=true", BOX_LINES)
    return quality.broken_rules(faulty, t.box_games, t.roster_players) \
        .select("id", F.explode("broken").alias("rule"), "game_id", "player_id", "team_id")


def overtime_games(spark: SparkSession, root: str) -> DataFrame:
    """Stored games that went to overtime."""
    return quality.overtime_games(LeagueTables(spark, root).box_games)


def season_box_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per side, season, team, position and game: the summed 15 counts."""
    return profiles.season_box_totals(clean_fact(spark, root))


def season_defense_profile(spark: SparkSession, root: str) -> DataFrame:
    """What each team allowed to each position per season."""
    return profiles.season_defense_profile(clean_fact(spark, root))


def season_offense_profile(spark: SparkSession, root: str) -> DataFrame:
    """What each team produced at each position per season."""
    return profiles.season_offense_profile(clean_fact(spark, root))


def season_league_profile(spark: SparkSession, root: str) -> DataFrame:
    """League-wide per-game output at each position per season."""
    return profiles.season_league_profile(clean_fact(spark, root))


def mean_of_team_means(spark: SparkSession, root: str) -> DataFrame:
    """Unweighted average over teams of per-game means, per season and position."""
    return profiles.mean_of_team_means(clean_fact(spark, root))


def position_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of each position over played games."""
    return profiles.position_value_counts(clean_fact(spark, root))


def describe_fpts(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, deviation, extremes and linear quartiles of fantasy points."""
    return moments.describe(shared_fact(spark, root, "fpts"), "fpts")


def midpoint_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact quartiles of fantasy points by the midpoint rule."""
    return rank_quantiles(shared_fact(spark, root, "fpts"), "fpts", QUARTILES, rule="midpoint")


def approx_fpts_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Percentiles of fantasy points from a sketch with rank error 1/10000 of n."""
    clean = clean_fact(spark, root).filter(F.col("fpts").isNotNull())
    approx = clean.agg(F.percentile_approx("fpts", PERCENTILES, 10000).alias("v"))
    return approx.select(F.inline(F.arrays_zip(F.array(*[F.lit(p) for p in PERCENTILES]).alias("p"),
                                               F.col("v").alias("value"))))


def skew_profile(spark: SparkSession, root: str) -> DataFrame:
    """Skewness of fantasy points raw, square-rooted and cube-rooted."""
    clean = shared_fact(spark, root, "fpts").filter(F.col("fpts").isNotNull())
    raw = moments.skewness(clean, "fpts", "raw")
    pos = clean.filter(F.col("fpts") >= 0)
    sq = moments.skewness(pos.select(F.sqrt("fpts").alias("fpts")), "fpts", "sqrt")
    cb = moments.skewness(pos.select(F.cbrt("fpts").alias("fpts")), "fpts", "cbrt")
    return raw.unionByName(sq).unionByName(cb)


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlations among actual and rolling player features."""
    form = players.player_rolling_form(clean_fact(spark, root), 15)
    return moments.correlation_matrix(form, ["fpts", "min", "player_fpts_mean", "player_fpts_per36",
                                             "player_avg_min"])


def fpts_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Fantasy points in 20 equal-width bins."""
    return moments.histogram(shared_fact(spark, root, "fpts"), "fpts", 20)


def fpts_density(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian kernel density of fantasy points on a 50-point grid."""
    return moments.gaussian_density(shared_fact(spark, root, "fpts"), "fpts", 50)


def fpts_box_summary(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot figures of fantasy points per position."""
    return moments.box_summary(shared_fact(spark, root, "player_position", "fpts"), "fpts", "player_position")


def linear_trend(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares line of fantasy points on the rolling mean going in."""
    form = players.player_rolling_form(clean_fact(spark, root), 15)
    return moments.linear_trend(form, "player_fpts_mean", "fpts")


def opponent_daily_series(spark: SparkSession, root: str) -> DataFrame:
    """Per opponent and date, mean fantasy points of the players who faced it."""
    return reports.opponent_daily_series(clean_fact(spark, root))


def trim_outliers(spark: SparkSession, root: str, k: float = 1.5) -> DataFrame:
    """Player games without high-side fantasy-point outliers."""
    return reports.trim_outliers(shared_fact(spark, root, "player_id", "game_date", "fpts"), "fpts", k)


def root_scaled_targets(spark: SparkSession, root: str) -> DataFrame:
    """Root-transformed, min-max scaled fantasy points, points and minutes."""
    return reports.root_scaled_targets(shared_fact(spark, root, "player_id", "game_date", "min", "pts", "fpts"))


def standard_scale_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Global z-score of minutes, sample and population."""
    return reports.standard_scale_minutes(shared_fact(spark, root, "player_id", "game_date", "min"))


def one_hot_positions(spark: SparkSession, root: str) -> DataFrame:
    """One 0/1 column per position."""
    clean = clean_fact(spark, root).select("player_id", "game_date", "player_position")
    return reports.one_hot(clean)


def search_players(spark: SparkSession, root: str, pattern: str = "ko", surname: str = "Armi") -> DataFrame:
    """Players matching a full-name pattern or an exact surname."""
    return reports.search_players(LeagueTables(spark, root).roster_players, pattern, surname)


def season_high_games(spark: SparkSession, root: str) -> DataFrame:
    """Per season, the player games that reached the season's top points."""
    t = LeagueTables(spark, root)
    return reports.season_high_games(shared_fact(spark, root, "game_season", "player_id", "game_date", "pts"), t.roster_players)


def daily_defense_rank(spark: SparkSession, root: str, n: int = 15) -> DataFrame:
    """Teams ranked each calendar day by points conceded per game to each position."""
    return reports.daily_defense_rank(teams.position_rolling_defense(clean_fact(spark, root), n, ["pts"]))


def defensive_rank_pivot(spark: SparkSession, root: str, n: int = 15) -> DataFrame:
    """Mean daily defensive rank per team and position."""
    return reports.defensive_rank_pivot(daily_defense_rank(spark, root, n))


def opponent_matchup_report(spark: SparkSession, root: str, as_of: str = "2024-01-15",
                            n: int = 15) -> DataFrame:
    """As of a date, points recently allowed by each team to each position, ranked."""
    t = LeagueTables(spark, root)
    played = clean_fact(spark, root).filter(F.col("game_date") <= F.lit(as_of).cast("date"))
    defense = teams.position_rolling_defense(played, n, ["pts"])
    return reports.opponent_matchup_report(defense, t.league_teams, as_of)


def matchup_differences(spark: SparkSession, root: str, n: int = 15) -> DataFrame:
    """Actual minus expected fantasy points; team strength minus opponent allowance."""
    # Rolled before they are stored, the player games aren't moved again for it.
    form = materialize(players.player_rolling_form(clean_fact(spark, root, by_player=True), n).select(
        "player_id", "game_date", "team_id", "opponent_team_id", "fpts", "player_fpts_mean"), "player-form")
    return reports.matchup_differences(form, teams.team_rolling_offense(form, n, ["fpts"]),
                                       teams.team_rolling_defense(form, n, ["fpts"]))


def position_baseline_zscores(spark: SparkSession, root: str, n: int = 15) -> DataFrame:
    """Same-day z-score of each player's rolling mean among position peers."""
    return reports.position_baseline_zscores(players.player_rolling_form(shared_fact(spark, root, *FORM_COLUMNS), n))
