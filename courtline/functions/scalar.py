"""Column expressions: fantasy points, minutes, names, positions, scaling.

Every function returns a ``Column`` built from native Spark expressions, so
it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtline.schema import FANTASY_WEIGHTS, SEASON_RANGES


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fantasy_points(prefix: str = "") -> Column:
    """pts + 1.2 reb + 1.5 ast + 3 blk + 3 stl - turnover, summed left to right.

    NULL when any term is NULL; may be negative.
    """
    total = None
    for name, weight in FANTASY_WEIGHTS:
        c = F.col(prefix + name)
        term = c if weight == 1.0 else (F.lit(weight) * c)
        total = term if total is None else total + term
    return total


WHITE_SPACE = " \t\n\v\f\r\u0085\u00a0\u2028\u2029"


def coerce_minutes(c="min") -> Column:
    """Minutes as sent (text) to a number; anything that is not a decimal
    number (clock form, blank, NULL, NaN, Infinity, DNP) becomes 0."""
    text = F.btrim(col(c).cast("string"), F.lit(WHITE_SPACE))
    number = F.when(text.rlike(r"^[+-]?(\d+(\.\d*)?|\.\d+)$"), text)
    return F.coalesce(number.try_cast("double"), F.lit(0.0))


def full_name(first="first_name", last="last_name") -> Column:
    """First name, one space, last name; NULL if either is NULL."""
    return F.concat(col(first), F.lit(" "), col(last))


def blank_to_null(c) -> Column:
    """NULL for NULL or whitespace-only text, else the value unchanged."""
    c = col(c)
    return F.when(F.trim(c) == "", F.lit(None).cast("string")).otherwise(c)


def canonical_position(c) -> Column:
    """F-G becomes G-F, C-F becomes F-C, missing becomes UNK."""
    c = blank_to_null(c)
    return (F.when(c == "F-G", F.lit("G-F"))
            .when(c == "C-F", F.lit("F-C"))
            .when(c.isNull(), F.lit("UNK"))
            .otherwise(c))


def in_season(date_col="game_date") -> Column:
    """True when the date lies inside one of the season date ranges."""
    d = col(date_col)
    cond = None
    for start, end in SEASON_RANGES:
        part = (d >= F.lit(start).cast("date")) if end is None else d.between(
            F.lit(start).cast("date"), F.lit(end).cast("date"))
        cond = part if cond is None else (cond | part)
    return cond


def preseason_flag(date_col="game_date") -> Column:
    """'N' inside a season date range, 'Y' otherwise (off-season games)."""
    return F.when(in_season(date_col), F.lit("N")).otherwise(F.lit("Y"))


def opponent_team(home="game_home_team_id", visitor="game_visitor_team_id", team="team_id") -> Column:
    """The other team of the game: home + visitor - own team."""
    return col(home) + col(visitor) - col(team)


# An ISO date, optionally followed by a time of day and a zone designator.
ISO_DATE_OR_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?)?$"


def parse_feed_date(c) -> Column:
    """The date part of an ISO timestamp ('2024-03-20T00:00:00.000Z') or of
    an ISO date ('2024-03-20'); NULL for any other text or an invalid date."""
    c = col(c)
    return F.when(c.rlike(ISO_DATE_OR_TIMESTAMP), F.substring(c, 1, 10).try_cast("date"))


def root_value(c, power: str = "sqrt") -> Column:
    """Square root (0 for negative values) or cube root (sign kept)."""
    c = col(c)
    if power == "sqrt":
        return F.when(c < 0, F.lit(0.0)).otherwise(F.sqrt(c))
    if power == "cbrt":
        return F.cbrt(c)
    raise ValueError(f"unknown root: {power}")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL (no error, no infinity)."""
    return F.try_divide(num, F.when(den != 0, den))


def zscore(value, mean, std) -> Column:
    """(value - mean) / std, NULL when std is 0 or NULL."""
    return safe_ratio(col(value) - col(mean), col(std))


def minmax(value, lo, hi) -> Column:
    """(value - lo) / (hi - lo), NULL when hi = lo."""
    return safe_ratio(col(value) - col(lo), col(hi) - col(lo))


MEAN_DIGITS = 9


def average_met(actual, mean) -> Column:
    """1 when actual >= mean, else 0; a NULL on either side gives 0.

    Both sides are compared at nine decimals, so that values equal in exact
    arithmetic but summed in a different order still compare equal (box
    scores are in tenths and means run over at most a few dozen games, so
    distinct values differ far above that precision).
    """
    a, m = F.round(col(actual), MEAN_DIGITS), F.round(col(mean), MEAN_DIGITS)
    return F.when(a >= m, F.lit(1)).otherwise(F.lit(0)).cast("int")


def position_dummy_name(position: str) -> str:
    return "pos_" + position.replace("-", "_")
