"""Model inputs: feature vectors, the temporal split and ordered positions."""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.plans.features import player_rows
from courtline.plans.modeling import MODEL_FEATURES, model_inputs, modeling_rows, split_cut

KEYS = ["game_date", "player_id", "opponent_team_id"]
#: What fits and scores read of a modelling table.
MODEL_COLUMNS = [*KEYS, *MODEL_FEATURES, "fpts_normed", "fpts_avg_met", "split"]


def model_frame(clean: DataFrame, n: int, since: str | None = "2022-01-01", frac: float = 0.7) -> DataFrame:
    """The modelling table for period ``n`` with a ``split`` column.

    The cut date comes from the dates of all cleaned player games (the same
    for every period), so test sets of different periods line up by key.
    """
    return split_rows(player_rows(clean, n, ["fpts"]), n, since, frac)


def split_rows(players: DataFrame, n: int, since: str | None = "2022-01-01", frac: float = 0.7, sums: DataFrame | None = None) -> DataFrame:
    """:func:`model_frame` from the stored player games of period ``n``."""
    return with_split(modeling_rows(players, n, sums=sums), players, since, frac)


def split_inputs(players: DataFrame, periods, since: str | None = "2022-01-01", frac: float = 0.7) -> DataFrame:
    """``MODEL_COLUMNS`` of :func:`model_frame` for each period, by ``rolling_period``, from the player games rolled over all of them."""
    return with_split(model_inputs(players, periods), players, since, frac).select("rolling_period", *MODEL_COLUMNS)


def with_split(table: DataFrame, players: DataFrame, since: str | None, frac: float) -> DataFrame:
    cut = split_cut(players.select("game_date"), since, frac)
    return table.withColumn("split", F.when(F.col("game_date") <= cut, F.lit("train")).otherwise(F.lit("test")))


def assemble(df: DataFrame, features=MODEL_FEATURES, out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="keep").transform(df)


def in_bins(rows: DataFrame, features, bins: int) -> tuple[DataFrame, list[str]]:
    """The rows with each feature's bin, of ``bins`` with about as many rows each, and the names of these columns."""
    cuts = rows.approxQuantile(list(features), [i / bins for i in range(1, bins)], 0.001)
    names = [f"_bin_{i}" for i in range(len(features))]
    splits = [[-math.inf, *sorted(set(c)), math.inf] for c in cuts]
    return Bucketizer(splitsArray=splits, inputCols=list(features), outputCols=names).transform(rows), names


def in_last_share(df: DataFrame, share: float, order_keys=("game_date", "player_id")) -> Column:
    """Whether a row is among the last ``share`` of all in the order of ``order_keys`` (unique keys).

    Counts per first key (a date; bounded by the calendar) lead to the date on which
    the share starts, and only that date's rows are put in order.
    """
    first, rest = order_keys[0], list(order_keys[1:])
    counts = df.groupBy(first).count().orderBy(first).collect()
    before = math.floor(sum(r["count"] for r in counts) * (1.0 - share))
    for r in counts:
        if before < r["count"]:
            start = df.filter(F.col(first) == F.lit(r[first])).select(*rest).orderBy(*rest).offset(before).first()
            return (F.col(first) > F.lit(r[first])) | (
                (F.col(first) == F.lit(r[first])) & (F.struct(*rest) >= F.struct(*(F.lit(start[c]).alias(c) for c in rest))))
        before -= r["count"]
    return F.lit(False)


def ordered_positions(df: DataFrame, order_keys=("game_date", "player_id")) -> DataFrame:
    """Add ``_pos``: the 0-based position of each row in the order of
    ``order_keys`` (unique keys), and ``_total``.

    Rows are counted per first key (a date; bounded by the calendar), the
    running offsets of those counts are computed on that small table, and
    rows are numbered inside each date only, so no single task sorts all rows.
    """
    first, rest = order_keys[0], list(order_keys[1:])
    per = df.groupBy(first).agg(F.count(F.lit(1)).alias("_c"))
    ow = Window.orderBy(first).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per.select(first, F.coalesce(F.sum("_c").over(ow), F.lit(0)).alias("_off"))
    total = per.agg(F.sum("_c")).scalar()
    iw = Window.partitionBy(first).orderBy(*rest)
    numbered = df.withColumn("_rn", F.row_number().over(iw))
    return numbered.join(offsets, first).withColumn("_pos", F.col("_off") + F.col("_rn") - 1) \
        .withColumn("_total", total).drop("_rn", "_off")


def contiguous_folds(df: DataFrame, k: int = 3, order_keys=("game_date", "player_id")) -> DataFrame:
    """Add ``fold`` (0..k-1): k contiguous, unshuffled folds in key order
    whose sizes differ by at most one."""
    pos = ordered_positions(df, order_keys)
    fold = F.floor(F.col("_pos") * F.lit(k) / F.col("_total")).cast("int")
    return pos.withColumn("fold", fold).drop("_pos", "_total")
