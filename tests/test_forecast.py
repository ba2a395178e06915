"""Forecasts of games that arrived through the feed."""

import pytest
from pyspark.sql import functions as F

from courtline.jobs import models
from courtline.jobs.core import clean_fact
from courtline.plans.features import build_features
from courtline.plans.forecast import new_game_features


def test_forecasts_beat_the_mean_of_the_fitted_rows(spark, data_dir):
    rows = models.forecast_new_games(spark, data_dir).collect()
    assert len({(r.player_id, r.game_date) for r in rows}) == len(rows) > 0
    stored = clean_fact(spark, data_dir).agg(F.max("game_date"), F.avg(F.sqrt(F.greatest("fpts", F.lit(0.0))))).first()
    assert min(r.game_date for r in rows) > stored[0]
    known = [r for r in rows if r.prediction is not None and r.fpts is not None]
    root = lambda x: max(x, 0) ** 0.5
    assert sum((root(r.fpts) - root(r.prediction)) ** 2 for r in known) < sum((root(r.fpts) - stored[1]) ** 2 for r in known)
    for r in rows:
        both = r.prediction is not None and r.player_fpts_mean is not None
        assert r.predicted_met == int(both and round(r.prediction, 9) >= round(r.player_fpts_mean, 9))


def test_a_replayed_season_knows_nothing_of_later_games(spark, data_dir, tmp_path):
    found = {(r.player_id, r.game_date): r for r in models.backtest_pregame_forecast(spark, data_dir).collect()}
    rows = models.core.standardize_features(spark, data_dir, 30, ["fpts"]).dropna(subset=["fpts", *models.PREGAME_FEATURES])
    want = rows.where("game_date >= '2023-10-01'").count()
    assert len(found) == want and all(r.month == r.game_date.replace(day=1) for r in found.values())
    # A folder where every game since January went differently.
    for name in ("box_games", "roster_players"):
        spark.read.parquet(f"{data_dir}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    later = spark.read.parquet(f"{data_dir}/box_games.parquet").where("game_date >= '2024-01-10'").select("game_id", F.lit(True).alias("later")).distinct()
    lines = spark.read.parquet(f"{data_dir}/box_lines.parquet")
    lines.join(later, "game_id", "left").withColumn("pts", F.when(F.col("later"), F.col("pts") + 20).otherwise(F.col("pts"))).select(
        *lines.columns).write.parquet(str(tmp_path / "box_lines.parquet"))
    changed = {(r.player_id, r.game_date): r for r in models.backtest_pregame_forecast(spark, str(tmp_path)).collect()}
    before = [k for k in found if str(k[1]) < "2024-01-10"]
    assert before and all(changed[k].prediction == pytest.approx(found[k].prediction, abs=1e-6) for k in before)
    error = lambda p: sum((max(r.fpts, 0) ** 0.5 - p(r)) ** 2 for r in found.values())
    mean = rows.where("game_date < '2023-10-01'").agg(F.avg("fpts_normed")).first()[0]
    assert error(lambda r: r.prediction ** 0.5) < error(lambda r: mean)
