"""Model searches: cut trees and first trees against forests of their own, stacked networks against single ones, and the search log."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtline.jobs import models
from courtline.session import checkpoint_dir
from courtline.sources.files import append_log, read_log


def rows_of(n=400, features=3, seed=0):
    pick = np.random.default_rng(seed)
    bins = pick.integers(0, 12, (n, features)).astype(np.uint8)
    return bins, bins[:, 0] % 5 + (bins[:, 1] > 6) * 2.0 + pick.normal(size=n)


def squared_error(labels, weight):
    return (weight * (labels - np.average(labels, weights=weight)) ** 2).sum() if weight.sum() else 0.0


def copies(spark, name: str) -> int:
    return len(list(Path(checkpoint_dir(spark)).glob(f"{name}-*")))


def test_a_new_model_scores_the_table_it_was_fitted_on(spark, data_dir):
    before = copies(spark, "player-rolling")
    scored = models.score_saved_model(spark, data_dir)
    assert copies(spark, "player-rolling") == before + 1
    assert scored.count() == models.modeling_table(spark, data_dir, 60).count()


def test_trained_networks_beat_constants(spark, data_dir):
    tables = models.period_tables(spark, data_dir, [15, 50])
    train = spark.read.parquet(tables).where("split = 'train'")
    mean = train.where("rolling_period = 15").agg(F.avg("fpts_normed")).first()[0]
    found = models.train_mlp_regressor(spark, data_dir, tables=tables)
    own, constant, least = found.agg(F.avg((F.col("prediction") - F.col("fpts_normed")) ** 2), F.avg((mean - F.col("fpts_normed")) ** 2), F.min("prediction")).first()
    assert own < 0.7 * constant and least >= 0
    common = int(train.where("rolling_period = 50").agg(F.avg("fpts_avg_met")).first()[0] >= 0.5)
    found = models.train_mlp_classifier(spark, data_dir, tables=tables)
    own, constant = found.agg(F.avg((F.col("prediction") == F.col("fpts_avg_met")).cast("int")), F.avg((F.col("fpts_avg_met") == common).cast("int"))).first()
    assert own > constant


def test_log_counts_a_repeated_append_once(spark, tmp_path):
    path = str(tmp_path / "log")
    one = spark.createDataFrame([(0.1, 5), (0.2, 6)], "mean_score double, depth int")
    for run_id in ("a", "a", "b"):
        append_log(one, path, "grid", run_id)
    append_log(spark.createDataFrame([(0.3, "5-2")], "mean_score double, layers string"), path, "network")
    found = sorted((r.run, r.mean_score, r.depth, r.layers) for r in read_log(spark, path).where("run = 'grid'").collect())
    assert found == [("grid", 0.1, 5, None)] * 2 + [("grid", 0.2, 6, None)] * 2
    assert read_log(spark, path).count() == 5


def test_log_of_a_grid_search_and_a_sweep(spark, data_dir):
    rows = models.search_log_history(spark, data_dir).collect()
    want = {("grid", 30, t, 5, s) for t in (100, 200, 300) for s in (2, 3)} | {
        ("sweep", n, t, d, 3) for n in (15, 30, 50, 60) for t in (35, 50, 65) for d in (8, 10, 12)}
    assert len(rows) == 42 and {(r.run, r.rolling_period, r.trees, r.depth, r.min_split) for r in rows} == want
    for r in rows:
        assert r.mean_score <= 1 and (r.run == "grid" or r.mean_score >= 0)
        assert r.rank == 1 + sum((x.run, x.rolling_period) == (r.run, r.rolling_period) and x.mean_score > r.mean_score for x in rows)


def test_comparison_of_the_four_models(spark, data_dir):
    rows = models.compare_models(spark, data_dir).collect()
    assert len({(r.model, r.metric) for r in rows}) == len(rows) == 20 and all(0 <= r.value <= 1 for r in rows)
    assert all(r.value > 0.5 for r in rows if r.metric == "accuracy")
