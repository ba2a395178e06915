"""Modelling tables, forests, networks, searches and their comparison.

Every job builds the modelling table of its rolling period from the tables,
labels rows train/test by the shared temporal cut, materializes the input
once in the checkpoint folder, and fits on Spark. Fitted models are saved
under the checkpoint folder and reloaded for scoring.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.ml import PipelineModel

from courtline.functions.scalar import average_met
from courtline.jobs import core
from courtline.jobs.core import clean_fact
from courtline.ml import bagged, forest, network, stacked, tuning
from courtline.ml.data import KEYS, split_inputs, split_rows
from courtline.operators.classification import threshold
from courtline.operators.rolling import trailing_frame
from courtline.plans import forecast, modeling
from courtline.plans.evaluation import compare_models as compare_table
from courtline.plans.features import line_ups, player_rows_by_period, player_rows_over
from courtline.plans.ingest import latest_stored_date
from courtline.plans.modeling import MODEL_FEATURES
from courtline.session import checkpoint_dir, materialize, scratch_path
from courtline.sources.feed import read_pages
from courtline.sources.files import append_log, read_log, write_table
from courtline.sources.tables import LeagueTables, table_path

PERIODS = (15, 30, 50, 60)
NETWORK_PERIODS = (15, 30, 60, 82)
REGRESSOR_LAYERS = [50, 50, 50, 50, 50, 20, 20, 10, 10, 5]
CLASSIFIER_LAYERS = [50, 50, 10, 5, 5]


def _frame(spark: SparkSession, root: str, n: int, tables: str | None = None) -> DataFrame:
    """What models read of the period's modelling table, with its split; from ``tables`` if it is stored there."""
    return spark.read.parquet(tables or input_tables(spark, root, [n])).filter(F.col("rolling_period") == n)


def modeling_table(spark: SparkSession, root: str, n: int = 15) -> DataFrame:
    """Model input for period n: standardized features, root target, label, one-hot positions."""
    return modeling.modeling_table(clean_fact(spark, root, by_player=True), n)


def materialize_windows(spark: SparkSession, root: str, periods=PERIODS, read_period: int = 30,
                        path: str | None = None) -> DataFrame:
    """Write one modelling table per period, partitioned by period; read one back."""
    return spark.read.parquet(period_tables(spark, root, periods, path)).filter(F.col("rolling_period") == read_period)


def _fit_regressor(spark, root, n=30, trees=200, depth=5, min_split=2, tables=None):
    frame = _frame(spark, root, n, tables)
    model = forest.fit(forest.regressor(trees, depth, min_split), frame.filter(F.col("split") == "train"), "fpts_normed")
    path = scratch_path(spark, "forest-regressor")
    model.save(path)
    return frame, model, path


def train_forest_regressor(spark: SparkSession, root: str, n: int = 30, tables: str | None = None) -> DataFrame:
    """Forest regressor of root fantasy points; test rows scored by the reloaded model."""
    frame, _, path = _fit_regressor(spark, root, n, tables=tables)
    test = frame.filter(F.col("split") == "test")
    return forest.score_regressor(PipelineModel.load(path), test, ["player_id", "game_date"])


def forest_feature_importance(spark: SparkSession, root: str, n: int = 30) -> DataFrame:
    """Mean decrease in impurity of each feature in the fitted forest regressor."""
    _, model, _ = _fit_regressor(spark, root, n)
    return spark.createDataFrame(forest.feature_importance(model), "feature string, importance double")


def _fit_classifier(spark, root, n=60, trees=50, depth=10, min_split=3, tables=None):
    frame = _frame(spark, root, n, tables)
    model = forest.fit(forest.classifier(trees, depth, min_split), frame.filter(F.col("split") == "train"), "fpts_avg_met")
    path = scratch_path(spark, "forest-classifier")
    model.save(path)
    return frame, model, path


def train_forest_classifier(spark: SparkSession, root: str, n: int = 60, tables: str | None = None) -> DataFrame:
    """Forest classifier of meeting the rolling average; test rows scored by the reloaded model."""
    frame, _, path = _fit_classifier(spark, root, n, tables=tables)
    test = frame.filter(F.col("split") == "test")
    return forest.score_classifier(PipelineModel.load(path), test, ["player_id", "game_date"])


def score_saved_model(spark: SparkSession, root: str, model_path: str | None = None, n: int = 60) -> DataFrame:
    """Load a saved forest classifier and score a whole modelling table in batch."""
    if model_path is None:
        table, _, model_path = _fit_classifier(spark, root, n)
    else:
        table = modeling.modeling_table(clean_fact(spark, root, by_player=True), n)
    return forest.score_classifier(PipelineModel.load(model_path), table, ["player_id", "game_date"], label=None)


def forecast_new_games(spark: SparkSession, root: str, model_path: str | None = None, n: int = 30) -> DataFrame:
    """Score the player games that arrived through the feed after the last stored one.

    The saved forest regressor (fitted on stored games only, if none is named)
    forecasts fantasy points beside what the players then did.
    """
    if model_path is None:
        _, _, model_path = _fit_regressor(spark, root, n)
    t = LeagueTables(spark, root)
    clean = materialize(forecast.merged_fact(t.box_lines, t.box_games, t.roster_players, read_pages(spark, table_path(root, "api_pages"))), "merged-fact")
    since = F.lit(spark.range(1).select(latest_stored_date(t.box_lines, t.box_games)).first()[0])
    rows = forecast.new_game_features(clean, n, since)
    whole = reduce(and_, (F.col(c).isNotNull() for c in MODEL_FEATURES))
    # The model takes no NULLs; rows with one get a prediction that is dropped again.
    scored = PipelineModel.load(model_path).transform(rows.withColumn("_whole", whole).fillna(0.0, MODEL_FEATURES))
    return scored.withColumn("prediction", F.when(F.col("_whole"), F.col("prediction") * F.col("prediction"))).select(
        "player_id", "game_date", "fpts", "player_fpts_mean", "prediction",
        average_met("prediction", "player_fpts_mean").alias("predicted_met"))


PREGAME_FEATURES = ["opponent_team_opp_pos_fpts_pg", "player_fpts_mean", "player_avg_min"]


def backtest_pregame_forecast(spark: SparkSession, root: str, n: int = 30, since: str = "2023-10-01") -> DataFrame:
    """Replay the months from ``since`` on: forecast each one's games with a forest fitted on all earlier games.

    Only what is known before a game goes into its forecast, so this shows what the
    model is worth in use. Months are fitted side by side.
    """
    table = core.standardize_features(spark, root, n, ["fpts"]).dropna(subset=["fpts", *PREGAME_FEATURES]).select(
        "player_id", "game_date", F.trunc("game_date", "month").alias("month"), "fpts", "fpts_normed", *PREGAME_FEATURES)
    table = materialize(table, "pregame-rows")
    months = [r["month"] for r in table.filter(F.col("month") >= F.lit(since).cast("date")).select("month").distinct().orderBy("month").collect()]
    path = scratch_path(spark, "pregame-forecasts")

    def replay(month) -> None:
        earlier = table.filter(F.col("month") < F.lit(month))
        if earlier.isEmpty():
            return
        model = forest.fit(forest.regressor(200, 5, 2, features=PREGAME_FEATURES), earlier, "fpts_normed", PREGAME_FEATURES)
        scored = model.transform(table.filter(F.col("month") == F.lit(month)))
        write_table(scored.select("player_id", "game_date", "month", "fpts", (F.col("prediction") * F.col("prediction")).alias("prediction")),
                    f"{path}/{month}", mode="error")

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(replay, months))
    schema = "player_id long, game_date date, month date, fpts double, prediction double"
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path) if months else spark.createDataFrame([], schema)


def cross_validate_forest(spark: SparkSession, root: str, n: int = 30) -> DataFrame:
    """Three contiguous folds of the train rows: size and R2 of a forest fitted on the others."""
    frame = _frame(spark, root, n)
    folded = tuning.prepare(frame.filter(F.col("split") == "train"), "regressor")
    rows = tuning.fold_scores(folded, "regressor", {"trees": 200, "depth": 5, "min_split": 2})
    return spark.createDataFrame(rows, "fold int, rows bigint, r2 double")


def default_log(spark: SparkSession) -> str:
    """The log that searches share unless they are given another."""
    return f"{checkpoint_dir(spark).rstrip('/')}/search-log"


def input_tables(spark: SparkSession, root: str, periods=PERIODS) -> str:
    """What models read of each period's modelling table, with its split, stored side by side by ``rolling_period``."""
    players = player_rows_over(clean_fact(spark, root, by_player=True), periods, ["fpts"])
    return write_table(split_inputs(players, periods), scratch_path(spark, "model-inputs"), mode="error", partition_by="rolling_period")


def period_tables(spark: SparkSession, root: str, periods=PERIODS, path: str | None = None) -> str:
    """One modelling table per period with a ``split`` column, stored side by side by ``rolling_period``.

    The tables are built at the same time, as each has many small stages. All of them
    start from one copy of the player games.
    """
    path = path or scratch_path(spark, "modeling")
    players = player_rows_by_period(clean_fact(spark, root, by_player=True), periods, ["fpts"])
    sums = line_ups(players[periods[0]], ["fpts"])

    def build(n: int) -> None:
        write_table(split_rows(players[n], n, sums=sums).drop("rolling_period"), f"{path}/rolling_period={n}", mode="error")

    with ThreadPoolExecutor(len(periods)) as pool:
        list(pool.map(build, periods))
    return path


def _train_rows(spark: SparkSession, tables: str, n: int) -> DataFrame:
    return spark.read.parquet(tables).filter((F.col("rolling_period") == n) & (F.col("split") == "train"))


def random_search_forest(spark: SparkSession, root: str, periods=PERIODS, n_iter: int = 9,
                         log_path: str | None = None) -> DataFrame:
    """Random search of forest settings per period (regressor by R2, classifier by accuracy).

    The best candidate of each search is fitted again to all folds and stored; the
    log has its folder in the column ``model``.
    """
    candidates = tuning.random_candidates(tuning.RANDOM_GRID, n_iter)
    tables, models = input_tables(spark, root, periods), scratch_path(spark, "searched-forests")
    out = None
    for n in periods:
        for kind in ("regressor", "classifier"):
            folded = tuning.prepare(_train_rows(spark, tables, n), kind)
            rows = tuning.search(folded, kind, candidates)
            best, path = max(rows, key=lambda r: r["mean_score"]), f"{models}/{kind}-{n}"
            bagged.fit(folded, kind, MODEL_FEATURES, tuning.LABELS[kind], best, path)
            found = tuning.results_frame(spark, rows, {"run": f"random_{kind}", "rolling_period": n}).withColumn(
                "model", F.when(F.col("candidate") == best["candidate"], F.lit(path)))
            out = found if out is None else out.unionByName(found)
    result = materialize(out, "random-search")
    for run in ("random_regressor", "random_classifier"):
        append_log(result.filter(F.col("run") == run), log_path or default_log(spark), run)
    return result.select("run", "rolling_period", "candidate", "trees", "depth", "min_split", "mean_score", "std_score", "rank")


def grid_search_forest(spark: SparkSession, root: str, n: int = 30, log_path: str | None = None, tables: str | None = None) -> DataFrame:
    """Grid search of forest regressor settings by 3-fold cross-validated R2, logged as run ``grid``."""
    folded = tuning.prepare(_train_rows(spark, tables or input_tables(spark, root, [n]), n), "regressor")
    found = tuning.results_frame(spark, tuning.search(folded, "regressor", tuning.grid(tuning.REGRESSOR_GRID)))
    append_log(found.drop("candidate").withColumn("rolling_period", F.lit(n)), log_path or default_log(spark), "grid")
    return found.select("trees", "depth", "min_split", "mean_score", "std_score", "rank")


def sweep_rolling_period(spark: SparkSession, root: str, periods=PERIODS, log_path: str | None = None, tables: str | None = None) -> DataFrame:
    """Forest classifier grid search repeated for each period, logged as run ``sweep``."""
    tables, out = tables or input_tables(spark, root, periods), None
    for n in periods:
        rows = tuning.search(tuning.prepare(_train_rows(spark, tables, n), "classifier"), "classifier", tuning.grid(tuning.CLASSIFIER_GRID))
        found = tuning.results_frame(spark, rows, {"rolling_period": n})
        out = found if out is None else out.unionByName(found)
    result = out.select("rolling_period", "trees", "depth", "min_split", "mean_score", "std_score", "rank")
    append_log(result, log_path or default_log(spark), "sweep")
    return result


def random_search_network(spark: SparkSession, root: str, periods=NETWORK_PERIODS, settings: int = 15,
                          log_path: str | None = None) -> DataFrame:
    """Random search of small neural regressors per period, by R2 over the folds.

    The best setting of each period is fitted again to all folds and stored; the log
    has its folder in the column ``model``.
    """
    tables, models = input_tables(spark, root, periods), scratch_path(spark, "searched-networks")
    frames = {n: tuning.prepare(_train_rows(spark, tables, n), "regressor") for n in periods}
    drawn = stacked.draw(periods, settings)
    nets = [stacked.Net(n, **setting, fold=fold) for n in periods for setting in drawn[n] for fold in range(3)]
    fitted = stacked.fit_all(frames, nets, MODEL_FEATURES, "fpts_normed")
    scores = {}
    for n in periods:
        scores |= stacked.scores(frames[n], {k: v for k, v in fitted.items() if k.period == n}, MODEL_FEATURES, "fpts_normed")
    rows, best = [], []
    for n in periods:
        own = [(setting, np.array([scores[stacked.Net(n, **setting, fold=fold)] for fold in range(3)])) for setting in drawn[n]]
        best.append(stacked.Net(n, **max(own, key=lambda x: x[1].mean())[0], fold=-1))
        rows += [(n, *setting.values(), float(s.mean()), float(s.std()), f"{models}/{n}" if best[-1][1:4] == tuple(setting.values()) else None)
                 for setting, s in own]
    for net, result in stacked.fit_all(frames, best, MODEL_FEATURES, "fpts_normed").items():
        network.save(spark, result, f"{models}/{net.period}")
    found = spark.createDataFrame(rows, "rolling_period int, layers string, activation string, learning_rate double, "
                                        "mean_score double, std_score double, model string")
    found = found.withColumn("rank", F.rank().over(Window.partitionBy("rolling_period").orderBy(F.desc("mean_score"))))
    append_log(found, log_path or default_log(spark), "random_network")
    return found.drop("model")


def search_log_history(spark: SparkSession, root: str, log_path: str | None = None) -> DataFrame:
    """The log of a grid search and a sweep over the rolling periods, ranked within each run and period."""
    log_path, tables = log_path or scratch_path(spark, "search-log"), input_tables(spark, root)
    grid_search_forest(spark, root, 30, log_path, tables)
    sweep_rolling_period(spark, root, PERIODS, log_path, tables)
    best_first = Window.partitionBy("run", "rolling_period").orderBy(F.desc("mean_score"))
    return read_log(spark, log_path).withColumn("rank", F.rank().over(best_first)).select(
        "run", "rolling_period", "trees", "depth", "min_split", "mean_score", "std_score", "rank")


def _fit_network(spark, root, n, layers, output, loss, label, max_epochs=500, tables=None):
    frame = _frame(spark, root, n, tables)
    train = frame.filter(F.col("split") == "train")
    arch = network.Architecture(inputs=len(MODEL_FEATURES), hidden=list(layers), output_activation=output, loss=loss)
    result = network.fit(spark, train, arch, MODEL_FEATURES, label, max_epochs=max_epochs)
    path = scratch_path(spark, f"network-{loss}")
    network.save(spark, result, path)
    return frame, result, path


def train_mlp_regressor(spark: SparkSession, root: str, n: int = 15, max_epochs: int = 500,
                        tables: str | None = None) -> DataFrame:
    """Dense ReLU network regressor of root fantasy points; reloaded and scored on test rows."""
    frame, _, path = _fit_network(spark, root, n, REGRESSOR_LAYERS, "relu", "mse", "fpts_normed", max_epochs, tables)
    test = frame.filter(F.col("split") == "test")
    scored = network.score(spark, network.load(spark, path), test, MODEL_FEATURES,
                           ["player_id", "game_date", "fpts_normed"])
    return scored.withColumnRenamed("output", "prediction")


def _mlp_classifier(spark, root, n=50, max_epochs=500, tables=None):
    return _fit_network(spark, root, n, CLASSIFIER_LAYERS, "sigmoid", "bce", "fpts_avg_met", max_epochs, tables)


def train_mlp_classifier(spark: SparkSession, root: str, n: int = 50, max_epochs: int = 500,
                         tables: str | None = None) -> DataFrame:
    """Dense network classifier of meeting the rolling average; reloaded and scored on test rows."""
    frame, _, path = _mlp_classifier(spark, root, n, max_epochs, tables)
    test = frame.filter(F.col("split") == "test")
    scored = network.score(spark, network.load(spark, path), test, MODEL_FEATURES,
                           ["player_id", "game_date", "fpts_avg_met"])
    return scored.select("player_id", "game_date", F.col("fpts_avg_met").cast("int").alias("fpts_avg_met"),
                         F.col("output").alias("probability"), threshold("output").alias("prediction"))


HISTORY_SCHEMA = T.StructType([
    T.StructField("epoch", T.IntegerType()), T.StructField("loss", T.DoubleType()),
    T.StructField("accuracy", T.DoubleType()), T.StructField("val_loss", T.DoubleType()),
    T.StructField("val_accuracy", T.DoubleType())])


def training_history(spark: SparkSession, root: str, n: int = 50, max_epochs: int = 500) -> DataFrame:
    """Per-epoch loss and accuracy of the neural classifier, on fitted and held-out rows."""
    _, result, _ = _mlp_classifier(spark, root, n, max_epochs)
    rows = [(h["epoch"], h["loss"], h["accuracy"], h["val_loss"], h["val_accuracy"]) for h in result.history]
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def compare_models(spark: SparkSession, root: str, max_epochs: int = 500) -> DataFrame:
    """Metric by model for the four models, each against the label of its own period.

    The models are fitted at the same time, from tables that are built once.
    """
    clean, tables = clean_fact(spark, root), input_tables(spark, root)
    means = {f"mean_{n}": F.avg("fpts").over(trailing_frame("player_id", n, lagged=True)).alias(f"mean_{n}")
             for n in PERIODS}
    base = clean.select(*KEYS, "fpts", *means.values())
    base = base.withColumns({f"met_{n}": average_met("fpts", f"mean_{n}") for n in PERIODS})
    fits = {"_nn_r": (train_mlp_regressor, 15, max_epochs), "nn_class": (train_mlp_classifier, 50, max_epochs),
            "_rf_r": (train_forest_regressor, 30), "rf_class": (train_forest_classifier, 60)}
    with ThreadPoolExecutor(len(fits)) as pool:
        parts = list(pool.map(lambda name: fits[name][0](spark, root, *fits[name][1:], tables=tables).select(
            "player_id", "game_date", F.col("prediction").alias(name)), fits))
    aligned = base
    for part in parts:
        aligned = aligned.join(part, ["player_id", "game_date"], "left")
    aligned = aligned.withColumns({
        "rf_regress": F.when(F.col("_rf_r").isNotNull(), average_met(F.col("_rf_r") * F.col("_rf_r"), "mean_30")),
        "nn_regress": F.when(F.col("_nn_r").isNotNull(), average_met(F.col("_nn_r") * F.col("_nn_r"), "mean_15")),
    })
    return compare_table(aligned, {"forest_regressor": ("rf_regress", "met_30"),
                                   "forest_classifier": ("rf_class", "met_60"),
                                   "mlp_regressor": ("nn_regress", "met_15"),
                                   "mlp_classifier": ("nn_class", "met_50")})
