"""Rolling-mean baselines on the test games, and the metrics that judge them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.jobs.core import FORM_COLUMNS, shared_fact
from courtline.session import materialize
from courtline.operators.classification import binary_metrics as _binary, classification_report as _report
from courtline.operators.ordered import rank_auc
from courtline.plans import evaluation, modeling, players


def baseline_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Test games with the player's rolling means over 15, 30, 50 and 60 games."""
    return evaluation.baseline_predictions(shared_fact(spark, root, "game_date", "player_id", "opponent_team_id", "fpts"))


def temporal_split(spark: SparkSession, root: str, since: str = "2022-01-01", frac: float = 0.7) -> DataFrame:
    """Train/test label per player game by date."""
    form = players.player_rolling_form(shared_fact(spark, root, *FORM_COLUMNS), 15)
    return modeling.temporal_split(form.select("player_id", "game_date"), since, frac)


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Error of the 30-game rolling mean as a fantasy-point predictor."""
    return evaluation.regression_metrics(baseline_predictions(spark, root))


def residual_table(spark: SparkSession, root: str) -> DataFrame:
    """Actual minus predicted fantasy points per test game."""
    return evaluation.residual_table(baseline_predictions(spark, root))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """2x2 counts of the 15-game label against the rolling-mean classifier."""
    return evaluation.rolling_mean_confusion(baseline_predictions(spark, root))


def binary_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Sensitivity, specificity, precision, NPV and accuracy of the rolling-mean classifier."""
    return _binary(confusion_matrix(spark, root))


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with averages."""
    return _report(confusion_matrix(spark, root))


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC AUC of the 30-minus-15 game rolling-mean score.

    Scores are rounded to nine decimals, so that rounding noise splits no ties.
    """
    preds = baseline_predictions(spark, root)
    scored = preds.select("fpts_avg_met",
                          F.round(F.col("player_fpts_mean_30") - F.col("player_fpts_mean_15"), 9).alias("score"))
    # Read several times by the exact rank computation: written once.
    scored = materialize(scored.filter(F.col("score").isNotNull()), "auc-scores")
    return rank_auc(scored, "fpts_avg_met", "score")
