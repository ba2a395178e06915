"""Toxicity scores learnt from positive and unlabelled texts.

Only some toxic texts are known; all others are unlabelled, toxic ones among
them. With the share of toxic texts (the class prior), the risk on clean texts
is that on unlabelled ones less the prior's share of the risk on toxic ones. A
flexible model can drive this difference below zero, which no true risk can be;
training then steps back until it isn't (non-negative risk estimator).

The model is logistic over how often words with known beginnings occur per
hundred words, so that it knows inflected and compound forms too, and a long text
isn't toxic for a few chance likenesses.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.operators.sampling import hashed_share

WORD = re.compile(r"[^\W\d_]+")


def beginnings(word: str) -> set[str]:
    """What a word contributes: its beginnings of three to six letters, and itself."""
    return {word[:n] for n in range(3, 7)} | {word + "$"}


def counted(text: str | None) -> Counter[str]:
    """The words of a text and how often each occurs."""
    return Counter(WORD.findall((text or "").lower()))


def weight_of_one(words: Counter[str]) -> float:
    """What one occurrence adds to a feature: a share in percent, as if the text had fifty more words."""
    return 100 / (words.total() + 50)


def features(text: str | None, among: Container[str]) -> dict[str, float]:
    """How frequent each of the beginnings ``among`` is in a text."""
    words = counted(text)
    one, seen = weight_of_one(words), {}
    for word, n in words.items():
        for b in beginnings(word):
            if b in among:
                seen[b] = seen.get(b, 0.0) + n * one
    return seen


@dataclass
class Model:
    """Weights of word beginnings and a constant."""

    weights: dict[str, float]
    constant: float
    known: dict[str, float] = field(default_factory=dict, repr=False)

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic."""
        words, total = counted(text), 0.0
        for word, n in words.items():
            own = self.known.get(word)
            if own is None:
                if len(self.known) > 500_000:
                    self.known.clear()
                own = self.known[word] = sum(self.weights.get(b, 0.0) for b in sorted(beginnings(word)))
            total += n * own
        return float(1 / (1 + np.exp(-np.clip(self.constant + total * weight_of_one(words), -30, 30))))


def train(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, positive: np.ndarray, width: int, prior: float,
          steps: int = 400, rate: float = 0.05, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and constant that minimise the non-negative risk.

    ``rows``, ``columns`` and ``values`` say which text has which feature and how
    much of it, ``positive`` which texts are known to be toxic; the others are
    unlabelled.
    """
    weights = np.zeros(width + 1)
    weights[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    share = np.where(positive, prior / max(1, positive.sum()), 1 / max(1, (~positive).sum()))
    for step in range(1, steps + 1):
        logit = weights[-1] + np.bincount(rows, weights[columns] * values, len(positive))
        toxic = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
        as_clean = np.logaddexp(0, logit) * share * np.where(positive, -1, 1)
        clean_slope = toxic * share * np.where(positive, -1, 1)
        toxic_slope = np.where(positive, (toxic - 1) * share, 0)
        slope = toxic_slope + clean_slope if as_clean.sum() >= 0 else -clean_slope
        gradient = np.append(np.bincount(columns, slope[rows] * values, width), slope.sum()) + decay * np.append(weights[:-1], 0)
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def fit(docs: DataFrame, toxic: DataFrame, prior: float, text: str = "text", key: str = "doc_id",
        most_toxic: int = 4000, most_unlabelled: int = 12000, width: int = 8192) -> Model:
    """A model from samples of about ``most_toxic`` and ``most_unlabelled`` texts at most.

    ``docs`` are unlabelled and stand for all texts, toxic ones included;
    ``toxic`` names known ones by their key. Keys are sampled first, so that only
    the sample's texts move. The model's features are the ``width`` word
    beginnings most typical of the toxic sample: at least three times as frequent
    there, and five standard deviations beyond what chance would put there.
    Without toxic texts, or features, every text gets the prior as its score.
    """
    prior = min(max(prior, 1e-4), 0.5)
    keys = []
    for rows, most, side in ((toxic, most_toxic, True), (docs, most_unlabelled, False)):
        own = rows.where(F.col(key).isNotNull()).select(F.col(key).alias("key"))
        keys.append(hashed_share(own, "key", most, own.count()).withColumn("toxic", F.lit(side)))
    sample = (docs.select(F.col(key).alias("known"), F.col(text).alias("text"))
              .join(F.broadcast(keys[0].unionByName(keys[1])), F.col("known") == F.col("key"))
              .select("toxic", "text").repartition(F.xxhash64("text")).persist())

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for side in (True, False):
                counts = Counter(b for t in batch["text"][batch["toxic"] == side] for b in set().union(*map(beginnings, counted(t))))
                if counts:
                    yield pd.DataFrame({"feature": pd.Series(list(counts), dtype=object), "toxic": side, "n": list(counts.values())})

    size = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if not size.get(True) or not size.get(False):
        return Model({}, float(np.log(prior / (1 - prior))))
    share = F.col("t") / size[True], (F.col("u") + 1) / size[False]
    chance = share[1] * size[True]
    chosen = [r["feature"] for r in sample.mapInPandas(tally, "feature string, toxic boolean, n long").groupBy("feature")
              .agg(F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("t"), F.sum(F.when(~F.col("toxic"), F.col("n")).otherwise(0)).alias("u"))
              .where((F.col("t") >= 5) & (share[0] >= 3 * share[1]) & (F.col("t") - chance > 5 * F.sqrt(chance)))
              .orderBy((F.col("t") * F.log(share[0] / share[1])).desc(), "feature").limit(width).collect()]
    number = {f: i for i, f in enumerate(chosen)}

    @F.pandas_udf("has array<int>, much array<double>")
    def numbered(texts: pd.Series) -> pd.DataFrame:
        found = [sorted((number[b], x) for b, x in features(t, number).items()) for t in texts]
        return pd.DataFrame({"has": [[i for i, _ in f] for f in found], "much": [[x for _, x in f] for f in found]})

    found = sample.select("toxic", numbered("text").alias("found")).select("toxic", "found.*").orderBy("toxic", "has", "much").toPandas()
    sample.unpersist()
    rows = np.repeat(np.arange(len(found)), found["has"].map(len))
    columns = np.concatenate([*found["has"], np.zeros(0, np.int32)]).astype(np.int64)
    values = np.concatenate([*found["much"], np.zeros(0)])
    weights, constant = train(rows, columns, values, found["toxic"].to_numpy(bool), len(chosen), prior)
    return Model(dict(zip(chosen, weights.tolist())), constant)


def toxicity(text: Column, model: Model) -> Column:
    """Column of scores from 0 to 1; a null text is scored as an empty one."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = Model(model.weights, model.constant)
        for texts in batches:
            yield pd.Series([own.score(t) for t in texts], dtype="float64")
    return score(text)
