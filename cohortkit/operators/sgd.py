"""One-pass stochastic gradient descent for logistic models over sparse samples.

Each model starts from zero weights and visits its samples once in
ascending sample order.  For a sample with pairs (f, v) and label y:

    p   = 1 / (1 + exp(-sum w_f * v_f))
    w_f = w_f + eta * (y - p) * v_f - (C / k) * |w_f|      for each pair

where k is the number of pairs (by default; ``penalty="l2"`` uses
``- eta * C * w_f`` instead).  Label-only samples change nothing.

The rule is sequential, so by default one task visits all samples of a model.
They stream through it in Arrow batches: it holds one batch and the weights,
whatever the number of samples.  With ``shards`` above 1 every model's samples
are cut into contiguous ranges that train at the same time and are averaged,
absent weights counting 0 (parallel SGD, Zinkevich et al. 2010).  Averaging
shrinks the weights, so further ``rounds`` start from the average; as many
rounds as shards come close to the sequential weights.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SHARD_SCHEMA = "model_id int, shard int, feature_id int, weight double"


def _sigmoid(z: float) -> float:
    if z >= 0:
        return 1.0 / (1.0 + np.exp(-z))
    e = np.exp(z)
    return e / (1.0 + e)


class _Weights:
    """Weights by feature id, grown as larger ids appear."""

    def __init__(self, start: tuple[np.ndarray, np.ndarray] | None):
        self.values, self.active = np.zeros(0), np.zeros(0, dtype=bool)
        if start is not None and len(start[0]):
            self.reserve(start[0])
            self.values[start[0]], self.active[start[0]] = start[1], True

    def reserve(self, ids: np.ndarray) -> None:
        missing = int(ids.max()) + 1 - len(self.values)
        if missing > 0:
            grow = max(missing, len(self.values))
            self.values = np.concatenate([self.values, np.zeros(grow)])
            self.active = np.concatenate([self.active, np.zeros(grow, dtype=bool)])

    def update(self, label: int, ids: np.ndarray, x: np.ndarray, eta: float, c: float, penalty: str) -> None:
        self.reserve(ids)
        w = self.values[ids]
        shrink = eta * c * w if penalty == "l2" else (c / len(ids)) * np.abs(w)
        self.values[ids] = w + eta * (label - _sigmoid(float(w @ x))) * x - shrink
        self.active[ids] = True


def _train_in_order(eta: float, c: float, penalty: str, start: dict):
    """Partition function over rows sorted by model, shard and sample key: one set of
    weights per (model, shard), beginning at ``start[model]`` when given."""

    def finished(model: int, shard: int, weights: _Weights) -> pd.DataFrame:
        ids = np.nonzero(weights.active)[0]
        return pd.DataFrame(
            {"model_id": model, "shard": shard, "feature_id": ids.astype(np.int32), "weight": weights.values[ids]}
        )

    def train(batches):
        group, weights = None, None
        for pdf in batches:
            for model, shard, label, ids, x in pdf.itertuples(index=False, name=None):
                if (model, shard) != group:
                    if group is not None:
                        yield finished(*group, weights)
                    group, weights = (model, shard), _Weights(start.get(model))
                if ids is not None and len(ids):
                    weights.update(label, ids, x, eta, c, penalty)
        if group is not None:
            yield finished(*group, weights)

    return train


def sgd_train(
    samples: DataFrame,
    eta: float,
    c: float,
    memberships: DataFrame | None = None,
    key: str = "line_no",
    penalty: str = "abs",
    shards: int = 1,
    rounds: int = 1,
) -> DataFrame:
    """Train one model per ``model_id`` of ``memberships`` (or a single model 0).

    ``samples`` has ``key``, ``label`` and ``features``; ``memberships`` has
    ``model_id`` and ``key``.  Returns model_id, feature_id, weight for every
    feature active in at least one of the model's samples.  One shard and one round
    are the sequential rule itself.  Between rounds the averaged weights (models x
    features) pass through the driver.
    """
    data = samples.withColumn("model_id", F.lit(0)) if memberships is None else memberships.join(samples, key)
    shard = F.lit(0)
    if shards > 1:
        low, high = samples.agg(F.min(key), F.max(key)).first()
        if low is not None:
            shard = F.width_bucket(F.col(key), F.lit(low), F.lit(high + 1), F.lit(shards)).cast("int")
    data = (
        data.select(
            F.col("model_id").cast("int"),
            shard.alias("shard"),
            key,
            "label",
            F.col("features.feature_id").alias("ids"),
            F.col("features.feature_value").alias("values"),
        )
        .repartition("model_id", "shard")
        .sortWithinPartitions("model_id", "shard", key)
        .drop(key)
    )
    if shards == rounds == 1:
        return data.mapInPandas(_train_in_order(eta, c, penalty, {}), _SHARD_SCHEMA).drop("shard")

    data = data.checkpoint()
    n_shards = data.groupBy("model_id").agg(F.count_distinct("shard").alias("n_shards"))
    start: dict = {}
    for i in range(rounds):
        trained = data.mapInPandas(_train_in_order(eta, c, penalty, start), _SHARD_SCHEMA)
        total = trained.groupBy("model_id", "feature_id").agg(F.sum("weight").alias("total"))
        average = total.join(n_shards, "model_id").select(
            "model_id", "feature_id", (F.col("total") / F.col("n_shards")).alias("weight")
        )
        if i + 1 < rounds:
            start = {
                int(model): (w["feature_id"].to_numpy(), w["weight"].to_numpy())
                for model, w in average.toPandas().groupby("model_id")
            }
    return average
