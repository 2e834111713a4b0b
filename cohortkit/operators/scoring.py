"""Scoring sparse samples with linear models stored as (model_id, feature_id, weight) rows.

A model's weights travel to the tasks as one array, whose size is checked, and each sample
looks up its own features in it, so samples are scored where they are read.  Models too
large for that are joined to the exploded samples instead.  Absent weights count 0, so a
sample without matching weights scores 0.5.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.numeric import sigmoid

#: Weights of all models together that are sent to every task: 32 MB.
MAX_SENT_WEIGHTS = 4_000_000


def _pairs(samples: DataFrame, key: str) -> DataFrame:
    return samples.select(key, F.explode("features").alias("p")).select(
        key, F.col("p.feature_id").alias("feature_id"), F.col("p.feature_value").alias("feature_value")
    )


def _weight_arrays(weights: DataFrame, width: int) -> Column:
    """Per model, in the order of model_id, the weights of the features 0 to ``width - 1``."""
    summed = weights.groupBy("model_id", "feature_id").agg(F.sum("weight").alias("weight"))
    every = weights.select("model_id").distinct().withColumn("feature_id", F.explode(F.expr(f"sequence(0, {width - 1})")))
    filled = every.join(summed, ["model_id", "feature_id"], "left").select("model_id", "feature_id", F.coalesce("weight", F.lit(0.0)).alias("w"))
    models = filled.groupBy("model_id").agg(F.array_sort(F.collect_list(F.struct("feature_id", "w"))).alias("w"))
    models = models.select(F.struct("model_id", F.col("w.w").alias("w")).alias("model"))
    return models.agg(F.array_sort(F.collect_list("model"))["w"]).scalar()


def with_margins(samples: DataFrame, weights: DataFrame, key: str, max_sent: int = MAX_SENT_WEIGHTS) -> DataFrame:
    """(key, label, margins): for each model that has a matching weight, and maybe for others with
    0, the sum of weight times value over the sample's features."""
    weights = weights.select(F.col("model_id").cast("int"), F.col("feature_id").cast("int"), "weight").where("feature_id >= 0")
    last, models = weights.agg(F.max("feature_id"), F.count_distinct("model_id")).first()
    if not models:
        return samples.select(key, "label", F.array().cast("array<double>").alias("margins"))
    if (last + 1) * models <= max_sent:

        def margin(w: Column) -> Column:
            term = lambda pair: F.coalesce(F.get(w, pair["feature_id"]) * pair["feature_value"], F.lit(0.0))
            return F.coalesce(F.aggregate("features", F.lit(0.0), lambda z, pair: z + term(pair)), F.lit(0.0))

        sent = samples.select(key, "label", "features", _weight_arrays(weights, last + 1).alias("_weights"))
        return sent.select(key, "label", F.transform("_weights", margin).alias("margins"))
    sums = _pairs(samples, key).join(weights, "feature_id").groupBy(key, "model_id")
    sums = sums.agg(F.sum(F.col("weight") * F.col("feature_value")).alias("z")).groupBy(key).agg(F.collect_list("z").alias("margins"))
    joined = samples.select(key, "label").join(sums, key, "left")
    return joined.withColumn("margins", F.coalesce("margins", F.array().cast("array<double>")))


def linear_score(samples: DataFrame, weights: DataFrame, key: str = "line_no", max_sent: int = MAX_SENT_WEIGHTS) -> DataFrame:
    """Single model: probability = sigmoid(w . x); prediction 1 when strictly above 0.5."""
    scored = with_margins(samples, weights.withColumn("model_id", F.lit(0)), key, max_sent)
    probability = sigmoid(F.coalesce(F.get("margins", F.lit(0)), F.lit(0.0)))
    return scored.select(key, "label", probability.alias("probability")).withColumn(
        "prediction", (F.col("probability") > 0.5).cast("int")
    )


def ensemble_score(
    samples: DataFrame, weights: DataFrame, n_models: int, key: str = "line_no", max_sent: int = MAX_SENT_WEIGHTS
) -> DataFrame:
    """Plain mean of the member probabilities; a member without matching weights gives 0.5."""
    scored = with_margins(samples, weights, key, max_sent)
    total = F.aggregate("margins", F.lit(0.0), lambda p, z: p + sigmoid(z))
    score = (total + (F.lit(n_models) - F.size("margins")) * 0.5) / F.lit(n_models)
    return scored.select(key, "label", score.alias("score"))
