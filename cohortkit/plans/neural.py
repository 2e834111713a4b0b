"""Neural jobs: NumPy inference of signal networks and training of the visit model."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.operators import models as ML
from cohortkit.operators import neural as N
from cohortkit.operators import sequences as Q
from cohortkit.operators.signals import fill_missing_samples
from cohortkit.plans import signals as PG
from cohortkit.plans.sequences import build_sequences
from cohortkit.sources import delimited as IO
from cohortkit.workspace import job_dir, save_and_reload

#: Most training sequences that the visit model learns from.
TRAINING_ROWS = 200_000


def score_signals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train the small signal network, save its parameter table, load it back and
    score every segment with the NumPy forward pass."""
    data, scaler = PG.prepared_signals(spark, data_dir)
    layers = PG.network_layers(data)
    model = ML.fit_mlp(data.where(F.col("split") == "train"), layers, max_iter=100)
    table = PG.layer_table(spark, model.weights.toArray(), layers, scaler)
    out = job_dir(spark, "score_signals", out_dir)
    table.write.mode("overwrite").parquet(out)
    params = N.load_params(spark.read.parquet(out))
    signals = PG.read_signals(spark, data_dir).withColumn("signal", fill_missing_samples(F.col("signal")))
    return N.score_signals(signals, params, "mlp_sigmoid")


_PARAM_ROW = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("n", T.LongType()),
    ]
)


def _average_partitions(local: DataFrame, shapes: dict[str, tuple]) -> dict[str, np.ndarray]:
    """Sample-weighted average of per-partition parameters, element by element."""
    avg = local.groupBy("layer", "pos").agg((F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("v"))
    flat = {k: np.zeros(int(np.prod(s))) for k, s in shapes.items()}
    for r in avg.collect():
        flat[r["layer"]][r["pos"]] = r["v"]
    return {k: flat[k].reshape(shapes[k]) for k in shapes}


def _accuracy(seqs: DataFrame, params, width) -> float:
    scored = score_visit_sequences(seqs, params, width)
    row = scored.agg(F.avg(((F.col("mortality") > 0.5).cast("int") == F.col("label")).cast("double"))).first()
    return float(row[0] or 0.0)


def train_visit_model(
    train: DataFrame,
    valid: DataFrame,
    width: int,
    epochs: int = 5,
    batch_size: int = 32,
    lr: float = 0.01,
    seed: int = 0,
    shards: int = 1,
    max_rows: int = TRAINING_ROWS,
):
    """Each epoch, every one of ``shards`` runs Adam over its own sequences in batches from
    the current weights, and the shards' weights are averaged by sample count.  At most
    ``max_rows`` sequences are learned from, chosen by a hash of the subject.  Returns (best parameters, per-epoch history); the
    best epoch has the highest validation accuracy, the earliest on ties."""
    chosen = train.select("subject_id", "label", "visits").orderBy(F.xxhash64("subject_id")).limit(max_rows)
    data = chosen.repartition(shards, "subject_id")
    params = N.init_visit_params(width, seed)
    shapes = {k: v.shape for k, v in params.items()}
    best, best_acc, history = params, -1.0, []
    for epoch in range(1, epochs + 1):
        current = params

        def fit(batches, current=current, epoch=epoch):
            frames = [b for b in batches if len(b)]
            if not frames:
                return
            rows = pd.concat(frames, ignore_index=True).sort_values("subject_id", kind="stable")
            new, count = N.train_visit_partition(rows, current, width, batch_size, lr, seed + epoch)
            for k, v in new.items():
                flat = np.ravel(v)
                yield pd.DataFrame(
                    {"layer": k, "pos": np.arange(len(flat), dtype=np.int32), "value": flat, "n": count}
                )

        params = _average_partitions(data.mapInPandas(fit, _PARAM_ROW), shapes)
        acc = _accuracy(valid, params, width)
        history.append((epoch, acc))
        if acc > best_acc:
            best, best_acc = params, acc
    return best, history


VISIT_SCORE_SCHEMA = T.StructType(
    [T.StructField("subject_id", T.LongType()), T.StructField("label", T.IntegerType()), T.StructField("mortality", T.DoubleType())]
)


def score_visit_sequences(seqs: DataFrame, params, width: int) -> DataFrame:
    """Probability of class 1 per subject from visit-model parameters; each subject is
    read at its own last visit, so batching and padding do not change a score."""

    def score(batches):
        for pdf in N.slices(batches):
            probs = N.visit_probabilities(list(pdf["visits"]), params, width)
            yield pd.DataFrame(
                {"subject_id": pdf["subject_id"], "label": pdf["label"], "mortality": probs[:, 1]}
            )

    return seqs.select("subject_id", F.col("label").cast("int"), "visits").mapInPandas(score, VISIT_SCORE_SCHEMA)


def _trained_visit_model(spark: SparkSession, data_dir: str, out_dir: str):
    """Build sequences, train the visit model for 5 epochs and save the epoch with the best
    validation accuracy; returns all stored sequences, the parameters and the width."""
    build_sequences(spark, data_dir, out_dir)
    sequences = spark.read.parquet(f"{out_dir}/sequences")
    labelled = sequences.where(F.col("label").isNotNull())
    train = labelled.where(F.col("split") == "train")
    width = Q.feature_count(train).first()["num_features"] or 1
    params, history = train_visit_model(train, labelled.where(F.col("split") == "validation"), width)
    spark.createDataFrame(N.params_to_rows(params), N.PARAM_SCHEMA).write.mode("overwrite").parquet(
        f"{out_dir}/best_model"
    )
    spark.createDataFrame(history, "epoch int, validation_accuracy double").write.mode("overwrite").parquet(
        f"{out_dir}/history"
    )
    return sequences, params, width


def sequence_mortality_training(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build sequences, train the visit model for 5 epochs, keep the best validation
    epoch, save it, and write test probabilities as SUBJECT_ID,MORTALITY."""
    out = job_dir(spark, "sequence_mortality_training", out_dir)
    sequences, params, width = _trained_visit_model(spark, data_dir, out)
    scored = score_visit_sequences(sequences.where(F.col("split") == "test"), params, width)
    IO.write_predictions(scored.select("subject_id", "mortality"), f"{out}/submission")
    return IO.read_predictions(spark, f"{out}/submission")


def visit_model_scores_all_splits(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mortality probability of every admitted subject, whatever its split and with or
    without a label, from one trained and saved visit model."""
    out = job_dir(spark, "visit_model_scores_all_splits", out_dir)
    sequences, params, width = _trained_visit_model(spark, data_dir, out)
    scored = score_visit_sequences(sequences, params, width).drop("label")
    return save_and_reload(
        sequences.select("subject_id", "split", "label").join(scored, "subject_id"), f"{out}/scores"
    )
