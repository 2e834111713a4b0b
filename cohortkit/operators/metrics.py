"""Evaluation tables: hard-label metrics, ROC points and area, confusion matrix,
loss and accuracy, learning curves and checkpoint choice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.numeric import log_sum_exp
from cohortkit.operators.ordering import with_running_sums


def classification_metrics(pred: DataFrame, group: str = "model", label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per group: accuracy, hard-label AUC ((TPR + TNR) / 2, null without both
    classes), precision, recall and F1 (0 where undefined), and n."""
    y, p = F.col(label), F.col(prediction)
    counts = pred.groupBy(group).agg(
        F.sum(((y == 1) & (p == 1)).cast("long")).alias("tp"),
        F.sum(((y == 0) & (p == 1)).cast("long")).alias("fp"),
        F.sum(((y == 0) & (p == 0)).cast("long")).alias("tn"),
        F.sum(((y == 1) & (p == 0)).cast("long")).alias("fn"),
        F.count(F.lit(1)).alias("n"),
    )
    tp, fp, tn, fn = (F.col(c).cast("double") for c in ("tp", "fp", "tn", "fn"))
    prec = F.when(tp + fp > 0, tp / (tp + fp)).otherwise(F.lit(0.0))
    rec = F.when(tp + fn > 0, tp / (tp + fn)).otherwise(F.lit(0.0))
    auc = F.when((tp + fn > 0) & (tn + fp > 0), (tp / (tp + fn) + tn / (tn + fp)) / 2)
    return counts.select(
        group,
        ((tp + tn) / F.col("n")).alias("accuracy"),
        auc.alias("auc"),
        prec.alias("precision"),
        rec.alias("recall"),
        F.when(prec + rec > 0, 2 * prec * rec / (prec + rec)).otherwise(F.lit(0.0)).alias("f1"),
        F.col("n").alias("n_test"),
    )


def _score_groups(scored: DataFrame, score: str, label: str) -> DataFrame:
    return scored.groupBy(F.col(score).alias("threshold")).agg(
        F.sum((F.col(label) == 1).cast("double")).alias("pos"),
        F.sum((F.col(label) == 0).cast("double")).alias("neg"),
    )


def roc_points(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Per distinct score: cumulative positives and negatives at or above it.

    The cumulative sums run over range partitions of the thresholds, not a
    single-partition window."""
    groups = _score_groups(scored, score, label)
    return with_running_sums(groups, [F.col("threshold").desc()], ["pos", "neg"])


def roc_curve(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """threshold, fpr, tpr for every distinct score (collinear points kept)."""
    return roc_curve_from_points(roc_points(scored, score, label))


def roc_curve_from_points(pts: DataFrame) -> DataFrame:
    """ROC rates from ``roc_points`` output; the class totals are one small row."""
    totals = pts.agg(F.sum("pos").alias("p"), F.sum("neg").alias("n")).first()
    p, n = (totals["p"] or 0.0), (totals["n"] or 0.0)
    return pts.select(
        "threshold",
        (F.col("cum_neg") / F.lit(n) if n > 0 else F.lit(None).cast("double")).alias("fpr"),
        (F.col("cum_pos") / F.lit(p) if p > 0 else F.lit(None).cast("double")).alias("tpr"),
    )


def roc_auc(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Trapezoid area under the ROC points, ties counting half; null without both classes.

    Each score group contributes neg * (positives above it + pos / 2) / (P * N),
    which is the trapezoid between its point and the previous one."""
    pts = roc_points(scored, score, label)
    agg = pts.agg(
        F.sum(F.col("neg") * (F.col("cum_pos") - F.col("pos") / 2)).alias("_a"),
        F.sum("pos").alias("_p"),
        F.sum("neg").alias("_n"),
    )
    return agg.select(
        F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_a") / (F.col("_p") * F.col("_n"))).alias("auc")
    )


def roc_auc_by_group(scored: DataFrame, group: str, score: str = "score", label: str = "label") -> DataFrame:
    """Per value of ``group``: the ROC area (as ``roc_auc``), n_test and n_positive.

    One running sum passes through all groups in turn; what the groups before it add to a group's
    sums is taken off afterwards, so no group has to fit one task."""
    y = F.col(label)
    points = scored.groupBy(group, F.col(score).alias("threshold")).agg(
        F.sum((y == 1).cast("double")).alias("pos"), F.sum((y == 0).cast("double")).alias("neg")
    )
    points = with_running_sums(points, [group, F.col("threshold").desc()], ["pos"])
    sums = points.groupBy(group).agg(
        F.sum(F.col("neg") * (F.col("cum_pos") - F.col("pos") / 2)).alias("_a"),
        F.min(F.col("cum_pos") - F.col("pos")).alias("_before"),
        F.sum("pos").alias("_p"),
        F.sum("neg").alias("_n"),
    )
    area = (F.col("_a") - F.col("_before") * F.col("_n")) / (F.col("_p") * F.col("_n"))
    return sums.select(
        group,
        F.when((F.col("_p") > 0) & (F.col("_n") > 0), area).alias("auc"),
        (F.col("_p") + F.col("_n")).cast("long").alias("n_test"),
        F.col("_p").cast("long").alias("n_positive"),
    )


def roc_summary(scored: DataFrame, score: str = "score", label: str = "label", cut: float = 0.5) -> DataFrame:
    """One row: ROC area (as ``roc_auc``), n_test, n_positive, and the accuracy of
    predicting 1 when the score is strictly above ``cut``, all from one pass over the
    score groups."""
    return roc_summary_from_points(roc_points(scored, score, label), cut)


def roc_summary_from_points(pts: DataFrame, cut: float = 0.5) -> DataFrame:
    """``roc_summary`` computed from ``roc_points`` output."""
    above = F.col("threshold") > F.lit(cut)
    agg = pts.agg(
        F.sum(F.col("neg") * (F.col("cum_pos") - F.col("pos") / 2)).alias("_a"),
        F.sum("pos").alias("_p"),
        F.sum("neg").alias("_n"),
        F.sum(F.when(above, F.col("pos")).otherwise(F.col("neg"))).alias("_c"),
    )
    return agg.select(
        F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_a") / (F.col("_p") * F.col("_n"))).alias("auc"),
        (F.col("_p") + F.col("_n")).cast("long").alias("n_test"),
        F.col("_p").cast("long").alias("n_positive"),
        (F.col("_c") / (F.col("_p") + F.col("_n"))).alias("accuracy"),
    )


def confusion_matrix(pred: DataFrame, classes: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Share of each (true, predicted) pair among rows of the true class, rounded half up
    to 4 decimals; 0 for empty cells, null for a true class without rows.  Rows predicted
    as a class that is not listed count in the total of their true class.

    ``classes`` holds one ``label`` per class; the class grid is built by
    exploding the (small, bounded by the number of classes) class list."""
    cls = classes.select(F.col(label).cast("int").alias("c")).distinct()
    grid = cls.agg(F.sort_array(F.collect_list("c")).alias("cs")).select(
        F.explode("cs").alias("true_class"), "cs"
    ).select("true_class", F.explode("cs").alias("predicted_class"))
    cells = pred.groupBy(
        F.col(label).cast("int").alias("true_class"), F.col(prediction).cast("int").alias("predicted_class")
    ).agg(F.count(F.lit(1)).alias("n"))
    totals = cells.groupBy("true_class").agg(F.sum("n").alias("total"))
    joined = grid.join(cells, ["true_class", "predicted_class"], "left").join(totals, "true_class", "left")
    share = F.when(F.col("total") > 0, F.round(F.coalesce(F.col("n"), F.lit(0)) / F.col("total"), 4))
    return joined.select("true_class", "predicted_class", share.cast("double").alias("share"))


def loss_and_accuracy(scored: DataFrame, group: list[str], scores: str = "scores", label: str = "label") -> DataFrame:
    """Per group: mean cross-entropy (log-sum-exp minus the true score), accuracy in
    percent (arg-max, lowest index on ties), and the row count."""
    s = F.col(scores)
    loss = log_sum_exp(s) - F.element_at(s, F.col(label) + 1)
    correct = (F.array_position(s, F.array_max(s)) - 1 == F.col(label)).cast("double")
    return scored.groupBy(*group).agg(
        F.avg(loss).alias("loss"),
        (F.avg(correct) * 100).alias("accuracy"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def best_checkpoint(curve: DataFrame) -> DataFrame:
    """The epoch with the highest accuracy above 0, the earliest on ties; null epoch and
    accuracy 0 when none is above 0."""
    best = curve.where(F.col("accuracy") > 0).agg(
        F.max(F.struct(F.col("accuracy"), (-F.col("epoch")).alias("neg_epoch"))).alias("b")
    )
    return best.select(
        (-F.col("b.neg_epoch")).cast("int").alias("epoch"),
        F.coalesce(F.col("b.accuracy"), F.lit(0.0)).alias("accuracy"),
    )
