"""Evaluation of scored, labelled sets: counts, rates, matrix and balance.

Every metric is one global aggregation (partial counts per task, one small
merge), so evaluating a corpus costs a single pass over its scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when den is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_counts(scored: DataFrame, label_col: str = "y", score_col: str = "score") -> DataFrame:
    """One row: num_samples, tp, fp, tn, fn by the sign of the score.

    Labels are -1 / +1.  A score of exactly 0 counts only in num_samples.
    """
    y, s = F.col(label_col), F.col(score_col)
    return scored.agg(
        F.count(F.lit(1)).alias("num_samples"),
        F.count_if((y == 1) & (s > 0)).alias("tp"),
        F.count_if((y == -1) & (s > 0)).alias("fp"),
        F.count_if((y == -1) & (s < 0)).alias("tn"),
        F.count_if((y == 1) & (s < 0)).alias("fn"))


def binary_metrics(counts: DataFrame) -> DataFrame:
    """Standard rates from confusion_counts, plus the legacy definitions.

    The legacy true positive rate divides by predicted positives and the
    legacy false positive rate by predicted negatives.
    """
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    cells = tp + fp + tn + fn
    return counts.select(
        "num_samples",
        _ratio(tp + tn, cells).alias("accuracy"),
        _ratio(fp + fn, cells).alias("error"),
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
        _ratio(tp, tp + fn).alias("tpr"),
        _ratio(fp, fp + tn).alias("fpr"),
        _ratio(tp, tp + fp).alias("tpr_legacy"),
        _ratio(fp, tn + fn).alias("fpr_legacy"))


def confusion_matrix(counts: DataFrame) -> DataFrame:
    """Four rows (predicted, actual, n, share); zero cells are kept."""
    total = F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")
    cells = counts.select(total.alias("_total"), F.expr(
        "stack(4, 'pos', 'pos', tp, 'pos', 'neg', fp, 'neg', 'pos', fn, 'neg', 'neg', tn)"
        " as (predicted, actual, n)"))
    return cells.select("predicted", "actual", F.col("n").cast("long").alias("n"),
                        _ratio(F.col("n"), F.col("_total")).alias("share"))


def accuracy_report(predicted: DataFrame, label_col: str = "y",
                    predicted_col: str = "predicted") -> DataFrame:
    """One row: n, exact-match accuracy and the sorted distinct predictions."""
    hit = F.col(label_col) == F.col(predicted_col)
    return predicted.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.avg(hit.cast("double")), F.lit(0.0)).alias("accuracy"),
        F.sort_array(F.collect_set(predicted_col)).alias("classes"))


def class_counts(rows: DataFrame, label_col: str = "score") -> DataFrame:
    """Rows and non-null texts per label, null labels as their own group."""
    return rows.groupBy(label_col).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("text").alias("n_texts"))
