"""Churn score thresholding and classification metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ebbwatch.domain import DECISION_THRESHOLD
from ebbwatch.functions.numbers import ratio_or_zero

# (actual, predicted) labels for each confusion matrix cell, with 1 as the positive class.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "tn": (0, 0), "fn": (1, 0)}


def predict(score: Column) -> Column:
    """Return 1 (churn) for scores above the decision threshold and 0 for scores at or below it."""
    return (score > DECISION_THRESHOLD).cast("int")


def confusion_counts(weight: Column | int = 1) -> list[Column]:
    """Build `tp`, `fp`, `tn` and `fn` aggregates from the `churn` and `prediction` columns."""

    def count_cell(actual: int, predicted: int) -> Column:
        in_cell = (F.col("churn") == actual) & (F.col("prediction") == predicted)
        return F.sum(F.when(in_cell, weight).otherwise(0))

    return [count_cell(*cell).alias(name) for name, cell in CONFUSION_CELLS.items()]


def confusion_rates() -> dict[str, Column]:
    """Compute accuracy, F1, precision and recall from the count columns; 0 on division by zero."""
    tp, fp, tn, fn = map(F.col, CONFUSION_CELLS)
    return {
        "accuracy": ratio_or_zero(tp + tn, tp + fp + tn + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
    }
