"""Deduplicate the raw score log to one score and label per model and customer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.errors import require_columns
from ebbwatch.functions.scores import predict
from ebbwatch.operators.customers import labels
from ebbwatch.operators.ordering import first_n_per_key


def filter_valid_scores(score_log: DataFrame) -> DataFrame:
    """Keep rows with a non-null model and id and a score in [0, 1]. Also supports streams."""
    require_columns(
        score_log.columns, ["row_no", "model", "id", "score"], "the score log"
    )
    has_keys = F.col("model").isNotNull() & F.col("id").isNotNull()
    return score_log.filter(has_keys & F.col("score").between(0.0, 1.0))


def get_latest_scores(score_log: DataFrame) -> DataFrame:
    """Return the latest valid `score` for each `model` and `id`, by arrival order."""
    latest = first_n_per_key(
        filter_valid_scores(score_log), ["model", "id"], [F.desc("row_no")]
    )
    return latest.select("model", "id", "score")


def join_scores_with_outcomes(score_log: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the latest scores of labelled customers, with `churn` and `prediction` added."""
    labelled_scores = get_latest_scores(score_log).join(labels(outcomes), "id")
    return labelled_scores.withColumn("prediction", predict(F.col("score")))
