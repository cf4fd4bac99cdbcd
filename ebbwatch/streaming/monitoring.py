"""Streaming quality monitoring for deployed models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.scores import (
    CONFUSION_CELLS,
    confusion_counts,
    confusion_rates,
    predict,
)
from ebbwatch.operators.customers import labels
from ebbwatch.operators.score_log import filter_valid_scores
from ebbwatch.sources.batch_tables import KeyedTable
from ebbwatch.sources.workspace import materialize, resolve_output_dir
from ebbwatch.streaming.job import StreamJob

_KEYS = ["model", "score_day"]


def track_daily_metrics(
    scores: DataFrame, outcomes: DataFrame, output_dir: str
) -> StreamJob:
    """Maintain confusion matrix counts and rates per model and day, against static outcomes.

    Every valid score is counted, including duplicates and late arrivals. The outcomes are read
    once, when the job is set up.
    """
    spark = scores.sparkSession
    label_table = KeyedTable(spark, resolve_output_dir(spark, "known-outcomes"), ["id"])
    label_table.upsert("all", labels(outcomes))
    table = KeyedTable(spark, f"{output_dir}/daily_metrics", _KEYS, n_buckets=1)

    def merge_metrics(existing: DataFrame, updates: DataFrame) -> DataFrame:
        sums = [F.sum(cell).alias(cell) for cell in CONFUSION_CELLS]
        return (
            existing.unionByName(updates)
            .groupBy(_KEYS)
            .agg(*sums)
            .withColumns(confusion_rates())
        )

    def write_batch(batch_id: str, batch_df: DataFrame) -> None:
        # Pre-aggregate so that frequently rescored customers don't skew the join.
        aggregated = materialize(batch_df.groupBy(*_KEYS, "id", "prediction").count())
        labelled = aggregated.join(label_table.rows_of(aggregated), "id")
        counts = labelled.groupBy(_KEYS).agg(*confusion_counts(weight=F.col("count")))
        table.merge(batch_id, counts.withColumns(confusion_rates()), merge_metrics)

    stream = filter_valid_scores(scores).select(
        "model",
        F.col("scored_at").cast("date").alias("score_day"),
        "id",
        predict(F.col("score")).alias("prediction"),
    )
    return StreamJob(stream, table, write_batch)
