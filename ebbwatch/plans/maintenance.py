"""Batch jobs that incrementally update stored tables.

When rerun with the same `output_dir`, a job processes only pending batches: the remainder of an
interrupted run, and every period that has received new rows, regardless of their timestamps.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.domain import AS_OF, PRICE_COLUMNS
from ebbwatch.functions.dates import start_of_day
from ebbwatch.operators.prices import PRICE_STATISTICS
from ebbwatch.operators.upserts import (
    FeatureStore,
    PredictionStore,
    content_fingerprint,
    pending_batches,
)
from ebbwatch.sources.tables import SourceTables
from ebbwatch.sources.workspace import resolve_output_dir


def feature_table_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build `features` as of the observation date, then merge later prices in monthly batches."""
    tables = SourceTables(spark, data_dir)
    store = FeatureStore(
        spark, f"{resolve_output_dir(spark, 'feature-store', output_dir)}/features"
    )
    is_late = F.col("loaded_at") >= start_of_day(AS_OF)
    prices = tables.prices.select("id", *PRICE_COLUMNS, "loaded_at")

    initial_prices = prices.filter(~is_late)
    initial_batch_id = f"initial with {initial_prices.agg(content_fingerprint(initial_prices)).first()[0]}"
    store.create(tables.accounts, tables.outcomes, initial_prices, initial_batch_id)
    store.add_prices(initial_batch_id, None, initial_prices)
    for batch in pending_batches(store, prices.filter(is_late), "month", "loaded_at"):
        store.add_prices(*batch)
    return store.read().select(
        "id", "churn", "n_price_rows", *PRICE_STATISTICS, "refreshed_in"
    )


def latest_score_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the score log into `predictions` by week, keeping the latest valid score per key."""
    score_log = SourceTables(spark, data_dir).score_log
    store = PredictionStore(
        spark, f"{resolve_output_dir(spark, 'score-store', output_dir)}/predictions"
    )
    for batch in pending_batches(store, score_log, "week", "scored_at"):
        store.add_scores(*batch)
    if not store.batches():
        store.add_scores("empty log", None, score_log)
    return store.read().drop("by_period")
