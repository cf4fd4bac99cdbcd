"""Streaming jobs for scheduled runs: process all available data, then stop.

`landing_dir` follows the source table layout, with one subdirectory of incoming files per table.
Runs with the same `output_dir` resume from the last checkpoint and return the current table
snapshot. To run continuously, use the jobs in `ebbwatch.streaming` directly.
"""

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.sources.tables import SourceTables
from ebbwatch.streaming.customers import deploy_scoring, track_labels
from ebbwatch.streaming.monitoring import track_daily_metrics
from ebbwatch.streaming.prices import ingest_price_files, track_price_statistics


def stream_price_files(spark: SparkSession, csv_dir: str, output_dir: str) -> DataFrame:
    """Append each price CSV file in `csv_dir` to a typed history table exactly once."""
    return ingest_price_files(spark, csv_dir, output_dir).catch_up()


def stream_price_stats(
    spark: SparkSession, landing_dir: str, output_dir: str
) -> DataFrame:
    """Update each customer's price level and volatility as price rows arrive."""
    prices = SourceTables(spark, landing_dir).stream("account_prices")
    return track_price_statistics(prices, output_dir).catch_up()


def stream_customer_labels(
    spark: SparkSession, landing_dir: str, output_dir: str
) -> DataFrame:
    """Join the account and outcome streams, keeping one labelled row per customer."""
    landing = SourceTables(spark, landing_dir)
    accounts = landing.stream("sme_accounts")
    outcomes = landing.stream("churn_outcomes")
    return track_labels(accounts, outcomes, output_dir).catch_up()


def stream_score_customers(
    spark: SparkSession, landing_dir: str, data_dir: str, output_dir: str
) -> DataFrame:
    """Score incoming account rows with a logistic model, fitted once on the stored tables."""
    accounts = SourceTables(spark, landing_dir).stream("sme_accounts")
    return deploy_scoring(
        accounts, SourceTables(spark, data_dir), output_dir
    ).catch_up()


def stream_model_metrics(
    spark: SparkSession, landing_dir: str, data_dir: str, output_dir: str
) -> DataFrame:
    """Track each model's daily accuracy, F1, precision and recall against the stored outcomes."""
    scores = SourceTables(spark, landing_dir).stream("scorecard_log")
    return track_daily_metrics(
        scores, SourceTables(spark, data_dir).outcomes, output_dir
    ).catch_up()
