"""Tables maintained by incremental upserts that update only the keys in each batch.

A batch contains all rows for one period, and each stored row tracks its contributions by period.
When rows are added to a period, regardless of their timestamps, the whole period is reprocessed.
"""

from collections.abc import Iterator
from datetime import date
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.errors import InputError
from ebbwatch.functions.names import column
from ebbwatch.functions.scores import predict
from ebbwatch.operators.customers import customers_with_labels, filter_labelled
from ebbwatch.operators.features import engineer_features
from ebbwatch.operators.prices import (
    MOMENT_COLUMNS,
    combine_moments,
    compute_price_moments,
    statistics_from_moments,
)
from ebbwatch.operators.score_log import filter_valid_scores
from ebbwatch.operators.small_tables import broadcast_if_small, from_rows
from ebbwatch.sources.batch_tables import BatchTable, KeyedTable
from ebbwatch.sources.workspace import materialize, resolve_output_dir

_UNDATED = "undated"


class Batch(NamedTuple):
    name: str
    period: date | None
    rows: DataFrame


def content_fingerprint(df: DataFrame) -> Column:
    """Return an order-independent row count and checksum aggregate for change detection."""
    checksum = F.sum(F.xxhash64(*map(column, df.columns)).cast("decimal(20)"))
    return F.concat_ws(" rows ", F.count("*"), checksum)


def pending_batches(
    table: BatchTable,
    log_df: DataFrame,
    unit: Literal["week", "month"],
    timestamp_col: str,
) -> Iterator[Batch]:
    """Yield a batch for each new or changed period of an append-only log, undated rows last.

    Pending rows are staged once, partitioned by period, so each batch reads only its partition.
    """
    spark = log_df.sparkSession
    period_start = F.trunc(F.col(timestamp_col).cast("date"), unit)
    dated = log_df.withColumn(
        "_period", F.coalesce(period_start.cast("string"), F.lit(_UNDATED))
    )
    name = F.concat_ws(" with ", "_period", content_fingerprint(log_df)).alias("name")
    applied = from_rows(spark, zip(table.batches()), "name string")
    pending = materialize(
        dated.groupBy("_period").agg(name).join(applied, "name", "left_anti")
    )
    if pending.isEmpty():
        return

    staging_dir = resolve_output_dir(spark, "pending-batches")
    pending_rows = dated.join(
        broadcast_if_small(pending.select("_period")), "_period", "left_semi"
    )
    pending_rows.write.partitionBy("_period").parquet(staging_dir)
    for name, period in (
        pending.select("name", "_period").orderBy("_period").toLocalIterator()
    ):
        batch_df = spark.read.schema(log_df.schema).parquet(
            f"{staging_dir}/_period={period}"
        )
        yield Batch(
            name, None if period == _UNDATED else date.fromisoformat(period), batch_df
        )


def _period_map(period: date | None, value: Column) -> Column:
    return F.create_map(F.lit(str(period or _UNDATED)), value).alias("by_period")


def _upsert_periods(existing: Column, updates: Column) -> Column:
    """Merge two period maps, overwriting existing entries for the periods in `updates`."""
    unchanged = F.map_filter(
        existing, lambda period, _: ~F.map_contains_key(updates, period)
    )
    return F.coalesce(F.map_concat(unchanged, updates), updates)


class FeatureStore(KeyedTable):
    """Features of labelled customers, with per-period price moments in `by_period`."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, ["id"])

    def create(
        self,
        accounts: DataFrame,
        outcomes: DataFrame,
        prices: DataFrame,
        batch: str = "initial",
    ) -> None:
        """Write the initial version if none exists, storing its prices under period None."""
        if self.batches():
            return
        labelled_df = filter_labelled(customers_with_labels(accounts, outcomes))
        joined_df = _with_price_totals(
            labelled_df.join(_price_moments_by_period(None, prices), "id", "left")
        )
        features = engineer_features(
            joined_df, ["id", "churn", "n_price_rows", "by_period"]
        )
        self.upsert(
            batch, features.withColumn("refreshed_in", F.lit(None).cast("date"))
        )

    def add_prices(self, batch: str, period: date | None, prices: DataFrame) -> None:
        """Merge all price rows for a period, replacing that period's previous contribution."""
        if not self.batches():
            raise InputError(
                f"the feature table at {self.folder} has not been created yet"
            )

        def merge_updates(existing: DataFrame, updates: DataFrame) -> DataFrame:
            joined_df = existing.join(
                updates.withColumnRenamed("by_period", "_new"), "id"
            )
            period_start = F.lit(period and period.isoformat()).cast("date")
            changes = {
                "by_period": _upsert_periods(F.col("by_period"), F.col("_new")),
                "refreshed_in": F.greatest("refreshed_in", period_start),
            }
            return _with_price_totals(joined_df.withColumns(changes).drop("_new"))

        self.merge(batch, _price_moments_by_period(period, prices), merge_updates)


def _price_moments_by_period(period: date | None, prices: DataFrame) -> DataFrame:
    moments = F.struct("n_rows", *MOMENT_COLUMNS)
    return compute_price_moments(prices).select("id", _period_map(period, moments))


def _with_price_totals(df: DataFrame) -> DataFrame:
    moments = F.map_values("by_period")
    schema = df.schema["by_period"].dataType.valueType
    totals = {
        name: F.reduce(
            moments[name], F.lit(None).cast(schema[name].dataType), combine_moments
        )
        for name in MOMENT_COLUMNS
    }
    n_rows = F.zeroifnull(_sum_counts(moments["n_rows"]))
    totals_df = df.withColumns({**totals, "n_price_rows": n_rows})
    return totals_df.withColumns(statistics_from_moments()).drop(*MOMENT_COLUMNS)


def _sum_counts(counts: Column) -> Column:
    return F.reduce(counts, F.lit(0).cast("long"), lambda total, count: total + count)


class PredictionStore(KeyedTable):
    """The latest valid score per model and customer, with score counts in `by_period`."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, ["model", "id"])

    def add_scores(self, batch: str, period: date | None, score_log: DataFrame) -> None:
        """Idempotently upsert all scores for a period, keeping the highest `row_no` per key."""
        latest = F.max_by(F.struct("row_no", "scored_at", "score"), "row_no").alias(
            "latest"
        )
        grouped = filter_valid_scores(score_log).groupBy("model", "id")
        updates = _prediction_rows(
            grouped.agg(latest, _period_map(period, F.count("*")))
        )

        def merge_updates(existing: DataFrame, updates: DataFrame) -> DataFrame:
            entry = F.struct("row_no", "scored_at", "score")
            old = existing.select(
                "model", "id", entry.alias("old"), F.col("by_period").alias("had")
            )
            changes = {
                "latest": F.greatest("old", entry),
                "by_period": _upsert_periods(F.col("had"), F.col("by_period")),
            }
            return _prediction_rows(
                updates.join(old, ["model", "id"], "left").withColumns(changes)
            )

        self.merge(batch, updates, merge_updates)


def _prediction_rows(df: DataFrame) -> DataFrame:
    return df.select(
        "model",
        "id",
        "latest.*",
        predict(F.col("latest.score")).alias("prediction"),
        _sum_counts(F.map_values("by_period")).alias("n_scores"),
        "by_period",
    )
