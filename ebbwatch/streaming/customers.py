"""Streaming jobs for account and outcome rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.models import CLASSIFIERS
from ebbwatch.models.churn_model import ChurnModel
from ebbwatch.models.persistence import has_saved_model, load_model, save_model
from ebbwatch.operators.customers import customers_with_labels, filter_labelled
from ebbwatch.operators.features import engineer_features
from ebbwatch.operators.joins import look_up
from ebbwatch.operators.prices import PRICE_STATISTICS, compute_price_statistics
from ebbwatch.sources.batch_tables import AppendTable, KeyedTable
from ebbwatch.sources.tables import SourceTables
from ebbwatch.sources.workspace import materialize
from ebbwatch.streaming.job import StreamJob


def track_labels(
    accounts: DataFrame, outcomes: DataFrame, output_dir: str
) -> StreamJob:
    """Join both streams into one row per customer whose first outcome row has a label of 0 or 1.

    A stream-stream join would keep every row in state indefinitely. Aggregating the union keeps
    only the first row per id from each side. A late-arriving row with a lower `row_no` replaces
    it, and deletes the customer from the table if the new label is invalid.
    """
    account = accounts.select(
        "id", F.struct("row_no", "date_activ", "net_margin").alias("account")
    )
    outcome = outcomes.select("id", F.struct("row_no", "churn").alias("outcome"))

    def get_first_row(side: str) -> Column:
        return F.min_by(side, f"{side}.row_no").alias(side)

    matched = (
        account.unionByName(outcome, allowMissingColumns=True)
        .filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(get_first_row("account"), get_first_row("outcome"))
        .dropna()
        .select(
            "id",
            F.col("account.row_no").alias("account_row_no"),
            F.col("outcome.row_no").alias("outcome_row_no"),
            "account.date_activ",
            "account.net_margin",
            "outcome.churn",
        )
    )
    table = KeyedTable(
        accounts.sparkSession, f"{output_dir}/labelled_customers", ["id"]
    )

    def write_batch(batch_id: str, batch_df: DataFrame) -> None:
        table.upsert(
            batch_id,
            batch_df,
            delete_if=F.col("churn").isNull() | ~F.col("churn").isin(0, 1),
        )

    return StreamJob(matched, table, write_batch, "update")


def score_arrivals(
    accounts: DataFrame, model_dir: str, stats_table: KeyedTable, output_dir: str
) -> StreamJob:
    """Append a score for every incoming account row with a non-null id, using a saved model.

    `stats_table` holds price statistics per id; a micro-batch scans only the buckets of its ids.
    """
    spark = accounts.sparkSession
    model = load_model(spark, model_dir)
    table = AppendTable(spark, f"{output_dir}/predictions")

    def write_batch(batch_id: str, batch_df: DataFrame) -> None:
        enriched = look_up(
            batch_df,
            stats_table.rows_of(batch_df).select("id", *PRICE_STATISTICS),
            "id",
        )
        # The scorer needs unique ids but the stream may repeat them, so use `row_no` as the key.
        features = engineer_features(enriched, ["row_no", "id"]).withColumns(
            {"_customer": F.col("id"), "id": F.col("row_no").cast("string")}
        )
        scored = model.score(features).withColumn("id", F.col("_customer"))
        table.append(batch_id, scored.select("row_no", "id", "score", "prediction"))

    return StreamJob(accounts.filter(F.col("id").isNotNull()), table, write_batch)


def deploy_scoring(
    accounts: DataFrame,
    tables: SourceTables,
    output_dir: str,
    model: str = "logistic_regression",
) -> StreamJob:
    """Fit and save a model on the source tables, then load it to score incoming accounts.

    Artifacts saved in `output_dir` by an earlier run are reused, so a restart does not refit.
    """
    spark = accounts.sparkSession
    model_dir = f"{output_dir}/model"
    stats_table = KeyedTable(spark, f"{output_dir}/price_statistics", ["id"])
    if not has_saved_model(spark, model_dir):
        stats_table.upsert("all", compute_price_statistics(tables.prices))
        labelled = filter_labelled(
            customers_with_labels(tables.accounts, tables.outcomes)
        )
        enriched = labelled.join(
            stats_table.read().select("id", *PRICE_STATISTICS), "id", "left"
        )
        features = materialize(engineer_features(enriched, ["id", "churn"]))
        save_model(spark, ChurnModel.fit(features, CLASSIFIERS[model]), model_dir)
    return score_arrivals(accounts, model_dir, stats_table, output_dir)
