"""Streaming jobs for price files and rows. No watermark is set, so late data is never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.functions.dates import parse_timestamp
from ebbwatch.operators.prices import compute_price_statistics
from ebbwatch.sources.batch_tables import AppendTable, KeyedTable
from ebbwatch.sources.feeds import parse_lines
from ebbwatch.sources.formats import PRICES
from ebbwatch.sources.lines import scan_lines
from ebbwatch.streaming.job import StreamJob


def ingest_price_files(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    max_files_per_batch: int = 1000,
) -> StreamJob:
    """Append each price CSV file arriving in `landing_dir` to `<output_dir>/history` exactly once.

    Malformed lines go to `<output_dir>/quarantine`. A file with an unexpected header is skipped
    and its header line quarantined, so it neither fills the wrong columns nor blocks other files.
    """
    history = AppendTable(spark, f"{output_dir}/history")
    quarantine = AppendTable(spark, f"{output_dir}/quarantine")

    def write_batch(batch_id: str, batch_df: DataFrame) -> None:
        feed = parse_lines(batch_df, PRICES.columns).without_foreign_files(batch_df)
        quarantine.append(batch_id, feed.rejects())
        price_date = parse_timestamp(F.col("price_date"))
        history.append(
            batch_id, feed.rows("file_name").withColumn("price_date", price_date)
        )

    # By default Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.options(
        maxFilesPerTrigger=max_files_per_batch, maxFileAge="36500d"
    )
    return StreamJob(scan_lines(reader, landing_dir), history, write_batch)


def track_price_statistics(prices: DataFrame, output_dir: str) -> StreamJob:
    """Maintain the row count, latest load time, and price mean and standard deviation per id.

    The state store holds a few running moments per id, and a micro-batch writes only changed ids.
    """
    table = KeyedTable(prices.sparkSession, f"{output_dir}/price_statistics", ["id"])
    statistics = compute_price_statistics(
        prices, F.max("loaded_at").alias("last_loaded_at")
    )
    return StreamJob(statistics, table, table.upsert, "update")
