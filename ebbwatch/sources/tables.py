"""Readers for the source tables, resolved by name within one directory."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.errors import InputError
from ebbwatch.sources import files


@dataclass
class SourceTables:
    """Lazy scans of `<folder>/<name>.parquet`; only the tables a job uses need to exist."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        path = self._path(name)
        if not files.exists(self.spark, path):
            raise InputError(f"table {name} is missing: nothing at {path}")
        return self.spark.read.parquet(path)

    def stream(self, name: str, max_batch_bytes: int = 100 * 2**30) -> DataFrame:
        """Read the table's directory as a file stream, using the schema of the existing files."""
        reader = self.spark.readStream.schema(self.read(name).schema)
        return reader.option("maxBytesPerTrigger", max_batch_bytes).parquet(
            self._path(name)
        )

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    @cached_property
    def accounts(self) -> DataFrame:
        """Customer attributes. Ids may be duplicated; the lowest `row_no` takes precedence."""
        return self.read("sme_accounts")

    @cached_property
    def outcomes(self) -> DataFrame:
        """Churn labels (1 churned, 0 retained). The first row for each id takes precedence."""
        return self.read("churn_outcomes")

    @cached_property
    def prices(self) -> DataFrame:
        """Monthly prices per meter. Can be heavily skewed towards a single customer."""
        return self.read("account_prices")

    @cached_property
    def score_log(self) -> DataFrame:
        """Churn scores produced by the models, in arrival order."""
        return self.read("scorecard_log")

    @cached_property
    def export_lines(self) -> DataFrame:
        """The archive of delivered CSV files, one row per line."""
        return self.read("export_lines")
