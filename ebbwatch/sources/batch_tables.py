"""Parquet tables with exactly-once writes, tracked by batch id.

Each batch is written to its own directory and then committed with an empty marker file. Readers
see only committed directories, so a partially written batch can be retried, and a replayed
batch is skipped. Concurrent writers are not supported.
"""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.errors import InputError
from ebbwatch.operators.joins import join_null_safe
from ebbwatch.operators.ordering import first_n_per_key
from ebbwatch.sources import files
from ebbwatch.sources.workspace import materialize

# Number of hash buckets for a new keyed table. Increase for large tables: about one per gigabyte.
BUCKETS_SETTING = "spark.ebbwatch.tableBuckets"
DEFAULT_BUCKETS = 8

_METADATA_COLUMNS = ("_version", "_deleted", "_bucket")


class _Commit(NamedTuple):
    version: str
    kind: str
    data_folder: str
    batch: str


class BatchTable(ABC):
    """Base class for a table stored as committed batches under one directory."""

    def __init__(self, spark: SparkSession, table_dir: str):
        self.spark, self.folder = spark, table_dir

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""

    def batches(self) -> list[str]:
        """Return the ids of the committed batches, oldest first."""
        return [
            unquote(commit.batch)
            for commit in self._commits()
            if commit.kind == "changes"
        ]

    def _commits(self) -> list[_Commit]:
        names = files.list_names(self.spark, f"{self.folder}/commits")
        return [
            _Commit(*name.split("-", 3)) for name in names if not name.startswith(".")
        ]

    def _since_snapshot(self) -> list[_Commit]:
        commits = self._commits()
        snapshots = [
            index for index, commit in enumerate(commits) if commit.kind == "snapshot"
        ]
        return commits[max(snapshots, default=0) :]

    def _committed_rows(self) -> DataFrame:
        commits = self._since_snapshot()
        if not commits:
            raise InputError(f"no batch has been committed to {self.folder} yet")
        reader = self.spark.read.option("basePath", f"{self.folder}/data")
        return reader.parquet(*map(self._data_path, commits)).drop("_commit")

    def _data_path(self, commit: _Commit) -> str:
        return f"{self.folder}/data/_commit=c{commit.data_folder}"

    def _write(self, df: DataFrame, path: str) -> None:
        df.write.parquet(path)

    def _commit(self, batch_id: str, kind: str, df: DataFrame) -> None:
        version = f"{len(self._commits()):010}"
        commit = _Commit(version, kind, uuid.uuid4().hex, quote(batch_id, safe=""))
        self._write(df, self._data_path(commit))
        files.create_marker(self.spark, f"{self.folder}/commits/{'-'.join(commit)}")


class AppendTable(BatchTable):
    """An append-only table that holds every row of every committed batch."""

    def read(self) -> DataFrame:
        return self._committed_rows()

    def append(self, batch_id: str, df: DataFrame) -> None:
        if batch_id not in self.batches():
            self._commit(batch_id, "changes", df)


class KeyedTable(BatchTable):
    """A merge-on-read table that exposes the latest row for each key.

    A batch writes only the rows it changes. Every `snapshot_every` batches the table is compacted
    into a full snapshot, which bounds the number of commits a reader has to merge.

    Rows are hash-bucketed by key, so a key lookup scans only the matching buckets. `n_buckets`
    is fixed when the table is created.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        keys: Sequence[str],
        snapshot_every: int = 20,
        n_buckets: int | None = None,
    ):
        super().__init__(spark, table_dir)
        self._keys = list(keys)
        self._snapshot_every = snapshot_every
        self._n_buckets = n_buckets or int(
            spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))
        )

    def read(self) -> DataFrame:
        return self._latest(self._committed_rows()).drop(*_METADATA_COLUMNS)

    def rows_of(self, keys_df: DataFrame) -> DataFrame:
        """Look up the current rows for the keys in `keys_df`. Evaluates `keys_df` twice."""
        buckets = [
            bucket for (bucket,) in keys_df.select(self._bucket()).distinct().collect()
        ]
        pruned = self._committed_rows().filter(F.col("_bucket").isin(buckets))
        keys = keys_df.select(self._keys).distinct()
        return self._latest(join_null_safe(pruned, keys, self._keys, "semi")).drop(
            *_METADATA_COLUMNS
        )

    def upsert(
        self, batch_id: str, df: DataFrame, delete_if: Column | None = None
    ) -> None:
        """Upsert `df`, whose keys must be unique. Rows matching `delete_if` delete their key."""
        if batch_id in self.batches():
            return
        metadata_columns = {
            "_version": F.lit(len(self._commits())),
            "_deleted": F.lit(False) if delete_if is None else delete_if,
        }
        self._commit(batch_id, "changes", df.withColumns(metadata_columns))
        if len(self._since_snapshot()) > self._snapshot_every:
            self._commit(batch_id, "snapshot", self._latest(self._committed_rows()))

    def merge(
        self,
        batch_id: str,
        df: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Upsert `combine(existing, df)`, where `existing` has the current rows for `df`'s keys."""
        committed_batches = self.batches()
        if batch_id in committed_batches:
            return
        if committed_batches:
            df = materialize(df)
            df = combine(self.rows_of(df), df)
        self.upsert(batch_id, df)

    def _latest(self, versions: DataFrame) -> DataFrame:
        if len(self._since_snapshot()) > 1:
            versions = first_n_per_key(versions, self._keys, [F.desc("_version")])
        return versions.filter(~F.col("_deleted"))

    def _bucket(self) -> Column:
        marker_dir = f"{self.folder}/n_buckets"
        if not files.list_names(self.spark, marker_dir):
            files.create_marker(self.spark, f"{marker_dir}/{self._n_buckets}")
        keys = [F.col(key).cast("string") for key in self._keys]
        return F.pmod(
            F.xxhash64(*keys), int(files.list_names(self.spark, marker_dir)[-1])
        ).cast("int")

    def _write(self, df: DataFrame, path: str) -> None:
        bucketed = df.withColumn("_bucket", self._bucket())
        bucketed.hint("rebalance", "_bucket").write.partitionBy("_bucket").parquet(path)
        # An empty batch writes no partitions, but readers still need a file to infer the schema.
        if not any(
            name.startswith("_bucket=") for name in files.list_names(self.spark, path)
        ):
            empty_df = self.spark.createDataFrame([], bucketed.drop("_bucket").schema)
            empty_df.limit(0).write.parquet(f"{path}/_bucket=0")
