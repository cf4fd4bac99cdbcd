"""Intermediate tables materialized in shared storage.

Materializing a step truncates its lineage, so losing an executor only affects the running step. It
also allows that step's shuffle files to be cleaned up, so a job only needs enough disk space for
its largest step rather than for all steps combined.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from ebbwatch.sources import files
from ebbwatch.sources.workspace import resolve_output_dir

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def persist_table(df: DataFrame, name: str) -> DataFrame:
    """Materialize `df` as a new persistent table, for results that the caller reads later."""
    return _write(df, resolve_output_dir(df.sparkSession, name))


@contextmanager
def temporary(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Materialize `df` as a temporary table that is deleted when the context exits."""
    spark = df.sparkSession
    path = resolve_output_dir(spark, name)
    try:
        yield _write(df, path)
    finally:
        file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
        file_system.delete(hadoop_path, True)


def _write(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return spark.read.schema(df.schema).parquet(path)
