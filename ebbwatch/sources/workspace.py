"""Shared storage for intermediate results and job outputs.

All data is stored where every executor can access it, so it survives executor loss. Nothing here
deletes or overwrites: outputs go to new directories.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode falls back to a temporary directory."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if context.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="ebbwatch-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage so that it can be reused without recomputation."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def resolve_output_dir(
    spark: SparkSession, job_name: str, output_dir: str | None = None
) -> str:
    """Return `output_dir` if given, otherwise a unique path under the checkpoint directory."""
    if output_dir:
        return output_dir.rstrip("/")
    return f"{get_checkpoint_dir(spark)}/{job_name}-{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as a new Parquet table and read it back. Fails if `path` exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
