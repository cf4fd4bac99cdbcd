"""Training rows packed into NumPy blocks, for iterative fits that aggregate them repeatedly."""

import math
import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame

# Maximum blocks per cached partition, and maximum partial sums to reduce directly on the driver.
_MAX_PARTITION_BLOCKS, _MAX_SUMS = 32, 32


def pack_blocks(
    df: DataFrame, pack: Callable[[pa.Table], tuple], block_rows: int
) -> DataFrame:
    """Serialize each block to one row holding a deterministic key and the arrays from `pack`."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batch_list := list(batches):
            table = pa.Table.from_batches(batch_list)
            for start in range(0, len(table), block_rows):
                key = (TaskContext.get().partitionId(), start)
                block = pickle.dumps((key, *pack(table.slice(start, block_rows))))
                yield pa.record_batch([[block]], ["block"])

    return df.mapInArrow(pack_partition, "block binary")


@contextmanager
def cached_blocks(packed: DataFrame, n_rows: int, block_rows: int) -> Iterator[RDD]:
    """Yield a cached RDD of blocks, coalesced to reduce task scheduling overhead on each pass."""
    n_blocks = n_rows / block_rows
    cores = packed.sparkSession.sparkContext.defaultParallelism
    n_partitions = math.ceil(
        max(min(n_blocks / 2, cores), n_blocks / _MAX_PARTITION_BLOCKS, 2)
    )
    blocks = packed.rdd.coalesce(n_partitions).map(lambda row: pickle.loads(row.block))
    try:
        yield blocks.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        blocks.unpersist()


def sum_arrays(arrays: RDD) -> np.ndarray:
    """Return the element-wise sum of an RDD of arrays with the same shape."""
    return (
        arrays.reduce(add)
        if arrays.getNumPartitions() <= _MAX_SUMS
        else arrays.treeReduce(add)
    )
