"""Streaming job definition: an input stream, its micro-batch writer and its sink table."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ebbwatch.sources.batch_tables import BatchTable


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that can be stopped at any time and restarted, even in a new session.

    Spark checkpoints under the table's directory and replays an unfinished micro-batch with the
    same batch id. The table skips committed batch ids, so each row is applied exactly once.
    """

    stream: DataFrame
    table: BatchTable
    write_batch: Callable[[str, DataFrame], None]
    output_mode: str = "append"

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger `interval` such as '1 minute', or else `availableNow`."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.table.folder}/progress")
            .foreachBatch(self._handle)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run, stop, and return the table."""
        self.start().awaitTermination()
        return self.table.read()

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        if str(batch_id) in self.table.batches():
            # A replayed batch must be fully consumed for Spark's state store to advance.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.write_batch(str(batch_id), batch_df)
