"""Configure and start streaming queries that write to tables with `foreachBatch`."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from salesmart.session import scratch_scope
from salesmart.sources.parquet_table import ParquetTable


@dataclass(frozen=True)
class StreamConfig:
    """A stream's checkpoint location and trigger interval, such as "5 minutes".

    Without an interval, the stream processes all available input and then stops. A stream restarted
    from the same `checkpoint` replays at most its last micro-batch. The corrections it writes are
    compacted every `compact_every` micro-batches.
    """

    checkpoint: str
    interval: str | None = None
    compact_every: int = 500

    def start(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], object],
        mode: str = "append",
        compacting: Sequence[ParquetTable] = (),
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch and its ID to `process_batch`, then frees its scratch space."""

        def process_and_compact(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                process_batch(batch_df, batch_id)
            if (batch_id + 1) % self.compact_every == 0:
                for table in compacting:
                    table.compact()

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.outputMode(mode).option(
            "checkpointLocation", self.checkpoint
        )
        return writer.trigger(**trigger).foreachBatch(process_and_compact).start()
