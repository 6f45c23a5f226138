"""Write a stream to stored tables with exactly-once semantics.

No job sets a watermark. Load generators deliver blocks of lines late, their clock skew can reach an
hour, and a verdict must not depend on a line's arrival time.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loadgate.sinks.store import Store, StoredTable
from loadgate.storage import Location

TableChanges = Mapping[StoredTable, DataFrame]


@dataclass(frozen=True)
class LiveJob:
    """A stream and the logic that applies each of its micro-batches to the stored tables.

    Attributes:
        stream: Input rows, or the updated rows of a streaming aggregation if `mode` is "update".
        table: The table that holds the job's result.
        changes: Builds the table changes from a micro-batch and the store's state before it. By
            default the batch is upserted into `table` unchanged.
    """

    stream: DataFrame
    table: StoredTable
    changes: Callable[[DataFrame, Store], TableChanges] | None = None
    mode: str = "append"

    def start(self, output_root: str, interval_s: int | None = None) -> StreamingQuery:
        """Start or resume the query. Without `interval_s`, process the available input and stop."""
        store = Store(self.stream.sparkSession, output_root)
        checkpoint = Location(self.stream.sparkSession, output_root) / "_checkpoint"
        if store.last_batch_id >= 0 and not checkpoint.exists():
            # Batch IDs would restart from zero, so new input would be skipped as already committed.
            raise FileNotFoundError(
                f"{checkpoint.uri} is missing; start with a new output root"
            )

        def commit_batch(batch: DataFrame, batch_id: int) -> None:
            if batch_id <= store.last_batch_id:
                # The job stopped between the store's commit and Spark's. The tables are up to date,
                # but the batch must still be computed for Spark to rebuild its state.
                batch.write.format("noop").mode("append").save()
                return
            changes = (
                self.changes(batch, store) if self.changes else {self.table: batch}
            )
            store.commit(changes, batch_id=batch_id)

        writer = self.stream.writeStream.outputMode(self.mode).foreachBatch(
            commit_batch
        )
        if interval_s is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{interval_s} seconds")
        return writer.start(checkpointLocation=checkpoint.uri)

    def run(self, output_root: str, interval_s: int | None = None) -> DataFrame:
        """Start the query, wait for it to terminate and return the result table."""
        self.start(output_root, interval_s).awaitTermination()
        return Store(self.stream.sparkSession, output_root).read(self.table)
