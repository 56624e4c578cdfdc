"""Structured Streaming runtime that reads file sources and commits to the warehouse."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stayspark.model.table import Table, schema_of
from stayspark.shared_folder import checkpoint, scratch_space
from stayspark.sources.warehouse import TableChange, Merge, JobStep, Warehouse

AVAILABLE_NOW_TRIGGER = {"availableNow": True}


@dataclass(frozen=True)
class Streams:
    """Source, sink and trigger configuration for streaming queries.

    Producers write each batch of files to a new directory under ``<inbox>/<table name>/``. File
    modification times determine arrival order.
    ``trigger`` holds the arguments for ``DataStreamWriter.trigger``. By default a query processes
    all available data and stops; with ``{"processingTime": "1 minute"}`` it keeps running.
    Micro-batches from queries that share a warehouse run serially.
    """

    warehouse: Warehouse
    inbox: str
    trigger: Mapping[str, object] = field(default_factory=AVAILABLE_NOW_TRIGGER.copy)
    source_options: Mapping[str, str] = field(default_factory=dict)

    def read(self, table: Table) -> DataFrame:
        """Read a table's input files as a stream, using its declared schema."""
        reader = self.warehouse.spark.readStream.schema(schema_of(table.given_fields))
        return reader.options(**self.source_options).parquet(
            f"{self.inbox}/{table.name}/*"
        )

    def start(
        self,
        name: str,
        stream: DataFrame,
        build_changes: Callable[[Warehouse, DataFrame], list[TableChange]],
    ) -> StreamingQuery:
        """Start a query that commits each micro-batch's changes exactly once.

        The batch ID is committed atomically with the data. If Spark replays a committed batch after
        a failure, it is written to the noop sink so that a stateful query can save its state again.
        Tables are compacted as the query runs to keep per-batch cost from growing, and staged data
        is removed at the end of each batch.
        """

        def commit_batch(batch: DataFrame, batch_id: int) -> None:
            step = JobStep(name, batch_id)
            if self.warehouse.is_done(step):
                batch.write.format("noop").mode("append").save()
                return
            with self.warehouse.writing, scratch_space(self.warehouse.spark):
                changes = build_changes(self.warehouse, batch)
                self.warehouse.commit(*changes, step=step)
                self.warehouse.maintain_after(*changes)

        return (
            stream.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.warehouse.root}/streams/{name}")
            .trigger(**self.trigger)
            .foreachBatch(commit_batch)
            .start()
        )


def build_totals_merge(
    warehouse: Warehouse,
    table: Table,
    deltas: DataFrame,
    drop_when: Column | None = None,
) -> Merge:
    """Build a merge that adds ``deltas`` to a table of totals, writing only the affected keys."""
    key_columns = table.primary_key
    sums = (
        F.sum(name).alias(name) for name in table.columns if name not in key_columns
    )
    deltas = checkpoint(deltas)
    current = warehouse.read_for(table, deltas).join(deltas, key_columns, "left_semi")
    return Merge(
        table, deltas.unionByName(current).groupBy(*key_columns).agg(*sums), drop_when
    )
