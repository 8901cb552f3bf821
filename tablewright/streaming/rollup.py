"""Incremental rollup maintenance from a stream, without storing the input rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tablewright.operators.incremental import IncrementalTable
from tablewright.operators.rollups import finalize_states, merge_states, partial_states
from tablewright.sqltext import Names
from tablewright.warehouse import Mark, Rollup, Warehouse


@dataclass
class StreamRollup:
    """Stores each batch's partial aggregates in a table named after the rollup.

    State is kept in that table rather than in Spark's state store, so there is no watermark and
    late data is never dropped. The cost of a batch depends only on its size. Every ``merge_after``
    batches, the partial aggregates are compacted into one row per group.
    """

    warehouse: Warehouse
    rollup: Rollup
    merge_after: int = 32

    def load(self, batch: DataFrame, mark: Mark) -> None:
        """Append a batch's partial aggregates and compact the table if needed."""
        name = self.rollup.name
        IncrementalTable(self.warehouse, name).load(
            partial_states(batch, self.rollup), mark
        )
        table = self.warehouse.table(name)
        if len(partitions := table.partitions()) >= self.merge_after:
            with table.load() as load:
                load.add(merge_states(table.read(), self.rollup))
                load.drop(partitions)

    def read(self, by: Names | None = None) -> DataFrame:
        """Return the current aggregates, grouped by all keys or by the subset ``by``."""
        return finalize_states(self.warehouse.read(self.rollup.name), self.rollup, by)
