"""Write streaming micro-batches to a warehouse with exactly-once semantics."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starmill.model.entities import Entity
from starmill.model.table import Table
from starmill.plans.bronze import with_row_ids
from starmill.runtime.staging import stage, staging_scope
from starmill.sources.warehouse import Transaction, Warehouse
from starmill.streaming.inbox import Inbox, trigger


@dataclass(frozen=True)
class MicroBatch:
    """Each entity's incoming rows, with the processing dates of this batch and the previous one."""

    rows: Mapping[Entity, DataFrame]
    day: date | None
    previous_day: date | None

    def __getitem__(self, entity: Entity) -> DataFrame:
        return self.rows[entity]


class StreamJob(ABC):
    """Base class for jobs that update `tables` from the entity streams and columns in `reads`.

    A batch's writes are committed atomically with its batch ID. If Spark fails before checkpointing
    a committed batch, the replayed batch is detected by its ID and skipped. The checkpoint is
    stored inside the warehouse directory, so the two stay in sync. A warehouse supports a single
    writer, so each continuously running job needs its own directory.
    """

    name: str
    reads: Mapping[Entity, Sequence[str]]
    tables: tuple[Table, ...]

    def __init__(self, warehouse: Warehouse, today: Callable[[], date] | None) -> None:
        """`today` is called once per batch, so long-running jobs pick up date changes."""
        self.warehouse = warehouse
        self._today = today

    @property
    def entities(self) -> tuple[Entity, ...]:
        return tuple(self.reads)

    @abstractmethod
    def update(self, txn: Transaction, batch: MicroBatch) -> None:
        """Apply each entity's incoming rows to the tables."""

    def start(
        self, inbox: Inbox, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start from the checkpoint. Without an interval, process the available files and stop."""
        self._create_tables()
        streams = (
            inbox.stream(entity).selectExpr(*columns, f"'{entity.name}' AS entity")
            for entity, columns in self.reads.items()
        )
        return (
            reduce(partial(DataFrame.unionByName, allowMissingColumns=True), streams)
            .writeStream.foreachBatch(self.apply)
            .option(
                "checkpointLocation", f"{self.warehouse.root}/_progress/{self.name}"
            )
            .trigger(**trigger(trigger_interval))
            .start()
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process and commit a micro-batch whose `entity` column identifies each row's source."""
        txn = self.warehouse.begin()
        if txn.batches.get(self.name, -1) >= batch_id:
            return
        run_date = (
            max(self._today(), txn.run_date or date.min)
            if self._today
            else txn.run_date
        )
        with staging_scope(txn.spark):
            staged_df = stage(with_row_ids(batch_df), reader=txn.spark)
            dfs_by_entity = {
                entity: staged_df.filter(f"entity = '{entity.name}'")
                for entity in self.entities
            }
            self.update(
                txn, MicroBatch(dfs_by_entity, run_date, txn.run_date or run_date)
            )
        txn.run_date, txn.batches[self.name] = run_date, batch_id
        txn.publish()

    def _create_tables(self) -> None:
        txn = self.warehouse.begin()
        if not all(map(txn.has, self.tables)):
            txn.create(self.tables)
            txn.publish()
