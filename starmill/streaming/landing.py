"""Streaming ingestion into the bronze layer."""

from __future__ import annotations

from pyspark.sql.functions import monotonically_increasing_id

from starmill.model.entities import BRONZE_ROW, Entity
from starmill.operators.frames import conform_to_schema
from starmill.plans.bronze import stream_name
from starmill.sources.warehouse import Transaction, Warehouse
from starmill.streaming.job import MicroBatch, StreamJob


class BronzeIngestion(StreamJob):
    """Appends one source's incoming rows, unchanged, to the bronze table that batch loads read.

    Ingestion does not count as a run, so it leaves the warehouse's run date unchanged. Order lines
    get their order date during the silver load. Reset bronze after that load, before ingesting the
    next extract.
    """

    def __init__(self, warehouse: Warehouse, entity: Entity) -> None:
        super().__init__(warehouse, today=None)
        self.name = stream_name(entity)
        self.tables = (entity.bronze,)
        self.reads = {entity: entity.source.columns}

    def update(self, txn: Transaction, batch: MicroBatch) -> None:
        (entity,) = self.entities
        # Row IDs only distinguish duplicates. Gaps are allowed, so the batch need not be staged.
        row_id = monotonically_increasing_id() + (txn.last_key(entity.bronze) + 1)
        bronze_df = batch[entity].withColumn(BRONZE_ROW.name, row_id)
        txn.append(
            entity.bronze, conform_to_schema(bronze_df, entity.bronze, fill=True)
        )
