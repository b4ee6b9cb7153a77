"""A landing directory where source rows arrive as Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmill.model.entities import Entity
from starmill.operators.frames import conform_to_schema


def trigger(every: str | None) -> dict[str, object]:
    """Return trigger options for an interval such as '1 minute', or `availableNow` without one."""
    return {"processingTime": every} if every else {"availableNow": True}


class Inbox:
    """A landing directory with a subdirectory per source. `files_per_batch` caps the batch size."""

    def __init__(
        self, spark: SparkSession, base_path: str, files_per_batch: int | None = None
    ) -> None:
        self.spark = spark
        self._folder = base_path
        self._limits = (
            {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        )

    def stream(self, entity: Entity) -> DataFrame:
        """Stream the entity's existing and new files using the declared source schema."""
        reader = self.spark.readStream.schema(entity.source.ddl).options(**self._limits)
        return reader.parquet(self._location(entity))

    def deliver(self, entity: Entity, df: DataFrame) -> None:
        """Append source rows, for example to backfill a stream from a table."""
        conform_to_schema(df, entity.source).write.mode("append").parquet(
            self._location(entity)
        )

    def _location(self, entity: Entity) -> str:
        return f"{self._folder}/{entity.source.name}"
