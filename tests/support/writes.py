"""Record a job's Parquet writes for use in assertions."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.readwriter import DataFrameWriter


@contextmanager
def recorded_writes(on_write: Callable[[DataFrame, str], object]) -> Iterator[list]:
    """Yield a list that collects `on_write(df, path)` after each Parquet write completes."""
    results = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path, *args, **kwargs):
        original_write(writer, path, *args, **kwargs)
        results.append(on_write(writer._df, path))

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
        yield results
