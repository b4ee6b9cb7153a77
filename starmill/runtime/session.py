"""Build a Spark session with the settings that the jobs are tuned for."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Lookup joins rely on adaptive query execution (AQE) to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A load runs several hundred distinct stages, exceeding the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # With artifact isolation, every class lookup by the compiler first makes a network request.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_setting_ref_counts_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, use the one passed to spark-submit."""
    builder = SparkSession.builder.appName("starmill").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Temporarily set a Spark config value, unless the session already sets it.

    Contexts may overlap across threads: the setting is reference-counted and unset on last exit.
    """
    ref_key = (spark, name)
    with _setting_ref_counts_lock:
        if (
            is_managed := ref_key in _setting_ref_counts
            or spark.conf.get(name, None) is None
        ):
            spark.conf.set(name, str(value))
            _setting_ref_counts[ref_key] += 1
    try:
        yield
    finally:
        if is_managed:
            with _setting_ref_counts_lock:
                _setting_ref_counts[ref_key] -= 1
                if not _setting_ref_counts[ref_key]:
                    del _setting_ref_counts[ref_key]
                    spark.conf.unset(name)
