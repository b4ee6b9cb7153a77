"""Tests for staging and concurrent step execution."""

from __future__ import annotations

from threading import Barrier, Event
from types import SimpleNamespace

import pytest

from starmill.runtime import files, measuring
from starmill.runtime.parallel import Step, run_in_parallel, run_steps
from starmill.runtime.staging import get_staging_root, stage, staging_scope


def test_staging_scope_cleans_up_only_its_own_files(spark):
    unscoped_df = stage(spark.range(3))
    with staging_scope(spark):
        (scoped_files,) = run_in_parallel(
            spark, [lambda: stage(spark.range(3)).inputFiles()]
        )
        assert all(files.exists(spark, path) for path in scoped_files)
    assert not any(files.exists(spark, path) for path in scoped_files)
    assert unscoped_df.count() == 3
    assert all(
        get_staging_root(spark).removeprefix("file:") in path
        for path in unscoped_df.inputFiles()
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_staging_root(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert get_staging_root(configured_session) == "hdfs:///shared"


@pytest.mark.parametrize("delivered", [True, False])
def test_write_returns_metrics_even_if_observation_times_out(
    spark, tmp_path, monkeypatch, delivered
):
    if not delivered:
        monkeypatch.setattr(measuring, "PATIENCE_SECONDS", 0.1)
        monkeypatch.setattr(
            measuring.Observation, "get", property(lambda _: Event().wait())
        )
    aggregates = ["count(*) AS rows", "array(max(id)) AS last"]
    metrics = measuring.write_with_metrics(
        spark.range(5), f"{tmp_path}/table", aggregates
    )
    assert metrics == {"rows": 5, "last": [4]}


def test_independent_steps_run_concurrently_and_dependent_steps_wait(spark):
    barrier, completed = Barrier(2, timeout=30), []

    def wait_at_barrier():
        completed.append(barrier.wait())

    steps = [
        Step("a", wait_at_barrier),
        Step("b", wait_at_barrier),
        Step("c", lambda: len(completed), after=["a", "b", "not planned"]),
    ]
    assert run_steps(spark, steps)[-1] == 2


def test_failed_step_skips_downstream_steps_and_raises(spark):
    completed = []
    steps = [
        Step("a", lambda: 1 / 0),
        Step("b", lambda: completed.append("b"), after=["a"]),
        Step("c", lambda: completed.append("c")),
    ]
    with pytest.raises(ZeroDivisionError):
        run_steps(spark, steps)
    assert completed == ["c"]
