"""Submit independent Spark jobs concurrently, so that small tables do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Step:
    """A DAG step. `makes` identifies its output; `after` lists outputs needed from earlier steps."""

    makes: Hashable
    work: Callable[[], Any]
    after: Sequence[Hashable] = ()


def run_steps(spark: SparkSession, steps: Sequence[Step]) -> list[Any]:
    """Run each step as soon as its dependencies complete, and return the results in input order.

    Steps inherit the caller's job group and staging scope. A failure skips downstream steps and is
    raised only after all other steps have finished, so no writes are still in progress.
    """

    def run_step(step: Step, dependencies: list[Future]) -> Any:
        for future in dependencies:
            future.result()
        return step.work()

    futures: dict[Hashable, Future] = {}
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        for step in steps:
            dependencies = [futures[key] for key in step.after if key in futures]
            thread_target = inheritable_thread_target(spark)(run_step)
            futures[step.makes] = pool.submit(
                copy_context().run, thread_target, step, dependencies
            )
    return [future.result() for future in futures.values()]


def run_in_parallel(
    spark: SparkSession, tasks: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent tasks concurrently and return the results in input order."""
    return run_steps(spark, [Step(index, task) for index, task in enumerate(tasks)])
