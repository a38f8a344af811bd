"""Shared job utilities: restartable runs and concurrent execution of independent steps."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from gridlens.schema import FACT_TABLES, Facts
from gridlens.sources.store import Change, Snapshot, Store

T = TypeVar("T")


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run steps in threads so that small Spark jobs can use the cluster capacity a large one leaves idle."""
    steps = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        return [future.result() for future in [pool.submit(step) for step in steps]]


def latest(store: Store) -> Snapshot:
    """Return the latest snapshot. Raise if uninitialised, so a mistyped path is not treated as an empty store."""
    snapshot = store.snapshot()
    if snapshot.version == 0:
        raise FileNotFoundError(f"there is no store at {store.root}; set one up first")
    return snapshot


def read_snapshot_facts(snapshot: Snapshot) -> Facts:
    return dict(
        zip(
            FACT_TABLES,
            run_concurrently(
                snapshot.spark, (lambda t=t: snapshot.read(t) for t in FACT_TABLES)
            ),
        )
    )


class Run:
    """A restartable run of a job on a store, identified by its run time.

    Each step is committed together with a completion marker. A restart with the same run time skips completed
    steps, and ``before`` holds the snapshot that the first attempt started from. Run times must not decrease.
    """

    def __init__(self, store: Store, job: str, run_time: datetime):
        self.job = job
        self.run_time = run_time
        self.current = latest(store)
        checkpoint = self.current.marks.get(job, {})
        if checkpoint and datetime.fromisoformat(checkpoint["run_time"]) > run_time:
            raise ValueError(
                f"{job} has already run at {checkpoint['run_time']}, which is later than {run_time}"
            )
        is_restart = checkpoint.get("run_time") == run_time.isoformat()
        self.before = (
            store.snapshot(checkpoint["started_from"]) if is_restart else self.current
        )
        self.done: list[str] = checkpoint["done"] if is_restart else []
        self._committing = threading.Lock()

    def commit(self, step: str, changes: Iterable[Change]) -> None:
        with self._committing:
            completed_steps = [*self.done, step]
            checkpoint = {
                "run_time": self.run_time.isoformat(),
                "started_from": self.before.version,
                "done": completed_steps,
            }
            self.current = self.current.commit(changes, {self.job: checkpoint})
            self.done = completed_steps
