"""Fault injection helpers that simulate a node failure at a chosen point in a job."""

import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from gridlens.sources.store import Snapshot


@contextmanager
def stopping_at_write_of(table_name: str):
    """Make the enclosed job fail when it tries to write the given table."""
    original_stage = Snapshot.stage

    def stage_or_fail(self, table, *args, **kwargs):
        if table.name == table_name:
            raise OSError("stopped on purpose")
        return original_stage(self, table, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(Snapshot, "stage", stage_or_fail)
        yield


@contextmanager
def stopping_after_commit():
    """Make the enclosed job fail right after its first commit, before it can record success elsewhere."""
    original_commit = Snapshot.commit

    def commit_then_fail(self, *args):
        original_commit(self, *args)
        raise OSError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(Snapshot, "commit", commit_then_fail)
        yield


@contextmanager
def losing_shuffle_output(spark, times: int = 20, every_seconds: float = 0.4):
    """Simulate executor loss by repeatedly unregistering all shuffle output, forcing Spark to recompute it."""
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    executor_id = spark.sparkContext.getConf().get("spark.executor.id")
    stop_event = threading.Event()

    def drop_shuffle_output():
        for _ in range(times):
            if stop_event.wait(every_seconds):
                return
            tracker.removeOutputsOnExecutor(executor_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_output)
        try:
            yield
        finally:
            stop_event.set()
        future.result()
