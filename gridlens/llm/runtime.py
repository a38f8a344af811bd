"""Cluster utilities: ship this package to the executors and materialize tables that survive executor loss."""

from __future__ import annotations

import io
import threading
import uuid
import weakref
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from gridlens.sources.files import hadoop_path
from gridlens.sources.scratch import Scratch, new_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_contexts_with_package = weakref.WeakSet()

# Per-session stack of the config values saved by in-progress writes. The first is the caller's original value.
_previous_settings = weakref.WeakKeyDictionary()
_settings_lock = threading.Lock()


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder if it doesn't exist, and return its URI."""
    file_system, path = hadoop_path(spark, folder)
    file_system.mkdirs(path)
    return file_system.makeQualified(path).toUri().toString()


def session_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under ``spark.checkpoint.dir``, which is removed when the application ends."""
    folder = new_folder(spark, purpose)
    file_system, path = hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors' Python workers, once per application, so they don't need it installed."""
    if spark.sparkContext in _contexts_with_package:
        return
    root = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in root.rglob("*.py"):
            archive.writestr(
                module.relative_to(root.parent).as_posix(), module.read_bytes()
            )
    file_system, path = hadoop_path(
        spark, f"{session_folder(spark, 'code')}/{root.name}-{uuid.uuid4().hex}.zip"
    )
    stream = file_system.create(path, False)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(file_system.makeQualified(path).toUri().toString())
    _contexts_with_package.add(spark.sparkContext)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    with _settings_lock:
        _previous_settings.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        with _settings_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, _previous_settings[spark].pop())


def materialize(df: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """Write ``df`` to shared storage, clean up its upstream shuffle files, and read it back.

    The table lasts as long as ``scratch``, or until the application ends if none is given.
    """
    with _shuffle_cleanup_enabled(df.sparkSession):
        return (scratch or Scratch(df.sparkSession)).table(df)


def materialize_bucketed(
    df: DataFrame, key: str, n_buckets: int, scratch: Scratch
) -> DataFrame:
    """Like ``materialize``, but bucketed by ``key`` so that downstream steps can group by it without a shuffle."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return scratch.bucketed(df, key, n_buckets)
