"""Spark session setup, shared scratch storage and concurrent job submission."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import RDD, inheritable_thread_target
from pyspark.sql import SparkSession

from lintel.sources.files import get_file_system, hadoop_path

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_RUN_FOLDER = f"lintel-{uuid.uuid4().hex}"
_ACTIVE_STEP_FOLDERS: ContextVar[list[str]] = ContextVar("open_steps")

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording a Python call site for every column expression makes planning several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; ``master`` is left to spark-submit unless given."""
    builder = SparkSession.builder.appName("lintel").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def set_conf_if_unset(spark: SparkSession, key: str, value: str = "true") -> None:
    """Set a Spark config that an operator relies on, unless the session already sets it."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch root, which is shared by all executors and survives executor loss.

    The path comes from ``spark.checkpoint.dir``. Only local sessions may leave it unset; they fall back
    to a temporary folder that is deleted on process exit.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
                )
            temp_dir = tempfile.mkdtemp(prefix="lintel-")
            atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
            checkpoint_dir = f"file:{temp_dir}"
        sc.setCheckpointDir(checkpoint_dir)
    return spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()


def get_scratch_folder(spark: SparkSession, prefix: str, key: str | None = None) -> str:
    """Return a path under the scratch root: stable within this process for a given ``key``, otherwise unique."""
    return f"{_get_run_folder(spark)}/{prefix}-{key or uuid.uuid4().hex}"


def new_step_folder(spark: SparkSession) -> str:
    """Return a new path for intermediate data, deleted when the enclosing :func:`temporary_steps` block exits."""
    folder = get_scratch_folder(spark, "step")
    _ACTIVE_STEP_FOLDERS.get([]).append(folder)
    return folder


def register_checkpoint_folder(rdd: RDD) -> str:
    """Return an RDD's checkpoint folder and register it for cleanup, as :func:`new_step_folder` does."""
    folder = rdd.getCheckpointFile()
    _ACTIVE_STEP_FOLDERS.get([]).append(folder)
    return folder


def remove_step_folder(spark: SparkSession, folder: str) -> None:
    """Immediately delete a folder registered in the current :func:`temporary_steps` block."""
    _ACTIVE_STEP_FOLDERS.get().remove(folder)
    path = hadoop_path(spark, folder)
    get_file_system(spark, path).delete(path, True)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate data on exit. Final results must be written elsewhere."""
    token = _ACTIVE_STEP_FOLDERS.set(step_folders := [])
    try:
        yield
    finally:
        while step_folders:
            remove_step_folder(spark, step_folders[0])
        _ACTIVE_STEP_FOLDERS.reset(token)


def clear_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch folders. DataFrames backed by them become unusable."""
    folder = hadoop_path(spark, _get_run_folder(spark))
    get_file_system(spark, folder).delete(folder, True)


def _get_run_folder(spark: SparkSession) -> str:
    return f"{get_scratch_root(spark).rstrip('/')}/{_RUN_FOLDER}"


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Run ``job`` for each item in a thread pool, so that small Spark jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]
