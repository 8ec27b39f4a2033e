"""Store intermediate results in the cluster's shared folder so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from dimledger.sizes import is_small_input
from dimledger.sources.files import get_fs_and_path

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only local sessions fall back to a temp folder."""
    sc = spark.sparkContext
    configured_folder = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    return _get_local_temp_folder().name


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return a temp folder that is created once and removed when the process exits."""
    return tempfile.TemporaryDirectory(prefix="dimledger-", ignore_cleanup_errors=True)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder that is deleted with the enclosing scope, or else on application exit."""
    folder = f"{get_checkpoint_folder(spark)}/dimledger-{purpose}-{uuid.uuid4().hex}"
    filesystem, path = get_fs_and_path(spark, folder)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    if (created_folders := _scoped_folders.get()) is not None:
        created_folders.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created inside the block when it exits successfully.

    On failure they are kept until the application exits, because the exception may reference
    findings that are read from them.
    """
    created_folders: list[str] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
    for folder in created_folders:
        filesystem, path = get_fs_and_path(spark, folder)
        filesystem.cancelDeleteOnExit(path)
        filesystem.delete(path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage.

    Uses Parquet rather than ``checkpoint()`` so that downstream steps benefit from column
    pruning and choose join strategies based on the actual data size.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, 'step')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_if_needed(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame for reuse, unless its input is small and cheaper to recompute."""
    return rows if is_small_input(rows) else materialize(rows)
