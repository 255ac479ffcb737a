"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A written table outlives any executor, cuts the lineage of an iterative job, and tells the planner
its true size. A scratch folder lasts until its `scratch_scope` or the application ends.
"""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from releasewake.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Scratch tables hold mostly unique keys, so dictionary encoding only adds overhead. Disabling it
# also makes a table's on-disk size a better estimate of its in-memory size.
_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

_log = logging.getLogger(__name__)
_scratch_paths: set[str] = set()
_scoped_scratch_paths: ContextVar[set[str]] = ContextVar("scratch_scope")


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    # In local mode, all tasks run on one machine and share its temp directory.
    return Path(tempfile.gettempdir()).resolve().as_uri()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty shared directory, deleted when the current scope or application exits."""
    path = f"{_get_scratch_root(spark).rstrip('/')}/releasewake-{uuid.uuid4().hex}"
    Folder(spark, path).create_temporary()
    _scratch_paths.add(path)
    _scoped_scratch_paths.get(set()).add(path)
    return path


def delete_scratch_dirs(spark: SparkSession, *paths: str) -> None:
    """Delete the given scratch directories (all by default) to clean up a long-lived session.

    DataFrames that still read from them can no longer be evaluated.
    """
    for path in _scratch_paths.intersection(paths or _scratch_paths):
        _scratch_paths.discard(path)
        Folder(spark, path).remove_temporary()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[set[str]]:
    """Delete the scratch directories created inside the block on exit, even on failure.

    Yields the set of their paths.
    """
    created_paths: set[str] = set()
    token = _scoped_scratch_paths.set(created_paths)
    try:
        yield created_paths
    finally:
        _scoped_scratch_paths.reset(token)
        for path in created_paths:
            delete_scratch_dirs(spark, path)


class Checkpoint:
    """A DataFrame materialized as a scratch table.

    Attributes:
        rows: A DataFrame that reads the saved table.
        totals: The named aggregate metrics observed during the write.
        path: The table's directory.
    """

    def __init__(self, rows: DataFrame, **totals: Column) -> None:
        spark = rows.sparkSession
        path = create_scratch_dir(spark)
        observation = Observation()
        if totals:
            rows = rows.observe(
                observation, *(expr.alias(name) for name, expr in totals.items())
            )
        rows.write.options(**_WRITE_OPTIONS).parquet(path, mode="append")
        self.rows = spark.read.schema(rows.schema).parquet(path)
        self.totals = observation.get if totals else {}
        self.path = path
        _log.info("Saved %s to %s %s", rows.columns, path, self.totals)

    @staticmethod
    def union(checkpoints: Sequence["Checkpoint"]) -> DataFrame:
        """Read multiple checkpoints with the same schema in a single scan."""
        first_df = checkpoints[0].rows
        reader = first_df.sparkSession.read.schema(first_df.schema)
        return reader.parquet(*(checkpoint.path for checkpoint in checkpoints))

    def advance(self, rows: DataFrame, **totals: Column) -> "Checkpoint":
        """Checkpoint the next iteration's state, then delete this checkpoint."""
        next_checkpoint = Checkpoint(rows, **totals)
        self.discard()
        return next_checkpoint

    def discard(self) -> None:
        """Delete the table. DataFrames that still read from it can no longer be evaluated."""
        delete_scratch_dirs(self.rows.sparkSession, self.path)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame so multiple consumers can read it without recomputation."""
    return Checkpoint(rows).rows


def checkpoint_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> Checkpoint:
    """Checkpoint the result of ``compute`` and delete its intermediate scratch tables."""
    with scratch_scope(spark) as created_paths:
        checkpoint = Checkpoint(compute())
        created_paths.remove(checkpoint.path)
    _scoped_scratch_paths.get(set()).add(checkpoint.path)
    return checkpoint
