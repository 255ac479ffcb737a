"""Output directories that let interrupted jobs resume and reject writes from other jobs."""

import uuid
from collections.abc import Callable
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from releasewake.sources.files import Folder

_REQUEST_MARKER = "_request"
_FINISHED_MARKER = "finished"


def checksum() -> Column:
    """Return an aggregate expression for an order-independent checksum of a table's rows."""
    return F.sum(F.xxhash64(F.struct("*")).cast("decimal(28)")).cast("string")


def source_files(table: DataFrame) -> tuple[list[str], list[int]]:
    """Return input file paths and source sizes to identify a table too large for a `checksum`."""
    leaves = table._jdf.queryExecution().analyzed().collectLeaves()
    sizes = {int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())}
    return sorted(table.inputFiles()), sorted(sizes)


class JobOutput:
    """An output directory owned by one request, with a subdirectory for each completed step.

    Each step writes to a hidden staging directory that is renamed on completion, so nothing is
    ever overwritten or deleted.

    Args:
        request: Plain values that identify the job, its settings and its input.

    Raises:
        ValueError: If the directory contains anything that was not written for this request.
    """

    def __init__(self, spark: SparkSession, path: str, *request: object) -> None:
        self._spark = spark
        self._path = path
        self._folder = Folder(spark, path)
        fingerprint = _fingerprint(request)
        marker_dir = Folder(spark, f"{path}/{_REQUEST_MARKER}")
        is_unused = (
            self._folder.entries() in ([], [_REQUEST_MARKER])
            and not marker_dir.entries()
        )
        if not is_unused and marker_dir.entries() != [fingerprint]:
            raise ValueError(
                f"{path} holds the output of another request; choose a new folder."
            )
        marker_dir.add_marker(fingerprint)

    def step(self, name: str, write: Callable[[str], None]) -> str:
        """Write a step's subdirectory unless it already exists, and return its path."""
        if not self._folder.holds(name):
            staging_name = f"_draft-{name}-{uuid.uuid4().hex}"
            write(f"{self._path}/{staging_name}")
            self._folder.publish(staging_name, name)
        return f"{self._path}/{name}"

    def table(self, name: str, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to Parquet as a `step` and return the saved table."""
        path = self.step(name, rows.write.parquet)
        return self._spark.read.schema(rows.schema).parquet(path)


class Progress:
    """Tracks the completed steps of a job that overwrites its own tables, one run at a time.

    Only the directory's latest run is resumed, and only if it was interrupted and had the same
    request.

    Args:
        request: Plain values that identify the job's settings and its input.

    Raises:
        ValueError: If the directory is not empty and this job has not written to it before.
    """

    def __init__(
        self, spark: SparkSession, path: str, job: str, *request: object
    ) -> None:
        folder, log_name = Folder(spark, path), f"_{job}"
        if folder.entries() and not folder.holds(log_name):
            raise ValueError(
                f"{path} holds files of something else; choose a new folder."
            )
        runs = Folder(spark, f"{path}/{log_name}").entries()
        fingerprint = _fingerprint(request)
        last_run, next_run = (
            Folder(spark, f"{path}/{log_name}/{run_number:06d}-{fingerprint}")
            for run_number in (len(runs), len(runs) + 1)
        )
        self._run = (
            last_run
            if last_run.exists() and not last_run.holds(_FINISHED_MARKER)
            else next_run
        )
        self._run.create()

    def once(self, step: str, action: Callable[[], object]) -> None:
        """Run a step unless this run has completed it. The action must be safe to retry."""
        if not self._run.holds(step):
            action()
            self._run.add_marker(step)

    def finish(self) -> None:
        """Mark the run as finished, so that the next one starts from scratch."""
        self._run.add_marker(_FINISHED_MARKER)


def replace_table(folder: str, name: str, rows: DataFrame) -> DataFrame:
    """Create or overwrite the named Parquet table and return the saved table."""
    rows.write.parquet(f"{folder}/{name}", mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/{name}")


def _fingerprint(request: tuple) -> str:
    return sha256(repr(request).encode()).hexdigest()
