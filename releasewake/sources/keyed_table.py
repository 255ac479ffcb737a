"""A merge-on-read Parquet table with one row per key and atomic, incremental upserts.

An upsert writes only the changed rows, to a new directory that becomes visible once Spark commits
it. An interrupted write therefore leaves the previous version readable and only needs a retry.
Readers merge the rows of the changed keys and pass the rest of the latest snapshot through without
a shuffle. Periodic compaction saves the merged result as a new snapshot.
"""

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from releasewake.operators.joins import fits_broadcast, lookup, bloom_prefilter
from releasewake.sources.files import Folder

_PART_NAME = re.compile(r"(\d+)-(changes|snapshot)-[0-9a-f]{32}")
# Number of change directories at which compaction runs regardless of their size.
_MAX_CHANGES = 1_024


class _Part(NamedTuple):
    version: int
    is_snapshot: bool
    path: str


@dataclass(frozen=True)
class KeyedTable:
    """A versioned table that supports one writer at a time and any number of readers.

    Attributes:
        schema: The table schema, as a ``StructType`` or DDL string.
        keys: The primary key columns; they must not be null.
        combine: Merges rows across upserts, for tables that accumulate values. It must be
            order-independent. By default, the latest row for each key is kept.
        compact_every: The number of upserts between compaction checks. Changes are compacted if
            their total size is at least that of the latest snapshot, which keeps the amount of
            data rewritten proportional to the amount added.
        merge_keys: The columns on which rows must match to be merged; defaults to ``keys``. An
            empty sequence disables merging and requires every upsert to contain only new keys.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    keys: Sequence[str]
    combine: Callable[[DataFrame], DataFrame] | None = None
    compact_every: int = 32
    merge_keys: Sequence[str] | None = None

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._current_parts())

    def read(
        self, matching: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered by key or at an earlier version.

        Args:
            matching: Distinct values of one or more key columns to filter on.
            before: Read the table as it was before the upsert with this version.
        """

        def scan_matching(selected_parts: Sequence[_Part]) -> DataFrame:
            df = self._scan(selected_parts)
            if matching is None:
                return df
            candidates = (
                df
                if fits_broadcast(matching)
                else bloom_prefilter(df, matching, matching.columns)
            )
            return lookup(candidates, matching, matching.columns, "left_semi")

        parts = self._current_parts(before)
        columns = self._fields().names
        keys = self.keys if self.merge_keys is None else self.merge_keys
        if len(parts) < 2 or not keys:
            return scan_matching(parts).select(columns)
        changes = self._scan(parts[:-1])
        snapshot = scan_matching(parts[-1:])
        rows_to_merge = bloom_prefilter(snapshot, changes, keys).unionByName(
            scan_matching(parts[:-1])
        )
        merged = (self.combine or self._newest)(rows_to_merge)
        return (
            bloom_prefilter(snapshot, changes, keys, "left_anti")
            .select(columns)
            .union(merged.select(columns))
        )

    def written_in(self, version: int) -> DataFrame:
        """Return the rows written by the upsert with this version."""
        recent_parts = takewhile(
            lambda part: part.version >= version, self._committed_parts()
        )
        parts = sorted(part for part in recent_parts if part.version == version)
        return self._scan(parts[:1]).select(self._fields().names)

    def upsert(self, df: DataFrame, version: int | None = None) -> int:
        """Atomically upsert rows with unique keys and return the table's new version.

        ``version`` defaults to the next version. Streaming jobs pass their batch id, so that
        replaying a batch is idempotent.
        """
        latest = next((part.version for part in self._committed_parts()), -1)
        if version is None:
            version = latest + 1
        elif version < latest:
            raise ValueError(
                f"{self.path} is at version {latest}; was its checkpoint lost?"
            )
        prior_parts = self._current_parts(before=version)
        self._commit(df, version, "changes" if prior_parts else "snapshot")
        if (
            prior_parts
            and len(prior_parts) % self.compact_every == 0
            and self._is_worth_compacting()
        ):
            self.compact()
        return version

    def compact(self) -> None:
        """Compact all changes into one snapshot: a plain Parquet directory with one row per key."""
        parts = self._current_parts()
        if len(parts) > 1:
            self._commit(self.read(), parts[0].version, "snapshot")

    def superseded(self) -> list[str]:
        """Return obsolete directories, which can be deleted once no reader is using them."""
        obsolete_parts = set(self._committed_parts()) - set(self._current_parts())
        return sorted(part.path for part in obsolete_parts)

    def _fields(self) -> StructType:
        return (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        # Keys are unique within a version. Aggregating per column lets Spark prune unused columns.
        value_columns = df.drop(*self.keys).columns
        return df.groupBy(*self.keys).agg(
            *(F.max_by(c, "_version").alias(c) for c in value_columns)
        )

    def _is_worth_compacting(self) -> bool:
        sizes = [Folder(self.spark, part.path).size() for part in self._current_parts()]
        *change_sizes, snapshot_size = sizes
        return sum(change_sizes) >= snapshot_size or len(change_sizes) >= _MAX_CHANGES

    def _committed_parts(self) -> Iterator[_Part]:
        """Yield the committed parts, newest first."""
        folder = Folder(self.spark, self.path)
        for name in reversed(folder.entries()):
            if (match := _PART_NAME.fullmatch(name)) and folder.holds(
                f"{name}/_SUCCESS"
            ):
                yield _Part(
                    int(match[1]), match[2] == "snapshot", f"{self.path}/{name}"
                )

    def _current_parts(self, before: int | None = None) -> list[_Part]:
        """Return one part per version back to the latest snapshot, newest first."""
        parts_by_version: dict[int, _Part] = {}
        for part in self._committed_parts():
            if before is None or part.version < before:
                parts_by_version.setdefault(part.version, part)
                if part.is_snapshot:
                    break
        return list(parts_by_version.values())

    def _scan(self, parts: Sequence[_Part]) -> DataFrame:
        storage_schema = StructType(list(self._fields())).add("_version", "long")
        if not parts:
            return self.spark.createDataFrame([], storage_schema).limit(0)
        return self.spark.read.schema(storage_schema).parquet(
            *(part.path for part in parts)
        )

    def _commit(self, df: DataFrame, version: int, kind: str) -> None:
        (
            df.select(
                *self._fields().names, F.lit(version).cast("long").alias("_version")
            )
            .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .parquet(f"{self.path}/{version:010d}-{kind}-{uuid.uuid4().hex}")
        )
