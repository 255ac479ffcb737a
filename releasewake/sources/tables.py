"""Readers for the input tables, stored as Parquet in a single directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from releasewake.sources import schemas
from releasewake.sources.files import Folder

# Approximate input size of each micro-batch when processing a backlog.
BYTES_PER_BATCH = 64 * 1024**3


@dataclass(frozen=True)
class TableReader:
    """Reads tables from ``<folder>/<table>.parquet``, either a single file or a directory."""

    spark: SparkSession
    folder: str

    @property
    def submissions(self) -> DataFrame:
        """Archived posts, with one row per crawl of a post."""
        return self._read("forum_submissions", schemas.SUBMISSIONS)

    @property
    def comments(self) -> DataFrame:
        """Archived comments, with one row per crawl of a comment."""
        return self._read("forum_comments", schemas.COMMENTS)

    @property
    def archives(self) -> dict[str, DataFrame]:
        """The submission and comment archives, keyed by source name."""
        return {"submissions": self.submissions, "comments": self.comments}

    @property
    def deliveries(self) -> dict[str, DataFrame]:
        """The raw submission and comment deliveries, keyed by source name."""
        return {"submissions": self.submission_lines, "comments": self.comment_lines}

    @property
    def submission_lines(self) -> DataFrame:
        """Incoming posts as unparsed JSON lines."""
        return self._read("submission_lines", schemas.DELIVERY_LINES)

    @property
    def comment_lines(self) -> DataFrame:
        """Incoming comments as unparsed JSON lines."""
        return self._read("comment_lines", schemas.DELIVERY_LINES)

    @property
    def releases(self) -> DataFrame:
        """The stored release date of each tracked subreddit."""
        return self._read("releases", schemas.RELEASES)

    @property
    def titles(self) -> DataFrame:
        """The mapping from each subreddit to its catalog title."""
        return self._read("titles", schemas.TITLES)

    @property
    def title_docs(self) -> DataFrame:
        """The catalog document fetched for each title."""
        return self._read("title_docs", schemas.TITLE_DOCS)

    @property
    def submission_stream(self) -> DataFrame:
        """Posts as a streaming file source."""
        return self._stream("forum_submissions", schemas.SUBMISSIONS)

    @property
    def comment_stream(self) -> DataFrame:
        """Comments as a streaming file source."""
        return self._stream("forum_comments", schemas.COMMENTS)

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")

    def _stream(self, name: str, schema: StructType) -> DataFrame:
        reader = self.spark.readStream.schema(schema).option(
            "maxBytesPerTrigger", BYTES_PER_BATCH
        )
        path = f"{self.folder}/{name}.parquet"
        if Folder(self.spark, path).exists():
            return reader.parquet(path)
        # A streaming file source accepts a directory or a glob pattern, but not a single file.
        return reader.parquet(f"{self.folder}/{{{name}}}.parquet")
