"""Upserts of new deliveries into stored tables. Every merge is safe to interrupt and rerun."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from releasewake.functions.dates import date_parts
from releasewake.functions.json_text import parse_object, string_value
from releasewake.operators.joins import lookup, prefilter_by_broadcast, bloom_prefilter
from releasewake.operators.releases import release_dates, release_metadata
from releasewake.sources.jsonlines import parse_lines
from releasewake.sources.keyed_table import KeyedTable
from releasewake.sources.schemas import RELEASES, SUBMISSIONS
from releasewake.sources.scratch import materialize, create_scratch_dir
from releasewake.sources.tables import TableReader

# Deduplication keeps the version of a post that sorts highest on these columns; nulls sort lowest.
_PRECEDENCE_COLUMNS = [
    "retrieved_on",
    "is_stored",
    "score",
    "num_comments",
    "subreddit",
    "title",
]
_REPORT_COLUMNS = ["retrieved_on", "score", "num_comments", "subreddit", "title"]

_MONTHLY_KEYS = ["subreddit", "year", "month"]
_COUNTS_SCHEMA = "subreddit string, year int, month int, n_stored bigint, n_added bigint, n_total bigint"
_LEDGER_SCHEMA = "subreddit string, year int, month int, id string"


def post_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table that stores the latest version of each post."""
    return KeyedTable(spark, path, SUBMISSIONS, ["id"])


def release_date_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table that stores each community's release date."""
    return KeyedTable(spark, path, RELEASES, ["subreddit"])


def get_latest_posts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the latest version of each post id, with its ``n_versions`` and merge ``action``.

    Precedence goes to the latest crawl, then to an existing version over an incoming one, then to
    the higher score and comment count. ``action`` is ``inserted``, ``updated`` or ``kept``.
    """
    versions = existing.withColumn("is_stored", F.lit(True)).unionByName(
        incoming.withColumn("is_stored", F.lit(False))
    )
    other_columns = [
        name for name in SUBMISSIONS.names if name not in _PRECEDENCE_COLUMNS
    ]
    action = (
        F.when(~F.col("was_stored"), "inserted")
        .when(F.col("winner.is_stored"), "kept")
        .otherwise("updated")
    )
    return (
        versions.dropna(subset=["id"])
        .groupBy("id")
        .agg(
            F.max(F.struct(*_PRECEDENCE_COLUMNS, *other_columns)).alias("winner"),
            F.max("is_stored").alias("was_stored"),
            F.count("*").alias("n_versions"),
        )
        .select("winner.*", action.alias("action"), "n_versions")
        .drop("is_stored")
    )


def upsert_submissions(
    table: KeyedTable, incoming: DataFrame, archive: DataFrame | None = None
) -> DataFrame:
    """Upsert incoming posts into a `post_table`, and report the merge action for every id.

    A new table is initialized from ``archive``, which may contain duplicate ids. Later runs shuffle
    only the posts whose ids are in the delivery, and write only those that change.
    """
    output_columns = ["id", "action", "n_versions", *_REPORT_COLUMNS]
    if archive is not None and not table.exists():
        merged = materialize(get_latest_posts(archive, incoming))
        table.upsert(merged)
        return merged.select(output_columns)

    incoming = materialize(incoming)
    ids = materialize(incoming.select("id").distinct())
    existing = table.read().select("id", *_REPORT_COLUMNS)
    false_positives = bloom_prefilter(existing, ids, "id").join(ids, "id", "left_anti")
    unmatched = bloom_prefilter(existing, ids, "id", "left_anti").unionByName(
        false_positives
    )
    merged = materialize(get_latest_posts(table.read(matching=ids), incoming))
    table.upsert(merged.filter(F.col("action") != "kept"))
    unchanged = unmatched.withColumns(
        {"action": F.lit("kept"), "n_versions": F.lit(1).cast("long")}
    )
    return merged.select(output_columns).unionByName(unchanged.select(output_columns))


def upsert_releases(
    table: KeyedTable, fetched: DataFrame, initial_releases: DataFrame | None = None
) -> DataFrame:
    """Upsert fetched dates into a `release_date_table`, and report each community's ``action``.

    A new table is initialized from ``initial_releases``. Communities are never deleted, and the
    existing date is retained if a fetch returned none (``kept``). The other actions are
    ``inserted``, ``updated`` and ``confirmed``.
    """
    existing = (
        table.read() if initial_releases is None or table.exists() else initial_releases
    )
    old_date = F.col("old_date")
    new_date = F.col("release_date")
    action = (
        F.when(old_date.isNull(), "inserted")
        .when(new_date.isNull(), "kept")
        .when(new_date == old_date, "confirmed")
        .otherwise("updated")
    )
    merged = materialize(
        release_dates(existing)
        .withColumnRenamed("release_date", "old_date")
        .join(release_dates(fetched), "subreddit", "full")
        .select(
            "subreddit",
            *date_parts(F.coalesce(new_date, old_date)),
            old_date,
            action.alias("action"),
        )
    )
    table.upsert(merged)
    return merged


class MonthlyCounts:
    """Stored comment counts per community and month, updated incrementally from late deliveries.

    A ledger table tracks the comments added by deliveries. ``n_added`` is always recomputed from
    the ledger rather than incremented, so refreshes are idempotent: neither a rerun nor a
    redelivered comment causes double counting.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.counts = KeyedTable(spark, f"{path}/counts", _COUNTS_SCHEMA, _MONTHLY_KEYS)
        self.ledger = KeyedTable(
            spark, f"{path}/added", _LEDGER_SCHEMA, [*_MONTHLY_KEYS, "id"]
        )

    def refresh(self, comments: DataFrame, lines: DataFrame) -> DataFrame:
        """Add the incoming comments that are missing from the archive, and return all counts.

        The archive is counted only on the first run. Months without new comments are not rewritten.
        """
        if not self.counts.exists():
            grouped = comments.dropna(subset=_MONTHLY_KEYS).groupBy(_MONTHLY_KEYS)
            self._store(
                grouped.agg(F.count("*").alias("n_stored")).withColumn(
                    "n_added", F.lit(0)
                )
            )
        added = self.ledger.written_in(
            self.ledger.upsert(_find_new_comments(comments, lines))
        )
        affected_keys = added.select(_MONTHLY_KEYS).distinct()
        ledger_groups = self.ledger.read(matching=affected_keys).groupBy(_MONTHLY_KEYS)
        archive_counts = self.counts.read(matching=affected_keys).select(
            *_MONTHLY_KEYS, "n_stored"
        )
        self._store(
            ledger_groups.agg(F.count("*").alias("n_added")).join(
                archive_counts, _MONTHLY_KEYS, "left"
            )
        )
        return self.counts.read()

    def _store(self, monthly_counts: DataFrame) -> None:
        n_stored = F.coalesce("n_stored", F.lit(0))
        n_added = F.col("n_added").cast("long")
        measures = {
            "n_stored": n_stored,
            "n_added": n_added,
            "n_total": n_stored + n_added,
        }
        self.counts.upsert(monthly_counts.withColumns(measures))


def _find_new_comments(comments: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the distinct monthly keys and ids of incoming comments whose id is not archived."""
    record = parse_object(F.col("line"), ["id", "subreddit"])
    keys = [string_value(F.col(name)).alias(name) for name in ("id", "subreddit")]
    incoming = materialize(
        lines.select(F.inline(F.array(record)), "year", "month")
        .select(*keys, "year", "month")
        .dropna()
        .distinct()
    )
    archived_ids = prefilter_by_broadcast(
        comments.select("id"), incoming, "id"
    ).distinct()
    return lookup(incoming, archived_ids, "id", "left_anti")


def run_upsert_submissions(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Merge the delivery with the archived posts and report the action for each post."""
    tables = TableReader(spark, data_dir)
    incoming = parse_lines(tables.submission_lines, SUBMISSIONS)
    table = post_table(spark, store or create_scratch_dir(spark))
    return upsert_submissions(table, incoming, tables.submissions)


def run_upsert_releases(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Refresh the release date table from the fetched documents and report the merge actions."""
    tables = TableReader(spark, data_dir)
    fetched = release_metadata(tables.titles, tables.title_docs)
    table = release_date_table(spark, store or create_scratch_dir(spark))
    return upsert_releases(table, fetched, tables.releases)


def run_monthly_counts_refresh(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the monthly comment counts after applying a late delivery."""
    tables = TableReader(spark, data_dir)
    monthly_counts = MonthlyCounts(spark, store or create_scratch_dir(spark))
    return monthly_counts.refresh(tables.comments, tables.comment_lines)
