"""Resumable extraction of the months around each community's release."""

from collections.abc import Mapping
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from releasewake.concurrency import run_in_parallel
from releasewake.functions.dates import (
    is_before_release,
    month_index,
    month_of,
    year_of,
)
from releasewake.operators.activity import monthly_counts_by_source, relative_to_release
from releasewake.operators.filters import with_period
from releasewake.operators.joins import fits_broadcast, bloom_prefilter
from releasewake.operators.releases import release_months
from releasewake.plans.study.extract import read_subset
from releasewake.sources.files import Folder
from releasewake.sources.outputs import JobOutput, checksum
from releasewake.sources.scratch import create_scratch_dir
from releasewake.sources.tables import TableReader

WINDOW = range(-12, 12)

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# A task that writes more month partitions than this falls back to sorting its remaining rows.
_MAX_OPEN_FILES = "128"


def extract_release_windows(
    archives: Mapping[str, DataFrame],
    releases: DataFrame,
    output_dir: str,
    window: range = WINDOW,
    months_per_batch: int | None = None,
) -> None:
    """Write each release window's rows as gzip JSON Lines to ``output_dir/<source>/year=/month=``.

    Months are written in chronological batches and marked complete as each batch finishes. A rerun
    skips completed months and overwrites any partial output left by an interrupted run.

    Args:
        window: The months to keep, as offsets from the release month.
        months_per_batch: The maximum batch size, which limits the work lost to an interruption.
            Defaults to one month for an archive partitioned by month, where a batch reads only its
            own partitions. Any other archive needs a full scan per batch, so it defaults to two
            batches, each covering half of the remaining years.

    Raises:
        ValueError: If ``output_dir`` was initialized with different releases or a different window.
    """
    spark = releases.sparkSession
    checksums = dict(
        release_months(releases).groupBy("release_index").agg(checksum()).collect()
    )
    JobOutput(spark, output_dir, "release_windows", sorted(checksums.items()), window)
    target_months = {index + offset for index in checksums for offset in window}

    def extract_source(source: str, df: DataFrame) -> None:
        Folder(spark, f"{output_dir}/{source}").create()
        marker_dir = Folder(spark, f"{output_dir}/_finished/{source}")
        completed_months = {
            int(index) for name in marker_dir.entries() for index in name.split("+")
        }
        is_partitioned = any("/month=" in file for file in df.inputFiles())
        batch_size = months_per_batch or (1 if is_partitioned else None)
        df = _with_concurrent_writers(df)
        for month_indexes in _batch_months(
            sorted(target_months - completed_months), batch_size
        ):
            batch_df = _rows_in_windows(df, releases, window, month_indexes)
            writer = batch_df.write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.partitionBy("year", "month").json(
                f"{output_dir}/{source}", compression="gzip"
            )
            # Write one marker per year to stay within the file name length limit.
            for _, months_in_year in groupby(month_indexes, lambda index: index // 12):
                marker_dir.add_marker("+".join(map(str, months_in_year)))

    run_in_parallel(
        spark, [partial(extract_source, source, df) for source, df in archives.items()]
    )


def _batch_months(month_indexes: list[int], batch_size: int | None) -> list[list[int]]:
    """Split sorted months into same-year batches of up to ``batch_size``, or two halves if unset."""
    if batch_size:
        batches = groupby(
            month_indexes, lambda index: (index // 12, index % 12 // batch_size)
        )
    else:
        years = sorted({index // 12 for index in month_indexes})
        batches = groupby(
            month_indexes, lambda index: index // 12 < years[len(years) // 2]
        )
    return [list(batch) for _, batch in batches]


def _rows_in_windows(
    df: DataFrame, releases: DataFrame, window: range, month_indexes: list[int]
) -> DataFrame:
    """Select the rows of the given months that are in their community's window, in a single scan.

    If the releases are too large to broadcast, only rows that pass `bloom_prefilter` are shuffled.
    """
    # The first two predicates can be pushed down, letting the reader skip parts of a file.
    candidates = df.filter(
        F.col("year").isin({index // 12 for index in month_indexes})
        & F.col("month").isin({index % 12 + 1 for index in month_indexes})
        & month_index().isin(month_indexes)
    )
    batch_releases = releases.filter(
        month_index().between(
            month_indexes[0] - window[-1], month_indexes[-1] - window[0]
        )
    )
    months = release_months(batch_releases)
    start, end = (F.col("release_index") + window[position] for position in (0, -1))
    if not fits_broadcast(months):
        keys = months.select(
            "subreddit", F.explode(F.sequence(start, end)).alias("_index")
        )
        candidates = bloom_prefilter(
            candidates.withColumn("_index", month_index()), keys, keys.columns
        )
    tracked = with_period(candidates, batch_releases, count_keys=False)
    return tracked.filter(month_index().between(start, end)).select(df.columns)


def _with_concurrent_writers(df: DataFrame) -> DataFrame:
    """Enable concurrent writers, so that tasks keep one file open per month instead of sorting.

    Spark only exposes this as a session setting, and changing it would break other running writes.
    The DataFrame is therefore rebound to a cloned session, preserving any limit already configured.
    """
    spark = df.sparkSession
    session = spark._jsparkSession.cloneSession()
    session.conf().set(
        _OPEN_FILES_SETTING, spark.conf.get(_OPEN_FILES_SETTING, _MAX_OPEN_FILES)
    )
    jdf = spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
        session, df._jdf.logicalPlan()
    )
    return DataFrame(jdf, spark)


def window_manifest(output_dir: str, releases: DataFrame) -> DataFrame:
    """Read back an extract and count its rows and communities per source and month."""
    extracted = read_subset(releases.sparkSession, output_dir)
    monthly_counts = monthly_counts_by_source(
        extracted["submissions"], extracted["comments"]
    )
    index = F.col("month_index")
    return (
        relative_to_release(monthly_counts, releases)
        .groupBy("source", year_of(index).alias("year"), month_of(index).alias("month"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum(F.when(is_before_release(), F.col("n_rows")).otherwise(0)).alias(
                "n_before"
            ),
            F.count("*").alias("n_communities"),
        )
    )


def run_extract_release_windows(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Extract the two-year window around each release and return the manifest."""
    tables = TableReader(spark, data_dir)
    output_dir = store or create_scratch_dir(spark)
    extract_release_windows(tables.archives, tables.releases, output_dir)
    return window_manifest(output_dir, tables.releases)
