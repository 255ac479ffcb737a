"""Rerun the study with late-arriving records and report how each metric changed."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from releasewake.concurrency import run_in_parallel
from releasewake.operators.activity import union_sources
from releasewake.operators.joins import lookup, bloom_prefilter
from releasewake.operators.releases import release_metadata
from releasewake.plans.study.extract import (
    STUDY_SCOPE,
    Scope,
    read_subset,
    write_subset,
)
from releasewake.plans.study.study import write_study
from releasewake.sources.files import Folder
from releasewake.sources.jsonlines import parse_lines, write_json_gzip
from releasewake.sources.outputs import Progress, checksum, replace_table, source_files
from releasewake.sources.schemas import ARCHIVES, SOURCES
from releasewake.sources.scratch import (
    Checkpoint,
    materialize,
    create_scratch_dir,
    scratch_scope,
)
from releasewake.sources.tables import TableReader


def find_missing_records(archive: DataFrame, delivered: DataFrame) -> DataFrame:
    """Return the delivered records whose ``id`` is not in the archive, keeping duplicates.

    Only the archive's ids are read, and only those that pass `bloom_prefilter` are shuffled.
    """
    records_with_id = materialize(delivered.dropna(subset=["id"]))
    existing_ids = bloom_prefilter(
        archive.select("id"), records_with_id, "id"
    ).distinct()
    return lookup(records_with_id, existing_ids, "id", "left_anti").select(
        delivered.columns
    )


def study_revision(
    archives: Mapping[str, DataFrame],
    deliveries: Mapping[str, DataFrame],
    titles: DataFrame,
    title_docs: DataFrame,
    output_dir: str,
    scope: Scope = STUDY_SCOPE,
) -> DataFrame:
    """Run the study on the stored archives, then rerun it with missing records backfilled.

    ``output_dir/subset`` and ``output_dir/study`` hold the original study first and the revised
    one afterwards. The archives are extracted only once, because the output of
    `find_missing_records` is appended to the subset as new files. An interrupted run resumes after
    its last completed step. Any other run starts from scratch and overwrites the previous tables.

    Args:
        archives: Stored records, keyed by source.
        deliveries: Raw delivery lines, keyed by source.
        output_dir: A new directory, or one that this job has written to before.

    Returns:
        The table ``output_dir/revision``, with one row per community with a valid release date and
        per summary ``measure``. Each row has ``old_value``, ``new_value`` and ``n_added``, the
        number of records added to the subset for that community.
    """
    spark = titles.sparkSession
    subset_dir = f"{output_dir}/subset"
    study_dir = f"{output_dir}/study"
    staging_dir = f"{output_dir}/_work/missed"

    def run_study() -> None:
        write_table = partial(replace_table, study_dir)
        write_study(read_subset(spark, subset_dir), releases.rows, write_table)

    def stage_missing(source: str) -> None:
        delivered = scope.select(
            parse_lines(deliveries[source], ARCHIVES[source]), titles
        )
        write_json_gzip(
            find_missing_records(archives[source], delivered), f"{staging_dir}/{source}"
        )

    def write_original_study() -> None:
        progress.once(
            "subset", partial(write_subset, archives, titles, subset_dir, scope)
        )
        progress.once("old_study", run_study)

    def write_baseline() -> None:
        missing_records = union_sources(
            *read_subset(spark, staging_dir).values(), "subreddit"
        )
        added_counts = missing_records.groupBy("subreddit").agg(
            F.count("*").alias("n_added")
        )
        old_values = _unpivot_summary(spark, study_dir, "old_value").join(
            added_counts, "subreddit", "left"
        )
        replace_table(output_dir, "_work/baseline", old_values.fillna(0, ["n_added"]))

    with scratch_scope(spark):
        releases = Checkpoint(release_metadata(titles, title_docs), checksum=checksum())
        input_files = map(source_files, [*archives.values(), *deliveries.values()])
        progress = Progress(
            spark, output_dir, "study_revision", scope, releases.totals, *input_files
        )
        staging_tasks = (
            partial(progress.once, name, partial(stage_missing, name))
            for name in SOURCES
        )
        run_in_parallel(spark, [write_original_study, *staging_tasks])
        progress.once("baseline", write_baseline)
        for source in SOURCES:
            Folder(spark, f"{staging_dir}/{source}").hand_over(
                Folder(spark, f"{subset_dir}/{source}")
            )
        baseline = spark.read.parquet(f"{output_dir}/_work/baseline")
        if not baseline.filter(F.col("n_added") > 0).isEmpty():
            progress.once("new_study", run_study)

    comparison = baseline.join(
        _unpivot_summary(spark, study_dir, "new_value"), ["subreddit", "measure"]
    )
    report = comparison.select(
        "subreddit", "measure", "old_value", "new_value", "n_added"
    )
    saved_report = replace_table(output_dir, "revision", report)
    progress.finish()
    return saved_report


def _unpivot_summary(
    spark: SparkSession, study_dir: str, value_column: str
) -> DataFrame:
    """Unpivot a stored summary to one row per community and numeric column, keeping nulls."""
    summary = spark.read.parquet(f"{study_dir}/summary")
    numeric_columns = [
        field.name
        for field in summary.schema
        if isinstance(field.dataType, NumericType)
    ]
    return summary.unpivot("subreddit", numeric_columns, "measure", value_column)


def run_study_revision(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Report how each study metric changes when late-arriving records are added."""
    tables = TableReader(spark, data_dir)
    output_dir = store or create_scratch_dir(spark)
    return study_revision(
        tables.archives, tables.deliveries, tables.titles, tables.title_docs, output_dir
    )
