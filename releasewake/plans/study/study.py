"""End-to-end study job: month comparison, rank tests and the test of independence."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from releasewake.concurrency import run_in_parallel
from releasewake.operators.activity import (
    monthly_counts,
    relative_to_release,
    union_sources,
)
from releasewake.operators.comparison import (
    comment_totals,
    compare_months,
    monthly_post_stats,
)
from releasewake.operators.releases import (
    release_calendar,
    release_dates,
    release_metadata,
)
from releasewake.plans.study.comparison import comparison_series
from releasewake.plans.study.extract import read_subset, write_subset
from releasewake.plans.study.independence import contingency_cells, independence_tests
from releasewake.plans.study.shift import monthly_samples, shift_tests
from releasewake.sources.outputs import JobOutput, checksum, source_files
from releasewake.sources.schemas import SOURCES
from releasewake.sources.scratch import Checkpoint, materialize, create_scratch_dir
from releasewake.sources.tables import TableReader

# Saves a DataFrame under a table name and returns the saved table.
TableWriter = Callable[[str, DataFrame], DataFrame]


@dataclass(frozen=True)
class StudyTables:
    """The output tables of a study."""

    calendar: DataFrame
    comparison: DataFrame
    chart_series: DataFrame
    samples: DataFrame
    shift_tests: DataFrame
    totals: DataFrame
    contingency: DataFrame
    independence: DataFrame

    def summary(self) -> DataFrame:
        """Return one row of metrics per community with a valid release date.

        The pooled chi-square result is repeated on every row.
        """
        pooled_result = self.independence.filter(F.col("baseline") == "pooled").first()
        shift_results = (
            self.shift_tests.groupBy("subreddit")
            .pivot("source", list(SOURCES))
            .agg(F.max("u_statistic").alias("u"), F.max("p_value").alias("p"))
        )
        count_columns = ["release_total_comments", "previous_total_comments"]
        return (
            release_dates(self.calendar)
            .join(
                self.comparison.select("subreddit", *count_columns), "subreddit", "left"
            )
            .join(shift_results, "subreddit")
            .join(self.totals.drop("own_total"), "subreddit")
            .withColumns(
                {
                    "chi_statistic": F.lit(pooled_result["statistic"]).cast("double"),
                    "chi_dof": F.lit(pooled_result["dof"]).cast("long"),
                    "chi_p": F.lit(pooled_result["p_value"]).cast("double"),
                }
            )
        )


def analyse(
    submissions: DataFrame,
    comments: DataFrame,
    releases: DataFrame,
    write_table: TableWriter = lambda _, df: materialize(df),
) -> StudyTables:
    """Build the study tables for the releases, reading each archive once into monthly aggregates.

    ``write_table`` saves, by name, the study tables from which others are derived.
    """
    calendar, post_stats, comment_counts = run_in_parallel(
        releases.sparkSession,
        [
            partial(write_table, "calendar", release_calendar(releases)),
            partial(materialize, monthly_post_stats(submissions)),
            partial(materialize, monthly_counts(comments)),
        ],
    )
    source_counts = union_sources(
        post_stats, comment_counts, "subreddit", "month_index", "n_rows"
    )
    activity = relative_to_release(source_counts, calendar)
    comparison = compare_months(post_stats, calendar)
    totals = write_table("totals", comment_totals(post_stats, calendar))
    return StudyTables(
        calendar=calendar,
        comparison=comparison,
        chart_series=comparison_series(comparison),
        samples=monthly_samples(activity, calendar),
        shift_tests=shift_tests(activity, calendar),
        totals=totals,
        contingency=contingency_cells(totals),
        independence=independence_tests(totals),
    )


def write_study(
    subset: Mapping[str, DataFrame], releases: DataFrame, write_table: TableWriter
) -> DataFrame:
    """Run the study on a subset, write each table once and return the saved ``summary``."""
    study = analyse(subset["submissions"], subset["comments"], releases, write_table)
    unsaved_names = [name for name in vars(study) if name not in ("calendar", "totals")]
    write_tasks = [
        partial(write_table, name, getattr(study, name)) for name in unsaved_names
    ]
    saved_tables = dict(
        zip(unsaved_names, run_in_parallel(releases.sparkSession, write_tasks))
    )
    return write_table("summary", replace(study, **saved_tables).summary())


def run_study_on_subset(
    subset_dir: str, releases: DataFrame, output_dir: str
) -> DataFrame:
    """Run the study on an extracted subset.

    Writes the `StudyTables` and their ``summary`` under ``output_dir`` and returns the summary.
    Communities with an invalid date are excluded; those with an empty sample get nulls. Rerunning
    on the same input writes only the tables that an interrupted run did not complete.
    """
    spark = releases.sparkSession
    subset = read_subset(spark, subset_dir)
    checkpoint = Checkpoint(releases, checksum=checksum())
    output = JobOutput(
        spark,
        output_dir,
        "study",
        checkpoint.totals,
        *map(source_files, subset.values()),
    )
    return write_study(subset, checkpoint.rows, output.table)


def release_study(
    subset_dir: str, titles: DataFrame, title_docs: DataFrame, output_dir: str
) -> DataFrame:
    """Call `run_study_on_subset` with the release dates from the title documents."""
    return run_study_on_subset(
        subset_dir, release_metadata(titles, title_docs), output_dir
    )


def run_release_study(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Extract the subset, run the study and return one summary row per community."""
    tables = TableReader(spark, data_dir)
    archives = tables.archives
    titles = tables.titles
    output_dir = store or create_scratch_dir(spark)
    input_files = map(source_files, [*archives.values(), titles])
    output = JobOutput(spark, output_dir, "subset_and_study", *input_files)
    subset_dir = output.step("subset", partial(write_subset, archives, titles))
    return release_study(subset_dir, titles, tables.title_docs, f"{output_dir}/study")
