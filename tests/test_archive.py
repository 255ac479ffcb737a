"""Tests for the archive maintenance jobs: stored output, failure recovery and idempotency."""

import json

import pytest
from pyspark.sql import functions as F

from releasewake.jobs import find_jobs
from releasewake.plans.archive import merging
from releasewake.plans.archive.deliveries import (
    delivery_validation,
    schema_drift_report,
)
from releasewake.plans.archive.refiling import refile
from releasewake.plans.archive.windows import (
    extract_release_windows,
    run_extract_release_windows,
)
from releasewake.plans.study.catalog import title_catalog
from releasewake.sources.files import Folder
from releasewake.sources.schemas import SUBMISSIONS
from tests.comparing import assert_rows_equal
from tests.configuring import LARGE_SCALE_CONF, settings
from tests.forums import make_monthly_rows, to_epoch_seconds


def delivery(*records):
    return [
        (line_id, 2020, 9, json.dumps(record)) for line_id, record in enumerate(records)
    ]


def test_read_failure_in_partitioned_archive_preserves_completed_months(
    spark, forum, tmp_path
):
    rows = make_monthly_rows("a", (2020, 1), 4 * [1])
    tables = forum(forum_comments=rows, releases=[("a", 2020, 2, 1)])
    tables.comments.write.partitionBy("year", "month").parquet(f"{tmp_path}/archive")
    archive = spark.read.parquet(f"{tmp_path}/archive")
    failing_df = archive.withColumn(
        "body", F.when(F.col("month") == 3, F.raise_error("unreadable"))
    )

    def extract(comments):
        archives = {"comments": comments}
        extract_release_windows(
            archives, tables.releases, f"{tmp_path}/out", range(-1, 3)
        )

    with pytest.raises(Exception, match="unreadable"):
        extract(failing_df.withColumn("body", F.col("body").cast("string")))
    completed_files = set(tmp_path.glob("out/comments/year=2020/month=*/*.gz"))
    extract(archive)
    all_files = set(tmp_path.glob("out/comments/year=2020/month=*/*.gz"))
    assert completed_files < all_files and (len(completed_files), len(all_files)) == (
        2,
        4,
    )


@pytest.mark.parametrize("scale", [{}, LARGE_SCALE_CONF], ids=["broadcast", "shuffled"])
def test_unpartitioned_multi_year_archive_is_scanned_only_twice(
    spark, forum, tmp_path, scale
):
    releases = [(str(year), year, 6, 1) for year in (2016, 2018, 2020)]
    rows = [
        row
        for name, *_ in releases
        for row in make_monthly_rows(name, (2015, 1), 84 * [1])
    ]
    tables = forum(forum_comments=rows, releases=releases)
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(batch.num_rows)
            yield batch

    archives = {
        "comments": tables.comments.mapInArrow(count_rows, tables.comments.schema)
    }
    with settings(spark, scale):
        extract_release_windows(archives, tables.releases, str(tmp_path))
        extract_release_windows(archives, tables.releases, str(tmp_path))
    assert n_read.value == 2 * len(rows)
    assert spark.read.text(f"{tmp_path}/comments").count() == 3 * 24


def test_read_failure_in_unpartitioned_archive_preserves_completed_years(
    spark, forum, tmp_path
):
    rows = [
        row for name in "ab" for row in make_monthly_rows(name, (2017, 1), 48 * [1])
    ]
    tables = forum(forum_comments=rows, releases=[("a", 2018, 1, 1), ("b", 2020, 1, 1)])
    failing_body = F.when(F.col("year") == 2020, F.raise_error("unreadable")).cast(
        "string"
    )

    def extract(comments):
        extract_release_windows({"comments": comments}, tables.releases, str(tmp_path))

    with pytest.raises(Exception, match="unreadable"):
        extract(tables.comments.withColumn("body", failing_body))
    completed_files = set(tmp_path.glob("comments/year=201[78]/month=*/*.gz"))
    extract(tables.comments)
    all_files = set(tmp_path.glob("comments/year=*/month=*/*.gz"))
    assert completed_files < all_files and (len(completed_files), len(all_files)) == (
        24,
        48,
    )


@pytest.mark.parametrize(
    ("name", "last_step"),
    [
        ("release_study", "samples"),
        ("delivery_validation", "quarantine"),
        ("stratified_thread_sample", "comments"),
    ],
)
def test_interrupted_job_resumes_only_with_same_input(
    spark, sample, awkward, tmp_path, monkeypatch, name, last_step
):
    def fail_on_last_step(folder, staged, step):
        if step == last_step:
            raise InterruptedError
        original_publish(folder, staged, step)

    job = find_jobs()[name]
    original_publish = Folder.publish
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "publish", fail_on_last_step)
        job(spark, awkward.folder, str(tmp_path))
    completed_files = set(tmp_path.rglob("part-*"))
    assert_rows_equal(
        job(spark, awkward.folder, str(tmp_path)), job(spark, awkward.folder).collect()
    )
    assert completed_files < set(tmp_path.rglob("part-*"))
    with pytest.raises(ValueError, match="another request"):
        job(spark, sample.folder, str(tmp_path))


def test_genre_names_are_parsed_despite_duplicate_json_keys(forum):
    payload = '{"data":{"genres":[{"id":1,"id":2,"name":"A"},"{}",7,[],{"name":"x","name":"B"}]}}'
    assert title_catalog(
        forum(title_docs=[(1, payload)]).title_docs
    ).first().genres == ["A", "B"]


def test_refile_changes_only_partition_columns_and_overwrites_output(forum, tmp_path):
    refile(forum(forum_comments=[{"year": 1999, "month": 1}]).comments, str(tmp_path))
    rows = [
        {
            "id": "late",
            "created_utc": str(to_epoch_seconds(2021, 1) - 1),
            "year": 2021,
            "month": 3,
        },
        {
            "id": "untimed",
            "created_utc": "1600000000.0",
            "year": 2021,
            "month": 3,
            "body": "",
        },
        {"id": "lost", "year": 2021},
    ]
    comments = forum(forum_comments=rows + rows[:1]).comments
    output_df = refile(comments, str(tmp_path))
    assert_rows_equal(
        output_df.drop("year", "month"), comments.drop("year", "month").collect()
    )
    assert_rows_equal(
        output_df.select("id", "year", "month").distinct(),
        [("late", 2020, 12), ("untimed", 2021, 3), ("lost", -1, -1)],
    )


def test_validation_loads_or_quarantines_by_last_value_of_duplicate_keys(
    spark, forum, tmp_path
):
    # Synthetic lines covering type mismatches and malformed JSON.
    verdicts = {
        '{"id":"a","subreddit":"x","score":"1","score":2,"extra":{"k":1,"k":2}}': "ok",
        '{"id":"b","subreddit":"x","score":1,"score":"2","ups":3}': "mistyped",
        '{"id":"c","subreddit":"x","score":1.0,"ups":9223372036854775808}': "mistyped",
        '{"id":"d","subreddit":"x","id":4}': "unkeyed",
        '{"id":"e","subreddit":"x","score":NaN}': "malformed",
        '{"id":"f","subreddit":"x",}': "malformed",
        "\t": "blank",
    }
    tables = forum(
        comment_lines=[(n, 2020, 9, line) for n, line in enumerate(verdicts)]
    )
    report = delivery_validation(tables.deliveries, str(tmp_path))
    assert_rows_equal(report.select("line_id", "verdict"), enumerate(verdicts.values()))
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/comments/records").select(
            "id", "score", "ups", "year"
        ),
        [("a", 2, None, 2020), ("b", None, 3, 2020), ("c", None, None, 2020)],
    )
    quarantine = spark.read.parquet(f"{tmp_path}/comments/quarantine")
    assert_rows_equal(quarantine.select("line", "verdict"), list(verdicts.items())[3:6])
    drift = schema_drift_report(tables.deliveries).filter("field = 'score'")
    assert_rows_equal(
        drift.select("json_type", "n_lines"), [("number", 2), ("string", 1)]
    )


def test_upsert_submissions_is_idempotent(spark, awkward, tmp_path):
    table = merging.post_table(spark, str(tmp_path))
    report = merging.run_upsert_submissions(spark, awkward.folder, table.path)
    reported_posts = report.drop("action", "n_versions")
    assert table.read().schema == SUBMISSIONS
    assert_rows_equal(
        table.read().select(reported_posts.columns), reported_posts.collect()
    )

    stored_rows = table.read().collect()
    rerun_report = merging.run_upsert_submissions(spark, awkward.folder, table.path)
    assert_rows_equal(
        rerun_report.groupBy("action").count(), [("kept", len(stored_rows))]
    )
    assert_rows_equal(table.read(), stored_rows)


def test_upsert_writes_only_inserted_and_updated_posts(spark, forum, tmp_path):
    def make_posts(**crawl_times):
        rows = [
            {"id": post_id, "retrieved_on": time}
            for post_id, time in crawl_times.items()
        ]
        return forum(forum_submissions=rows).submissions

    table = merging.post_table(spark, str(tmp_path))
    merging.upsert_submissions(table, make_posts(old=5, same=5, new=5, absent=5))
    report = merging.upsert_submissions(
        table, make_posts(old=4, same=5, new=6, extra=None)
    )
    changed = {"new": "updated", "extra": "inserted"}
    unchanged = dict.fromkeys(["old", "same", "absent"], "kept")
    assert_rows_equal(report.select("id", "action"), (changed | unchanged).items())
    assert_rows_equal(
        table.written_in(1).select("id", "retrieved_on"), [("new", 6), ("extra", None)]
    )


def test_failed_fetch_does_not_overwrite_stored_release_date(spark, forum, tmp_path):
    def upsert(payload):
        tables = forum(
            releases=[("a", 2020, 1, 1)], titles=[("a", 1)], title_docs=[(1, payload)]
        )
        return (
            merging.run_upsert_releases(spark, tables.folder, str(tmp_path))
            .first()
            .action
        )

    rescheduled = json.dumps({"data": {"aired": {"from": "2020-04-02"}}})
    actions = [
        upsert(payload) for payload in (rescheduled, rescheduled, '{"status": 429}')
    ]
    assert actions == ["updated", "confirmed", "kept"]
    assert_rows_equal(
        merging.release_date_table(spark, str(tmp_path)).read(), [("a", 2020, 4, 2)]
    )


def test_monthly_counts_handle_interruption_rerun_and_overlapping_deliveries(
    spark, forum, tmp_path
):
    archive = [
        {"id": "a", "subreddit": "x", "year": 2020, "month": 9},
        {"id": "b", "subreddit": "y", "year": 2020, "month": 1},
    ]

    def refresh(counts, *ids):
        lines = delivery(*({"id": comment_id, "subreddit": "x"} for comment_id in ids))
        tables = forum(forum_comments=archive, comment_lines=lines)
        return counts.refresh(tables.comments, tables.comment_lines)

    class InterruptedMonthlyCounts(merging.MonthlyCounts):
        def _store(self, counts_df):
            raise InterruptedError

    monthly_counts = merging.MonthlyCounts(spark, str(tmp_path))
    unchanged_row = ("y", 2020, 1, 1, 0, 1)
    assert_rows_equal(
        refresh(monthly_counts, "b", "c", "c"), [("x", 2020, 9, 1, 1, 2), unchanged_row]
    )
    with pytest.raises(InterruptedError):
        refresh(InterruptedMonthlyCounts(spark, str(tmp_path)), "c", "d")
    assert_rows_equal(
        refresh(monthly_counts, "c", "d"), [("x", 2020, 9, 1, 2, 3), unchanged_row]
    )
    assert (
        monthly_counts.counts.written_in(2).filter(F.col("subreddit") == "y").isEmpty()
    )
