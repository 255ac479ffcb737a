"""Test the release study on a forum dataset small enough to verify by hand."""

import gzip
import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from releasewake.cli import main
from releasewake.functions.dates import parse_release_date
from releasewake.operators.comparison import baseline_comment_total
from releasewake.operators.releases import release_calendar, create_release_table
from releasewake.plans.study.comparison import comparison_series, release_comparison
from releasewake.plans.study.study import analyse
from tests.comparing import assert_rows_equal
from tests.forums import make_monthly_rows, write_lines

RELEASES = [
    ("alpha", 2020, 10, 3),
    ("alpha", 2020, 10, 3),
    ("beta", 2021, 1, 10),
    ("gamma", 2021, 4, 11),
    ("delta", 2020, 10, 1),
]
POSTS = [
    dict(zip(("id", "subreddit", "year", "month", "num_comments"), values))
    for values in [
        ("s01", "alpha", 2016, 3, 1),
        ("s02", "alpha", 2017, 3, 1),
        ("s03", "alpha", 2020, 9, 4),
        ("s04", "alpha", 2020, 9, None),
        ("s05", "alpha", 2020, 10, 10),
        ("s06", "alpha", 2020, 10, 20),
        ("s07", "alpha", 2020, 10, 0),
        ("s08", "beta", 2020, 9, 3),
        ("s09", "beta", 2020, 12, 5),
        ("s10", "beta", 2021, 1, 7),
        ("s11", "beta", 2021, 1, 8),
        ("s12", "gamma", 2020, 12, 1),
        ("s13", "gamma", 2021, 3, 2),
        ("s14", "gamma", 2021, 4, 9),
        ("s15", "delta", 2020, 9, 6),
        ("s16", "delta", 2020, 10, 2),
        ("s17", "Alpha", 2020, 10, 99),
        ("s18", None, 2020, 10, 1),
    ]
]
COMMENTS = [
    *make_monthly_rows("alpha", (2020, 4), [1, 0, 0, 0, 0, 2, 5, 0, 0, 0, 0, 3]),
    *make_monthly_rows("beta", (2020, 9), [2, 0, 0, 2, 4]),
    *make_monthly_rows("gamma", (2021, 3), [1, 2]),
    *make_monthly_rows("delta", (2020, 9), [3, 1]),
]
TITLES = [(name, title_id) for title_id, (name, *_) in enumerate(RELEASES[1:])] + [
    ("undated", 9)
]
TITLE_DOCS = [
    (
        title_id,
        json.dumps(
            {"data": {"aired": {"from": f"{year}-{month}-{day}T00:30:00+09:00"}}}
        ),
    )
    for title_id, (_, year, month, day) in enumerate(RELEASES[1:])
]


@pytest.fixture(scope="module")
def tables(forum):
    return forum(
        forum_submissions=POSTS,
        forum_comments=COMMENTS,
        releases=RELEASES,
        titles=TITLES,
        title_docs=TITLE_DOCS,
    )


@pytest.fixture(scope="module")
def study(spark, tables):
    return analyse(
        tables.submissions, tables.comments, create_release_table(spark, RELEASES)
    )


@pytest.fixture
def archive(tmp_path):
    """Write posts to one uncompressed file and comments to gzip files partitioned by year/month."""
    write_lines(tmp_path / "posts/all.json", [*map(json.dumps, POSTS), "not json"])
    for index, row in enumerate(COMMENTS):
        path = (
            tmp_path
            / f"replies/year={row['year']}/month={row['month']}/{index}.json.gz"
        )
        write_lines(path, [json.dumps({"subreddit": row["subreddit"]})])
    return ["--submissions", f"{tmp_path}/posts", "--comments", f"{tmp_path}/replies"]


def test_parse_release_date_ignores_timezone_and_nulls_invalid_dates(spark):
    valid = {"2021-01-01T00:30:00+09:00": (2021, 1, 1), "2021-4-9": (2021, 4, 9)}
    invalid = [
        None,
        "soon",
        "2021",
        "2021-13-40",
        "2021-02-29",
        "2021-04-09\n",
        "0000-01-01",
    ]
    df = spark.createDataFrame([(text,) for text in [*valid, *invalid]], "text string")
    parsed = dict(df.select("text", parse_release_date(F.col("text"))).collect())
    assert parsed == valid | dict.fromkeys(invalid, (None, None, None))


def test_calendar_handles_year_boundary_and_marks_late_releases(study):
    assert_rows_equal(
        study.calendar.select("subreddit", "previous_year", "previous_month"),
        [("alpha", 2020, 9), ("beta", 2020, 12), ("gamma", -1, -1), ("delta", 2020, 9)],
    )


def test_comparison_counts_posts_and_sums_comments(study):
    assert_rows_equal(
        study.comparison,
        [("alpha", 3, 1, 30, 4), ("beta", 2, 1, 15, 5), ("delta", 1, 1, 2, 6)],
    )
    assert_rows_equal(
        comparison_series(study.comparison.filter("subreddit = 'beta'"), measure="sum"),
        [("beta", "Before Release", 5), ("beta", "After Release", 15)],
    )


def test_later_cutoff_day_includes_later_releases(tables):
    comparison_df = release_comparison(
        tables.submissions, tables.releases, cutoff_day=11
    )
    assert ("gamma", 1, 1, 9, 2) in comparison_df.collect()


def test_pooled_baseline_counts_shared_month_once_per_release(tables, study):
    assert_rows_equal(
        study.totals,
        [
            ("alpha", 8, 4, 30),
            ("beta", 11, 5, 15),
            ("gamma", 1, None, 9),
            ("delta", 12, 6, 2),
        ],
    )
    baseline_df = baseline_comment_total(
        tables.submissions, release_calendar(tables.releases), "own"
    )
    assert dict(baseline_df.collect()) == {
        "alpha": 4,
        "beta": 5,
        "gamma": None,
        "delta": 6,
    }


def test_rank_tests_exclude_empty_months(study):
    samples = {row[:3]: row.counts for row in study.samples.collect()}
    assert samples["alpha", "submissions", "before"] == [1, 1, 2]
    assert samples["alpha", "comments", "after"] == [3, 5]
    results = {
        row[:2]: (row.u_statistic, row.p_value) for row in study.shift_tests.collect()
    }
    assert results["alpha", "submissions"] == pytest.approx((0, 0.172889), abs=1e-6)
    assert results["alpha", "comments"] == pytest.approx((0, 1 / 6))
    assert results["beta", "comments"] == pytest.approx((0, 0.239750), abs=1e-6)
    assert results["delta", "submissions"] == (0.5, 1)


def test_independence_under_both_baselines(study):
    report = {row.baseline: row[1:] for row in study.independence.collect()}
    assert report["pooled"] == pytest.approx((21.984867, 3, 0.0000657058, 4, 0))
    assert report["own"] == pytest.approx((14.130413, 2, 0.0008543185, 3, 1))


def test_month_with_null_comment_counts_is_compared_but_dropped_from_chi_square(tables):
    masked_counts = F.when(F.col("id") != "s15", F.col("num_comments"))
    posts_df = tables.submissions.withColumn("num_comments", masked_counts)
    study = analyse(posts_df, tables.comments, tables.releases)
    assert ("delta", 1, 0, 2, None) in study.comparison.collect()
    assert (
        dict(study.independence.select("baseline", "n_dropped").collect())["pooled"]
        == 1
    )


def test_cli_accepts_explicit_lists_and_reruns_only_identical_study(
    spark, archive, tmp_path
):
    main(
        [
            "extract",
            *archive,
            "--communities",
            "alpha",
            "beta",
            "--output",
            f"{tmp_path}/subset",
        ]
    )
    study_args = [
        "study",
        "--subset",
        f"{tmp_path}/subset",
        "--output",
        f"{tmp_path}/study",
    ]
    for _ in range(2):
        main([*study_args, "--releases", "alpha=2020-10-03"])
    summary = spark.read.parquet(f"{tmp_path}/study/summary").collect()
    assert_rows_equal(
        [row[:4] for row in summary], [("alpha", date(2020, 10, 3), 3, 1)]
    )
    with pytest.raises(ValueError, match="another request"):
        main([*study_args, "--releases", "alpha=2020-10-04"])
