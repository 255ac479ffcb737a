"""Test revising a stored study with late data. All records and malformed lines are synthetic."""

import json

import pytest

from releasewake.cli import main
from releasewake.plans.study import revision
from releasewake.plans.study.revision import run_study_revision
from tests.comparing import assert_rows_equal

STORED_TABLES = {
    "titles": [("alpha", 1), ("quiet", 1), ("undated", 2)],
    "title_docs": [(1, json.dumps({"data": {"aired": {"from": "2020-10-03"}}}))],
    "forum_submissions": [
        dict(id="a", subreddit="alpha", year=2020, month=9, num_comments=2),
        dict(id="b", subreddit="alpha", year=2020, month=10, num_comments=3),
        dict(id="elsewhere", subreddit="untracked"),
    ],
}
FINAL_IDS = [("a",), ("b",), ("new",), ("new",), ("A",), ("a",)]


def record(record_id, subreddit="alpha"):
    return json.dumps({"id": record_id, "subreddit": subreddit, "num_comments": 10})


@pytest.fixture(scope="module")
def tables(forum):
    posts = [
        *map(record, ["new", "new", "A", "b", "elsewhere", None]),
        record("c", "Alpha"),
        "{",
    ]
    october_lines = [
        (line_number, 2020, 10, line) for line_number, line in enumerate(posts)
    ]
    return forum(
        **STORED_TABLES,
        submission_lines=[*october_lines, (99, 2020, 11, record("out_of_scope"))],
        comment_lines=[(0, 2020, 10, record("a"))],
    )


def test_revise_command_accepts_explicit_community_list(spark, tables, tmp_path):
    main(
        [
            "revise",
            "--data",
            tables.folder,
            "--communities",
            "Alpha=1",
            "--output",
            str(tmp_path),
        ]
    )
    report_df = spark.read.parquet(f"{tmp_path}/revision").filter(
        "measure = 'release_total'"
    )
    assert_rows_equal(report_df, [("Alpha", "release_total", None, 10.0, 1)])


def test_rejects_output_dir_with_unrelated_files(spark, tables):
    with pytest.raises(ValueError, match="something else"):
        run_study_revision(spark, tables.folder, tables.folder)
