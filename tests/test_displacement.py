"""Tests for audience displacement: whether established authors comment less elsewhere after a release.

Expected values are computed by hand from synthetic comments.
"""

import pytest

from releasewake.operators.releases import create_release_table
from releasewake.plans.audience.displacement import (
    audience_displacement,
    established_author_changes,
)
from tests.comparing import assert_rows_equal
from tests.configuring import settings
from tests.test_skew import FIXED_PARTITIONS_CONF, get_max_partition_fraction

# The release is in July 2020, so the before window is January-June and the after window July-December.
COMMENTS_BY_AUTHOR = {
    "mover": [
        ("home", 2019, 12),
        ("other", 2020, 1),
        ("third", 2020, 6),
        ("home", 2020, 7),
    ],
    "Mover": [
        ("home", 2019, 1),
        ("home", 2020, 6),
        ("home", 2020, 12),
        ("home", 2020, 12),
    ],
    "steady": [
        ("home", 2018, 5),
        ("home", 2020, 1),
        ("home", 2020, 7),
        ("home", 2021, 1),
    ],
    "absent": [("home", 2019, 12), ("Home", 2020, 6), ("other", 2020, 7)],
    "too_new": [("home", 2020, 1), ("other", 2019, 1), ("home", 2020, 8)],
    "gone": [
        ("home", 2019, 12),
        ("home", 2021, 1),
        (None, 2020, 7),
        ("home", 2020, None),
    ],
    "[deleted]": [("home", 2019, 1), ("home", 2020, 8)],
    None: [("home", 2019, 1), ("home", 2020, 8)],
}


@pytest.fixture(scope="module")
def tables(forum):
    comments = [
        dict(author=author, subreddit=subreddit, year=year, month=month)
        for author, rows in COMMENTS_BY_AUTHOR.items()
        for subreddit, year, month in rows
    ]
    releases = [("home", 2020, 7, 31), ("home", 2020, 7, 31), ("silent", 2020, 7, 1)]
    return forum(forum_comments=comments, releases=releases)


def test_established_author_changes_at_window_boundaries(tables):
    assert_rows_equal(
        established_author_changes(tables.comments, tables.releases).drop("subreddit"),
        [("mover", 1, -2), ("Mover", 1, 0), ("steady", 0, 0), ("absent", 0, 0)],
    )


def test_share_denominator_is_all_established_authors_in_community(tables):
    assert_rows_equal(
        audience_displacement(tables.comments, tables.releases),
        [
            ("home", "up", "down", 1, 0.25),
            ("home", "up", "same", 1, 0.25),
            ("home", "same", "same", 2, 0.5),
        ],
    )


def test_hot_author_key_does_not_skew_partitions(spark, as_at_scale):
    comments = spark.range(3_000).selectExpr(
        "string(id div 3) subreddit",
        "if(id % 3 = 0, 'bot', string(id)) author",
        "explode(array(2019, 2020)) year",
        "7 month",
    )
    releases = create_release_table(spark, [(str(i), 2020, 7, 1) for i in range(1_000)])
    with settings(spark, FIXED_PARTITIONS_CONF):
        changes = established_author_changes(comments, releases)
        assert get_max_partition_fraction(changes) < 0.1
        counts = changes.groupBy("home_change", "away_change").count()
        assert_rows_equal(counts, [(1, 999, 1_000), (1, 0, 2_000)])
