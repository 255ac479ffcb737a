"""Test jobs on small inputs against hand-computed results, covering boundaries, ties and nulls."""

import json
from datetime import date
from math import log

import pytest

from releasewake.jobs import find_jobs
from tests.comparing import assert_rows_equal
from tests.forums import make_monthly_rows, to_epoch_seconds

JOBS = find_jobs()
NEW_YEAR_RELEASES = 2 * [("a", 2021, 1, 10)]
DECEMBER = {"year": 2020, "month": 12}
JANUARY = {"year": 2021, "month": 1}
LN2 = log(2)


@pytest.fixture(scope="module")
def run(spark, forum):
    """Return a function that runs a job on the given rows, using `NEW_YEAR_RELEASES` by default."""

    def run_job(
        job_name, posts=(), comments=(), releases=NEW_YEAR_RELEASES, **extra_tables
    ):
        archives = {"forum_submissions": posts, "forum_comments": comments}
        return JOBS[job_name](
            spark, forum(releases=releases, **archives, **extra_tables).folder
        )

    return run_job


def row(subreddit="a", partition=JANUARY, **fields):
    return {"subreddit": subreddit, **partition, **fields}


def make_timestamped_row(timestamp, subreddit="a", **fields):
    return {"subreddit": subreddit, "created_utc": str(timestamp), **fields}


def make_title_doc(title_id, start, end=None, genres=()):
    data = {
        "aired": {"from": start, "to": end},
        "genres": [{"name": name} for name in genres],
    }
    return title_id, json.dumps({"data": data})


@pytest.fixture(scope="module")
def step(spark, forum):
    """Return a function that runs a job on a shared dataset of posts identified by `num_comments`.

    Releases fall on January 10, January 1 and February 11, 2021.
    """
    tables = forum(
        releases=[*NEW_YEAR_RELEASES, ("b", 2021, 1, 1), ("late", 2021, 2, 11)],
        forum_submissions=[
            row("a", {"year": 2020, "month": 11}, num_comments=1),
            *2 * [row("a", DECEMBER, num_comments=2)],
            row("a", num_comments=3),
            row("a"),
            row("b", num_comments=4),
            row("late", DECEMBER, num_comments=5),
            row("late", num_comments=6),
            row("late", {"year": 2021, "month": 2}, num_comments=7),
            *(row(name, num_comments=8) for name in ("A", "a ", None)),
            row("a", {"year": 2021}, num_comments=9),
        ],
    )
    return lambda job_name: JOBS[job_name](spark, tables.folder)


@pytest.mark.parametrize(
    ("name", "counters"),
    [
        ("filter_before", [1, 2, 2, 5, 6]),
        ("filter_after", [3, None, 4, 7]),
        ("filter_community", [1, 2, 2, 3, None, 9]),
        ("filter_release_month", [3, None, 4, 6, 8, 8, 8]),
        ("join_release_month", [3, None, 4, 7]),
        ("join_previous_month", [2, 2]),
        ("release_window_posts", [2, 2, 3, None, 4, 7]),
    ],
)
def test_selects_expected_posts(step, name, counters):
    assert_rows_equal(
        step(name).select("num_comments"), [(count,) for count in counters]
    )


def test_pooled_baseline_weights_month_by_release_count(step):
    assert_rows_equal(
        step("join_pooled_baseline").select("subreddit", "num_comments", "weight"),
        [("a", 2, 2), ("a", 2, 2), ("late", 5, 2)],
    )


def test_counts_skip_null_num_comments_and_period_totals_require_both_months(step):
    assert_rows_equal(step("count_by_community"), [("a", 1), ("b", 1), ("late", 1)])
    assert_rows_equal(step("join_period_totals"), [("a", 1, 2)])
    assert_rows_equal(step("collect_communities"), [("a", 2), ("b", 1), ("late", 1)])


def test_placebo_shift_tests(run):
    comments = make_monthly_rows("a", (2019, 11), [1, 2, 3, 4]) + [
        row(),
        row(None),
        row("a", {}),
    ]
    posts = make_monthly_rows("a", (2019, 12), [2, 2])
    assert_rows_equal(
        run("placebo_shift_tests", comments=comments, posts=posts),
        [
            ("a", "comments", 2, 2, 0.0, 1 / 6, "exact"),
            ("a", "submissions", 1, 1, 0.5, 1.0, "asymptotic"),
        ],
    )


def test_seasonal_release_lift(run):
    comments = make_monthly_rows("a", (2020, 1), [1, *10 * [0], 1, 11])
    comments += make_monthly_rows(None, (2019, 12), [1])
    releases = [
        *NEW_YEAR_RELEASES,
        ("silent", 2021, 1, 31),
        ("early", 2020, 12, 1),
        ("late", 2021, 2, 1),
    ]
    assert_rows_equal(
        run("seasonal_release_lift", releases=releases, comments=comments),
        [("a", 0, 1, 1, 11, 3.0), ("silent", 0, 0, 0, 0, 1.0)],
    )


def test_release_boost_decay(run):
    series = {"a": [4, 10, 10, 7, 6], "lasting": 12 * [9], "flat": 12 * [2]}
    comments = [
        r
        for name in series
        for r in make_monthly_rows(name, (2020, 7), 6 * [2] + series[name])
    ]
    releases = [(name, 2021, 1, 1) for name in series]
    assert_rows_equal(
        run("release_boost_decay", releases=releases, comments=[*comments, {}]),
        [("a", 2.0, 10, 1, 3), ("lasting", 2.0, 9, 0, None), ("flat", 2.0, 2, 0, None)],
    )


def test_activity_change_points(run):
    series = {
        "a": 4 * [1] + 8 * [2],
        "flat": 12 * [1],
        "short": 11 * [1],
        None: 12 * [1],
    }
    comments = [
        r
        for name, counts in series.items()
        for r in make_monthly_rows(name, (2020, 7), counts)
    ]
    assert_rows_equal(
        run("activity_change_points", comments=comments),
        [("a", 12, date(2020, 11, 1), 32, -2), ("flat", 12, date(2020, 8, 1), 0, None)],
    )


def test_daily_activity_spikes(run):
    daily_counts = {
        ("a", 1): 70,
        ("a", 29): 10,
        ("a", 30): 10,
        ("b", 1): 9,
        ("b", 2): 10,
        (None, 1): 10,
    }
    comments = [
        make_timestamped_row(to_epoch_seconds(2021, 1, d), name)
        for (name, d), n in daily_counts.items()
        for _ in range(n)
    ]
    assert_rows_equal(
        run("daily_activity_spikes", comments=comments),
        [
            ("a", date(2021, 1, 1), 70, 0.0, -9),
            ("a", date(2021, 1, 30), 10, 10 / 28, 20),
            ("b", date(2021, 1, 2), 10, 9 / 28, None),
        ],
    )


def test_difference_in_differences_and_matched_controls(run):
    series = {
        "a": [15, 63],
        "above": [21, 21],
        "below": [9, 0],
        "titled": [15, 1],
        None: [15, 1],
    }
    tables = {
        "releases": [*NEW_YEAR_RELEASES, ("alone", 2019, 1, 1)],
        "titles": [("titled", 1)],
        "comments": make_monthly_rows("alone", (2018, 6), [5, 10])
        + [
            r
            for name, counts in series.items()
            for r in make_monthly_rows(name, (2020, 12), counts)
        ],
    }
    assert_rows_equal(
        run("difference_in_differences", **tables),
        [("a", LN2 / 3, 1, 0.0, LN2 / 3), ("alone", -log(11) / 6, 0, None, None)],
    )
    assert_rows_equal(
        run("matched_controls", **tables),
        [("a", 15, 63, "above", 21, 21), ("alone", 10, 0, None, None, None)],
    )


def test_event_study_curve(run):
    releases = [
        *NEW_YEAR_RELEASES,
        ("b", 2021, 1, 1),
        ("c", 2021, 1, 1),
        ("d", 2021, 2, 1),
    ]
    comments = [*3 * [row("a")], *3 * [row("b")], row(None, {"year": 2021, "month": 2})]
    curve_df = run("event_study_curve", releases=releases, comments=comments)
    assert (
        curve_df.filter(
            "n_communities = 0 and total_rows = 0 and median_rows is null"
        ).count()
        == 47
    )
    assert_rows_equal(
        curve_df.filter("n_communities > 0").drop("source"),
        [(-1, 1, 0, 0, 0.0, 0.0), (0, 4, 2, 6, 1.5, 1.5), (1, 3, 0, 0, 0.0, 0.0)],
    )


def test_daily_release_window(run):
    start = to_epoch_seconds(2020, 12, 11)
    end = to_epoch_seconds(2021, 2, 9)
    comments = [
        make_timestamped_row(ts, author="x")
        for ts in (start - 1, start, start, end, f"{start}.0")
    ]
    posts = [
        make_timestamped_row(start, author="x"),
        make_timestamped_row(end - 1, author="[deleted]"),
        make_timestamped_row(end - 1),
    ]
    daily_df = run("daily_release_window", comments=comments, posts=posts)
    assert daily_df.filter("running_rows = 3").count() == 59
    assert_rows_equal(
        daily_df.filter("n_posts + n_comments > 0"),
        [
            ("a", -30, date(2020, 12, 11), 1, 2, 1, 3),
            ("a", 29, date(2021, 2, 8), 2, 0, 0, 5),
        ],
    )


def test_airing_phase_activity(run):
    timestamps = [
        to_epoch_seconds(2021, 1, 8) - 1,
        to_epoch_seconds(2021, 1, 10),
        to_epoch_seconds(2021, 1, 12) - 1,
    ]
    phases_df = run(
        "airing_phase_activity",
        titles=[("a", 1), ("open", 2), ("backwards", 3)],
        title_docs=[
            *2 * [make_title_doc(1, "2021-1-10", "2021-01-11T23:00:00-09:00")],
            make_title_doc(2, "2021-01-10"),
            make_title_doc(3, "2021-01-10", "2021-01-09"),
        ],
        comments=[
            *(make_timestamped_row(ts, author="x") for ts in timestamps),
            make_timestamped_row(to_epoch_seconds(2021, 1, 12)),
        ],
    )
    assert_rows_equal(
        phases_df,
        [
            ("a", "before", date(2021, 1, 8), 2, 0, 0),
            ("a", "airing", date(2021, 1, 10), 2, 2, 1),
            ("a", "after", date(2021, 1, 12), 2, 1, 0),
        ],
    )


def test_activity_rollup(run):
    posts = [row(author="x", score=5), row(None, author="z", score=100)]
    comments = [
        row("a", DECEMBER, author="x", score=-2),
        row(author="X"),
        row(author="[deleted]"),
    ]
    assert_rows_equal(
        run("activity_rollup", posts=posts, comments=comments),
        [
            ("month", "a", 2020, 12, 0, 1, -2, 1),
            ("month", "a", 2021, 1, 1, 2, 5, 2),
            ("year", "a", 2020, None, 0, 1, -2, 1),
            ("year", "a", 2021, None, 1, 2, 5, 2),
            ("community", "a", None, None, 1, 3, 3, 2),
            ("all", None, None, None, 1, 3, 3, 2),
        ],
    )


def test_monthly_newcomers(run):
    series = {
        "stays": [2, 1, 1],
        "returns": [1, 0, 1],
        "joins": [0, 0, 1],
        None: [1, 1, 1, 1],
    }
    start_month = 2020, 12
    comments = [
        {**r, "author": a}
        for a in series
        for r in make_monthly_rows("a", start_month, series[a])
    ]
    assert_rows_equal(
        run("monthly_newcomers", comments=comments).drop("subreddit"),
        [(2020, 12, 2, 2, 0, 0, 2), (2021, 1, 1, 0, 1, 0, 2), (2021, 2, 3, 1, 1, 1, 3)],
    )


def test_release_cohort_retention(run):
    series = {
        "veteran": [1, 1],
        "once": [0, 2],
        "loyal": [0, 1, *11 * [0], 1, 1],
        None: [0, 1],
    }
    comments = [
        {**r, "author": a}
        for a in series
        for r in make_monthly_rows("a", (2020, 6), series[a])
    ]
    assert_rows_equal(
        run("release_cohort_retention", comments=comments),
        [
            (-6, 0, 2, 2, 1.0),
            *((-6, n, 2, 0, 0.0) for n in range(1, 12)),
            (-6, 12, 2, 1, 0.5),
        ],
    )


def test_newcomer_origins(run):
    start = to_epoch_seconds(2021, 1, 10)
    end = to_epoch_seconds(2021, 4, 10)
    events_by_author = {
        "torn": [(start - 9, "b"), (start - 1, "d"), (start - 1, "c"), (start, "a")],
        "fresh": [(start, None), (end - 1, "b"), (end - 1, "a")],
        "early": [(start - 1, "a"), (start, "a")],
        "late": [(end, "a")],
    }
    comments = [
        make_timestamped_row(*event, author=author)
        for author in events_by_author
        for event in events_by_author[author]
    ]
    assert_rows_equal(
        run("newcomer_origins", comments=comments),
        [("a", "c", 1, 0.5), ("a", "(none)", 1, 0.5)],
    )


def test_author_concentration(run):
    before = [
        row("a", DECEMBER, author=author) for author in [*"xxxy", None, "[deleted]"]
    ]
    after = [row(author=author) for author in "abcdefghijk"]
    assert_rows_equal(
        run("author_concentration", comments=before + after),
        [("a", "before", 4, 2, 0.25, 0.75), ("a", "after", 11, 11, 0.0, 2 / 11)],
    )


def test_archive_column_profile(run):
    bodies = [None, "", " ", "[removed]", "[deleted]", "[deleted] ", 11 * "😀"]
    profile_df = run(
        "archive_column_profile",
        comments=[*(row(body=b) for b in bodies), {"score": 1}],
    )
    assert_rows_equal(
        profile_df.filter("column_name in ('body', 'score')").drop("source"),
        [
            (2021, "body", 7, 1, 1, 2, 11),
            (2021, "score", 7, 7, 0, 0, None),
            (-1, "body", 1, 1, 0, 0, None),
            (-1, "score", 1, 0, 0, 0, None),
        ],
    )


def test_comment_count_reconciliation(run):
    declared_counts = [("p", 1), ("p", 2), ("q", None), ("r", 1), ("s", -1), (None, 1)]
    links = [
        ("1", "t3_p"),
        ("1", "t3_p"),
        ("2", "t3_p"),
        (None, "t3_r"),
        ("3", "r"),
        ("4", "t3_P"),
    ]
    assert_rows_equal(
        run(
            "comment_count_reconciliation",
            posts=[
                {"id": post_id, "num_comments": count}
                for post_id, count in declared_counts
            ],
            comments=[
                {"id": comment_id, "link_id": link_id} for comment_id, link_id in links
            ],
        ),
        [
            *(("p", 2, 2, "match"), ("q", None, 0, "undeclared"), ("r", 1, 0, "fewer")),
            *(("s", -1, 0, "more"), ("P", None, 1, "no_post")),
        ],
    )


def test_community_name_variants(run):
    variants_df = run(
        "community_name_variants",
        releases=[*NEW_YEAR_RELEASES, ("A", 2021, 1, 1), ("é", 2021, 1, 1)],
        posts=[row("a"), row(" a ")],
        comments=[row(name, {}) for name in ("a", " a ", " a ", "a\t", "É", None)],
    )
    assert_rows_equal(
        variants_df, [("a", " a ", 1, 2, 2), ("A", " a ", 1, 2, 0), ("A", "a", 1, 1, 0)]
    )


def test_activity_gaps(run):
    comments = make_monthly_rows("a", (2020, 9), [1, 2, 0, 0, 0, 1, 0, 1]) + [
        row("a", {"year": 2021})
    ]
    assert_rows_equal(
        run("activity_gaps", comments=comments, posts=[row()]),
        [
            ("a", "comments", date(2020, 11, 1), date(2021, 1, 1), 3, 2),
            ("a", "comments", date(2021, 3, 1), date(2021, 3, 1), 1, 0),
        ],
    )


def test_rising_terms(run):
    before = [row("a", DECEMBER, body=body) for body in ("ink", "ink ink", "", None)]
    after = [*4 * [row(body="Dub, cast: INK rare")], row(body="dub_cast")]
    after += 5 * [row("b", body="dub")]
    assert_rows_equal(
        run(
            "rising_terms",
            releases=[*NEW_YEAR_RELEASES, ("b", 2021, 1, 1)],
            comments=before + after,
        ),
        [
            ("a", 1, "cast", 0, 5, 4.0),
            ("a", 2, "dub", 0, 5, 4.0),
            ("a", 3, "ink", 2, 4, 10 / 9),
        ],
    )


def test_community_mentions(run):
    comment_data = [
        ("b", "r/a and /R/A!"),
        ("b", "(r/a)"),
        ("B", "ér/a"),
        ("b", "or/a r/a_"),
        ("A", "r/a"),
    ]
    comment_data += [(None, "r/a"), ("b", None)]
    comments = [row(name, DECEMBER, body=body) for name, body in comment_data]
    mentions_df = run("community_mentions", comments=comments)
    assert_rows_equal(mentions_df, [("a", -1, 3, 2)])


def test_release_lift_ranking_and_genre_lift(run):
    series = {"a": [1, 2], "b": [2, 4], "c": [1, 1], "new": [0, 1], None: [0, 8]}
    tables = {
        "releases": [(name, 2021, 1, 31) for name in series if name],
        "titles": [("a", 1), ("c", 1), ("new", 2), ("b", 3)],
        "title_docs": [
            make_title_doc(1, "2021-01-31", genres=["Drama", "Drama", None]),
            make_title_doc(2, "2021-1-1"),
            make_title_doc(3, "2021-02-30", genres=["Drama"]),
        ],
        "comments": [
            r for n in series for r in make_monthly_rows(n, (2020, 12), series[n])
        ],
    }
    assert_rows_equal(
        run("release_lift_ranking", **tables),
        [
            ("a", 1, 2, 2.0, 4.0, 0.5, 1),
            ("b", 2, 4, 2.0, 4.0, 0.5, 1),
            ("c", 1, 1, 1.0, 4.0, 0.25, 3),
            ("new", 0, 1, None, 4.0, None, None),
        ],
    )
    genre_lift_df = run("genre_lift", **tables)
    assert_rows_equal(
        genre_lift_df, [("Drama", 2, 1, 2, 3, 1.5), ("(none)", 1, 1, 0, 1, None)]
    )


def test_interrupted_trend_fit(run):
    comments = make_monthly_rows("a", (2020, 1), 12 * [1] + 12 * [7]) + [
        row("cut off"),
        row("a", {}),
    ]
    releases = [*NEW_YEAR_RELEASES, ("silent", 2021, 1, 1), ("cut off", 2021, 2, 1)]
    assert_rows_equal(
        run("interrupted_trend_fit", releases=releases, comments=comments),
        [("a", 96, LN2, 0.0, 2 * LN2, 0.0, 0.0)],
    )


def test_audience_overlap(run):
    extra_subreddits = [f"town{i}" for i in range(47)]
    subreddits_by_author = {"x": "aabcd", "y": "c", None: "ad"}
    subreddits_by_author |= {
        "roamer": [*"abc", *extra_subreddits],
        "bot": [*"abcd", *extra_subreddits],
    }
    comments = [
        row(name, author=author)
        for author in subreddits_by_author
        for name in subreddits_by_author[author]
    ]
    assert_rows_equal(
        run("audience_overlap", comments=comments),
        [
            *(("a", "b", 1, 2, 1.0), ("a", "c", 2, 2, 2 / 3)),
            *(("b", "a", 1, 2, 1.0), ("b", "c", 2, 2, 2 / 3)),
            *(("c", "a", 1, 2, 2 / 3), ("c", "b", 2, 2, 2 / 3)),
        ],
    )


def test_moderation_shift(run):
    comments = [
        *(row(id="1", body=body) for body in ("text", "[removed]", "[deleted]")),
        row(id="2", body="[removed] ", controversiality=1, distinguished="admin"),
        row(id="3", body="[removed]", controversiality=0),
        row(id="4"),
        row(body="[removed]", distinguished="moderator"),
    ]
    assert_rows_equal(
        run("moderation_shift", comments=comments),
        [
            ("a", "before", 0, None, None, None, None),
            ("a", "after", 4, 0.5, 0.25, 0.25, 0.0),
        ],
    )


def test_top_release_posts(run):
    snapshots = [
        ("z", 4, 9, "old"),
        ("z", 5, None, "unscored"),
        ("z", 5, 0, "new"),
        (None, 9, 0, ""),
    ]
    snapshots += [(post_id, 1, None, None) for post_id in "edcba"] + [
        ("y", None, 0, "")
    ]
    posts = [
        row(id=post_id, num_comments=n, score=score, title=t)
        for post_id, n, score, t in snapshots
    ]
    assert_rows_equal(
        run("top_release_posts", posts=posts).drop("subreddit"),
        [(1, "z", "new", 0, 5, 0.5)]
        + [
            (rank, post_id, None, None, 1, 0.1)
            for rank, post_id in enumerate("abcd", 2)
        ],
    )


def test_first_reply_latency(run):
    start = to_epoch_seconds(2021, 1)
    posts = [make_timestamped_row(start, id=post_id) for post_id in "pqrs"]
    posts += [make_timestamped_row(start - 1, id="s"), make_timestamped_row("", id="t")]
    latencies = [("p", -1), ("p", 0), ("p", 0), ("q", 90), ("q", 60), ("r", -5)]
    comments = [
        make_timestamped_row(start + latency, None, link_id=f"t3_{post_id}")
        for post_id, latency in latencies
    ]
    assert_rows_equal(
        run("first_reply_latency", posts=posts, comments=comments),
        [("a", "before", 1, 0, None, None), ("a", "after", 3, 2, 0, 60)],
    )
