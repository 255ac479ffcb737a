"""Tests for sketches, sampling, resampling and effect estimates against exact or brute-force values."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from releasewake.plans.audience.similarity import (
    find_prefix_matches,
    rank_members,
    find_similar_audiences,
)
from releasewake.plans.audience.sketches import (
    approx_active_authors,
    approx_heavy_authors,
)
from releasewake.plans.content.reception import approx_score_quantiles
from releasewake.plans.effects.regression import panel_release_effect
from releasewake.plans.effects.resampling import (
    bootstrap_shift_interval,
    permutation_shift_test,
)
from releasewake.plans.effects.synthetic_control import run_synthetic_control_effect
from releasewake.sql_statements import load_statement
from tests.comparing import assert_matches_sql, assert_rows_equal, select
from tests.forums import make_monthly_rows


def test_approx_active_authors_is_exact_at_low_cardinality(awkward):
    sql = """
        WITH known AS (
            SELECT *, year * 12 + month AS i FROM forum_comments WHERE author <> '[deleted]'),
        months AS (
            SELECT subreddit, year, month, i, count(*) n, count(DISTINCT author) authors
            FROM known GROUP BY ALL)
        SELECT subreddit, m.year, m.month, n, authors, count(DISTINCT author)
        FROM months m JOIN known k USING (subreddit) WHERE m.i - k.i BETWEEN 0 AND 11 GROUP BY ALL
    """
    assert_rows_equal(
        approx_active_authors(awkward.comments), select(awkward.folder, sql)
    )


def test_approx_active_authors_is_accurate_at_high_cardinality_and_ignores_duplicates(
    spark,
):
    df = spark.range(120_000).selectExpr(
        "'x' subreddit",
        "2020 year",
        "case when id < 10000 then 1 when id < 40000 then 2 else 3 end month",
        "string(id % 100000) author",
    )
    estimates = sorted(approx_active_authors(df.coalesce(1)).collect())
    assert [row[4:] for row in estimates] == [
        pytest.approx(expected, rel=0.05)
        for expected in [(10_000, 10_000), (30_000, 40_000), (80_000, 100_000)]
    ]
    with_duplicates = sorted(
        approx_active_authors(df.union(df).repartition(7)).collect()
    )
    assert [row[4:] for row in with_duplicates] == [row[4:] for row in estimates]


@pytest.mark.parametrize("n_added", [0, 600_000])
def test_approx_heavy_authors_is_within_error_bounds(spark, awkward, n_added):
    author_expr = (
        "if(id % 3 = 0, concat('regular', int(sqrt(id % 99991))), string(id)) author"
    )
    extra_comments = spark.range(n_added).selectExpr("2020 year", author_expr)
    comments = awkward.comments.select("year", "author").union(extra_comments)
    pdf = comments.where("author <> '[deleted]'").dropna().toArrow().to_pandas()
    exact_counts = pdf.value_counts().to_dict()
    totals = pdf["year"].value_counts().to_dict()
    actual = {row[:2]: row for row in approx_heavy_authors(comments).collect()}
    assert {
        key for key, count in exact_counts.items() if count >= 0.002 * totals[key[0]]
    } <= set(actual)
    for key, row in actual.items():
        assert row.year_comments == totals[row.year]
        assert (
            exact_counts[key]
            >= 0.001 * row.year_comments
            >= abs(row.n_comments - exact_counts[key])
        )


@pytest.mark.parametrize("name", ["awkward", "sample"])
def test_approx_score_quantiles_has_bounded_rank_error(request, name):
    tables = request.getfixturevalue(name)
    groups = {
        (subreddit, source, period): np.array(scores)
        for source in tables.archives
        for subreddit, period, scores in select(
            tables.folder,
            f"""SELECT subreddit, period, list(score) FROM ({load_statement(f"{source}_by_period")})
                WHERE score IS NOT NULL GROUP BY ALL""",
        )
    }
    actual = approx_score_quantiles(
        tables.submissions, tables.comments, tables.releases
    ).collect()
    assert {row[:3]: row.n_rows for row in actual} == {
        key: len(groups[key]) for key in groups
    }
    for row in actual:
        scores = groups[row[:3]]
        for q, estimate in zip((0.5, 0.9, 0.99), row[4:]):
            assert estimate in scores
            assert np.mean(scores < estimate) <= q + 0.005
            assert np.mean(scores <= estimate) >= q - 0.005


def test_audience_similarity_counts_bots_skipped_in_candidate_generation(forum):
    rng = np.random.default_rng(0)
    comments = [
        {"subreddit": f"town{community}", "author": str(author)}
        for community in range(120)
        for author in [
            *(f"bot{bot}" for bot in range(5) if rng.random() < 0.9 - 0.15 * bot),
            *rng.choice(300, rng.integers(5, 16)),
        ]
    ]
    tables = forum(forum_comments=comments)
    sql = load_statement("approx_similar_audiences")
    assert len(select(tables.folder, sql)) > 50
    assert_matches_sql(find_similar_audiences(tables.comments), tables.folder, sql)


def test_prefix_matches_scale_linearly_despite_shared_bots(forum):
    def count_prefix_matches(n_communities):
        comments = [
            {"subreddit": f"town{community}", "author": f"{group}-{i}"}
            for community in range(n_communities)
            for group, size in [
                ("bot", 7),
                (f"pair{community // 2}", 3),
                (f"own{community}", 20),
            ]
            for i in range(size)
        ]
        tables = forum(forum_comments=comments)
        expected_pairs = [
            sorted([f"town{i}", f"town{i + 1}"]) for i in range(0, n_communities, 2)
        ]
        assert_rows_equal(
            find_similar_audiences(tables.comments),
            [(*pair, 30, 30, 0.2) for pair in expected_pairs],
        )
        return find_prefix_matches(rank_members(tables.comments, 10), 0.2, 10).count()

    assert count_prefix_matches(400) == 2 * count_prefix_matches(200) == 600


def test_permutation_p_values_approximate_exact_test(awkward):
    def compute_exact_p_value(before, after):
        subset_counts = np.zeros((len(after) + 1, sum(before + after) + 1))
        subset_counts[0, 0] = 1
        for count in before + after:
            subset_counts[1:, count:] = (
                subset_counts[1:, count:] + subset_counts[:-1, :-count]
            )
        return subset_counts[-1, sum(after) :].sum() / subset_counts[-1].sum()

    samples = {
        row[:3]: row[3]
        for row in select(awkward.folder, load_statement("monthly_samples"))
    }
    series = {
        name: (samples[name, "comments", "before"], samples[name, "comments", "after"])
        for name, _, _ in samples
    }
    actual = permutation_shift_test(awkward.comments, awkward.releases).collect()
    assert {row.subreddit for row in actual} == {
        name for name in series if all(series[name])
    }
    for name, *stats, p_value in actual:
        before, after = series[name]
        assert stats == pytest.approx(
            [len(before), len(after), np.mean(after) - np.mean(before)]
        )
        assert p_value == pytest.approx(compute_exact_p_value(before, after), abs=0.05)
    assert_rows_equal(
        permutation_shift_test(awkward.comments.repartition(5), awkward.releases),
        actual,
    )


@pytest.mark.parametrize("name", ["awkward", "sample"])
def test_bootstrap_intervals_match_post_level_resampling(request, name):
    tables = request.getfixturevalue(name)
    rng = np.random.default_rng(0)
    samples = select(
        tables.folder,
        f"""SELECT subreddit, list_sort(list(num_comments) FILTER (period = 'before')) AS early,
                   list_sort(list(num_comments) FILTER (period = 'after')) AS late
            FROM ({load_statement("submissions_by_period")}) WHERE num_comments IS NOT NULL
            GROUP BY ALL HAVING len(early) >= 5 AND len(late) >= 5 ORDER BY subreddit""",
    )
    actual = sorted(
        bootstrap_shift_interval(tables.submissions, tables.releases).collect()
    )
    for (subreddit, before, after), row in zip(samples, actual, strict=True):
        shift = np.mean(after) - np.mean(before)
        assert row[:4] == pytest.approx((subreddit, len(before), len(after), shift))
        before_means, after_means = (
            rng.choice(x, (20_000, len(x))).mean(axis=1) for x in (before, after)
        )
        bounds = np.quantile(
            after_means - before_means, [0.005, 0.06, 0.94, 0.995]
        ) + 2 * [-1e-9, 1e-9]
        assert bounds[0] <= row.shift_low <= bounds[1]
        assert bounds[2] <= row.shift_high <= bounds[3]
    assert_rows_equal(
        bootstrap_shift_interval(tables.submissions.repartition(5), tables.releases),
        actual,
    )


def test_panel_effect_matches_dummy_variable_regression(awkward):
    observations = pd.DataFrame(
        select(
            awkward.folder,
            f"""SELECT source, subreddit, month_index,
                       if(month_index >= release_index, 1, 0), ln(count(*))
                FROM ({load_statement("archive_rows")})
                LEFT JOIN ({load_statement("release_months")}) USING (subreddit)
                WHERE subreddit IS NOT NULL AND month_index IS NOT NULL GROUP BY ALL""",
        ),
        columns=["source", "subreddit", "month", "treated", "y"],
    )
    expected = []
    for source, panel in observations.groupby("source"):
        indicators = pd.get_dummies(panel[["subreddit", "month"]].astype(str))
        design = np.column_stack([panel["treated"], indicators])
        coefs = np.linalg.lstsq(design, panel["y"], rcond=None)[0]
        rmse = float(np.sqrt(np.mean((panel["y"] - design @ coefs) ** 2)))
        expected.append(
            (source, len(panel), int(panel["treated"].sum()), float(coefs[0]), rmse)
        )
    actual = panel_release_effect(
        awkward.submissions, awkward.comments, awkward.releases
    )
    assert_rows_equal(actual, expected)


def test_panel_effect_is_null_when_all_communities_are_treated_simultaneously(forum):
    def make_rows(**counts):
        return [
            row
            for name in counts
            for row in make_monthly_rows(name, (2020, 1), counts[name])
        ]

    tables = forum(
        forum_comments=make_rows(a=[1, 4], b=[1, 1]),
        forum_submissions=make_rows(a=[1, 6], c=[2, 4]),
        releases=[("a", 2020, 2, 1), ("b", 2020, 2, 20)],
    )
    assert_rows_equal(
        panel_release_effect(tables.submissions, tables.comments, tables.releases),
        [
            ("comments", 4, 2, None, math.log(4) / 4),
            ("submissions", 4, 1, math.log(3), 0.0),
        ],
    )


def test_synthetic_control_recovers_threefold_effect_despite_common_shock(spark, forum):
    rng = np.random.default_rng(0)
    baselines = [np.array(6 * [10, 30] + 3 * [20, 60]), np.array(9 * [30, 10])]

    def make_rows(name, counts):
        return make_monthly_rows(
            name, (2019, 1), counts + rng.integers(-1, 2, len(counts))
        )

    comments = make_rows("hit", baselines[0] * (12 * [1] + 6 * [3])) + make_rows(
        "flop", baselines[0]
    )
    comments += [
        row
        for i in range(12)
        for row in make_rows(f"donor{i % 2}_{i}", baselines[i % 2])
    ]
    tables = forum(
        forum_comments=comments
        + make_rows("announced", baselines[0])
        + make_rows(None, baselines[0])
        + [{}],
        releases=[(name, 2020, 1, 5) for name in ("hit", "hit", "flop", "silent")],
        titles=[("announced", 1)],
    )
    flop, hit, silent = sorted(
        run_synthetic_control_effect(spark, tables.folder).collect()
    )
    assert hit.effect == pytest.approx(np.log(3), abs=0.08)
    assert flop.effect == pytest.approx(0, abs=0.08)
    assert hit.placebo_p == pytest.approx(1 / 13) and flop.placebo_p > hit.placebo_p
    assert (hit.n_donors, hit.skipped) == (12, None)
    assert (silent.effect, silent.skipped) == (None, "too_quiet")


def test_synthetic_control_uses_ideal_donor_regardless_of_scale(spark, forum):
    rng = np.random.default_rng(0)
    treated = rng.integers(3, 12, 18)
    random_donors = rng.integers(6, 9, (40, 18))

    def fit(donors):
        series = {"own": treated} | {
            f"donor{i}": counts for i, counts in enumerate(donors)
        }
        comments = [
            row
            for name in series
            for row in make_monthly_rows(name, (2019, 1), series[name])
        ]
        tables = forum(forum_comments=comments, releases=[("own", 2020, 1, 1)])
        return run_synthetic_control_effect(spark, tables.folder).first()

    def compute_gaps(target, donors):
        log_series = np.log1p([target, *donors])
        log_series -= log_series[:, :12].mean(axis=1, keepdims=True)
        centered_target, *centered_donors = (log_series - log_series[1:].mean(axis=0))[
            :, :12
        ]
        ridge = np.median(np.linalg.svd(centered_donors)[1] ** 2) + 0.01
        hessian = np.inner(centered_donors, centered_donors) + ridge * np.eye(
            len(donors)
        )
        weights = 1 / len(donors) + np.linalg.solve(
            hessian, centered_donors @ centered_target
        )
        assert weights.sum() == pytest.approx(1)
        return log_series[0] - weights @ log_series[1:]

    def compute_mspe_ratio(gap):
        return np.mean(gap[12:] ** 2) / np.mean(gap[:12] ** 2)

    donors = np.array([*random_donors, 60 * (treated + 1) - 1])
    best_fit = fit(donors)
    assert (
        best_fit.n_donors == 41
        and best_fit.post_rmse < 0.6 * fit(random_donors).post_rmse
    )
    assert np.subtract(best_fit.actual, best_fit.synthetic) == pytest.approx(
        compute_gaps(treated, donors)
    )
    placebos = [
        compute_gaps(donors[i], np.delete(donors, i, axis=0)) for i in range(41)
    ]
    n_extreme = sum(
        compute_mspe_ratio(gap) >= compute_mspe_ratio(compute_gaps(treated, donors))
        for gap in placebos
    )
    assert best_fit.placebo_p == (n_extreme + 1) / 42
    assert fit([]).skipped == "no_donors"


def test_synthetic_control_returns_effect_or_skip_reason_per_tracked_community(
    spark, awkward, as_at_scale
):
    fits = run_synthetic_control_effect(spark, awkward.folder)
    rows = fits.withColumn(
        "gaps", F.zip_with("actual", "synthetic", lambda a, b: a - b)
    ).collect()
    assert_rows_equal(
        [row[:1] for row in rows], {row[:1] for row in awkward.releases.collect()}
    )
    assert all((row.effect is None) != (row.skipped is None) for row in rows)
    fitted = [row for row in rows if not row.skipped]
    assert fitted
    for row in fitted:
        assert row.effect == pytest.approx(np.mean(row.gaps[12:]))
        assert np.mean(row.gaps[:12]) == pytest.approx(0, abs=1e-9)
