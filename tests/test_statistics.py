"""Test the statistical operators against known values and brute-force results."""

from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from releasewake.operators.chi_square import chi_square_test, expected_frequencies
from releasewake.operators.rank_tests import (
    benjamini_hochberg,
    mann_whitney_u,
    wilcoxon_signed_rank,
)
from tests.comparing import assert_rows_equal

few_examples = settings(max_examples=4, deadline=None, derandomize=True, database=None)


def run_rank_tests(spark, samples, **options):
    rows = [
        (case_id, group_index == 0, value)
        for case_id, pair in enumerate(samples)
        for group_index, sample in enumerate(pair)
        for value in sample
    ]
    observations_df = spark.createDataFrame(
        rows, "test int, early boolean, value bigint"
    )
    results_df = mann_whitney_u(
        observations_df, ["test"], "value", F.col("early"), **options
    )
    return [
        (row.u_statistic, row.method, row.p_value)
        for row in sorted(results_df.collect())
    ]


def cells(spark, contingency_tables):
    rows = [
        (case_id, i, j, observed)
        for case_id, table in enumerate(contingency_tables)
        for i, row in enumerate(table)
        for j, observed in enumerate(row)
    ]
    return spark.createDataFrame(rows, "test int, i int, j int, observed bigint")


def compute_u_statistic(before, after):
    return sum((b > a) + (b == a) / 2 for b in before for a in after)


@pytest.mark.parametrize("short_samples", [False, True])
def test_mann_whitney_matches_known_values(spark, short_samples):
    cases = [
        ([1, 2, 3], [4, 5, 6], 0, "exact", 0.05),
        ([4, 5, 6], [1, 2, 3], 9, "exact", 1),
        ([1, 4, 6, None], [2, 5, 7, 9], 3, "exact", 0.2),
        ([1, 2, 2, 3], [2, 3, 4, 5], 2.5, "asymptotic", 0.0683291239),
        (range(1, 9), range(9, 18), 0, "exact", 0.0000411353),
        (range(1, 10), range(10, 19), 0, "asymptotic", 0.0002061474),
        ([5, 5], [5, 5, 5], 3, "asymptotic", 1),
        ([], [1, 2], None, None, None),
    ]
    actual = run_rank_tests(
        spark, [case[:2] for case in cases], short_samples=short_samples
    )
    assert actual == [pytest.approx(case[2:], abs=1e-9) for case in cases]


def test_mann_whitney_alternative_hypotheses(spark):
    samples = [([1, 4, 6], [2, 5, 7, 9]), ([1, 4], [2, 3])]
    greater, two_sided = (
        [
            p_value
            for _, _, p_value in run_rank_tests(spark, samples, alternative=alternative)
        ]
        for alternative in ("greater", "two-sided")
    )
    assert greater == pytest.approx([31 / 35, 4 / 6])
    assert two_sided == pytest.approx([0.4, 1.0])
    with pytest.raises(ValueError, match="alternative"):
        run_rank_tests(spark, samples, alternative="sideways")


def test_exact_method_avoids_int64_overflow(spark):
    [(u, method, p_value)] = run_rank_tests(spark, [(range(8), range(8, 2_000))])
    assert (u, method) == (0, "exact")
    assert p_value == pytest.approx(1 / 6_260_827_018_556_522_724_750, rel=1e-12, abs=0)


@few_examples
@given(
    st.lists(
        st.tuples(*2 * [st.lists(st.integers(-900, 900), min_size=1)]), min_size=10
    )
)
def test_u_statistic_matches_pairwise_count(spark, samples):
    assert [u for u, _, _ in run_rank_tests(spark, samples)] == [
        compute_u_statistic(*pair) for pair in samples
    ]


@few_examples
@given(st.lists(st.tuples(st.permutations(range(10)), st.integers(1, 9)), min_size=10))
def test_exact_p_value_matches_permutation_test(spark, splits):
    samples = [(permutation[:size], permutation[size:]) for permutation, size in splits]
    for (before, _), (u, _, p_value) in zip(
        samples, run_rank_tests(spark, samples), strict=True
    ):
        in_lower_tail = [
            compute_u_statistic(subset, set(range(10)) - set(subset)) <= u
            for subset in combinations(range(10), len(before))
        ]
        assert p_value == pytest.approx(sum(in_lower_tail) / len(in_lower_tail))


def test_chi_square_matches_known_values(spark):
    cases = [
        ([[10, 20, 30], [30, 20, 10]], 20, 2, 0.0000453999),
        ([[10, 20], [30, 40]], 0.4464285714, 1, 0.5040358665),
        ([[10, 10], [10, 11]], 0, 1, 1),
        ([[10, 20, 30], [20, 40, 60]], 0, 2, 1),
        ([[5], [9]], 0, 0, 1),
        ([[0, 5], [0, 7]], None, 1, None),
        ([[-1, 5], [4, 7]], None, 1, None),
        ([[4, None, None], [None, 4, None], [None, None, 4]], 24, 4, 0.0000798748),
    ]
    cells_df = cells(spark, [case[0] for case in cases])
    results = sorted(
        chi_square_test(cells_df, "i", "j", "observed", ["test"], range(3)).collect()
    )
    actual = [(row.statistic, row.dof, row.p_value) for row in results]
    assert actual == [pytest.approx(case[1:], abs=1e-9) for case in cases]


def test_expected_frequencies_sums_duplicate_cells_and_fills_missing_cells(spark):
    cells_df = cells(spark, [[[10, 15], [None, 70]], [[None, 5]]])
    assert_rows_equal(
        expected_frequencies(cells_df, "i", "j", "observed", row_labels=range(2)),
        [(0, 0, 10, 3.0), (0, 1, 0, 7.0), (1, 0, 20, 27.0), (1, 1, 70, 63.0)],
    )


def test_wilcoxon_signed_rank_matches_known_values(spark):
    diffs_df = spark.createDataFrame(
        [(d,) for d in (15, -7, 5, 20, 0, -9, 17, -12, 5, -10)], "d int"
    )
    result = wilcoxon_signed_rank(diffs_df, [], F.col("d")).first()
    assert tuple(result) == pytest.approx((5, 4, 1, 27, 0.5335823, 0.2968153))


def test_adjusted_p_values_are_monotonic_and_equal_for_ties(spark):
    p_values = [0.0, 0.01, 0.03, 0.03, 0.035, 0.9, None]
    df = spark.createDataFrame(
        [("a", p) for p in p_values], "family string, p_value double"
    )
    assert_rows_equal(
        benjamini_hochberg(df, ["family"]).drop("family"),
        [(0.0, 0.0), (0.01, 0.03), (0.03, 0.042), (0.035, 0.042), (0.9, 0.9)],
    )
