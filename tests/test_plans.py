"""Test physical plans for column pruning, join strategy, shuffles and Python UDF placement."""

import re

import pytest
from pyspark.sql import functions as F

from releasewake.functions.text import terms
from releasewake.operators.activity import period_counts
from releasewake.operators.filters import filter_tracked
from releasewake.operators.releases import create_release_table
from releasewake.plans.archive.merging import post_table, upsert_submissions
from releasewake.plans.content.language import run_rising_terms
from releasewake.plans.effects.significance import run_comment_score_rank_test
from releasewake.plans.study.comparison import run_release_comparison
from releasewake.plans.study.shift import run_activity_shift_report
from releasewake.sources.schemas import COMMENTS, SUBMISSIONS
from tests.planning import find_scan_ancestors


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return explain


def test_comparison_scans_four_submission_columns_once(spark, sample, plan):
    scans = re.findall(
        r"forum_submissions.*?ReadSchema: (\S+)",
        plan(run_release_comparison(spark, sample.folder)),
        re.DOTALL,
    )
    assert scans == ["struct<num_comments:bigint,subreddit:string,year:int,month:int>"]


def test_small_community_list_is_broadcast(spark, sample, plan):
    for tracked_df in (
        sample.titles,
        create_release_table(spark, [("a", 2020, 10, 1)]),
    ):
        assert "BroadcastHashJoin LeftSemi" in plan(
            filter_tracked(sample.comments, tracked_df)
        )


def test_large_community_list_uses_salted_join(sample, plan, as_at_scale):
    text = plan(filter_tracked(sample.comments, sample.titles))
    assert (
        "SortMergeJoin LeftSemi" in text
        and "hashpartitioning(subreddit, _split" in text
    )


def test_python_udf_receives_one_row_per_rank_test(spark, sample, plan):
    tree = plan(run_activity_shift_report(spark, sample.folder)).partition("\n\n")[0]
    assert tree.count("EvalPython") == 1
    assert (
        "HashAggregate" in tree.partition("ArrowEvalPython")[2].partition("Window")[0]
    )


def test_top_terms_are_limited_before_shuffle(spark, sample, plan):
    assert "row_number(), 10, Partial" in plan(run_rising_terms(spark, sample.folder))


def test_scores_and_terms_are_aggregated_before_release_join(
    spark, sample, as_at_scale
):
    terms_df = period_counts(
        sample.comments, sample.releases, term=F.explode(terms(F.col("body")))
    )
    for df in (terms_df, run_comment_score_rank_test(spark, sample.folder)):
        paths = find_scan_ancestors(df, "forum_comments")
        assert paths and all(
            p.index("HashAggregate") < p.index("ShuffleExchange") for p in paths
        )


def test_small_upsert_shuffles_only_affected_rows(spark, sample, tmp_path, as_at_scale):
    table = post_table(spark, str(tmp_path))
    post_df = sample.submissions.dropna(subset=["id"]).limit(1)
    upsert_submissions(table, post_df, sample.submissions)
    upsert_submissions(table, post_df.withColumn("retrieved_on", F.lit(2**40)))
    for df in (table.read(), upsert_submissions(table, post_df)):
        paths = find_scan_ancestors(df, "snapshot")
        shuffled = [path for path in paths if "ShuffleExchange" in path]
        assert len(shuffled) == len(paths) - 1
        assert all(
            p.index("BroadcastHashJoin") < p.index("ShuffleExchange") for p in shuffled
        )
