"""Tests for the fitted models: held-out accuracy, data leakage and coverage of edge-case rows."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from releasewake.plans.models.classifier import release_language_classifier
from releasewake.plans.models.clusters import release_response_clusters
from releasewake.plans.models.engagement import post_engagement_model
from releasewake.plans.models.forecast import activity_forecast
from releasewake.plans.models.recommendations import community_recommendations
from releasewake.plans.models.topics import discussion_topics
from releasewake.sql_statements import load_statement
from tests.comparing import assert_rows_equal, select
from tests.forums import make_monthly_rows

POSTS_SQL = """SELECT id, min(year) >= 2022, ln(1 + max(num_comments)) FROM forum_submissions
           WHERE id IS NOT NULL AND year IS NOT NULL AND num_comments >= 0 GROUP BY id"""


def comment_months(tables):
    return Counter(
        {
            row[:2]: row[2]
            for row in select(tables.folder, load_statement("comment_months"))
        }
    )


def get_communities_by_author(tables, condition):
    sql = f"""SELECT author, list(subreddit) FROM forum_comments
              WHERE subreddit IS NOT NULL AND author <> '[deleted]' AND {condition} GROUP BY ALL"""
    return {author: set(names) for author, names in select(tables.folder, sql)}


def collect_recommendations(comments):
    recommendations = defaultdict(list)
    for author, rank, subreddit in sorted(
        community_recommendations(comments).collect()
    ):
        recommendations[author].append(subreddit)
        assert rank == len(recommendations[author])
    return recommendations


def test_forecast_beats_last_value_baseline(sample):
    counts = comment_months(sample)
    forecast = activity_forecast(sample.comments).toPandas()
    last_train_month = max(index for _, index in counts) - 6
    baseline = [counts[name, last_train_month] for name in forecast["subreddit"]]
    error, naive_error = (
        np.mean((np.log1p(predicted) - np.log1p(forecast["actual"])) ** 2)
        for predicted in (forecast["predicted"], baseline)
    )
    assert error < 0.9 * naive_error


def test_forecast_is_robust_to_spike_in_last_training_month(forum):
    rng = np.random.default_rng(0)
    levels = {f"town{i}": int(rng.integers(3, 12)) for i in range(30)}
    series = {name: rng.poisson(level, 48) for name, level in levels.items()}
    series["town0"][-7] *= 10
    comments = [
        row
        for name in series
        for row in make_monthly_rows(name, (2018, 1), series[name])
    ]
    edge_cases = [{}, {"subreddit": "town0", "year": 2030}, {"year": 2030, "month": 1}]
    forecast = activity_forecast(
        forum(forum_comments=comments + edge_cases).comments
    ).collect()
    assert len(forecast) == 30 * 6
    assert all(0.5 < row.predicted / levels[row.subreddit] < 2 for row in forecast)


def test_forecast_covers_established_communities_and_ignores_test_months(awkward):
    counts = comment_months(awkward)
    forecast = activity_forecast(awkward.comments).collect()
    test_start = max(index for _, index in counts) - 5
    n_train_months = Counter(name for name, index in counts if index < test_start)
    assert_rows_equal(
        [row[:4] for row in forecast],
        [
            (name, index // 12, index % 12 + 1, counts[name, index])
            for name in n_train_months
            for index in range(test_start, test_start + 6)
            if n_train_months[name] >= 12
        ],
    )
    assert all(0 <= row.predicted < np.inf for row in forecast)
    perturbed_df = awkward.comments.union(
        awkward.comments.where(f"year * 12 + month > {test_start}")
    )
    assert_rows_equal(
        activity_forecast(perturbed_df).drop("actual"),
        [row[:3] + row[4:] for row in forecast],
    )


def test_engagement_model_beats_training_mean_baseline(sample):
    train_mean = np.mean(
        [
            actual
            for _, is_test, actual in select(sample.folder, POSTS_SQL)
            if not is_test
        ]
    )
    scored = post_engagement_model(sample.submissions, sample.releases).toPandas()
    error, naive_error = (
        np.mean((scored["actual"] - x) ** 2) for x in (scored["predicted"], train_mean)
    )
    assert error < 0.97 * naive_error


def test_engagement_model_learns_synthetic_flair_effect(forum):
    comments_by_flair = {"Megathread": 50, "megathread ": 50, "Meme": 1, None: 6}
    posts = [
        {
            "id": f"{year}{flair}{i}",
            "year": year,
            "link_flair_text": flair,
            "num_comments": count,
        }
        for flair, count in comments_by_flair.items()
        for year in (2021, 2022)
        for i in range(100)
    ]
    tables = forum(
        forum_submissions=posts + posts[::7] + [{}, {"id": "x", "num_comments": -1}]
    )
    scored = post_engagement_model(tables.submissions, tables.releases).collect()
    assert len(scored) == 400
    assert all(row.predicted == pytest.approx(row.actual, abs=0.15) for row in scored)


def test_engagement_model_scores_all_test_posts_without_target_leakage(awkward):
    scored = post_engagement_model(awkward.submissions, awkward.releases).collect()
    expected = [
        (post_id, actual)
        for post_id, is_test, actual in select(awkward.folder, POSTS_SQL)
        if is_test
    ]
    assert_rows_equal([row[:2] for row in scored], expected)
    assert np.isfinite([row.predicted for row in scored]).all()

    factor = F.when(F.col("id").isin([row.id for row in scored]), 7).otherwise(1)
    perturbed_df = awkward.submissions.withColumns(
        {
            name: F.col(name) * factor
            for name in ("num_comments", "score", "ups", "gilded")
        }
    )
    rescored = post_engagement_model(perturbed_df, awkward.releases)
    assert_rows_equal(
        rescored.drop("actual"), [(row.id, row.predicted) for row in scored]
    )


def test_posts_differing_only_by_id_get_same_prediction(sample):
    post = sample.submissions.where("year = 2022 and num_comments > 0").limit(1)
    duplicates = post.withColumn(
        "id", F.explode(F.lit([f"twin {i}" for i in range(20)]))
    )
    scored = post_engagement_model(
        sample.submissions.union(duplicates), sample.releases
    )
    predictions = [row.predicted for row in scored.where("id like 'twin %'").collect()]
    assert predictions == 20 * predictions[:1] != []


def test_classifier_separates_periods_in_held_out_communities(sample):
    scored = release_language_classifier(sample.comments, sample.releases).toPandas()
    ranks = scored["p_after"].rank()[scored["period"] == "after"]
    roc_auc = (ranks.mean() - (len(ranks) + 1) / 2) / (len(scored) - len(ranks))
    assert roc_auc > 0.7


def test_classifier_detects_predictive_token_at_end_of_long_texts(forum):
    suffixes = {2019: "Chapter", 2021: "EPISODE!"}
    comments = [
        {
            "subreddit": name,
            "id": str(i),
            "year": year,
            "month": 1,
            "body": 2_000 * "so " + suffix,
        }
        for name in "abcdefgh"
        for year, suffix in suffixes.items()
        for i in range(5)
    ]
    edge_cases = [
        {},
        {**comments[0], "id": "no words", "body": "😀"},
        {**comments[0], "id": None},
    ]
    tables = forum(
        forum_comments=comments + edge_cases,
        releases=[(n, 2020, 1, 1) for n in "abcdefgh"],
    )
    scored = release_language_classifier(tables.comments, tables.releases)
    assert_rows_equal(
        scored.groupBy("period", F.signum(F.col("p_after") - 0.5)).count(),
        [("before", -1.0, 40), ("before", 0.0, 1), ("after", 1.0, 40)],
    )


def test_classifier_scores_every_comment_without_training_on_its_community(awkward):
    scored = release_language_classifier(awkward.comments, awkward.releases).collect()
    sql = f"""SELECT DISTINCT subreddit, id, period FROM ({load_statement("comments_by_period")})
              WHERE id IS NOT NULL AND body NOT IN ('', '[deleted]', '[removed]')"""
    assert_rows_equal([row[:3] for row in scored], select(awkward.folder, sql))
    assert all(0 <= row.p_after <= 1 for row in scored)

    extra_comments = awkward.comments.where("subreddit = 'alpha'").withColumns(
        {
            "id": F.concat(F.lit("added"), "id"),
            "year": F.lit(2030),
            "body": F.lit("chapter"),
        }
    )
    rescored = release_language_classifier(
        awkward.comments.union(extra_comments), awkward.releases
    )
    assert_rows_equal(
        rescored.where("subreddit = 'alpha' and id not like 'added%'"),
        [row for row in scored if row.subreddit == "alpha"],
    )


@pytest.mark.parametrize("name", ["awkward", "sample"])
def test_communities_are_assigned_to_nearest_centroid(request, name):
    tables = request.getfixturevalue(name)
    counts = comment_months(tables)
    windows = {
        subreddit: [counts[subreddit, index + offset] for offset in range(-6, 6)]
        for subreddit, _, index, _ in select(
            tables.folder, load_statement("release_months")
        )
    }
    rows = release_response_clusters(tables.comments, tables.releases).collect()
    assert_rows_equal(
        [row[:3] for row in rows],
        [
            (key, sum(w), [n / sum(w) for n in w])
            for key, w in windows.items()
            if sum(w) >= 20
        ],
    )
    profiles, clusters, distances = (
        np.array([row[i] for row in rows]) for i in (2, 3, 4)
    )
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    assert distances == pytest.approx(
        np.linalg.norm(profiles[:, None] - centroids, axis=2).min(axis=1)
    )
    assert np.sum(distances**2) <= 0.85 * np.sum(
        (profiles - profiles.mean(axis=0)) ** 2
    )


@pytest.mark.parametrize("n_shapes", [1, 4])
def test_identical_profiles_are_assigned_to_same_cluster(forum, n_shapes):
    shapes = [[20, 0], [0, 20], [200, 1], [200, 2]][:n_shapes]
    names = {(i, scale): f"{i}x{scale}" for i in range(n_shapes) for scale in (1, 3)}
    tables = forum(
        forum_comments=[
            row
            for (i, scale), name in names.items()
            for row in scale * make_monthly_rows(name, (2020, 1), shapes[i])
        ],
        releases=[(name, 2020, 2, 1) for name in names.values()],
    )
    rows = release_response_clusters(tables.comments, tables.releases).collect()
    assert len({row.cluster for row in rows}) == n_shapes
    assert [row.distance for row in rows] == pytest.approx(2 * n_shapes * [0])


def test_recommendations_beat_popularity_baseline(sample):
    history = get_communities_by_author(sample, "year < 2022")
    held_out = get_communities_by_author(sample, "year >= 2022")
    author_counts = Counter(name for names in history.values() for name in names)
    ranking = sorted(author_counts, key=lambda name: (-author_counts[name], name))
    baseline = {
        author: [x for x in ranking if x not in history[author]][:5]
        for author in history
    }

    def count_hits(recommendations):
        return sum(
            bool(held_out.get(author, set()) & set(recommendations[author]))
            for author in recommendations
        )

    assert count_hits(collect_recommendations(sample.comments)) > count_hits(baseline)


def test_recommendations_rank_related_niche_above_popular_communities(forum):
    history = {f"visitor{i}": [f"square{i % 7}"] for i in range(70)}
    history |= {
        author: ["comic", "cartoon", "cartoon", None]
        for author in ("fan1", "fan2", "[deleted]")
    }
    history |= {"reader": ["comic"], None: ["comic", "void"]}
    rows = [
        {"author": a, "subreddit": name, "year": 2021}
        for a in history
        for name in history[a]
    ]
    recommendations = collect_recommendations(forum(forum_comments=rows).comments)
    assert [name.rstrip("0123456") for name in recommendations["reader"]] == [
        "cartoon",
        *4 * ["square"],
    ]
    assert "[deleted]" not in recommendations


def test_author_with_sixty_communities_is_included_in_training(forum):
    history = {f"visitor{i}": [f"square{i % 7}"] for i in range(70)}
    history |= {
        "fan": ["comic", "cartoon"],
        "roamer": ["comic", "cartoon"],
        "reader": ["comic"],
    }
    rows = [
        {"author": a, "subreddit": name, "year": 2021}
        for a in history
        for name in history[a]
    ]
    rows += [
        {"author": "roamer", "subreddit": f"town{i}", "year": 2020} for i in range(58)
    ]
    comments = forum(forum_comments=rows).comments
    assert collect_recommendations(comments)["reader"][0] == "cartoon"
    assert (
        "cartoon"
        not in collect_recommendations(comments.where("author <> 'roamer'"))["reader"]
    )


def test_recommendations_fill_top_k_with_unseen_communities_without_leakage(
    awkward, as_at_scale
):
    history = get_communities_by_author(awkward, "year < 2022")
    all_communities = set().union(*history.values())
    history |= {
        "everywhere": all_communities,
        "nearly": all_communities - {"alpha", "town_7"},
    }
    rows = [(name, a, 2020, 1) for a in ("everywhere", "nearly") for name in history[a]]
    extra_comments = awkward.spark.createDataFrame(
        rows, ["subreddit", "author", "year", "month"]
    )
    comments = awkward.comments.select(extra_comments.columns).union(extra_comments)

    recommendations = collect_recommendations(comments)
    assert set(recommendations) == set(history) - {"everywhere"}
    for author, names in recommendations.items():
        candidates = all_communities - history[author]
        assert len(candidates & set(names)) == len(names) == min(5, len(candidates))
    assert (
        collect_recommendations(comments.where("year < 2022").repartition(3))
        == recommendations
    )


def test_topic_model_recovers_synthetic_topic_shift(forum):
    rng = random.Random(0)
    reading_terms = [
        "chapter",
        "panel",
        "volume",
        "ink",
        "page",
        "scan",
        "cover",
        "print",
    ]
    viewing_terms = [
        "episode",
        "season",
        "studio",
        "voice",
        "dub",
        "opening",
        "stream",
        "trailer",
    ]
    topics = {
        ("turns", 2019): reading_terms,
        ("turns", 2021): viewing_terms,
        ("new", 2021): viewing_terms,
    }
    topics |= {("stays", 2019): reading_terms, ("stays", 2021): reading_terms}
    comments = [
        {
            "subreddit": name,
            "year": year,
            "month": 1,
            "id": f"{year}-{i}",
            "body": " the ".join([name, *rng.choices(words, k=8)]).title(),
        }
        for (name, year), words in topics.items()
        for i in range(40)
    ]
    edge_cases = [
        {**comments[0], "id": str(text), "body": text}
        for text in (None, "", "[removed]", "😀")
    ]
    post = {**comments[0], "title": "Chapter", "selftext": 3_000 * "the " + "panel"}
    tables = forum(
        forum_comments=comments + comments[:20] + edge_cases + [{}],
        forum_submissions=[post],
        releases=[(name, 2020, 1, 1) for name in ("turns", "stays", "new", "silent")],
    )
    rows = discussion_topics(
        tables.submissions, tables.comments, tables.releases, 2
    ).collect()
    assert {frozenset(row.top_terms) for row in rows} == {
        frozenset(reading_terms),
        frozenset(viewing_terms),
    }
    viewing_topic = {row.subreddit: row for row in rows if "episode" in row.top_terms}
    assert (viewing_topic["turns"].n_before, viewing_topic["turns"].n_after) == (42, 40)
    assert viewing_topic["turns"].share_change > 0.8
    assert viewing_topic["stays"].share_change == pytest.approx(0, abs=0.05)
    assert (
        viewing_topic["new"].share_before is None
        and viewing_topic["new"].share_after > 0.9
    )
    assert viewing_topic["silent"][3:] == (0, 0, None, None, None)


def test_topic_model_counts_all_documents_per_tracked_community(awkward):
    sql = f"""SELECT subreddit, count(id) FROM (SELECT DISTINCT subreddit FROM releases) LEFT JOIN (
                SELECT subreddit, period, 't1' || id AS id FROM ({load_statement("comments_by_period")})
                WHERE body NOT IN ('', '[deleted]', '[removed]')
                UNION
                SELECT subreddit, period, 't3' || id FROM ({load_statement("submissions_by_period")})
                WHERE title NOT IN ('', '[deleted]', '[removed]')
                   OR selftext NOT IN ('', '[deleted]', '[removed]')
              ) USING (subreddit) GROUP BY subreddit"""
    topic_shares = discussion_topics(
        awkward.submissions, awkward.comments, awkward.releases, 2
    )
    doc_counts = topic_shares.selectExpr("subreddit", "n_before + n_after")
    assert_rows_equal(doc_counts, 2 * select(awkward.folder, sql))
