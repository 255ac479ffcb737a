"""Topic modelling of posts and comments, comparing topic mixtures before and after a release."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from releasewake.concurrency import spread
from releasewake.functions.dates import is_before_release
from releasewake.functions.text import COMMENT_PREFIX, POST_PREFIX, has_content, terms
from releasewake.operators.filters import with_period
from releasewake.operators.joins import lookup
from releasewake.operators.ordering import top_per_group
from releasewake.operators.releases import release_months
from releasewake.operators.topic_model import TopicModel, hash_term, fit_topics
from releasewake.sources.scratch import Checkpoint, materialize
from releasewake.sources.tables import TableReader

N_TOPICS = 8
N_LABEL_TERMS = 8

_MIN_TERM_TEXTS = 3
# Longer threads are split into documents of about this many texts.
_TEXTS_PER_DOCUMENT = 50

_THREAD_KEYS = ["subreddit", "period", "thread"]


def discussion_topics(
    submissions: DataFrame,
    comments: DataFrame,
    releases: DataFrame,
    n_topics: int = N_TOPICS,
    seed: int = 0,
) -> DataFrame:
    """Fit one topic model on the full text of all posts and comments in tracked communities.

    Most comments are too short for topic inference, so texts are pooled by thread and share its
    topic mixture (Mehrotra et al., 2013). Texts crawled more than once are deduplicated. A document
    with no in-vocabulary terms gets a uniform mixture.

    Returns:
        One row per tracked community and ``topic``, with the topic's ``top_terms``, the text count
        and mean topic share for each period, and the ``share_change``. The share is null for a
        period with no texts.
    """
    has_multiple_communities = F.min("subreddit") != F.max("subreddit")
    texts = Checkpoint(
        _tokenize_texts(submissions, comments, releases),
        is_mixed=has_multiple_communities,
    )
    vocabulary = materialize(
        _build_vocabulary(texts.rows, 2 if texts.totals["is_mixed"] else 1)
    )
    documents = texts.advance(_build_documents(texts.rows, vocabulary)).rows
    model = fit_topics(documents, n_topics, seed=seed)

    def weighted_sum(condition: Column, value: Column | int = 1) -> Column:
        return F.sum(F.when(condition, F.col("n_texts") * value).otherwise(0))

    placeholders = release_months(releases).select(
        "subreddit", F.lit(n_topics * [0.0]).alias("mixture")
    )
    before = is_before_release()
    after = ~is_before_release()
    share = F.col("share")
    return (
        documents.select(
            "subreddit", "period", "n_texts", model.mixture("words").alias("mixture")
        )
        .unionByName(placeholders, allowMissingColumns=True)
        .select("*", F.posexplode_outer("mixture").alias("topic", "share"))
        .groupBy("subreddit", "topic")
        .agg(
            F.get(_topic_labels(vocabulary, model), F.col("topic")).alias("top_terms"),
            weighted_sum(before).alias("n_before"),
            weighted_sum(after).alias("n_after"),
            F.try_divide(weighted_sum(before, share), weighted_sum(before)).alias(
                "share_before"
            ),
            F.try_divide(weighted_sum(after, share), weighted_sum(after)).alias(
                "share_after"
            ),
        )
        .withColumn("share_change", F.col("share_after") - F.col("share_before"))
    )


def _tokenize_texts(
    submissions: DataFrame, comments: DataFrame, releases: DataFrame
) -> DataFrame:
    """Return the ``terms``, period and thread of each post and comment in a tracked community."""

    def extract_texts(
        df: DataFrame, prefix: str, link_id: Column, *columns: str
    ) -> DataFrame:
        prefixed_id = F.concat(F.lit(prefix), "id").alias("name")
        thread = F.coalesce(link_id, prefixed_id).alias("thread")
        text = F.concat_ws(
            " ", *(F.when(has_content(F.col(c)), F.col(c)) for c in columns)
        )
        return df.select(
            "subreddit", "year", "month", prefixed_id, thread, text.alias("text")
        )

    post_texts = extract_texts(
        submissions, POST_PREFIX, F.lit(None), "title", "selftext"
    )
    comment_texts = extract_texts(comments, COMMENT_PREFIX, F.col("link_id"), "body")
    return (
        with_period(
            post_texts.union(comment_texts).dropna().filter(F.col("text") != ""),
            releases,
        )
        .groupBy("subreddit", "period", "name")
        .agg(F.min("thread").alias("thread"), terms(F.max("text")).alias("terms"))
    )


def _build_vocabulary(texts: DataFrame, min_communities: int) -> DataFrame:
    """Count ``n_texts`` per ``term``, excluding stop words and rare or community-specific terms."""
    return (
        texts.select("subreddit", F.explode(F.array_distinct("terms")).alias("term"))
        .filter(~F.col("term").isin(StopWordsRemover.loadDefaultStopWords("english")))
        .groupBy("term")
        .agg(
            F.count("*").alias("n_texts"),
            F.count_distinct("subreddit").alias("n_communities"),
        )
        .filter(
            (F.col("n_texts") >= _MIN_TERM_TEXTS)
            & (F.col("n_communities") >= min_communities)
        )
    )


def _build_documents(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Build a bag of ``words`` and count ``n_texts`` for each thread or chunk of a long thread."""
    doc_keys = [*_THREAD_KEYS, "part"]
    n_parts = F.ceil(F.count("*") / _TEXTS_PER_DOCUMENT).alias("n_parts")
    long_threads = materialize(
        texts.groupBy(_THREAD_KEYS).agg(n_parts).filter(F.col("n_parts") > 1)
    )
    part = F.zeroifnull(F.pmod(F.hash("name"), F.col("n_parts")))
    chunked = lookup(texts, long_threads, _THREAD_KEYS, "left").withColumn("part", part)
    term_counts = (
        chunked.select(*doc_keys, F.explode("terms").alias("term"))
        .groupBy(*doc_keys, "term")
        .count()
    )
    term_entry = F.struct(hash_term("term").alias("feature"), "count")
    bag_of_words = (
        lookup(
            term_counts,
            vocabulary.select("term"),
            "term",
            "left_semi",
            count_keys=False,
        )
        .transform(spread, *doc_keys)
        .groupBy(doc_keys)
        .agg(F.sort_array(F.collect_list(term_entry)).alias("words"))
    )
    doc_sizes = (
        spread(chunked.select(doc_keys), *doc_keys)
        .groupBy(doc_keys)
        .agg(F.count("*").alias("n_texts"))
    )
    return doc_sizes.join(bag_of_words, doc_keys, "left").select(
        "subreddit", "period", "n_texts", "words"
    )


def _topic_labels(vocabulary: DataFrame, model: TopicModel) -> Column:
    """Return each topic's top terms, ranked by text count weighted by topic share."""
    shares = F.posexplode_outer(model.topic_shares(hash_term("term"))).alias(
        "topic", "share"
    )
    order_by = [(F.col("n_texts") * F.col("share")).desc(), "term"]
    top_terms = top_per_group(
        vocabulary.select("*", shares), ["topic"], order_by, N_LABEL_TERMS
    )
    labels = [[] for _ in range(model.n_topics)]
    for topic, _, term in sorted(
        top_terms.select("topic", "position", "term").collect()
    ):
        labels[topic].append(term)
    return F.lit(labels).cast("array<array<string>>")


def run_discussion_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each community's mixture of eight topics before and after its release."""
    tables = TableReader(spark, data_dir)
    return discussion_topics(tables.submissions, tables.comments, tables.releases)
