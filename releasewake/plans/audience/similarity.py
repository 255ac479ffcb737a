"""Set similarity join on community audiences, including bots.

A bot active in every community gives all pairs a small overlap, which makes both a self-join on
author and MinHash banding quadratic. Prefix filtering (Chaudhuri, Ganti and Kaushik, 2006) avoids
this: each community's most frequent authors (those in the most communities) form a suffix that is
excluded from the join and is too short to reach the similarity threshold by itself. Every similar
pair still matches on a prefix author, and suffix authors are counted afterwards for the few
candidate pairs that can reach the threshold. There are no false negatives.

The smaller community of a pair must share a larger fraction of its authors, so that side of the
join uses a longer suffix (Xiao et al., 2008): up to a third of its authors at the default
threshold.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from releasewake.operators.joins import lookup, splits_needed
from releasewake.operators.ordering import sum_before, tie_band
from releasewake.plans.audience.overlap import memberships
from releasewake.sources.scratch import materialize
from releasewake.sources.tables import TableReader

MIN_AUDIENCE = 10
MIN_SIMILARITY = 0.2

# Authors in at most this many communities are cheap to join on and always stay in the prefix.
_MAX_ORDINARY_REACH = 25
_PAIR_COLUMNS = ["subreddit_a", "subreddit_b", "authors_a", "authors_b"]
_FLOAT_TOLERANCE = 1e-6


def find_similar_audiences(
    comments: DataFrame,
    threshold: float = MIN_SIMILARITY,
    min_audience: int = MIN_AUDIENCE,
) -> DataFrame:
    """Return all pairs of audiences with a Jaccard similarity of at least ``threshold``.

    Audiences with fewer than ``min_audience`` authors are excluded.
    """
    members = rank_members(comments, min_audience)
    required_overlap = _min_overlap(F.col("authors_a"), F.col("authors_b"), threshold)
    candidates = materialize(
        find_prefix_matches(members, threshold, min_audience)
        .groupBy(*_PAIR_COLUMNS, "aside")
        .agg(F.count("*").alias("n_shared"))
        .filter(
            F.col("n_shared") + F.coalesce("aside.n_authors", F.lit(0))
            >= required_overlap
        )
    )
    n_shared = F.sum("n_shared")
    return (
        candidates.drop("aside")
        .unionByName(_find_suffix_matches(candidates, members))
        .groupBy(_PAIR_COLUMNS)
        .agg(
            (n_shared / (F.col("authors_a") + F.col("authors_b") - n_shared)).alias(
                "similarity"
            )
        )
        .filter(F.col("similarity") >= threshold)
    )


def rank_members(comments: DataFrame, min_audience: int) -> DataFrame:
    """Return the memberships of multi-community authors, with audience size and author ``reach``.

    ``reach`` is the author's number of communities. Frequent authors also get ``n_wider``, their
    zero-based rank within the community under a global ordering of authors by descending reach.
    """
    members = materialize(memberships(comments))
    sizes = members.groupBy("subreddit").agg(F.count("*").alias("authors"))
    author_reach = members.groupBy("author").agg(F.count("*").alias("reach"))
    with_sizes = lookup(
        members, sizes.filter(F.col("authors") >= min_audience), "subreddit"
    )
    shared_authors = author_reach.filter(F.col("reach") > 1)
    enriched = materialize(
        lookup(with_sizes, shared_authors, "author", skewed_like=members)
    )
    is_frequent = F.col("reach") > _MAX_ORDINARY_REACH
    sort_key = _author_sort_key()
    ranked = sum_before(
        enriched.filter(is_frequent),
        ["subreddit"],
        [sort_key],
        F.lit(1),
        "n_wider",
        sort_key["band"],
    )
    return materialize(
        ranked.unionByName(enriched.filter(~is_frequent), allowMissingColumns=True)
    )


def find_prefix_matches(
    members: DataFrame, threshold: float, min_audience: int
) -> DataFrame:
    """Return one row per shared prefix author for each community pair that passes the size filter.

    A pair's remaining shared authors are all in the suffix of one of its two communities.
    ``aside`` holds that ``subreddit`` and its suffix length, ``n_authors``. The join key is salted
    to spread a frequent author's matches across many tasks.
    """
    size = F.col("authors")
    n_salts = splits_needed(members.sparkSession, F.pow("reach", 2))

    def build_join_side(name: str, min_other_size: Column, salt: Column) -> DataFrame:
        in_suffix = F.col("n_wider") + 1 < _min_overlap(size, min_other_size, threshold)
        suffix = F.struct(
            F.max(_author_sort_key()).alias("last"),
            F.count("*").alias("n_authors"),
            "subreddit",
        )
        suffixes = (
            members.filter(in_suffix).groupBy("subreddit").agg(suffix.alias("aside"))
        )
        prefix_members = lookup(
            members.filter(~in_suffix.eqNullSafe(True)), suffixes, "subreddit", "left"
        )
        community = F.struct(size, "subreddit", "aside")
        return prefix_members.select(
            "author", salt.alias("block"), community.alias(name)
        )

    smaller_side = build_join_side(
        "smaller", size, F.pmod(F.hash("subreddit"), n_salts)
    )
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    larger_side = build_join_side(
        "larger", F.greatest(size * threshold, F.lit(min_audience)), all_salts
    )
    smaller = F.col("smaller")
    larger = F.col("larger")
    in_order = smaller["subreddit"] < larger["subreddit"]
    a = F.when(in_order, smaller).otherwise(larger)
    b = F.when(in_order, larger).otherwise(smaller)
    return (
        smaller_side.join(larger_side, ["author", "block"])
        .filter(smaller.dropFields("aside") < larger.dropFields("aside"))
        .filter(
            smaller["authors"]
            >= _min_overlap(smaller["authors"], larger["authors"], threshold)
        )
        .select(
            *(side[field] for field in ("subreddit", "authors") for side in (a, b)),
            F.greatest(smaller["aside"], larger["aside"]),
        )
        .toDF(*_PAIR_COLUMNS, "aside")
    )


def _min_overlap(size_a: Column, size_b: Column, threshold: float) -> Column:
    """Return the overlap needed to reach ``threshold``, minus a floating-point tolerance."""
    return (size_a + size_b) * (threshold / (1 + threshold)) - _FLOAT_TOLERANCE


def _author_sort_key() -> Column:
    return F.struct(tie_band(-F.col("reach"), "author").alias("band"), "author")


def _find_suffix_matches(candidates: DataFrame, members: DataFrame) -> DataFrame:
    """Return one row per candidate pair and shared author that prefix filtering excluded."""
    suffix_subreddit = F.col("aside.subreddit")
    a = F.col("subreddit_a")
    b = F.col("subreddit_b")
    other_subreddit = F.when(suffix_subreddit == a, b).otherwise(a)
    frequent_members = members.filter(F.col("reach") > _MAX_ORDINARY_REACH)
    subreddit_columns = suffix_subreddit.alias("subreddit"), other_subreddit.alias(
        "other"
    )
    probes = lookup(
        candidates.select(*_PAIR_COLUMNS, *subreddit_columns, "aside.n_authors"),
        frequent_members.select("subreddit", "author", "n_wider"),
        "subreddit",
    ).filter(F.col("n_wider") < F.col("n_authors"))
    other_members = frequent_members.select(F.col("subreddit").alias("other"), "author")
    matches = probes.join(other_members, ["other", "author"], "left_semi")
    return matches.select(*_PAIR_COLUMNS, F.lit(1).alias("n_shared"))


def run_approx_similar_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of communities with similar sets of commenters."""
    return find_similar_audiences(TableReader(spark, data_dir).comments)
