"""Tests for similarity sketches, and for near-duplicate groups against an all-pairs reference."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from releasewake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicates,
    run_near_duplicates,
)
from releasewake.llm.similarity_sketch import (
    ShingleSets,
    overlap_matrix,
    overlaps,
    build_shingle_sets,
    compute_sketches,
)
from tests.comparing import assert_rows_equal
from tests.llm import brute_force
from tests.llm.texts import EDGE_CASE_TEXTS, make_prose, add_conflicting_columns


def words(prefix, count):
    return [f"{prefix}{i}" for i in range(count)]


def make_near_duplicate_texts():
    """Generate overlapping sliding windows, many near duplicates, and boilerplate-heavy texts."""
    rng, texts = random.Random(0), []
    for start in range(0, 120, 4):
        texts.append(words("chain", 200)[start : start + 40])
    for i in range(80):
        variant = words("crowd", 90)
        for position in rng.sample(range(90), rng.randrange(5)):
            variant[position] = f"typo{i % 9}"
        texts.append(variant)
        texts.append(
            words("licence", 60) + words(f"own{i // 2}_", rng.randrange(6, 30))
        )
    rng.shuffle(texts)
    return [" ".join(text) for text in texts]


@given(st.lists(st.text("aAbÉé \n", max_size=40), min_size=2, max_size=2))
@settings(deadline=None, max_examples=300)
def test_hashed_shingle_sets_preserve_size_and_overlap(texts):
    sets, (first, second) = build_shingle_sets(pa.array(texts), 5), map(
        brute_force.shingles, texts
    )
    assert sets.sizes.tolist() == [len(first), len(second)]
    assert overlaps(sets.packed()[:1], sets.packed()[1:]).to_pylist() == [
        len(first & second)
    ]
    assert (len(set(sets.digests())) == 1) == (first == second)


@pytest.mark.parametrize("union", [4, 40, 4_000])
def test_sketches_are_dense_and_unbiased_with_low_variance(union):
    n_pairs = 300
    n_bins = 64
    n_shared = 3 * union // 4
    elements = (
        np.random.default_rng(0)
        .integers(2**63, size=(n_pairs, union))
        .astype(np.uint64)
    )
    superset_sketches, subset_sketches = (
        compute_sketches(
            ShingleSets(elements[:, :size].ravel(), np.full(n_pairs, size)), n_bins
        )
        for size in (union, n_shared)
    )
    estimates = np.mean(superset_sketches == subset_sketches, axis=1)
    assert subset_sketches.max() < np.iinfo(np.uint64).max
    assert estimates.mean() == pytest.approx(0.75, abs=0.01)
    assert estimates.var() < 1.2 * 0.75 * 0.25 / n_bins


def test_overlap_matrix_matches_brute_force():
    texts = make_near_duplicate_texts() + [
        " ".join(words("long", 2_500 - 7 * i)) for i in range(20)
    ]
    sets = [*map(brute_force.shingles, texts)]
    actual = overlap_matrix(build_shingle_sets(pa.array(texts), 5))
    expected = np.array([[len(a & b) for a in sets] for b in sets])
    assert (
        np.array_equal(np.triu(actual, 1), np.triu(expected, 1))
        and (actual == actual.T).all()
    )


def test_groups_match_brute_force_on_sample_corpus(spark, corpus):
    docs = [row[:2] for row in corpus.documents.collect()]
    assert_rows_equal(
        run_near_duplicates(spark, corpus.folder), brute_force.near_duplicates(docs)
    )


def test_groups_match_brute_force_on_overlapping_edge_case_and_borderline_texts(
    corpus_of, as_at_scale
):
    long_text = make_prose(0, 150_000)
    borderline = [
        words("at", 7),
        words("AT", 8),
        words("under", 78),
        words("under", 103),
    ]
    texts = [
        *make_near_duplicate_texts(),
        *2 * EDGE_CASE_TEXTS,
        *map(" ".join, borderline),
        long_text,
        f"new {long_text}",
    ]
    docs = list(enumerate(texts, -20))
    actual = near_duplicates(corpus_of(documents=docs).documents)
    assert_rows_equal(actual, brute_force.near_duplicates(docs))


def test_groups_match_brute_force_when_all_sets_hash_to_one_bucket(
    corpus_of, monkeypatch
):
    def assign_single_bucket(sets, *_):
        return pa.array([[0] * bool(size) for size in sets.sizes], pa.list_(pa.int64()))

    monkeypatch.setattr(
        "releasewake.llm.near_duplicates.band_keys", assign_single_bucket
    )
    monkeypatch.setattr("releasewake.llm.near_duplicates._BLOCK_WEIGHT", 100_000)
    docs = list(enumerate(make_near_duplicate_texts()))
    actual = near_duplicates(corpus_of(documents=docs).documents)
    assert_rows_equal(actual, brute_force.near_duplicates(docs))


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(corpus_of):
    first, second, third = (make_prose(seed, 100) for seed in range(3))
    expected = [(2, first), (2, second), (None, third), (7, None), (8, None), (9, " ")]
    rows = [
        *expected,
        *expected,
        (None, first),
        (3, first.upper()),
        (4, f"{second} more"),
    ]
    docs = corpus_of(documents=rows).documents
    input_df = add_conflicting_columns(docs, "key", "row", "address", "size", "kept")
    deduplicated_df = drop_near_duplicates(input_df, SimilarityConfig(min_percent=90))
    assert deduplicated_df.columns == input_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text", "key"),
        [(*row, "clash") for row in expected],
    )


def test_handles_empty_input(corpus_of):
    assert drop_near_duplicates(corpus_of().documents).isEmpty()
