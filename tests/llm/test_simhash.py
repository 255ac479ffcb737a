"""Tests for SimHash fingerprints and Hamming distance search against brute-force references."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from releasewake.llm.simhash import (
    find_similar_pairs,
    hamming_similarity,
    simhash,
    with_nearest_neighbours,
)
from tests.comparing import assert_rows_equal
from tests.llm.brute_force import WORD_PATTERN
from tests.llm.texts import (
    make_edge_case_documents,
    make_prose,
    add_conflicting_columns,
)

SPARK_HASH_SEED = 42


def to_signed_int64(bits):
    return (bits + 2**63) % 2**64 - 2**63


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def compute_reference_simhash(text):
    words = WORD_PATTERN.findall((text or "").lower())
    terms = [" ".join(words[i : i + 2]).encode() for i in range(max(len(words) - 1, 1))]
    hashes = np.array(
        [xxhash.xxh64_intdigest(term, SPARK_HASH_SEED) for term in terms], np.uint64
    )
    weights = np.array([min(-(-len(term) // 4), 4) for term in terms])
    votes = [weights @ np.where(hashes >> bit & 1, 1, -1) for bit in range(64)]
    return to_signed_int64(sum(1 << bit for bit in range(64) if votes[bit] > 0))


def test_fingerprints_match_reference_simhash(corpus_of):
    rows = make_edge_case_documents() + [
        (100 + n, "saturating " * n) for n in (63, 64, 65, 127, 1_000)
    ]
    actual = corpus_of(documents=rows).documents.select("doc_id", simhash("text"))
    assert_rows_equal(
        actual, [(doc_id, compute_reference_simhash(text)) for doc_id, text in rows]
    )


def test_similarity_decreases_with_edit_size(spark):
    texts = [(make_prose(n, 600), make_prose(n + 100, 600)) for n in range(30)]
    edit_sizes = 0, 40, 1_200, 9_999
    rows = [
        (size, original, other[:size] + original[size:])
        for original, other in texts
        for size in edit_sizes
    ]
    edits_df = spark.createDataFrame(rows, "cut int, own string, edited string")
    similarity_df = edits_df.select(
        "cut", hamming_similarity(simhash("own"), simhash("edited")).alias("alike")
    )
    means = [
        mean for _, mean in sorted(similarity_df.groupBy("cut").avg("alike").collect())
    ]
    assert means == pytest.approx([1, 0.95, 0.74, 0.5], abs=0.04)


@pytest.mark.parametrize(
    ("radius", "key_blocks", "bucket_size"), [(3, 3, 2_048), (2, 1, 40)]
)
def test_pairs_within_hamming_radius_match_brute_force(
    spark, as_at_scale, radius, key_blocks, bucket_size
):
    rng = random.Random(0)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    fingerprints = [
        to_signed_int64(
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
        )
        for centre in 8 * centres + 300 * centres[2:3]
    ]
    df = spark.createDataFrame(
        [(value,) for value in [*fingerprints, None]], "fingerprint long"
    )
    pairs = (
        (a, b, distance(a, b)) for a, b in combinations(sorted(set(fingerprints)), 2)
    )
    expected = [pair for pair in pairs if pair[2] <= radius]
    assert_rows_equal(find_similar_pairs(df, radius, key_blocks, bucket_size), expected)


def test_duplicates_share_class_and_ties_break_by_smaller_fingerprint(spark):
    rows = [
        (5, 0b000),
        (3, 0b000),
        (3, 0b000),
        (8, 0b010),
        (9, 0b001),
        (None, -1),
        (4, None),
    ]
    df = spark.createDataFrame(rows, "doc_id long, fingerprint long")
    docs = add_conflicting_columns(df, "class_id", "row")
    assert_rows_equal(
        with_nearest_neighbours(docs).select(
            "doc_id", "class_id", "nearest_class_id", "nearest_distance"
        ),
        [(5, 3, 9, 1), (3, 3, 9, 1), (3, 3, 9, 1), (8, 8, 3, 1), (9, 9, 3, 1)]
        + [(None, None, None, None), (4, None, None, None)],
    )


def test_keeps_link_when_both_endpoints_have_nearer_neighbours(spark):
    rows = list(
        enumerate([0b00000, 0b00001, 0b01111, 0b11111, 0b01111, -1, None], start=1)
    )
    df = spark.createDataFrame(rows, "doc_id long, fingerprint long")
    actual = with_nearest_neighbours(
        add_conflicting_columns(df, "n_links", "linked_classes")
    ).orderBy("doc_id")
    assert actual.select("class_id", "n_links", "linked_classes").collect() == [
        (1, 1, [(1, 0b00001, 2)]),
        (2, 3, [(1, 0b00000, 1), (3, 0b01111, 3)]),
        (3, 3, [(1, 0b11111, 4), (3, 0b00001, 2)]),
        (4, 2, [(1, 0b01111, 3)]),
        (3, 3, None),
        (6, 0, []),
        (None, None, None),
    ]


def test_links_match_brute_force_when_buckets_are_split(spark, as_at_scale):
    rng, radius = random.Random(1), 2
    fingerprints = [
        to_signed_int64(
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
        )
        for centre in 80 * [0] + 20 * [2**64 - 1]
    ]
    rows = [
        *enumerate(fingerprints),
        (0, fingerprints[0]),
        (None, fingerprints[1]),
        (None, 0b11),
    ]
    class_ids = {0b11: None} | {
        value: fingerprints.index(value) for value in fingerprints
    }
    docs = spark.createDataFrame(rows, "doc_id long, fingerprint long")
    actual = with_nearest_neighbours(
        docs, radius, key_blocks=1, bucket_size=30
    ).collect()
    assert_rows_equal(
        [row[:3] for row in actual],
        [(doc_id, value, class_ids[value]) for doc_id, value in rows],
    )
    for row in actual:
        distances = {value: distance(row.fingerprint, value) for value in class_ids}
        links = sorted(
            (dist, value, class_ids[value])
            for value, dist in distances.items()
            if 0 < dist <= radius
        )
        assert row.n_links == sum(distances[value] <= radius for _, value in rows) - 1
        assert row.linked_classes == (links if row.doc_id == row.class_id else None)


def test_handles_empty_input_and_simhash_uses_no_python_udf(corpus_of, capsys):
    fingerprinted = corpus_of().documents.select(
        "doc_id", simhash("text").alias("fingerprint")
    )
    assert with_nearest_neighbours(fingerprinted).isEmpty()
    fingerprinted.explain()
    assert "Python" not in capsys.readouterr().out
