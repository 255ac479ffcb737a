"""Tests for the compression classifier's accuracy and calibration on held-out labels."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from releasewake.llm.compression_classifier import (
    classify_quality,
    fit_compression_classifier,
    run_quality_classifier,
)
from releasewake.llm.dictionaries import (
    build_dictionary,
    create_compressor,
    create_decompressor,
)
from tests.comparing import assert_rows_equal
from tests.llm.texts import (
    make_edge_case_documents,
    make_prose,
    add_conflicting_columns,
)


def make_low_quality_text(seed, n_words):
    return make_prose(seed, n_words).upper().replace(" ", "!! ")


def test_predicts_held_out_labels_without_leakage(spark, corpus, corpus_of):
    scored = run_quality_classifier(spark, corpus.folder).toPandas()
    labels = corpus.labels.toPandas().merge(scored)
    held_out = labels[labels["held_out"]]
    recall = (
        (held_out["predicted"] == held_out["quality"])
        .groupby(held_out["quality"])
        .mean()
    )
    assert recall[1] > 0.95 and recall[0] > 0.7
    assert (
        np.mean((held_out["score"] - held_out["quality"]) ** 2)
        < 0.3 * held_out["quality"].var()
    )
    assert (scored["predicted"] == (scored["score"] >= 0.3)).all()

    flipped_labels = zip(
        labels["doc_id"], labels["quality"] ^ labels["held_out"].astype(int)
    )
    relabelled = corpus_of(
        documents=corpus.documents.collect()[::-1], labels=flipped_labels
    )
    assert_rows_equal(
        run_quality_classifier(spark, relabelled.folder), scored.itertuples(index=False)
    )


def test_model_fit_on_small_sample_uses_end_of_long_text(corpus_of):
    labelled = corpus_of(
        documents=[
            (n, make_prose(n, 150) if n % 2 else make_low_quality_text(n, 150))
            for n in range(400)
        ],
        labels=2 * [(n, n % 2) for n in range(400)]
        + [(None, 1), (1, None), (2, 7), (999, 0)],
    )
    model = fit_compression_classifier(
        labelled.documents, labelled.labels, 150, training_bytes=50_000
    )
    texts = [
        make_prose(1_000, 30_000),
        make_prose(1_000, 2_000) + make_low_quality_text(1_001, 28_000),
    ]
    docs = add_conflicting_columns(
        corpus_of(documents=enumerate(texts)).documents, "score", "predicted"
    )
    assert [row.predicted for row in classify_quality(docs, model).collect()] == [1, 0]


@pytest.mark.parametrize(
    "qualities", [[], [1], [0, 1]], ids=["none", "one class", "conflicting"]
)
def test_scores_edge_case_documents_with_degenerate_labels(spark, corpus_of, qualities):
    rows = make_edge_case_documents()
    labels = [(doc_id, quality) for doc_id, _ in rows for quality in qualities]
    actual = run_quality_classifier(
        spark, corpus_of(documents=rows, labels=labels).folder
    ).collect()
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    assert actual[0].score == actual[1].score
    lower_bound, upper_bound = (0.5, 1) if qualities == [1] else (0.49, 0.51)
    assert all(lower_bound < row.score < upper_bound for row in actual)


@given(st.lists(st.binary(max_size=60) | st.just(b"a" * 90), max_size=14))
@settings(deadline=None, max_examples=60)
def test_dictionary_from_few_samples_is_valid_and_order_independent(samples):
    dictionary = build_dictionary(samples)
    assert dictionary == build_dictionary(reversed(samples))
    assert (
        create_decompressor(dictionary).decompress(
            create_compressor(dictionary, 3).compress(b"a")
        )
        == b"a"
    )


def test_handles_empty_input(spark, corpus_of):
    assert run_quality_classifier(spark, corpus_of(labels=[(1, 1)]).folder).isEmpty()
