"""Tests for quality signal counts and the label model that weights rules by their agreement."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from releasewake.llm.label_model import fit_label_model
from releasewake.llm.quality_rules import (
    RULES,
    assess_quality,
    filter_by_quality,
    run_quality_rules,
    vote,
)
from tests.comparing import assert_rows_equal
from tests.llm.brute_force import compute_base_signals
from tests.llm.texts import (
    make_edge_case_documents,
    make_prose,
    add_conflicting_columns,
)


def test_base_signals_match_brute_force_on_sample_and_edge_case_texts(
    spark, corpus, corpus_of
):
    rows = make_edge_case_documents() + [row[:2] for row in corpus.documents.collect()]
    actual = run_quality_rules(spark, corpus_of(documents=rows).folder).collect()
    assert_rows_equal(
        [row[:6] for row in actual],
        [(doc_id, *compute_base_signals(text)) for doc_id, text in rows],
    )
    for row in actual:
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (not row.base_failed and row.quality_probability >= 0.5)


def test_additional_signals_match_known_values(corpus_of):
    docs = corpus_of(
        documents=[(1, 'The the the, "quoted" NOW!! | 42\n\nso so so')]
    ).documents
    assert assess_quality(docs).first()[6:14] == (2, 8, 3, 2, 7, 2, 1, 1)


def test_base_check_boundary_values(corpus_of):
    words = [f"w{n}" for n in range(100)]
    texts = [words[:49], words[:50], words[:75] + words[:25], words[:74] + words[:25]]
    docs = corpus_of(documents=list(enumerate(map(" ".join, texts)))).documents
    failures = assess_quality(docs).select("doc_id", "base_failed")
    assert_rows_equal(failures, enumerate([True, False, False, True]))


def test_label_model_recovers_rule_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    accuracies = dict(a=0.95, b=0.85, c=0.7, d=0.6, e=0.55)
    y_true = np.where(rng.random(40_000) < 0.7, 1, -1)
    label_matrix = pd.DataFrame(
        {
            name: np.where(rng.random(len(y_true)) < accuracy, y_true, -y_true)
            * (rng.random(len(y_true)) < 0.8)
            for name, accuracy in accuracies.items()
        }
    )
    df = spark.createDataFrame(label_matrix)
    votes = {name: F.col(name) for name in accuracies}
    model = fit_label_model(df, votes)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.03)
    assert model.accuracy_on_bad == pytest.approx(accuracies, abs=0.03)
    weighted = df.select(model.probability(votes) >= 0.5).toPandas().iloc[:, 0]
    majority = label_matrix.sum(axis=1) >= 0
    all_pass = label_matrix.min(axis=1) >= 0
    accuracy_scores = [
        np.mean(y_pred == (y_true > 0)) for y_pred in (weighted, majority, all_pass)
    ]
    assert accuracy_scores[0] > accuracy_scores[1] + 0.03 > accuracy_scores[2]


def test_predictions_match_labels_despite_random_rule(corpus):
    def vote_randomly(signals):
        return vote(good=F.lit(True), bad=F.hash(signals["word_chars"]) % 2 == 0)

    assessed = assess_quality(corpus.documents, RULES | {"guess": vote_randomly})
    labelled = (
        assessed.where("not base_failed").join(corpus.labels, "doc_id").toPandas()
    )
    pass_rates = labelled.groupby("quality")["kept"].mean()
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1


def test_filter_keeps_all_clean_rows_unchanged(corpus_of):
    clean_rows = [(n, make_prose(n, 50 + 9 * n)) for n in range(60)]
    clean_rows += [clean_rows[0], (None, clean_rows[1][1])]
    docs = corpus_of(documents=[*clean_rows, (70, None), (71, "")]).documents
    input_df = add_conflicting_columns(docs, "kept", "signals", "n_words")
    assert_rows_equal(
        filter_by_quality(input_df), input_df.where("text <> ''").collect()
    )
    assert assess_quality(input_df).where("kept").count() == len(clean_rows)


def test_handles_empty_input(spark, corpus_of):
    empty_corpus = corpus_of()
    assert run_quality_rules(spark, empty_corpus.folder).isEmpty()
    assert filter_by_quality(empty_corpus.documents).isEmpty()
