"""Tests for language identification by known words, with a fallback to subword features."""

import pytest

from releasewake.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_identified_languages,
    run_language_id,
)
from tests.comparing import assert_rows_equal
from tests.llm.texts import make_edge_case_documents, add_conflicting_columns


@pytest.fixture(scope="module")
def model(corpus_of):
    """Fit a model on two synthetic languages, one with a loanword spelled like the other."""
    rows = [
        (1, "tata tatata atat kokoko tata", "ta"),
        (2, "koko oko kok okok kokok", "ko"),
    ]
    return fit_language_model(
        corpus_of(documents=[*rows, (3, "zzz", None), (4, "12", "n")]).documents
    )


def predict_languages(corpus_of, model, *texts):
    docs = corpus_of(documents=list(enumerate(texts))).documents
    return identify_languages(docs, model).select("lang_pred", "score").collect()


def test_identifies_held_out_documents_without_label_leakage(spark, corpus, corpus_of):
    actual = {
        row.doc_id: row for row in run_language_id(spark, corpus.folder).collect()
    }
    docs = corpus.documents.collect()
    is_correct = [
        actual[row.doc_id].lang_pred == row.lang
        for row in docs
        if actual[row.doc_id].held_out
    ]
    assert len(is_correct) > 150 and sum(is_correct) >= 0.98 * len(is_correct)

    relabelled = [
        (doc_id, text, "xx" if actual[doc_id].held_out else lang)
        for doc_id, text, lang, *_ in docs
    ]
    assert_rows_equal(
        run_language_id(spark, corpus_of(documents=relabelled).folder), actual.values()
    )


def test_known_words_take_precedence_over_subword_features(corpus_of, model):
    texts = ["KOKOKO!", "kokq", "xtatx", "qqaqq", 200_000 * "1 " + "oko"]
    actual = predict_languages(corpus_of, model, *texts)
    assert [row.lang_pred for row in actual] == ["ta", "ko", "ta", "ta", "ko"]


def test_mixed_and_unknown_languages_get_low_scores(corpus_of, model):
    monolingual, mixed, unknown = predict_languages(
        corpus_of, model, "atat atat", "atat oko", "星砂 物語"
    )
    assert monolingual.score > 0.95 and mixed == ("ko", 0.5) and unknown == ("ko", 0.0)


def test_only_edge_case_documents_without_letters_are_undetermined(spark, corpus_of):
    rows = [(*row, "en") for row in make_edge_case_documents()]
    actual = run_language_id(spark, corpus_of(documents=rows).folder).collect()
    assert_rows_equal(
        [(row.doc_id, row.lang_pred) for row in actual],
        [
            (doc_id, "en" if any(map(str.isalpha, text or "")) else "und")
            for doc_id, text, _ in rows
        ],
    )
    assert all(0 <= row.score <= 1 and row.held_out is not None for row in actual)


def test_filter_leaves_retained_rows_unchanged(corpus_of, model):
    rows = [
        (1, "tata", "ko"),
        (1, "tata", "ko"),
        (None, "oko"),
        (2, None),
        (3, "42"),
        (4, "星"),
    ]
    docs = add_conflicting_columns(
        corpus_of(documents=rows).documents, "score", "lang_pred"
    )
    assert_rows_equal(filter_identified_languages(docs, model), docs.head(3))


def test_model_without_labels_predicts_undetermined_and_keeps_texts_with_letters(
    spark, corpus_of
):
    unlabelled = corpus_of(documents=[(1, "text"), (2, "?")])
    empty_model = fit_language_model(unlabelled.documents)
    assert predict_languages(corpus_of, empty_model, "text") == [("und", 0.0)]
    assert [
        row.doc_id
        for row in filter_identified_languages(
            unlabelled.documents, empty_model
        ).collect()
    ] == [1]
    assert run_language_id(spark, corpus_of().folder).isEmpty()
