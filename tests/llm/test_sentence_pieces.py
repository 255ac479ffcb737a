"""Tests that BPE merging produces the same token IDs as the sentencepiece library."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from sentencepiece import SentencePieceProcessor

from releasewake.llm.batches import encode_by_segment
from releasewake.llm.corpus import tokenizer_file
from releasewake.llm.piece_vocabulary import PieceVocabulary
from releasewake.llm.sentence_pieces import (
    decode_pieces,
    encode_pieces,
    run_sentence_pieces,
)
from tests.comparing import assert_rows_equal
from tests.llm.brute_force import sha256
from tests.llm.texts import make_edge_case_documents, add_conflicting_columns

MODEL_PATH = tokenizer_file("piece_bpe_32k.model")
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_PATH)
VOCABULARY = PieceVocabulary(REFERENCE_TOKENIZER)

REPEAT_RUNS_STRATEGY = st.lists(
    st.tuples(st.sampled_from([*" a=-.\n星😀", "the", "ing"]), st.integers(1, 70))
)
TEXT_STRATEGY = (
    st.text()
    | st.text("ethainsr ")
    | REPEAT_RUNS_STRATEGY.map(
        lambda runs: "".join(fragment * n for fragment, n in runs)
    )
)


@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=6))
@settings(deadline=None, max_examples=200)
def test_whole_text_and_segmented_encoding_match_reference_tokenizer(texts):
    normalized = pa.array(map(REFERENCE_TOKENIZER.normalize, texts))
    expected = [*map(REFERENCE_TOKENIZER.encode, texts)]
    assert VOCABULARY.encode(normalized).to_pylist() == expected
    assert (
        encode_by_segment(normalized, VOCABULARY.may_cut, VOCABULARY.encode).to_pylist()
        == expected
    )


def test_digests_match_reference_on_sample_and_edge_case_texts(
    spark, corpus, corpus_of
):
    rows = make_edge_case_documents() + [row[:2] for row in corpus.documents.collect()]
    encoded = REFERENCE_TOKENIZER.encode([text or "" for _, text in rows])
    assert_rows_equal(
        run_sentence_pieces(spark, corpus_of(documents=rows).folder),
        [
            (
                doc_id,
                len(ids),
                sha256(",".join(map(str, ids))),
                sha256(REFERENCE_TOKENIZER.decode(ids) or ""),
            )
            for (doc_id, _), ids in zip(rows, encoded)
        ],
    )


def test_token_ids_decode_to_original_text(spark, corpus):
    encoded = encode_pieces(
        add_conflicting_columns(corpus.documents, "ids"), MODEL_PATH, check_every=1
    )
    assert (
        encoded.filter(decode_pieces("ids", MODEL_PATH) == encoded["text"]).count()
        == encoded.count()
    )
    edge_case_df = spark.createDataFrame(
        [(None,), ([],), ([1, None, 264, 2],)], "ids array<int>"
    )
    assert edge_case_df.select(decode_pieces("ids", MODEL_PATH)).collect() == [
        ("",),
        ("",),
        ("a",),
    ]


def test_mismatch_with_reference_tokenizer_fails_job(corpus_of, monkeypatch):
    class OversplittingVocabulary(PieceVocabulary):
        def may_cut(self, data):
            return data[1:] < 0x80

    monkeypatch.setattr(
        "releasewake.llm.sentence_pieces.PieceVocabulary", OversplittingVocabulary
    )
    with pytest.raises(PythonException, match="differ from the sentencepiece"):
        encode_pieces(
            corpus_of(documents=[(1, "the end")]).documents, MODEL_PATH
        ).collect()


def test_handles_empty_input(spark, corpus_of):
    assert run_sentence_pieces(spark, corpus_of().folder).isEmpty()
