"""End-to-end tests that each pipeline stage takes effect and clean documents are preserved."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from releasewake.llm.corpus import tokenizer_file
from releasewake.llm.packing import END_ID, TOKENIZER
from releasewake.sources.scratch import materialize
from tests.llm.texts import (
    make_edge_case_documents,
    make_prose,
    add_conflicting_columns,
)


def test_each_stage_drops_expected_documents(spark, corpus_of):
    clean_texts = {n: make_prose(n, 120) for n in range(30)}
    # The low-quality texts and the password are synthetic test data.
    expected_drops = {
        "language_id": {
            40: None,
            41: "12 34 " * 40,
            42: make_prose(42, 120, letters="абвгдежзик"),
        },
        "quality_rules": {
            50: make_prose(50, 20),
            51: make_prose(51, 120).replace(" ", "### "),
        },
        "near_duplicates": {60: clean_texts[3], 61: f"{clean_texts[4]} and more"},
        "secret_scan": {},
    }
    texts = clean_texts | {
        n: text for cases in expected_drops.values() for n, text in cases.items()
    }
    texts[7] += " password=opensesame"
    corpus = corpus_of(
        documents=[(n, text, "xx" if n < 25 else None) for n, text in texts.items()]
    )
    docs = input_df = add_conflicting_columns(
        corpus.documents, "score", "kept", "length", "ids"
    )
    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filters:
        stage_input = docs
        docs = materialize(stage(spark, docs, corpus.folder))
        dropped_rows = stage_input.join(docs, "doc_id", "left_anti").collect()
        assert {row.doc_id for row in dropped_rows} == expected_drops[name].keys()
        assert docs.dtypes == input_df.dtypes
    assert docs.filter("n_chars = length(text) and score = 'clash'").count() == len(
        clean_texts
    )

    tokenizer = Tokenizer.from_file(tokenizer_file(TOKENIZER))
    ids_by_doc = {}
    for piece in pack(spark, docs, corpus.folder).orderBy("start").collect():
        ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    assert {ids.pop() for ids in ids_by_doc.values()} == {END_ID}
    decoded = {doc_id: tokenizer.decode(ids) for doc_id, ids in ids_by_doc.items()}
    assert decoded == clean_texts | {7: f"{clean_texts[7]} password=[REDACTED]"}


def test_each_stage_handles_edge_case_documents_in_isolation(spark, corpus_of):
    rows = make_edge_case_documents()
    corpus = corpus_of(documents=rows)
    n_with_letters = sum(any(map(str.isalpha, text or "")) for _, text in rows)
    *filtered_dfs, pieces = (
        stage(spark, corpus.documents, "") for _, stage in corpus_pipeline.STAGES
    )
    assert [df.count() for df in filtered_dfs] == [
        n_with_letters,
        4,
        len(rows) - 1,
        len(rows),
    ]
    assert pieces.filter("start = 0").count() == len(rows)


def test_handles_empty_input(spark, corpus_of):
    sequences = corpus_pipeline.run(spark, corpus_of().folder)
    assert sequences.isEmpty() and "sequence_id" in sequences.columns
