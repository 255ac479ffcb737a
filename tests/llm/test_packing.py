"""Tests that packing assigns each token to exactly one sequence of power-of-two length."""

import json
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from releasewake.llm.corpus import tokenizer_file
from releasewake.llm.packing import (
    TOKENIZER,
    bucket_pieces,
    tokenize_and_split,
    run_packing,
    write_buckets,
)
from releasewake.llm.tokenizing import build_text_encoder
from tests.comparing import assert_rows_equal
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    add_conflicting_columns,
)

TOKENIZER_PATH = tokenizer_file(TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
TEXT_ENCODER = build_text_encoder(REFERENCE_TOKENIZER.to_str())

TEXT_FRAGMENTS = [*" \n\t.,!?'ast1é\xa0\x85 　星😀", "'ll", "<|endoftext|>", "the"]
TEXT_STRATEGY = st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)


def library_ids(text, tokenizer=REFERENCE_TOKENIZER):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=6))
@settings(deadline=None, max_examples=300)
def test_per_word_encoding_matches_reference_tokenizer(texts):
    assert TEXT_ENCODER(pa.array(texts)).to_pylist() == [*map(library_ids, texts)]


def test_encodes_whole_texts_when_tokenizer_may_merge_words():
    config = json.loads(REFERENCE_TOKENIZER.to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer = Tokenizer.from_str(json.dumps(config))
    texts = EDGE_CASE_TEXTS[1:]
    actual = build_text_encoder(tokenizer.to_str())(pa.array(texts)).to_pylist()
    assert actual == [library_ids(text, tokenizer) for text in texts]


def test_pieces_match_binary_decomposition_of_token_count(spark, corpus, corpus_of):
    rows = make_edge_case_documents() + [row[:2] for row in corpus.documents.collect()]
    rows += [(-n, " a" * n) for n in (2_046, 2_047, 2_048, 4_095)]
    expected = []
    for doc_id, text in rows:
        ids = np.array([*library_ids(text), 1], "<u4")
        start = 0
        while start < len(ids):
            length = min(2_048, 1 << (len(ids) - start).bit_length() - 1)
            expected.append(
                (doc_id, start, length, zlib.crc32(ids[start:][:length]), len(ids))
            )
            start += length
    actual = (
        run_packing(spark, corpus_of(documents=rows).folder)
        .orderBy("sequence_id")
        .collect()
    )
    assert_rows_equal([row[:5] for row in actual], expected)
    assert [(row.sequence_id, row.offset) for row in actual] == [
        (n, 0) for n in range(len(actual))
    ]
    assert [row.length for row in actual] == sorted(
        (row[2] for row in expected), reverse=True
    )


def test_written_buckets_contain_full_batches_of_token_ids(spark, corpus_of, tmp_path):
    docs = corpus_of(documents=[(n % 7, " a" * 20) for n in range(40)]).documents
    pieces = tokenize_and_split(
        add_conflicting_columns(docs, "length", "ids"),
        TOKENIZER_PATH,
        max_length=8,
        end_id=9,
    )
    sequences = bucket_pieces(
        add_conflicting_columns(pieces, "sequence_id", "shard"), tokens_per_batch=32
    )
    write_buckets(sequences, f"{tmp_path}/out")
    written = spark.read.parquet(f"{tmp_path}/out").collect()
    assert {path.name for path in tmp_path.glob("out/l*")} == {
        "length=1",
        "length=4",
        "length=8",
    }
    [token_id] = library_ids(" a")
    sequence_counts = Counter(tuple(np.frombuffer(row.ids, "<u4")) for row in written)
    assert sequence_counts == {8 * (token_id,): 80, 4 * (token_id,): 40, (9,): 40}
    batch_sizes = Counter(
        (row.length, row.batch_id) for row in written if row.length > 1
    )
    assert {length * size for (length, _), size in batch_sizes.items()} == {32}


def test_handles_empty_input_and_rejects_invalid_max_length(spark, corpus_of):
    empty_corpus = corpus_of()
    assert run_packing(spark, empty_corpus.folder).isEmpty()
    with pytest.raises(ValueError, match="power of two"):
        tokenize_and_split(empty_corpus.documents, TOKENIZER_PATH, max_length=2_000)
