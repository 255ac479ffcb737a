"""Tests for the helpers shared by several corpus operators."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from releasewake.llm import batches, sampling
from releasewake.llm.expressions import (
    running_max,
    running_sum,
    extract_span_texts,
    with_struct_fields,
)
from tests.llm.brute_force import WORD_PATTERN
from tests.llm.texts import add_conflicting_columns


@given(st.lists(st.text("ab é\t\n\x0b\x1c\xa0"), min_size=1))
@settings(deadline=None)
def test_splits_words_on_ascii_whitespace_only(texts):
    vocabulary, codes, counts = batches.split_words(pa.array(["skipped", *texts])[1:])
    assert vocabulary.take(codes).to_pylist() == WORD_PATTERN.findall(" ".join(texts))
    assert counts.tolist() == [len(WORD_PATTERN.findall(text)) for text in texts]


@given(st.lists(st.integers(0, 30)))
def test_slices_cover_input_and_split_at_size_limit(sizes):
    parts = [sizes[part] for part in batches.slice_by_size(np.array(sizes, int), 10)]
    assert sum(parts, []) == sizes
    assert all(sum(part[:-1]) < 10 for part in parts)


@pytest.mark.parametrize(("limit", "n_computed"), [(10_000, 4), (1, 7)])
def test_memoized_function_recomputes_only_after_cache_eviction(
    monkeypatch, limit, n_computed
):
    def compute(keys):
        computed_keys.extend(keys)
        return pc.utf8_upper(keys)

    monkeypatch.setattr(batches, "MEMO_BYTES", limit)
    computed_keys = []
    memoized = batches.MemoizedStringFunction(compute)
    for keys in ("ab", "cba", "da"):
        assert memoized(pa.array(list(keys))).to_pylist() == list(keys.upper())
    assert len(computed_keys) == n_computed


def test_running_aggregates_carry_across_block_boundaries(spark):
    arrays = [
        [(7 * n) % 301 - 9 for n in range(size)]
        for size in (0, 1, 127, 128, 129, 1_000)
    ]
    df = spark.createDataFrame([(values,) for values in arrays], "values array<int>")
    actual = df.select(
        running_sum(F.col("values")), running_max(F.col("values"))
    ).collect()
    assert actual == [
        (list(accumulate(values)), list(accumulate(values, max))) for values in arrays
    ]


def test_extracts_spans_by_code_point_across_blocks(spark):
    text = "a😀\né" * 512
    spans = [(0, 0), (0, 1), (511, 513), (512, 1_024), (3, 2_048), (2_048, 2_048)]
    schema = "text string, spans array<struct<start: int, end: int>>"
    df = spark.createDataFrame([(text, spans)], schema)
    [actual] = df.select(extract_span_texts(F.col("text"), F.col("spans"))).first()
    assert actual == [text[start:end] for start, end in spans]


def test_struct_fields_replace_columns_with_same_name(spark):
    df = add_conflicting_columns(spark.range(1), "SCORE")
    actual = with_struct_fields(df, F.struct(F.lit(1).alias("score")))
    assert actual.first().asDict() == {"id": 0, "odd.na`me": "clash", "score": 1}


def test_sampling_fills_per_class_budget_despite_key_skew(spark):
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id) key",
        "case when id < 9 then 'rare' when id % 2 = 0 then 'even' end l",
    )
    is_sampled = sampling.sample_condition(
        df, F.col("key"), F.lit(10), 2_000, F.col("l")
    )
    counts = dict(df.filter(is_sampled).groupBy("l").count().collect())
    assert (
        counts.keys() == {"rare", "even"}
        and counts["rare"] == 9
        and 90 <= counts["even"] <= 100
    )


def test_sampling_rejects_high_cardinality_label(spark):
    with pytest.raises(ValueError, match="classes"):
        sampling.sample_condition(
            spark.range(2_000), F.col("id"), F.lit(1), 10, F.col("id")
        )
