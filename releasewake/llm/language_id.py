"""Language identification by word-first backoff (Jauhiainen, Lindén and Jauhiainen, 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary word gets the mean score of its known character n-grams, using the longest n-gram
length with a match. Words are lowercased sequences of letters.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from releasewake.concurrency import spread
from releasewake.llm.batches import (
    BatchFunction,
    MemoizedStringFunction,
    bounds,
    code_points,
    hash_strings,
    mix64,
    apply_text_udf,
    segment_ids,
    concat_ranges,
    reduce_segments,
    slice_by_size,
    split_words,
)
from releasewake.llm.corpus import Corpus, is_held_out
from releasewake.llm.expressions import with_struct_fields
from releasewake.llm.sampling import sample_condition

UNDETERMINED = "und"
TRAINING_BYTES = 8 * 1024**2
LONGEST_NGRAM = 5
MIN_SCORE = 0.3

# Sentinel n-gram length for whole-word features.
_WORD_FEATURE_LENGTH = 0
# Pseudo-count for a feature unseen in a language, normalised by the largest per-language total.
_UNSEEN_COUNT = 0.1


class _FrequencyTable:
    """Sparse table of same-length features, sorted by hash, with a row per (feature, language)."""

    def __init__(
        self, keys: np.ndarray, language_ids: np.ndarray, counts: np.ndarray
    ) -> None:
        totals = np.bincount(language_ids, counts, minlength=1)
        order = np.lexsort((language_ids, keys))
        self.keys, self.n_rows = np.unique(keys, return_counts=True)
        self.first_row = bounds(self.n_rows)[:-1]
        self.languages = language_ids[order]
        # Store log frequencies relative to that of an unseen feature, so unseen features score 0.
        self.gains = np.log(
            counts / totals[language_ids] * totals.max() / _UNSEEN_COUNT
        )[order]

    def mean_scores(
        self, keys: np.ndarray, word_ids: np.ndarray, shape: tuple[int, int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's mean score per language over known features, and if it has any."""
        indices = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
        is_known = self.keys[indices] == keys
        indices = indices[is_known]
        word_ids = word_ids[is_known]
        rows = concat_ranges(self.first_row[indices], self.n_rows[indices])
        flat_indices = (
            np.repeat(word_ids, self.n_rows[indices]) * shape[1] + self.languages[rows]
        )
        sums = np.bincount(flat_indices, self.gains[rows], shape[0] * shape[1]).reshape(
            shape
        )
        n_known = np.bincount(word_ids, minlength=shape[0])
        return sums / np.maximum(n_known, 1)[:, None], n_known > 0


@dataclass(frozen=True)
class LanguageModel:
    """The trained languages in alphabetical order, and their frequency tables in backoff order."""

    languages: list[str]
    frequencies: dict[int, _FrequencyTable]

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the full text's ``lang_pred`` and a confidence ``score`` from 0 to 1.

        The score is the language's softmax probability times the fraction of words scored, so it
        is low for mixed-language text and 0 for an unknown script. Ties go to the first language.
        The result is `UNDETERMINED` with score 0 if the text is null or has no letters, or if the
        model has no languages.
        """
        return apply_text_udf(text, "lang_pred string, score double", self._start)

    def _start(self) -> BatchFunction:
        labels = np.array([*self.languages, UNDETERMINED], object)
        score_tokens = MemoizedStringFunction(self._score_tokens)

        def predict_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            if not self.languages:
                return labels.repeat(len(texts)), np.zeros(len(texts))
            tokens, token_ids, counts = split_words(texts)
            scores = score_tokens(tokens).flatten().to_numpy().reshape(len(tokens), -1)
            n_words, n_scored, *sums = (
                reduce_segments(column[token_ids], counts) for column in scores.T
            )
            # Words in a text are not independent, so logits scale with the square root of their count.
            logits = np.stack(sums) / np.sqrt(np.maximum(n_scored, 1))
            probability = 1 / np.exp(logits - logits.max(axis=0)).sum(axis=0)
            predicted_ids = np.where(n_words > 0, logits.argmax(axis=0), -1)
            return labels[predicted_ids], probability * n_scored / np.maximum(
                n_words, 1
            )

        return predict_batch

    def _score_tokens(self, tokens: pa.Array) -> pa.Array:
        """Return each token's word count, scored word count and score per language."""
        words, counts = _extract_words(tokens)
        scores = np.zeros((len(words), 2 + len(self.languages)))
        scores[:, 0] = 1
        pending = np.arange(len(words))
        for length, table in self.frequencies.items():
            shape = len(pending), len(self.languages)
            means, is_scored = table.mean_scores(
                *_hash_features(words.take(pending), length), shape
            )
            scores[pending, 1], scores[pending, 2:] = is_scored, means
            pending = pending[~is_scored]
        totals = reduce_segments(scores, counts).astype(np.float32)
        return pa.FixedSizeListArray.from_arrays(totals.ravel(), scores.shape[1])


def fit_language_model(
    labelled_docs: DataFrame,
    training_bytes: int = TRAINING_BYTES,
    longest_ngram: int = LONGEST_NGRAM,
) -> LanguageModel:
    """Fit word and n-gram frequencies for each ``lang`` on a sample of distinct ``text`` values.

    The sample contains at most ``training_bytes`` of complete texts, split evenly across languages,
    which also bounds the model size. Rows without a language or without letters add no features.
    """
    text = F.col("text")
    valid_docs = labelled_docs.select("lang", text).dropna()
    is_sampled = sample_condition(
        valid_docs, text, F.octet_length(text), training_bytes, F.col("lang")
    )
    lengths = [_WORD_FEATURE_LENGTH, *range(longest_ngram, 0, -1)]
    counts = (
        spread(valid_docs.filter(is_sampled), "text")
        .distinct()
        .mapInArrow(
            lambda batches: _count_features(batches, lengths),
            "lang string, length bigint, key bigint, count double",
        )
        .groupBy("lang", "length", "key")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = sorted(counts["lang"].unique().to_pylist())
    language_ids = pc.index_in(
        counts["lang"], pa.array(languages, counts["lang"].type)
    ).to_numpy()
    columns = counts["key"].to_numpy(), language_ids, counts["count"].to_numpy()
    masks_by_length = {
        length: counts["length"].to_numpy() == length for length in lengths
    }
    frequencies = {
        length: _FrequencyTable(*(column[mask] for column in columns))
        for length, mask in masks_by_length.items()
        if mask.any()
    }
    return LanguageModel(languages, frequencies)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns by applying `LanguageModel.predict` to ``text``."""
    return with_struct_fields(docs, model.predict("text"))


def filter_identified_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose ``text`` is in a trained language with a score of at least ``min_score``.

    Rows are returned unchanged. If the model has no languages, only texts without letters are
    dropped.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    prediction = model.predict("text")
    return docs.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def run_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model, excluding held-out documents, and predict every document's language."""
    docs = Corpus(spark, data_dir).documents.withColumn("held_out", is_held_out())
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def _extract_words(tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the tokens' lowercased words and the word count per token."""
    parts = pc.split_pattern_regex(pc.utf8_lower(tokens), r"[^\pL\pM]+")
    is_word = pc.match_substring_regex(parts.flatten(), r"\pL")
    counts = reduce_segments(
        is_word.to_numpy(zero_copy_only=False), parts.value_lengths().to_numpy()
    )
    return parts.flatten().filter(is_word), counts


def _hash_features(words: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of the words or their space-padded n-grams, and the word index of each hash."""
    if length == _WORD_FEATURE_LENGTH:
        return hash_strings(words).view(np.int64), np.arange(len(words))
    # Don't pad unigrams: a lone space would match even for a word in an unknown script.
    padding = " " if length > 1 else ""
    characters, sizes = code_points(
        pc.binary_join_element_wise(padding, words, padding, "")
    )
    ngram_counts = np.maximum(sizes - length + 1, 0)
    starts = concat_ranges(bounds(sizes)[:-1], ngram_counts)
    keys = np.zeros(len(starts), np.uint64)
    for offset, factor in enumerate(
        mix64(np.arange(1, length + 1, dtype=np.uint64)) | 1
    ):
        keys += characters[starts + offset] * factor
    return keys.view(np.int64), segment_ids(ngram_counts)


def _count_features(
    batches: Iterator[pa.RecordBatch], lengths: list[int]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = (
                batch["text"]
                .filter(pc.equal(batch["lang"], language))
                .cast(pa.string())
            )
            for chunk in slice_by_size(pc.binary_length(texts).to_numpy()):
                tokens, token_ids, _ = split_words(texts[chunk])
                words, n_words = _extract_words(tokens)
                occurrences = np.repeat(
                    np.bincount(token_ids, minlength=len(tokens)), n_words
                )
                for length in lengths:
                    keys, word_ids = _hash_features(words, length)
                    unique_keys, inverse = np.unique(keys, return_inverse=True)
                    feature_counts = {
                        "lang": pa.repeat(language, len(unique_keys)),
                        "length": np.full(len(unique_keys), length),
                        "key": unique_keys,
                        "count": np.bincount(inverse, occurrences[word_ids]).astype(
                            float
                        ),
                    }
                    yield pa.record_batch(feature_counts)
