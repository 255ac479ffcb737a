"""Compression-based document quality classifier.

One Zstandard dictionary is trained on good texts and one on bad texts. A document is compressed
with each, and the normalised size difference is calibrated to a probability by isotonic regression
(Zadrozny and Elkan, 2002), fitted on labelled texts held out from dictionary training.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from releasewake.llm.batches import (
    BatchFunction,
    apply_text_udf,
    concat_ranges,
    reduce_segments,
    utf8_bytes,
)
from releasewake.llm.corpus import Corpus, is_held_out
from releasewake.llm.dictionaries import build_dictionary, create_compressor
from releasewake.llm.expressions import null_to_empty, with_struct_fields
from releasewake.llm.sampling import sample_condition
from releasewake.sources.scratch import Checkpoint

TRAINING_LABELS = 20_000
TRAINING_BYTES = 16 * 1024**2
DICTIONARY_BYTES = 256 * 1024
THRESHOLD = 0.3

# With a larger window, matches within the text itself would soon outweigh dictionary matches.
_WINDOW_BYTES = 1024
_COMPRESSION_LEVEL = 3
_CALIBRATION_MODULUS = 3
_CALIBRATION_DIGITS = 3
# Weight of the size difference in the score, used to break ties between equal probabilities.
_TIE_BREAK = 0.01


@dataclass(frozen=True)
class CompressionClassifier:
    """Per-class dictionaries and an isotonic curve of ``(size difference, probability)`` points."""

    good_dictionary: bytes
    bad_dictionary: bytes
    calibration: Sequence[tuple[float, float]] = ((0.0, 0.5),)

    def measure(self, text: Column | str) -> Column:
        """Return a struct of the full text's compressed size ``difference`` and its ``score``.

        The difference is the bytes saved by the good dictionary over the bad one per input byte,
        or 0 for null or empty text. The score is the probability that a text with this difference
        is good.
        """
        return apply_text_udf(text, "difference double, score double", self._start)

    def _start(self) -> BatchFunction:
        dictionaries = self.good_dictionary, self.bad_dictionary
        compressors = [
            create_compressor(d, _COMPRESSION_LEVEL, write_dict_id=False)
            for d in dictionaries
        ]

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            data, offsets = utf8_bytes(texts)
            n_windows = -(-np.diff(offsets) // _WINDOW_BYTES)
            starts = (
                np.repeat(offsets[:-1], n_windows)
                + concat_ranges(0, n_windows) * _WINDOW_BYTES
            )
            view = memoryview(data)
            window_offsets = [*starts.tolist(), len(data)]
            windows = [
                view[start:end]
                for start, end in zip(window_offsets, window_offsets[1:])
            ]
            good_sizes, bad_sizes = (
                reduce_segments(
                    np.fromiter(map(len, map(compressor.compress, windows)), np.int64),
                    n_windows,
                )
                for compressor in compressors
            )
            difference = np.clip(
                (bad_sizes - good_sizes) / np.maximum(np.diff(offsets), 1), -1, 1
            )
            probability = np.interp(difference, *zip(*self.calibration))
            return [
                difference,
                (1 - _TIE_BREAK) * probability + _TIE_BREAK * (difference + 1) / 2,
            ]

        return score_batch


def fit_compression_classifier(
    docs: DataFrame,
    labels: DataFrame,
    training_labels: int = TRAINING_LABELS,
    training_bytes: int = TRAINING_BYTES,
    dictionary_bytes: int = DICTIONARY_BYTES,
) -> CompressionClassifier:
    """Fit a classifier on the ``text`` of documents whose ``doc_id`` has a ``quality`` of 1 or 0.

    At most ``training_labels`` labels are sampled at random. A third of the sampled texts are used
    for calibration, and at most ``training_bytes`` of the rest for dictionary training. Null or
    invalid labels are ignored, examples are deduplicated, and a text with both labels counts
    towards both classes. Without any labels, every score is 0.5.
    """
    text, quality = F.col("text"), F.col("quality")
    valid_labels = (
        labels.select("doc_id", quality).filter(quality.isin(0, 1)).dropna().distinct()
    )
    sampled_labels = valid_labels.filter(
        sample_condition(valid_labels, F.col("doc_id"), F.lit(1), training_labels)
    )
    examples = Checkpoint(
        docs.select("doc_id", null_to_empty(text).alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(quality, text)
        .distinct()
    )
    is_calibration = F.pmod(F.xxhash64(text), F.lit(_CALIBRATION_MODULUS)) == 0
    training_set = examples.rows.filter(~is_calibration)
    is_sampled = sample_condition(
        training_set, text, F.octet_length(text), training_bytes, quality
    )
    sample = training_set.filter(is_sampled).collect()
    good_dictionary, bad_dictionary = (
        build_dictionary(
            [t.encode() for label, t in sample if label == target], dictionary_bytes
        )
        for target in (1, 0)
    )
    uncalibrated = CompressionClassifier(good_dictionary, bad_dictionary)
    histogram = (
        examples.rows.filter(is_calibration)
        .select(quality, uncalibrated.measure(text)["difference"].alias("difference"))
        .groupBy(F.round("difference", _CALIBRATION_DIGITS))
        .agg(F.sum(quality), F.sum(1 - quality))
        .collect()
    )
    examples.discard()
    return replace(
        uncalibrated,
        calibration=_fit_isotonic_curve(histogram) or uncalibrated.calibration,
    )


def classify_quality(
    docs: DataFrame, model: CompressionClassifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a ``score`` for ``text`` and a ``predicted`` label, 1 if ``score >= threshold``."""
    score = model.measure("text")["score"]
    predicted = (score >= threshold).cast("int")
    return with_struct_fields(
        docs, F.struct(score.alias("score"), predicted.alias("predicted"))
    )


def run_quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier, excluding held-out labels, and score every document."""
    corpus = Corpus(spark, data_dir)
    model = fit_compression_classifier(
        corpus.documents, corpus.labels.filter(~is_held_out())
    )
    scored_docs = classify_quality(corpus.documents, model)
    return scored_docs.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def _fit_isotonic_curve(
    histogram: Iterable[tuple[float, int, int]],
) -> list[tuple[float, float]]:
    """Fit an isotonic curve to ``(value, n_good, n_bad)`` bins by pooling adjacent violators."""
    pools: list[tuple[float, float, int, int]] = []
    for value, n_good, n_bad in sorted(histogram):
        lower_bound = value
        while pools and pools[-1][2] * n_bad >= n_good * pools[-1][3]:
            lower_bound, _, prev_n_good, prev_n_bad = pools.pop()
            n_good, n_bad = n_good + prev_n_good, n_bad + prev_n_bad
        pools.append((lower_bound, value, n_good, n_bad))
    return [
        (bound, n_good / (n_good + n_bad))
        for *bounds, n_good, n_bad in pools
        for bound in bounds
    ]
