"""Surface-level text statistics used as inputs to the quality rules."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from releasewake.llm.batches import (
    apply_text_udf,
    segment_ids,
    reduce_segments,
    split_words,
)

SYMBOLS = r"[#*$%&|<>]"

SIGNALS = {
    "n_words": "runs without ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "markup characters",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in any three-word window that the text holds more than once",
    "n_lines": "lines with a word",
    "n_distinct_words": "different words",
    "n_top_word": "occurrences of the most frequent word",
    "n_stutters": "words that equal the word before",
    "n_plain_words": "words of letters, with no more than ordinary punctuation",
    "n_letterless_words": "words without a letter",
    "n_capital_words": "words with several capitals and no small letter",
    "n_noisy_words": "words with a run of markup, exclamation or question marks",
}

_WORD_PATTERNS = {
    "n_plain_words": r"""^["'(\[¿¡«“„]?\pL[\pL\pM'’-]*["')\]»”]?[.,;:!?]?["')»”]?$""",
    "n_letterless_words": r"^\PL+$",
    "n_capital_words": r"^\P{Ll}*\p{Lu}\P{Ll}*\p{Lu}\P{Ll}*$",
    "n_noisy_words": r"[#*$%&|<>!?]{2}",
}


def quality_signals(text: Column | str) -> Column:
    """Return a struct of exact `SIGNALS` for the full text; all are 0 for null or empty text."""
    return apply_text_udf(
        text, ", ".join(f"{name} bigint" for name in SIGNALS), lambda: _compute_signals
    )


def _compute_signals(texts: pa.Array) -> list[np.ndarray]:
    vocabulary, codes, counts = split_words(texts)
    word_signals = {
        "word_chars": pc.utf8_length(vocabulary),
        "n_symbols": pc.count_substring_regex(vocabulary, SYMBOLS),
        **{
            name: pc.match_substring_regex(vocabulary, pattern)
            for name, pattern in _WORD_PATTERNS.items()
        },
    }
    signals = {
        name: reduce_segments(values.to_numpy(zero_copy_only=False)[codes], counts)
        for name, values in word_signals.items()
    }
    signals |= {
        "n_words": counts,
        **_word_repetition_signals(codes, counts),
        **_line_repetition_signals(texts),
    }
    return [signals[name] for name in SIGNALS]


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Assign an integer id to each distinct pair of codes, in order of first occurrence."""
    return (
        pa.array(left.astype(np.int64) << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _is_first_occurrence(ids: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(ids), prepend=-1) > 0


def _word_repetition_signals(
    codes: np.ndarray, counts: np.ndarray
) -> dict[str, np.ndarray]:
    # Word ids are not shared between texts, so a trigram that spans two texts never repeats.
    word_ids = _factorize_pairs(segment_ids(counts), codes)
    trigram_ids = _factorize_pairs(
        _factorize_pairs(word_ids[:-2], word_ids[1:-1]), word_ids[2:]
    )
    repeat_starts = np.flatnonzero(np.bincount(trigram_ids)[trigram_ids] > 1)
    in_repeated_trigram = np.zeros(len(word_ids), bool)
    for offset in range(3):
        in_repeated_trigram[repeat_starts + offset] = True
    return {
        "n_repeat_words": reduce_segments(in_repeated_trigram, counts),
        "n_distinct_words": reduce_segments(_is_first_occurrence(word_ids), counts),
        "n_top_word": reduce_segments(
            np.bincount(word_ids)[word_ids], counts, np.maximum
        ),
        "n_stutters": reduce_segments(np.diff(word_ids, prepend=-1) == 0, counts),
    }


def _line_repetition_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    counts = lines_by_text.value_lengths().to_numpy()
    has_word = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    line_ids = _factorize_pairs(
        segment_ids(counts), lines.dictionary_encode().indices.to_numpy()
    )
    return {
        "n_lines": reduce_segments(has_word, counts),
        "n_dup_lines": reduce_segments(
            has_word & ~_is_first_occurrence(line_ids), counts
        ),
    }
