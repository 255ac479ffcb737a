"""Tokenize Arrow string arrays with a Hugging Face ``tokenizers`` tokenizer."""

import json
import re
from collections.abc import Callable
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from releasewake.llm.batches import (
    MemoizedStringFunction,
    encode_by_segment,
    to_list_array,
    slice_by_size,
    utf8_bytes,
)
from releasewake.llm.merge_agenda import MergeRule, BpeMerger

Encoder = Callable[[pa.Array], pa.ListArray]

# Latin, Greek and Cyrillic characters that are classified as letters in every Unicode version.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ſα-ωА-я]+$"
_PUNCTUATION_BYTES = b".,;:!?#$%&*"
# The library's output uses about 100 bytes of memory per token and 1,000 per string.
_LIBRARY_BYTES, _BYTES_PER_STRING = 2**17, 32


def build_text_encoder(tokenizer_json: str) -> Encoder:
    """Build an encoder that maps each full text to token ids, without adding special tokens.

    A plain byte-level tokenizer never merges across words, so each distinct word is encoded once
    and the results are concatenated per text. Other tokenizers receive the texts unsplit.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    config = json.loads(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    library_encoder = partial(_encode_with_library, tokenizer)
    if not _preserves_word_boundaries(config):
        return library_encoder
    word_encoder = _build_word_encoder(config["model"])

    def encode_segments(segments: pa.Array) -> pa.ListArray:
        is_word = pc.match_substring_regex(segments, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        ids = [
            word_encoder(segments.filter(is_word)),
            library_encoder(segments.filter(~is_word)),
        ]
        indices = (
            np.where(is_word, np.cumsum(is_word), len(ids[0]) + np.cumsum(~is_word)) - 1
        )
        return pa.concat_arrays(ids).take(indices)

    return partial(
        encode_by_segment,
        may_cut=_is_word_boundary,
        encode=MemoizedStringFunction(encode_segments),
    )


def _encode_with_library(tokenizer: Tokenizer, strings: pa.Array) -> pa.ListArray:
    ids = []
    for chunk in slice_by_size(
        pc.binary_length(strings).to_numpy() + _BYTES_PER_STRING, _LIBRARY_BYTES
    ):
        encodings = tokenizer.encode_batch_fast(
            strings[chunk].to_pylist(), add_special_tokens=False
        )
        ids += (encoding.ids for encoding in encodings)
    return to_list_array(
        np.fromiter(chain.from_iterable(ids), np.int32), np.fromiter(map(len, ids), int)
    )


def _build_word_encoder(model: dict) -> Encoder:
    """Build an encoder that vectorizes BPE merges over many words, which the library cannot do."""
    vocab = model["vocab"]
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    merger = BpeMerger(
        [
            MergeRule(vocab[a], vocab[b], vocab[a + b], -rank)
            for rank, (a, b) in enumerate(pairs)
        ]
    )
    byte_ids = np.array([vocab[character] for character in _byte_alphabet()], np.int32)

    def encode(words: pa.Array) -> pa.ListArray:
        data, offsets = utf8_bytes(words)
        return to_list_array(*merger.merge(byte_ids[data], np.diff(offsets)))

    return encode


def _byte_alphabet() -> list[str]:
    """Return the byte-to-Unicode table: visible bytes map to themselves, others to U+0100 and up."""
    substitutes = map(chr, range(0x100, 0x200))
    return [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    ]


def _preserves_word_boundaries(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and model["vocab"].keys() >= set(_byte_alphabet())
        and all(
            re.fullmatch(r"<[\w|/]+>", token["content"])
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config["added_tokens"]
        )
    )


def _is_word_boundary(data: np.ndarray) -> np.ndarray:
    """Flag where a space or newline follows a visible character, or punctuation follows a letter.

    A single newline between two visible characters is also split off as its own token.
    """
    before, after = data[:-1], data[1:]
    is_visible = (before > 0x20) & (before < 0x7F)
    # All two-byte UTF-8 whitespace characters have the lead byte 0xC2.
    is_visible[1:] |= (before[:-1] > 0xC2) & (before[:-1] < 0xE0)
    # Longer whitespace characters have a lead byte from 0xE1 to 0xE3.
    is_visible[2:] |= (before[:-2] == 0xE0) | (before[:-2] > 0xE3) & (
        before[:-2] < 0xF0
    )
    is_letter = (before | 0x20) - np.uint8(ord("a")) < 26
    is_punctuation = np.zeros(len(after), bool)
    for byte in _PUNCTUATION_BYTES:
        is_punctuation |= after == byte
    ends_line = is_visible & (after == 0x0A)
    is_boundary = ends_line | is_visible & (after == 0x20) | is_letter & is_punctuation
    is_boundary[1:] |= ends_line[:-1] & (after[1:] > 0x20) & (after[1:] < 0x7F)
    return is_boundary
