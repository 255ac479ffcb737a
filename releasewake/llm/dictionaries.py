"""Zstandard dictionaries, trained on similar samples to improve compression of short texts."""

import hashlib
from collections.abc import Iterable

import zstandard

DICTIONARY_BYTES = 110 * 1024

# Minimum input required by the Zstandard dictionary trainer.
_MIN_CHUNKS = 8
_MIN_CHUNK_BYTES = 8
_CHUNK_BYTES = 4096


def build_dictionary(
    samples: Iterable[bytes], max_bytes: int = DICTIONARY_BYTES
) -> bytes:
    """Train a dictionary of at most ``max_bytes``, or return ``b""`` if there is too little data.

    The result does not depend on the order of the samples.
    """
    shuffled = sorted(samples, key=lambda sample: hashlib.sha1(sample).digest())
    chunk_size = max(
        min(_CHUNK_BYTES, sum(map(len, shuffled)) // _MIN_CHUNKS), _MIN_CHUNK_BYTES
    )
    chunks = [
        sample[start : start + chunk_size]
        for sample in shuffled
        for start in range(0, len(sample) - _MIN_CHUNK_BYTES + 1, chunk_size)
    ]
    if len(chunks) < _MIN_CHUNKS:
        return b""
    return zstandard.train_dictionary(
        max_bytes, chunks, k=256, d=8, split_point=1.0
    ).as_bytes()


def create_compressor(
    dictionary: bytes, level: int, **frame_options: bool
) -> zstandard.ZstdCompressor:
    """Create a compressor, using the dictionary if it is non-empty."""
    return zstandard.ZstdCompressor(
        level=level, dict_data=_load_dictionary(dictionary), **frame_options
    )


def create_decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    """Create the decompressor that matches `create_compressor` for the same dictionary."""
    return zstandard.ZstdDecompressor(dict_data=_load_dictionary(dictionary))


def _load_dictionary(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None
