"""Word shingle sets and fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017).

Two sketches match at a coordinate with probability equal to the Jaccard similarity of their sets,
and the number of matches is concentrated at least as tightly as with independent MinHashes. A
sketch with ``t`` coordinates needs only about ``t log t`` hashes plus one per element.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from releasewake.llm.batches import (
    bounds,
    hash_strings,
    to_list_array,
    mix64,
    segment_ids,
    concat_ranges,
    reduce_segments,
    slice_by_size,
    split_words,
)

_EMPTY_BIN = np.iinfo(np.uint64).max
_VALUE_BITS = 48
_BINS_PER_BATCH = 2**16
_RARE_SHINGLE_THRESHOLD = 16
_SHINGLES_PER_BATCH = 1024


class ShingleSets(NamedTuple):
    """Each text's sorted, distinct 64-bit shingle hashes in one flat array, with the set sizes."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def unpacked(cls, packed: pa.Array | pa.ChunkedArray) -> "ShingleSets":
        """Deserialize the binary values produced by `packed`."""
        sets = [_unpack(value) for value in packed]
        return cls(np.concatenate(sets), np.array([len(hashes) for hashes in sets]))

    def packed(self) -> pa.Array:
        """Serialize each set as one binary value."""
        offsets = (bounds(self.sizes) * self.hashes.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.hashes)]
        return pa.Array.from_buffers(pa.binary(), len(self.sizes), buffers)

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest of each set."""
        return [xxhash.xxh3_128_digest(value.as_buffer()) for value in self.packed()]


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Hash the distinct ``width``-word shingles of each text after ASCII lowercasing.

    A text with fewer words forms a single shingle. A text with no words yields an empty set.
    """
    vocabulary, word_ids, n_words = split_words(pc.ascii_lower(texts))
    # Zero-pad each text so the shingle of a short text does not extend into the next one.
    starts = bounds(n_words + width)
    word_hashes = np.zeros(starts[-1], np.uint64)
    word_hashes[concat_ranges(starts[:-1], n_words)] = hash_strings(vocabulary)[
        word_ids
    ]
    window_hashes = np.zeros(len(word_hashes), np.uint64)
    for shift, multiplier in enumerate(_hash_multipliers(width)):
        window_hashes[: len(word_hashes) - shift] += word_hashes[shift:] * multiplier
    counts = np.maximum(n_words - width + 1, n_words > 0)
    hashes = window_hashes[concat_ranges(starts[:-1], counts)]
    offsets = bounds(counts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return ShingleSets(hashes[is_first[:-1]], reduce_segments(is_first[:-1], counts))


def compute_sketches(sets: ShingleSets, n_bins: int) -> np.ndarray:
    """Compute a sketch matrix with one row of ``n_bins`` coordinates per set.

    Each round rehashes every element to a bin and a value. A bin keeps the minimum value from the
    first round that hits it, and a set is done once all its bins are filled. After ``n_bins``
    rounds, each further round assigns all elements to the next bin, so even a singleton set fills
    every coordinate. An empty set leaves all bins empty.
    """
    bins = np.full((len(sets.sizes), n_bins), _EMPTY_BIN)
    pending = np.flatnonzero(sets.sizes)
    elements = sets.hashes
    row_offsets = segment_ids(sets.sizes) * n_bins
    for round_index, seed in enumerate(_hash_multipliers(2 * n_bins)):
        if len(pending) == 0:
            break
        hashes = mix64(elements ^ seed)
        if round_index < n_bins:
            bin_index = ((hashes >> 32) * np.uint64(n_bins) >> 32).view(np.int64)
        else:
            bin_index = round_index - n_bins
        values = hashes & np.uint64(2**_VALUE_BITS - 1) | np.uint64(
            round_index << _VALUE_BITS
        )
        np.minimum.at(bins.ravel(), row_offsets + bin_index, values)
        has_empty_bin = bins[pending].max(axis=1) == _EMPTY_BIN
        if not has_empty_bin.all():
            is_pending = np.repeat(has_empty_bin, sets.sizes[pending])
            pending = pending[has_empty_bin]
            elements = elements[is_pending]
            row_offsets = row_offsets[is_pending]
    return bins


def band_keys(sets: ShingleSets, n_bands: int, band_rows: int) -> pa.ListArray:
    """Return one LSH key per band of ``band_rows`` coordinates for each set, or none if empty."""
    n_bins = n_bands * band_rows
    offsets = bounds(sets.sizes)
    keys = np.empty((len(sets.sizes), n_bands), np.uint64)
    for chunk in slice_by_size(np.full(len(sets.sizes), n_bins), _BINS_PER_BATCH):
        chunk_sets = ShingleSets(
            sets.hashes[offsets[chunk.start] : offsets[chunk.stop]], sets.sizes[chunk]
        )
        weighted = compute_sketches(chunk_sets, n_bins) * _hash_multipliers(n_bins)
        keys[chunk] = weighted.reshape(-1, n_bands, band_rows).sum(axis=2)
    is_nonempty = sets.sizes > 0
    return to_list_array(
        keys[is_nonempty].ravel().view(np.int64), is_nonempty * n_bands
    )


def overlaps(left: pa.Array, right: pa.Array) -> pa.Array:
    """Return the intersection size of each pair of packed sets."""
    merged = (
        np.sort(np.concatenate([_unpack(a), _unpack(b)])) for a, b in zip(left, right)
    )
    return pa.array(
        [np.count_nonzero(hashes[1:] == hashes[:-1]) for hashes in merged], pa.int64()
    )


def overlap_matrix(sets: ShingleSets) -> np.ndarray:
    """Compute the intersection size of every pair of different sets in a block.

    Rare shingles are counted by enumerating the pairs of sets that contain them. Frequent shingles
    are counted by multiplying the set-by-shingle incidence matrix by its transpose.
    """
    order = np.argsort(sets.hashes)
    hashes = sets.hashes[order]
    set_ids = segment_ids(sets.sizes)[order]
    shingle_ids = np.cumsum(np.append(False, hashes[1:] != hashes[:-1]))
    doc_freq = np.bincount(shingle_ids)
    n_sets = len(sets.sizes)
    is_rare = doc_freq[shingle_ids] <= _RARE_SHINGLE_THRESHOLD
    n_remaining = np.cumsum(doc_freq)[shingle_ids] - np.arange(len(shingle_ids)) - 1
    counts = np.zeros((n_sets, n_sets), np.int64)
    indices = np.flatnonzero(is_rare)
    for step in range(1, _RARE_SHINGLE_THRESHOLD):
        indices = indices[n_remaining[indices] >= step]
        np.add.at(
            counts.ravel(), set_ids[indices] * n_sets + set_ids[indices + step], 1
        )
    counts += counts.T
    rows = set_ids[~is_rare]
    columns = (np.cumsum(doc_freq > _RARE_SHINGLE_THRESHOLD) - 1)[shingle_ids[~is_rare]]
    for chunk in slice_by_size(np.diff(columns, append=0), _SHINGLES_PER_BATCH):
        incidence = np.zeros((n_sets, _SHINGLES_PER_BATCH), np.float32)
        incidence[rows[chunk], columns[chunk] % _SHINGLES_PER_BATCH] = 1
        counts += (incidence @ incidence.T).astype(np.int32)
    return counts


def _unpack(packed: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(packed.as_buffer(), np.uint64)


def _hash_multipliers(count: int) -> np.ndarray:
    """Generate deterministic pseudorandom odd integers."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64)) | 1
