"""Vectorized, memory-bounded text processing within a task, using Arrow and NumPy."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from releasewake.llm.expressions import null_to_empty

BatchFunction = Callable[[pa.Array], Sequence]

# Intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 1024**2
MEMO_BYTES = 32 * 1024**2

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * SLICE_BYTES


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batch size to `BATCH_BYTES` unless a limit is already configured.

    Text batches would reach Spark's 64 MB default, and each task holds several copies off-heap.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def apply_text_udf(
    text: Column | str, schema: str, start: Callable[[], BatchFunction]
) -> Column:
    """Compute a struct from each complete text with an Arrow UDF, treating null text as empty.

    ``start`` is called once per task to create the batch function. That function receives about
    `SLICE_BYTES` of text per call and returns one sequence of values per schema field.
    """
    limit_arrow_batch_size(SparkSession.active())
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = start()
        for texts in batches:
            for batch_slice in slice_by_size(pc.binary_length(texts).to_numpy()):
                results = zip(
                    batch_fn(texts[batch_slice].cast(pa.string())), fields, strict=True
                )
                arrays = [pa.array(values, field.type) for values, field in results]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(process_batches, result_type)(null_to_empty(text))


def slice_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split items into contiguous slices that exceed ``limit`` by at most their last item size."""
    slice_ids = bounds(sizes)[:-1] // limit
    offsets = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(sizes)]
    return map(slice, offsets[:-1], offsets[1:])


def bounds(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and the length of each list."""
    return pa.ListArray.from_arrays(bounds(lengths).astype(np.int32), values)


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of contiguous segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + lengths[i])`` into one array."""
    offsets = bounds(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def reduce_segments(
    values: np.ndarray, lengths: np.ndarray, combine: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each contiguous segment with ``combine`` (sum by default). Empty segments yield 0."""
    result = np.zeros(
        (len(lengths), *values.shape[1:]), np.result_type(values, np.int64)
    )
    non_empty = lengths > 0
    result[non_empty] = combine.reduceat(
        values, bounds(lengths)[:-1][non_empty], dtype=result.dtype
    )
    return result


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    mixed = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


class TokenizedWords(NamedTuple):
    """Dictionary-encoded words from a batch of texts split on ASCII whitespace.

    Attributes:
        vocabulary: The distinct words.
        codes: The vocabulary index of each word, in order across all texts.
        counts: The number of words in each text.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> TokenizedWords:
    """Split texts into words on ASCII whitespace. The input must not contain nulls."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    counts = reduce_segments(is_word, tokens.value_lengths().to_numpy())
    return TokenizedWords(encoded.dictionary, codes[is_word], counts)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets (see `bounds`)."""
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the code point count per text."""
    utf32_bytes = utf8_bytes(texts)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), pc.utf8_length(texts).to_numpy()


class MemoizedStringFunction:
    """Wrap a vectorized function of distinct strings and cache its result for each string.

    The cache is cleared when it exceeds `MEMO_BYTES`.
    """

    def __init__(self, compute: Callable[[pa.Array], pa.Array]) -> None:
        self._compute = compute
        self._keys = pa.array([], pa.string())
        self._values = compute(self._keys)

    def __call__(self, keys: pa.Array) -> pa.Array:
        if self._keys.nbytes + self._values.nbytes > MEMO_BYTES:
            self._keys, self._values = self._keys[:0], self._values[:0]
        # Build the hash table on the requested keys, which are usually fewer than the cached keys.
        request_indices = pc.index_in(self._keys, keys).fill_null(-1).to_numpy()
        hits = np.flatnonzero(request_indices >= 0)
        cache_indices = np.full(len(keys), -1)
        cache_indices[request_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._keys) + np.arange(len(misses))
        new_keys = keys.take(misses)
        self._values = pa.concat_arrays([self._values, self._compute(new_keys)])
        self._keys = pa.concat_arrays([self._keys, new_keys])
        return self._values.take(cache_indices)


def encode_by_segment(
    texts: pa.Array,
    may_cut: Callable[[np.ndarray], np.ndarray],
    encode: Callable[[pa.Array], pa.Array],
) -> pa.ListArray:
    """Return the token ids of each text, encoding each distinct segment only once.

    Args:
        may_cut: Takes a byte array and returns a mask over all bytes but the first, marking the
            positions where a token is guaranteed to start.
        encode: Returns the list of token ids for each segment.
    """
    data, text_offsets = utf8_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = may_cut(data)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    segments = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    dict_encoded = segments.dictionary_encode()
    ids = encode(dict_encoded.dictionary).take(dict_encoded.indices)
    return pa.ListArray.from_arrays(
        ids.offsets.take(np.searchsorted(boundaries, text_offsets)), ids.values
    )
