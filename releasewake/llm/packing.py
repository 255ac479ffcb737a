"""Split documents into training sequences by dataset decomposition (Pouransari et al., 2024).

Each document is split into as many full-length pieces as possible, plus one piece per set bit of
the remaining length. Every piece is a separate sequence, so no sequence needs padding or mixes
documents. Pieces are bucketed by length, and batches are drawn from those buckets.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from releasewake.concurrency import get_shuffle_partitions
from releasewake.llm.batches import (
    bounds,
    segment_ids,
    slice_by_size,
    limit_arrow_batch_size,
)
from releasewake.llm.corpus import Corpus, tokenizer_file
from releasewake.llm.expressions import null_to_empty
from releasewake.llm.tokenizing import build_text_encoder
from releasewake.operators.ordering import sum_before
from releasewake.sources.scratch import materialize

TOKENIZER = "byte_bpe_50k.json"
MAX_LENGTH = 2048
END_ID = 1
TOKENS_PER_BATCH = 2**19

_ID_TYPE = np.dtype("<u4")
_SHARDS_PER_TASK = 4


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int = MAX_LENGTH,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and split the token ids into pieces, longest first.

    A null or empty text produces one piece containing only ``end_id``. Null document ids pass
    through, and duplicate rows are processed independently. No shuffle is required.

    Args:
        tokenizer_path: Path to a ``tokenizers`` file, which is broadcast to the executors.
        max_length: Maximum piece length. Must be a power of two.

    Returns:
        ``doc_id``, the piece's ``start`` offset and ``length``, the document's token count
        ``doc_tokens``, and the piece's ``ids`` as little-endian unsigned 32-bit integers.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("The maximum length must be a power of two.")
    limit_arrow_batch_size(docs.sparkSession)
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = build_text_encoder(tokenizer_json.value)
        for doc_ids, texts in (batch.columns for batch in batches):
            for row_slice in slice_by_size(pc.binary_length(texts).to_numpy()):
                token_ids = encode(texts[row_slice].cast(pa.string()))
                yield _pieces(doc_ids[row_slice], token_ids, max_length, end_id)
        pa.default_memory_pool().release_unused()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", null_to_empty("text").alias("text")).mapInArrow(
        tokenize_partition,
        f"doc_id {id_type}, start bigint, length bigint, doc_tokens bigint, ids binary",
    )


def bucket_pieces(
    pieces: DataFrame, tokens_per_batch: int = TOKENS_PER_BATCH, seed: int = 0
) -> DataFrame:
    """Shuffle the pieces within each ``length`` bucket and assign sequence and batch ids.

    Adds ``sequence_id`` (consecutive from 0, from the longest bucket to the shortest), the piece's
    ``offset`` in its sequence (always 0) and ``batch_id``. Within a bucket, each batch has
    ``tokens_per_batch`` tokens, although the first and last may have fewer. Buckets are sharded
    for id assignment so that the largest bucket is spread across all tasks.
    """
    materialized = materialize(pieces.drop("sequence_id"))
    shuffle_key = F.xxhash64("doc_id", "start", F.lit(seed))
    n_shards = _SHARDS_PER_TASK * get_shuffle_partitions(pieces.sparkSession)
    # Salt with the file row index to distinguish duplicate rows.
    shard = F.pmod(F.xxhash64(shuffle_key, "_metadata.row_index"), F.lit(n_shards))
    sharded = materialized.select(
        F.struct("*").alias("piece"),
        (shard - n_shards * F.col("length")).alias("shard"),
        shuffle_key.alias("lot"),
    )
    numbered = sum_before(
        sharded, [], ["lot"], F.lit(1), "sequence_id", band=F.col("shard")
    )
    batch_id = F.floor(F.col("sequence_id") * F.col("length") / tokens_per_batch)
    return numbered.select("piece.*", "sequence_id").withColumns(
        {"offset": F.lit(0).cast("bigint"), "batch_id": batch_id}
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences as Parquet to a new directory, partitioned by ``length``."""
    sequences.write.partitionBy("length").parquet(path)


def build_packing_manifest(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return all bucketed pieces, with the ``ids_crc32`` checksum in place of the token ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    pieces = tokenize_and_split(docs, tokenizer_path)
    return bucket_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def run_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence assignment and token id checksum of every piece in the corpus."""
    return build_packing_manifest(
        Corpus(spark, data_dir).documents, tokenizer_file(TOKENIZER)
    )


def _pieces(
    doc_ids: pa.Array, token_ids: pa.ListArray, max_length: int, end_id: int
) -> pa.RecordBatch:
    n_tokens = token_ids.value_lengths().to_numpy()
    flat_ids = np.insert(
        token_ids.flatten().to_numpy(), bounds(n_tokens)[1:], end_id
    ).astype(_ID_TYPE)
    doc_tokens = n_tokens.astype(np.int64) + 1
    piece_sizes = max_length >> np.arange(max_length.bit_length())
    piece_counts = doc_tokens[:, None] // piece_sizes
    piece_counts[:, 1:] %= 2
    lengths = np.repeat(np.tile(piece_sizes, len(token_ids)), piece_counts.ravel())
    doc_indices = segment_ids(piece_counts.sum(axis=1))
    token_offsets = bounds(lengths)
    byte_offsets = (token_offsets * _ID_TYPE.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(flat_ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": token_offsets[:-1] - bounds(doc_tokens)[doc_indices],
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
        }
    )
