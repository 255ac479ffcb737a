"""Encode and decode text with a SentencePiece BPE model.

Texts are split at character boundaries that no piece can span, and each task runs BPE merges only
once per distinct segment. In every Arrow batch, the token ids of all new segments and of a sample
of full texts are validated against the sentencepiece library.
"""

from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from releasewake.llm.batches import (
    MemoizedStringFunction,
    encode_by_segment,
    apply_text_udf,
    slice_by_size,
)
from releasewake.llm.corpus import Corpus, tokenizer_file
from releasewake.llm.expressions import with_struct_fields
from releasewake.llm.piece_vocabulary import PieceVocabulary

VALIDATION_INTERVAL = 32

# Appending this protobuf field to a serialized model disables its normaliser: no character map,
# no leading space, and repeated spaces are preserved.
_DISABLE_NORMALISER_PROTO = bytes([0x1A, 6, 0x12, 0, 0x18, 0, 0x20, 0])


class _Codec:
    """Per-task SentencePiece encoder and decoder."""

    def __init__(self, model_proto: bytes, check_every: int) -> None:
        self._library = SentencePieceProcessor(model_proto=model_proto)
        self._plain_library = SentencePieceProcessor(
            model_proto=model_proto + _DISABLE_NORMALISER_PROTO
        )
        self._pieces = PieceVocabulary(self._library)
        self._encode_segments = MemoizedStringFunction(self._merge_segments)
        self._check_every = check_every

    def encode(self, texts: pa.Array) -> list[pa.Array]:
        raw_texts = texts.to_pylist()
        normalized = pa.array(map(self._library.normalize, raw_texts), pa.string())
        ids = encode_by_segment(normalized, self._pieces.may_cut, self._encode_segments)
        ids = self._pieces.join_unknown(ids)
        _validate_token_ids(
            ids[:: self._check_every], raw_texts[:: self._check_every], self._library
        )
        return [ids]

    def encode_and_decode(self, texts: pa.Array) -> list[pa.Array]:
        (ids,) = self.encode(texts)
        return [ids, _decode(self._library, ids)]

    def _merge_segments(self, segments: pa.Array) -> pa.ListArray:
        ids = self._pieces.encode(segments)
        _validate_token_ids(
            self._pieces.join_unknown(ids), segments.to_pylist(), self._plain_library
        )
        return ids


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    decode: bool = False,
    check_every: int = VALIDATION_INTERVAL,
) -> DataFrame:
    """Tokenize each row's full ``text`` into an ``ids`` column, without BOS or EOS tokens.

    Null or empty text yields no ids. Rows are encoded independently, with no deduplication or
    shuffle.

    Args:
        model_path: Path to a ``.model`` file, which is broadcast to the executors.
        decode: Also add the ``decoded`` text in the same pass, to show where encoding is lossy.
        check_every: Validate every nth full text of each batch against the library, in addition
            to all segments. A mismatch fails the job.
    """
    model = _broadcast_model(model_path)
    if decode:
        schema, method = "ids array<int>, decoded string", "encode_and_decode"
    else:
        schema, method = "ids array<int>", "encode"
    encoded = apply_text_udf(
        "text", schema, lambda: getattr(_Codec(model.value, check_every), method)
    )
    return with_struct_fields(docs, encoded)


def decode_pieces(ids: Column | str, model_path: str) -> Column:
    """Decode an array of token ids to text. A null or empty array yields an empty string."""
    model = _broadcast_model(model_path)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model.value)
        for batch in batches:
            for chunk in slice_by_size(
                pc.list_value_length(batch).fill_null(0).to_numpy()
            ):
                yield _decode(processor, batch[chunk].fill_null([]))

    return F.arrow_udf(decode_batches, "string")(F.array_compact(ids))


def run_sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = Corpus(spark, data_dir).documents
    return encode_pieces(
        docs, tokenizer_file("piece_bpe_32k.model"), decode=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _broadcast_model(model_path: str) -> Broadcast:
    return SparkSession.active().sparkContext.broadcast(Path(model_path).read_bytes())


def _validate_token_ids(
    ids: pa.ListArray, texts: list[str], processor: SentencePieceProcessor
) -> None:
    expected = np.fromiter(
        chain.from_iterable(processor.encode(texts, num_threads=1)), np.int32
    )
    if not np.array_equal(ids.flatten(), expected):
        raise ValueError(
            "The ids differ from the sentencepiece library's. Only merge-type models without "
            "user-defined or unused pieces are supported."
        )


def _decode(processor: SentencePieceProcessor, ids: pa.ListArray) -> pa.Array:
    rows = (row.values.to_numpy().tolist() for row in ids)
    return pa.array([processor.decode(row) if row else "" for row in rows], pa.string())
