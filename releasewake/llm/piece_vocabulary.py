"""Convert a SentencePiece BPE vocabulary into merge rules for a `BpeMerger`."""

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from releasewake.llm.batches import (
    code_points,
    to_list_array,
    segment_ids,
    reduce_segments,
)
from releasewake.llm.merge_agenda import MergeRule, BpeMerger

_N_CODE_POINTS = 0x110000
_UTF8_LENGTH_THRESHOLDS = [0x80, 0x800, 0x10000]


class PieceVocabulary:
    """BPE encoder for normalised strings. Any two symbols that form a piece can be merged.

    A symbol is a piece id or, for an out-of-vocabulary (OOV) character, its code point plus the
    vocabulary size.
    """

    def __init__(self, model: SentencePieceProcessor) -> None:
        self._size = model.get_piece_size()
        self._unknown = model.unk_id()
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        piece_ids = {
            model.id_to_piece(piece_id): piece_id
            for piece_id in range(self._size)
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self._symbols = np.arange(_N_CODE_POINTS, dtype=np.int32) + self._size
        self._is_joined = np.zeros(1 << 16, bool)
        merges = []
        for piece, piece_id in piece_ids.items():
            if len(piece) == 1:
                self._symbols[ord(piece)] = piece_id
            for split_index in range(1, len(piece)):
                parts = piece[:split_index], piece[split_index:]
                self._is_joined[parts[0].encode()[-1] << 8 | parts[1].encode()[0]] = (
                    True
                )
                if all(part in piece_ids or len(part) == 1 for part in parts):
                    left, right = (
                        piece_ids.get(part, self._size + ord(part[0])) for part in parts
                    )
                    merges.append(
                        MergeRule(left, right, piece_id, model.get_score(piece_id))
                    )
        self._agenda = BpeMerger(merges)

    def may_cut(self, data: np.ndarray) -> np.ndarray:
        """Flag each UTF-8 byte after the first if no piece can span the boundary before it."""
        may_merge = self._is_joined[data[:-1].astype(np.uint16) << 8 | data[1:]]
        return ~may_merge & (data[1:] & 0xC0 != 0x80)

    def encode(self, strings: pa.Array) -> pa.ListArray:
        """Return the token ids of each string.

        Out-of-vocabulary characters use byte fallback if the model supports it, and otherwise map
        to the unknown id.
        """
        characters, lengths = code_points(strings)
        symbols, counts = self._agenda.merge(self._symbols[characters], lengths)
        is_oov = symbols >= self._size
        if self._unknown in self._byte_ids:
            return to_list_array(np.where(is_oov, self._unknown, symbols), counts)
        oov_code_points = (symbols[is_oov] - self._size).astype("<u4")
        oov_bytes = np.frombuffer(
            oov_code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids_per_symbol = np.ones(len(symbols), np.int64)
        ids_per_symbol[is_oov] += np.searchsorted(
            _UTF8_LENGTH_THRESHOLDS, oov_code_points, side="right"
        )
        token_ids = np.repeat(symbols, ids_per_symbol)
        token_ids[np.repeat(is_oov, ids_per_symbol)] = self._byte_ids[oov_bytes]
        return to_list_array(token_ids, reduce_segments(ids_per_symbol, counts))

    def join_unknown(self, token_ids: pa.ListArray) -> pa.ListArray:
        """Collapse consecutive unknown ids within each text into one."""
        flat_ids = token_ids.flatten().to_numpy()
        counts = token_ids.value_lengths().to_numpy()
        is_unknown = flat_ids == self._unknown
        if not is_unknown.any():
            return token_ids
        keep_mask = np.append(
            True,
            ~(is_unknown[1:] & is_unknown[:-1]) | (np.diff(segment_ids(counts)) > 0),
        )
        return to_list_array(flat_ids[keep_mask], reduce_segments(keep_mask, counts))
