"""Encode text to SentencePiece token ids and decode token ids back to text.

Both are row-wise column expressions. They are unaffected by document ids, duplicate rows or other
columns, and need no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from driftload.llm.arrays import (
    flatten_code_points,
    unflatten_bytes,
    flatten_bytes,
    sizes_to_offsets,
    iter_batch_slices,
)
from driftload.llm.viterbi import Segmenter
from driftload.llm.word_cache import WordCache

# The symbol SentencePiece uses to represent a space in a piece.
_SPACE_MARK = "▁"
_ROWS_PER_DECODING = 512


def load_codec(model_path: str) -> "PieceCodec":
    """Load a unigram or BPE model. Multi-word pieces and user-defined symbols are unsupported."""
    model_bytes = Path(model_path).read_bytes()
    model = ModelProto.FromString(model_bytes)
    _check_supported(model)
    trainer_spec = model.trainer_spec
    normalizer_spec = model.normalizer_spec
    normal_pieces = {
        id_: piece
        for id_, piece in enumerate(model.pieces)
        if piece.type == piece.NORMAL
    }
    scores = {
        piece.piece.replace(_SPACE_MARK, " "): piece.score
        for piece in normal_pieces.values()
    }
    surfaces = [
        _piece_to_bytes(piece, trainer_spec.unk_surface) for piece in model.pieces
    ]
    byte_ids = [
        id_ for id_, piece in enumerate(model.pieces) if piece.type == piece.BYTE
    ]
    return PieceCodec(
        segmenter=Segmenter(scores, merged=trainer_spec.model_type == TrainerSpec.BPE),
        piece_ids=np.array([*normal_pieces, trainer_spec.unk_id], np.int32),
        byte_ids=np.array(sorted(byte_ids, key=surfaces.__getitem__), np.int32),
        surfaces=pa.array(surfaces, pa.large_binary()),
        leading_space=normalizer_spec.add_dummy_prefix,
        single_spaces=normalizer_spec.remove_extra_whitespaces,
        normalizer=model_bytes if normalizer_spec.precompiled_charsmap else None,
    )


@dataclass(frozen=True)
class PieceCodec:
    """A SentencePiece encoder and decoder, created by ``load_codec``.

    ``piece_ids`` maps the segmenter's pieces to token ids, with the unknown piece last.
    ``byte_ids`` maps bytes to token ids, and is empty if the model has no byte fallback.
    """

    segmenter: Segmenter
    piece_ids: np.ndarray
    byte_ids: np.ndarray
    surfaces: pa.Array
    leading_space: bool
    single_spaces: bool
    normalizer: bytes | None

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as an array of token ids. Null stays null; empty text has no ids.

        The ids match the SentencePiece library's, except that a literal U+2581 is not treated as a
        space. Encoding is therefore lossless for a model with byte fallback and no character or
        whitespace normalization. Time and memory grow with word length: a word of a million
        characters takes about a minute.
        """

        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (ids for _, ids in self._encoded(batches))

        return arrow_udf(encode, "array<int>")(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text. Null stays null.

        Control pieces are skipped. Null and out-of-vocabulary ids decode as the unknown piece,
        and invalid UTF-8 bytes become U+FFFD.
        """

        def decode(id_lists: pa.Array) -> pa.Array:
            starts = range(0, len(id_lists), _ROWS_PER_DECODING)
            chunks = (id_lists.slice(start, _ROWS_PER_DECODING) for start in starts)
            return pa.concat_arrays(list(map(self._decoded, chunks)))

        return arrow_udf(decode, "string")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of ``ids`` and whether decoding ``restored`` the text, in one pass."""

        def encode_and_verify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts, ids in self._encoded(batches):
                restored = pc.equal(self._decoded(ids), texts).fill_null(True)
                yield pa.StructArray.from_arrays([ids, restored], ["ids", "restored"])

        return arrow_udf(encode_and_verify, "ids array<int>, restored boolean")(text)

    def _encoded(
        self, batches: Iterator[pa.Array]
    ) -> Iterator[tuple[pa.Array, pa.Array]]:
        word_cache = WordCache()
        for texts in (
            batch[rows] for batch in batches for rows in iter_batch_slices(batch)
        ):
            ids = word_cache.encode(
                self._normalized(texts), _word_start_mask, self._spell
            )
            yield texts, pa.ListArray.from_arrays(
                ids.offsets, ids.values, mask=texts.is_null()
            )

    def _decoded(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.piece_ids[-1])
        data, piece_offsets = flatten_bytes(self.surfaces.take(ids))
        text_offsets = piece_offsets[
            sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        first_ids = np.append(ids, -1)[
            piece_offsets.searchsorted(text_offsets[:-1], "right") - 1
        ]
        prefix_mask = np.isin(first_ids, self.piece_ids[:-1]) & self.leading_space
        texts = [
            (text.removeprefix(b" ") if has_dummy_prefix else text).decode(
                errors="replace"
            )
            for text, has_dummy_prefix in zip(
                unflatten_bytes(data, text_offsets).to_pylist(), prefix_mask
            )
        ]
        return pa.array(texts, pa.string(), mask=id_lists.is_null().to_numpy(False))

    def _normalized(self, texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        if self.normalizer:
            processor = SentencePieceProcessor(model_proto=self.normalizer)
            normalized = pa.array(processor.normalize(texts.to_pylist()), pa.string())
            return pc.replace_substring(normalized, _SPACE_MARK, " ")
        if self.single_spaces:
            texts = pc.ascii_trim(pc.replace_substring_regex(texts, "  +", " "), " ")
        if self.leading_space:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
            )
        return texts

    def _spell(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize words. Unknown characters use byte fallback, or else one unknown id per run."""
        code_points, offsets = flatten_code_points(words)
        pieces, ends = self.segmenter.split(code_points, offsets)
        is_unknown = pieces == self.segmenter.unknown
        ids_per_piece = np.ones(len(pieces), np.int64)
        if not len(self.byte_ids):
            ids_per_piece[1:] = ~(is_unknown[1:] & is_unknown[:-1]) | np.isin(
                ends[1:], offsets
            )
            ids = np.repeat(self.piece_ids[pieces], ids_per_piece)
        else:
            data, byte_offsets = flatten_bytes(
                pa.array(map(chr, code_points[ends[is_unknown]]), pa.string())
            )
            ids_per_piece[is_unknown] = np.diff(byte_offsets)
            ids = np.repeat(self.piece_ids[pieces], ids_per_piece)
            ids[np.repeat(is_unknown, ids_per_piece)] = self.byte_ids[data]
        return ids, sizes_to_offsets(ids_per_piece)[ends.searchsorted(offsets)]


def _check_supported(model: ModelProto) -> None:
    piece_types = ModelProto.SentencePiece
    if model.trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
        raise ValueError("Only unigram and BPE models are supported.")
    for piece in model.pieces:
        if piece.type in (piece_types.USER_DEFINED, piece_types.UNUSED):
            raise ValueError(
                f"The piece {piece.piece!r} is user-defined or switched off."
            )
        if piece.type == piece_types.NORMAL and _SPACE_MARK in piece.piece.lstrip(
            _SPACE_MARK
        ):
            raise ValueError(f"The piece {piece.piece!r} spans words.")


def _piece_to_bytes(piece: ModelProto.SentencePiece, unk_surface: str) -> bytes:
    """Return the bytes that a piece decodes to."""
    if piece.type == piece.BYTE:
        return bytes([int(piece.piece.strip("<>"), 16)])
    if piece.type == piece.NORMAL:
        return piece.piece.replace(_SPACE_MARK, " ").encode()
    return unk_surface.encode() if piece.type == piece.UNKNOWN else b""


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the first space in each run of spaces."""
    mask = data == ord(" ")
    mask[1:] &= ~mask[:-1]
    return mask
