"""Encode text to token ids using a ``tokenizers`` file, with a fast path for byte-level BPE."""

import json
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tiktoken import Encoding
from tokenizers import Tokenizer

from driftload.llm.arrays import flatten_bytes, sizes_to_offsets, iter_value_runs
from driftload.llm.word_cache import WordCache

# The regex that a byte-level tokenizer uses to split text before applying BPE merges.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The vocabulary maps these bytes to themselves, and the rest to code points from U+0100 in order.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


class ByteTokenizer:
    """Produces the same ids as ``tokenizers`` does for full texts, without adding special tokens.

    A byte-level tokenizer never merges a space with a preceding visible character. Texts are split
    at those boundaries, and only uncached words are encoded. Plain words use ``tiktoken``, which
    applies the same merges several times faster. Other tokenizer types encode the full texts.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._words = WordCache()
        config = json.loads(definition)
        self._ranks = _byte_ranks(config) if _supports_per_word_encoding(config) else {}
        added_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        token_to_id = self._ranks | added_tokens
        self._sizes = np.bincount(
            list(token_to_id.values()), list(map(len, token_to_id))
        ).astype(np.int64)
        added_first_chars = re.escape(
            "".join({token.decode()[0] for token in added_tokens})
        )
        # Plain words are short, contain no added tokens, and never merge when concatenated.
        self._plain = (
            rf"^ [^\x00{added_first_chars}]{{0,64}}[^\pC\pZ{added_first_chars}]$"
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of token ids for each text. Null texts produce an empty list."""
        if self._ranks:
            return self._words.encode(texts, _word_start_mask, self._spell)
        full_texts = texts.fill_null("").to_pylist()
        encodings = self._tokenizer.encode_batch_fast(
            full_texts, add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _merger(self) -> Encoding:
        return Encoding(
            "words",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    def _spell(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(words)
        ids = []
        for is_plain, run in iter_value_runs(
            pc.match_substring_regex(words, self._plain).to_numpy(False)
        ):
            if is_plain:
                text = str(data[offsets[run.start] : offsets[run.stop]], "utf-8")
                ids += self._merger.encode_ordinary(text)
            else:
                options = {"is_pretokenized": True, "add_special_tokens": False}
                ids += self._tokenizer.encode(words[run].to_pylist(), **options).ids
        ids = np.array(ids, np.int32)
        return ids, sizes_to_offsets(self._sizes[ids]).searchsorted(offsets)


def _supports_per_word_encoding(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(map(_is_within_word_token, config["added_tokens"]))
        and _are_merges_ordered_by_id(model)
    )


def _is_within_word_token(token: dict) -> bool:
    is_visible_ascii = all("!" <= char <= "~" for char in token["content"])
    return is_visible_ascii and not (token["lstrip"] or token["rstrip"])


def _are_merges_ordered_by_id(model: dict) -> bool:
    ids = [model["vocab"][token] for token in _merged_tokens(model)]
    return bool(ids) and ids == sorted(set(ids))


def _merged_tokens(model: dict) -> list[str]:
    return ["".join(merge).replace(" ", "") for merge in model.get("merges", [])]


def _byte_ranks(config: dict) -> dict[bytes, int]:
    """Map each single byte and each merged token to its token id."""
    byte_decoder = dict(
        enumerate(sorted(set(range(256)) - set(_VISIBLE_BYTES)), start=256)
    )
    tokens = [
        *map(chr, (*_VISIBLE_BYTES, *byte_decoder)),
        *_merged_tokens(config["model"]),
    ]
    vocab = config["model"]["vocab"]
    return {
        token.translate(byte_decoder).encode("latin-1"): vocab[token]
        for token in tokens
    }


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces that are guaranteed to follow a non-whitespace character."""
    space_indices = np.flatnonzero(data[2:] == ord(" ")) + 2
    prev_bytes = data[space_indices - 1]
    maybe_unicode_space = (prev_bytes >= 0x80) & np.isin(
        data[space_indices - 2], _UNICODE_SPACE_BYTES
    )
    is_word_start = np.zeros(len(data), bool)
    is_word_start[space_indices] = (prev_bytes > ord(" ")) & ~maybe_unicode_space
    return is_word_start
