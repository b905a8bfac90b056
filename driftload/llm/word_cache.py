"""Tokenize texts with a word-level cache, encoding each distinct word roughly once per task."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from driftload.llm.arrays import unflatten_bytes, flatten_bytes

# Cache the first words seen, up to this many bytes. Frequent words tend to appear early.
_MAX_BYTES = 4 * 2**20
_ID_BYTES = 4

# Encodes an array of words as flattened token ids and per-word offsets.
WordEncoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


class WordCache:
    """A cache of token ids by word for a single tokenizer."""

    def __init__(self):
        self._words = self._spellings = pa.array([], pa.large_binary())

    def encode(
        self,
        texts: pa.Array,
        is_word_start: Callable[[np.ndarray], np.ndarray],
        encode_words: WordEncoder,
    ) -> pa.Array:
        """Return each text's token ids. ``is_word_start`` marks byte boundaries no token spans."""
        data, offsets = flatten_bytes(texts)
        is_boundary = np.append(is_word_start(data), True)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        n_cached = len(self._words)
        # Dictionary indices follow first appearance, so cached words keep their indices.
        words = pa.concat_arrays(
            [self._words, unflatten_bytes(data, word_offsets)]
        ).dictionary_encode()
        encodings = self._spellings
        if len(new_words := words.dictionary[n_cached:]):
            ids, bounds = encode_words(new_words.cast(pa.large_string()))
            new_encodings = unflatten_bytes(
                ids.astype("<i4").view(np.uint8), bounds * _ID_BYTES
            )
            encodings = pa.concat_arrays([encodings, new_encodings])
        n_retained = (
            flatten_bytes(words.dictionary)[1].searchsorted(_MAX_BYTES, "right") - 1
        )
        self._words, self._spellings = (
            words.dictionary[:n_retained],
            encodings[:n_retained],
        )
        ids, bounds = flatten_bytes(encodings.take(words.indices[n_cached:]))
        id_offsets = bounds[word_offsets.searchsorted(offsets)] // _ID_BYTES
        return pa.ListArray.from_arrays(id_offsets.astype(np.int32), ids.view("<i4"))
