"""Extract two separate feature views of a document: text content, and page metadata and layout."""

import math
import operator
import zlib
from collections import Counter
from collections.abc import Sequence
from itertools import combinations_with_replacement
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, lit, pmod, xxhash64

from driftload.functions.expressions import quoted

VIEWS = ("content", "page")

_WORD_BUCKETS = 64
_TAG_BUCKETS = 64
# Byte classes. Unlisted ASCII bytes count as symbols, and non-ASCII bytes map to the last class.
_CLASSES = (ascii_lowercase, ascii_uppercase, digits, " \t\r\n", ".!?", ",;:'\"")
_SYMBOL = len(_CLASSES)
_N_CLASSES = len(_CLASSES) + 2
_CLASS_OF_BYTE = bytes(
    next(
        (class_id for class_id, chars in enumerate(_CLASSES) if chr(byte) in chars),
        _SYMBOL,
    )
    for byte in range(128)
) + bytes([_SYMBOL + 1] * 128)


def tags(metadata: Sequence[str]) -> Column:
    """Hash each metadata column's value to a feature bucket. Null is treated as a regular value."""
    hashes = (xxhash64(lit(name), quoted(name).cast("string")) for name in metadata)
    return array(*(pmod(value, lit(_TAG_BUCKETS)) for value in hashes)).cast(
        "array<int>"
    )


def extract_features(texts: pa.Array, tag_lists: pa.Array) -> dict[str, np.ndarray]:
    """Return a feature matrix for each of the ``VIEWS``, with one row per document."""
    encoded = texts.fill_null("").cast(pa.binary()).to_pylist()
    codec = pa.Codec("zstd", 1)
    page_vectors = (
        _page_features(text, doc_tags, codec)
        for text, doc_tags in zip(encoded, tag_lists.to_pylist())
    )
    return {
        "content": np.array(list(map(_content_features, encoded)), np.float32),
        "page": np.array(list(page_vectors), np.float32),
    }


def _content_features(text: bytes) -> np.ndarray:
    """Compute word repetition, hashed bag-of-words and character-class bigram features."""
    words = text.split()
    counts = Counter(words)
    # Smooth the ratios so that a single repeat in a very short text has little effect.
    smoothed_total = len(words) + 10
    repetition = [
        (len(words) - len(counts)) / smoothed_total,
        (max(counts.values(), default=1) - 1) / smoothed_total,
        sum(map(operator.eq, words, words[1:])) / smoothed_total,
    ]
    buckets = (
        np.fromiter(map(zlib.crc32, counts), np.int64, len(counts)) % _WORD_BUCKETS
    )
    term_freqs = (
        np.bincount(buckets, np.fromiter(counts.values(), float), _WORD_BUCKETS)
        / smoothed_total
    )
    classes = np.frombuffer(text.translate(_CLASS_OF_BYTE), np.uint8)
    bigram_counts = np.bincount(
        classes[:-1] * _N_CLASSES + classes[1:], minlength=_N_CLASSES**2
    )
    return np.sqrt(
        np.concatenate([repetition, term_freqs, bigram_counts / (len(text) + 50)])
    )


def _page_features(text: bytes, doc_tags: list[int], codec: pa.Codec) -> np.ndarray:
    """Compute crawl-level features from metadata, size, compression ratio and line layout."""
    lines = text.split(b"\n")
    stats = [
        math.log1p(len(text)),
        math.log(len(lines)),
        math.log1p(max(map(len, lines))),
        math.log((codec.compress(text).size + 50) / (len(text) + 50)),
    ]
    interactions = [a * b for a, b in combinations_with_replacement(stats, 2)]
    tag_counts = np.bincount(np.array(doc_tags, np.int64), minlength=_TAG_BUCKETS)
    return np.concatenate([stats, interactions, tag_counts])
