"""Deduplicate passages across a corpus by hashing sliding windows of consecutive sentences."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    get,
    length,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
    zip_with,
)

from driftload.functions.expressions import let
from driftload.llm.arrays import sizes_to_offsets, iter_batch_slices, hash_128
from driftload.llm.frames import (
    ROW_KEY,
    select_keyed_texts,
    materialize,
    text_columns,
    join_findings,
)
from driftload.operators.skew import join_lookup

# A sentence ends at a newline, a terminator followed by whitespace, or a full-width terminator.
# The pattern starts with a class of their final bytes so the search can skip all other bytes.
_SENTENCE_END = re.compile(
    rb"[\n.!?\x82\x81\x9f]"
    + r"""(?:(?<=\n)|(?<=[.!?])["')\]]*+(?=\s)|(?<=。|！|？))\s*+""".encode()
)
_KEY = ["high", "low"]
_SPANS_SCHEMA = "doc_id long, text_hash long, high long, low long, start int, end int, again boolean"


@dataclass(frozen=True)
class SpanRule:
    """Defines the spans to hash: one starting and one ending at each sentence.

    A span has ``sentences`` sentences, extended to at least ``min_bytes`` so that a few short
    phrases do not match by chance. If they exceed ``ample_bytes``, the span keeps those that fit
    (at least one), and its hash includes enough of the adjacent sentence to reach that size. This
    also detects passages with only one or two complete sentences between partial ones, and always
    does so if the passage is twice ``ample_bytes`` long. The defaults are about 20 and 30 words.
    """

    sentences: int = 3
    min_bytes: int = 120
    ample_bytes: int = 180

    def spans(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each span's hash and byte range, and whether it occurs earlier in the same text."""
        for docs in (
            batch[rows]
            for batch in batches
            for rows in iter_batch_slices(batch["text"])
        ):
            doc_spans = [
                self._of_text(text)
                for text in docs["text"].cast(pa.binary()).to_pylist()
            ]
            rows = np.repeat(
                np.arange(len(doc_spans)),
                [len(starts) for _, starts, _, _ in doc_spans],
            )
            hashes, starts, ends, is_duplicate = map(np.concatenate, zip(*doc_spans))
            columns = {name: docs[name].take(rows) for name in ROW_KEY}
            columns |= {
                "high": hashes[:, 0],
                "low": hashes[:, 1],
                "start": starts,
                "end": ends,
            }
            yield pa.record_batch(columns | {"again": is_duplicate})

    def _of_text(self, text: bytes) -> tuple[np.ndarray, ...]:
        content_start = len(text) - len(text.lstrip())
        boundaries = [
            content_start,
            *(match.end() for match in _SENTENCE_END.finditer(text, content_start)),
        ]
        if boundaries[-1] < len(text):
            boundaries.append(len(text))
        sentences = [
            text[start:end].rstrip() + b"\n"
            for start, end in zip(boundaries, boundaries[1:])
        ]
        offsets = sizes_to_offsets(list(map(len, sentences)))
        starts, ends = self._hashed_ranges(offsets)
        normalized = b"".join(sentences)
        spans = [normalized[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
        first_seen = {}
        is_duplicate = [
            first_seen.setdefault(span, i) < i for i, span in enumerate(spans)
        ]
        boundaries = np.array(boundaries, np.int32)
        start_indices = offsets.searchsorted(starts)
        end_indices = offsets.searchsorted(ends, "right") - 1
        return (
            hash_128(spans),
            boundaries[start_indices],
            boundaries[end_indices],
            np.array(is_duplicate, bool),
        )

    def _hashed_ranges(self, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct byte ranges to hash, given the sentence offsets."""
        total = offsets[-1]
        starts, ends = self._opening(offsets)
        reversed_starts, reversed_ends = self._opening(total - offsets[::-1])
        backward_keys = (total - reversed_ends) * (total + 1) + total - reversed_starts
        return np.divmod(
            np.union1d(starts * (total + 1) + ends, backward_keys), total + 1
        )

    def _opening(self, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte range starting at each sentence that has enough text left for a span."""
        starts, total = offsets[:-1], offsets[-1]
        end_indices = np.arange(len(starts)) + self.sentences
        end_indices = np.maximum(
            end_indices, offsets.searchsorted(starts + self.min_bytes)
        )
        uncapped_ends = np.append(offsets, total + 1).take(end_indices, mode="clip")
        ends = np.minimum(
            uncapped_ends, np.maximum(starts + self.ample_bytes, offsets[1:])
        )
        return starts[ends <= total], ends[ends <= total]


def remove_repeated_passages(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove the sentences of duplicate spans from ``text``, keeping each span's first occurrence.

    The first occurrence is the earliest in the document with the smallest id. Span comparison
    ignores whitespace between sentences. Adds ``n_removed_chars`` and ``removed_spans``, the
    removed UTF-8 byte ranges from ``start`` to ``end`` (exclusive).

    Only hashes are compared across the corpus. They are pre-aggregated to their smallest document
    id before the shuffle, and the join back is salted to handle skew from very common spans.

    All rows are preserved. Null and empty texts and rows without an id are left unchanged and do
    not affect other rows. Rows with the same id are not deduplicated against each other. Texts are
    never truncated, and empty input returns an empty result.
    """
    texts = select_keyed_texts(docs).dropna(subset=["doc_id", "text"])
    spans = materialize(texts.mapInArrow(rule.spans, _SPANS_SCHEMA))
    distinct_doc_spans = spans.where("NOT again")
    owners = materialize(
        distinct_doc_spans.groupBy(*_KEY)
        .agg(F.min("doc_id").alias("owner"), count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    duplicate_spans = materialize(
        join_lookup(distinct_doc_spans, owners, _KEY)
        .where("doc_id > owner")
        .drop("owner")
        .unionByName(spans.where("again"))
        .groupBy(*ROW_KEY)
        .agg(collect_set(struct("start", "end")).alias("spans"))
        .select(
            *ROW_KEY, let(_drop_nested_spans(col("spans")), _merged).alias("finding")
        )
    )

    def build_output_columns(removed_spans: Column) -> dict[str, Column]:
        text = _remove_byte_ranges(col("text"), removed_spans)
        return text_columns(docs, text) | {
            "n_removed_chars": zeroifnull(length("text") - length(text)).cast("long"),
            "removed_spans": coalesce(removed_spans, array()),
        }

    return join_findings(docs, duplicate_spans, build_output_columns)


def _drop_nested_spans(spans: Column) -> Column:
    """Return sorted, non-nested spans that cover the same bytes as the input."""
    return arrays_zip(
        *(sort_array(spans[field]).alias(field) for field in ("start", "end"))
    )


def _merged(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. The input must be sorted and non-nested."""
    first_spans = F.filter(
        spans, lambda span, i: (i == 0) | (span.start > get(spans, i - 1).end)
    )
    last_spans = F.filter(
        spans, lambda span, i: coalesce(span.end < get(spans, i + 1).start, lit(True))
    )
    return zip_with(
        first_spans,
        last_spans,
        lambda first, last: struct(first.start.alias("start"), last.end.alias("end")),
    )


def _remove_byte_ranges(text: Column, ranges: Column) -> Column:
    def concat_remaining(text_bytes: Column) -> Column:
        starts = array_prepend(ranges.end, 0)
        ends = array_append(ranges.start, length(text_bytes))
        segments = zip_with(
            starts, ends, lambda start, end: text_bytes.substr(start + 1, end - start)
        )
        return array_join(segments.cast("array<string>"), "")

    return when(ranges.isNull(), text).otherwise(
        let(text.cast("binary"), concat_remaining)
    )
