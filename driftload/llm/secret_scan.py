"""Detect and redact credentials in text using known patterns and Shannon entropy.

Each text is scanned within its partition, so no shuffle is needed.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce
from pyspark.sql.pandas.types import from_arrow_type

from driftload.llm.frames import text_columns


class Secret(NamedTuple):
    """The location of a secret, as zero-based, end-exclusive code point offsets.

    ``start`` and ``end`` delimit the value. The full match also includes context like ``token=``.
    """

    kind: str
    start: int
    end: int
    match_start: int
    match_end: int


class SecretPattern(NamedTuple):
    """A known secret format. The capture group must have at least ``shortest`` characters."""

    kind: str
    pattern: str
    shortest: int


class CharacterClass(NamedTuple):
    """An entropy rule: flags a run of ``alphabet`` if any ``window`` reaches ``bits`` per char."""

    kind: str
    alphabet: str
    window: int
    bits: float

    @property
    def pattern(self) -> str:
        """Regex matching runs of at least ``window`` characters."""
        return f"{self.alphabet}{{{self.window},}}"


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    SecretPattern("access", r"(AKIA[A-Z0-9]+)", 20),
    SecretPattern("hex", r"([0-9a-f]{24,})", 24),
)

# Nearly all random strings of the window length reach these entropy thresholds.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "[0-9a-fA-F]", 20, 2.8),
    CharacterClass("entropy_base36", "[A-Z0-9]", 20, 3.3),
    CharacterClass("entropy_base64", "[A-Za-z0-9+/_-]", 24, 3.85),
)

# High-entropy false positives: UUIDs, numbers, words, identifiers and paths made of words,
# alphabet sequences, and documentation placeholders.
DEFAULT_ALLOWED_PATTERNS = (
    r"(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})",
    r"[0-9/_+-]+",
    r"[A-Z_/-]+",
    r"(?:[A-Z]?[a-z]{2,}+|[0-9]{0,4}+[_/-])++[0-9]{0,4}",
    r"(?i:.*(?:abcdefgh|01234567|example|placeholder|dummy).*)",
)

_OFFSET_FIELDS = dict.fromkeys(["start", "end", "match_start", "match_end"], pa.int64())
_SECRET_LIST_TYPE = pa.list_(pa.struct({"kind": pa.string()} | _OFFSET_FIELDS))


@dataclass(frozen=True)
class SecretRules:
    """Secret detection rules. Patterns in ``shapes`` and ``classes`` must work in ``re`` and RE2.

    The allowlist (``allowed_values`` and ``allowed_patterns``) must match a candidate in full.
    It only suppresses entropy findings: matches of known patterns are always reported.
    """

    shapes: tuple[SecretPattern, ...] = SECRET_PATTERNS
    classes: tuple[CharacterClass, ...] = CHARACTER_CLASSES
    allowed_patterns: tuple[str, ...] = DEFAULT_ALLOWED_PATTERNS
    allowed_values: frozenset[str] = frozenset()

    def scan(self, texts: pa.Array) -> Iterator[tuple[int, str, list[Secret]]]:
        """Yield the row index, text and secrets for each text that contains a secret."""
        combined_pattern = "|".join(
            rule.pattern for rule in (*self.shapes, *self.classes)
        )
        candidate_rows = pc.indices_nonzero(
            pc.match_substring_regex(texts, combined_pattern)
        )
        for row in candidate_rows.to_pylist():
            text = texts[row].as_py()
            secrets = list(self._by_shape(text))
            seen_spans = {(secret.start, secret.end) for secret in secrets}
            for secret in self._by_entropy(text):
                if (secret.start, secret.end) not in seen_spans:
                    seen_spans.add((secret.start, secret.end))
                    secrets.append(secret)
            if secrets:
                yield row, text, sorted(secrets, key=lambda secret: secret.start)

    def _by_shape(self, text: str) -> Iterator[Secret]:
        for rule in self.shapes:
            for match in re.finditer(rule.pattern, text, re.ASCII):
                if len(match[1]) >= rule.shortest:
                    yield Secret(rule.kind, *match.span(1), *match.span())

    def _by_entropy(self, text: str) -> Iterator[Secret]:
        for rule in self.classes:
            for match in re.finditer(rule.pattern, text):
                entropies = window_entropies(match[0], rule.window)
                if not self._allows(match[0]) and any(
                    entropy >= rule.bits for entropy in entropies
                ):
                    yield Secret(rule.kind, *match.span(), *match.span())

    def _allows(self, candidate: str) -> bool:
        return candidate in self.allowed_values or any(
            re.fullmatch(pattern, candidate) for pattern in self.allowed_patterns
        )


def window_entropies(candidate: str, window: int) -> Iterator[float]:
    """Yield the Shannon entropy, in bits per character, of each sliding window from left to right.

    Entropy is ``log2(window) - sum(n * log2(n)) / window`` over the character counts. Each step
    changes only two counts, so the sum is updated incrementally instead of recomputed.
    """
    n_log_n = [n * math.log2(n) if n else 0.0 for n in range(window + 1)]
    counts, total = Counter(), 0.0
    for i, incoming in enumerate(candidate):
        if i >= window:
            outgoing = candidate[i - window]
            counts[outgoing] -= 1
            total -= n_log_n[counts[outgoing] + 1] - n_log_n[counts[outgoing]]
        total += n_log_n[counts[incoming] + 1] - n_log_n[counts[incoming]]
        counts[incoming] += 1
        if i >= window - 1:
            yield math.log2(window) - total / window


def find_secrets(docs: DataFrame, rules: SecretRules = SecretRules()) -> DataFrame:
    """Add ``secrets``, an array of ``Secret`` structs ordered by start offset and then by rule.

    Matches of the same kind never overlap, but matches of different kinds may. Entropy rules skip
    spans that were already reported. Each row is scanned independently and in full, regardless of
    id. Null and empty texts have no secrets, and empty input returns an empty result.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        secrets_by_row = {row: secrets for row, _, secrets in rules.scan(texts)}
        return pa.array(
            [secrets_by_row.get(row, []) for row in range(len(texts))],
            _SECRET_LIST_TYPE,
        )

    scan_udf = arrow_udf(scan_batch, from_arrow_type(_SECRET_LIST_TYPE))
    return docs.withColumn("secrets", scan_udf("text"))


def redact_secrets(
    docs: DataFrame, rules: SecretRules = SecretRules(), replacement: str = "[REDACTED]"
) -> DataFrame:
    """Replace every secret that ``find_secrets`` detects with ``replacement``.

    Overlapping spans share one replacement. All rows are preserved, and null text stays null.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted_by_row = {
            row: _redact_text(text, secrets, replacement)
            for row, text, secrets in rules.scan(texts)
        }
        return pa.array(
            [redacted_by_row.get(row) for row in range(len(texts))], pa.string()
        )

    text = coalesce(arrow_udf(redact_batch, "string")("text"), "text")
    return docs.withColumns(text_columns(docs, text))


def _redact_text(text: str, secrets: list[Secret], replacement: str) -> str:
    segments, position = [], 0
    for secret in secrets:
        if secret.start >= position:
            segments.append(text[position : secret.start])
        position = max(position, secret.end)
    return replacement.join([*segments, text[position:]])
