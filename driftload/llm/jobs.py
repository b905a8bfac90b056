"""Predefined jobs that apply each operator to a full table under ``data_dir``.

The input tables are ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``labels``
(``doc_id``, ``quality``) and ``embeddings`` (``vec_id``, ``embedding``).
"""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    concat_ws,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from driftload.llm.jaccard_join import similarity_components
from driftload.llm.line_dedup import drop_repeated_lines
from driftload.llm.neighbours import NeighbourIndex
from driftload.llm.packing import Packer
from driftload.llm.quality import co_train
from driftload.llm.secret_scan import SECRET_PATTERNS, find_secrets
from driftload.llm.sentence_pieces import load_codec
from driftload.llm.substring_dedup import remove_repeated_passages
from driftload.llm.surrogates import replace_personal_data
from driftload.sources.warehouse import Warehouse

_logger = logging.getLogger(__name__)

# Spark redacts settings with "secret" in their name from its logs.
SURROGATE_KEY_SETTING = "spark.driftload.surrogates.secret"
_TRIAL_KEY = "a public key for trials"

REPEATED_LINES_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 4, 1) + 1),
        lambda place: array_to_string(words[place:place + 4], ' '))) AS shingle
    FROM words WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM words LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 75 * (a.size + b.size - common)
), reached AS (
    SELECT doc_id, doc_id AS target FROM sizes
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = target
)
SELECT doc_id, size AS n_shingles, min(target) AS component_id
FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return os.path.join(tokenizer_dir, name)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``keep`` flag and the quality scores it is based on."""
    warehouse = Warehouse(spark, data_dir)
    docs = warehouse.read("documents")
    scored = co_train(docs, warehouse.read("labels")).score(docs)
    return scored.select(
        "doc_id", "keep", "quality_score", "content_score", "page_score"
    )


def pseudonymize_documents(
    spark: SparkSession, data_dir: str, key: str | None = None
) -> DataFrame:
    """Replace the personal data in each document's text with surrogate values.

    ``key`` defaults to the session's ``spark.driftload.surrogates.secret``. If that is also unset,
    the job logs a warning and uses a publicly known key that is only suitable for testing.
    """
    key = key or spark.conf.get(SURROGATE_KEY_SETTING, _TRIAL_KEY)
    if key == _TRIAL_KEY:
        _logger.warning(
            "Anyone can trace these surrogates back. Set %s.", SURROGATE_KEY_SETTING
        )
    pseudonymized = replace_personal_data(_read_documents(spark, data_dir), key)
    return pseudonymized.select("doc_id", "text", "n_replaced")


def scan_for_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per known pattern and the spans of all its secrets.

    ``spans`` lists full matches as ``kind:start:end``, so an assignment's span starts at its
    keyword. ``base_sha256`` is the digest of that list excluding entropy-based findings, which are
    counted in ``n_entropy``. Secret values are never returned.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def build_span(secret: Column, index: Column) -> Column:
        text = concat_ws(":", secret.kind, secret.match_start, secret.match_end)
        return struct(
            secret.match_start.alias("start"), index.alias("place"), text.alias("text")
        )

    def format_spans(secrets: Column) -> Column:
        return array_join(sort_array(transform(secrets, build_span)).text, ",")

    pattern_kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        (size("secrets") - size(filter_by_kind(*pattern_kinds)))
        .cast("long")
        .alias("n_entropy"),
    )


def encode_to_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ``ids`` and whether they decode to the original text."""
    codec = load_codec(resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir))
    round_trip = codec.round_trip("text")
    return _read_documents(spark, data_dir).select(
        "doc_id",
        round_trip.ids.alias("ids"),
        zeroifnull(array_size(round_trip.ids)).cast("long").alias("n_tokens"),
        round_trip.restored.alias("round_trip"),
    )


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across documents.

    Return each document's total and dropped line counts, and a digest of its remaining text.
    """
    text_digest = sha2(coalesce("text", lit("")), 256).alias("kept_sha256")
    deduplicated = drop_repeated_lines(_read_documents(spark, data_dir))
    return deduplicated.select("doc_id", "n_lines", "n_dropped", text_digest)


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages from each document and report what was removed."""
    deduplicated = remove_repeated_passages(_read_documents(spark, data_dir))
    return deduplicated.select("doc_id", "text", "n_removed_chars", "removed_spans")


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the placement of each chunk."""
    packer = Packer(resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir))
    return packer.placements(_read_documents(spark, data_dir))


def find_nearest_embeddings(
    spark: SparkSession, data_dir: str, every: int = 100
) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each id divisible by ``every``."""
    embeddings = Warehouse(spark, data_dir).read("embeddings")
    return NeighbourIndex.of(embeddings).search(
        embeddings.where(col("vec_id") % every == 0)
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the smallest id in its near-duplicate cluster."""
    return similarity_components(_read_documents(spark, data_dir))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).read("documents")
