"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``. Its output is written as Parquet to the
shared checkpoint directory and read back by the next stage. All stages but the last preserve their
input columns, including extra ones, and keep ``n_chars`` in sync with the text. Every stage reads
the full text of each document and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from driftload.llm.frames import materialize
from driftload.llm.jaccard_join import drop_near_duplicates
from driftload.llm.jobs import resolve_tokenizer_path
from driftload.llm.line_dedup import drop_repeated_lines
from driftload.llm.packing import Packer
from driftload.llm.quality import co_train
from driftload.llm.secret_scan import redact_secrets
from driftload.sources.warehouse import Warehouse


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier co-trained on ``docs`` and the ``labels`` table.

    Null, empty and blank texts are dropped. Each row is scored independently, even if its id is
    null or duplicated. Rows scoring exactly 0.5 are kept.
    """
    return co_train(docs, Warehouse(spark, sf_dir).read("labels")).accepted(docs)


def strip_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping each in the document with the smallest id.

    No rows are dropped. Rows with the same id count as one document. Rows with a null id, or with
    null or empty text, are unchanged.
    """
    return drop_repeated_lines(docs, report=False)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates.

    Duplicate ids are reduced to one row. Rows with a null id or no words never match and are kept.
    """
    return drop_near_duplicates(docs)


def blank_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a redaction marker. All rows are kept, regardless of id or text."""
    return redact_secrets(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, splitting longer documents into chunks.

    A null or empty text takes one token. Rows are deduplicated on id (including null) and text.
    """
    return Packer(resolve_tokenizer_path("byte_bpe_50k.json")).placements(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", strip_shared_lines),
    ("ngram_jaccard_join", keep_one_of_near_copies),
    ("secret_scans", blank_out_secrets),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the output of the last one."""
    docs = Warehouse(spark, sf_dir).read("documents")
    for _, apply_stage in STAGES:
        docs = materialize(apply_stage(spark, docs, sf_dir))
    return docs
