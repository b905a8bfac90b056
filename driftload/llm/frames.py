"""DataFrame helpers shared by the document operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, struct, xxhash64

from driftload.functions.naming import make_unique_name
from driftload.session import configured
from driftload.sources.scratch import stage

# Composite join key, so findings are never joined to a different text with the same id.
ROW_KEY = ["doc_id", "text_hash"]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the ``ROW_KEY`` columns and ``text`` for each document."""
    return docs.select(
        col("doc_id").cast("long"), xxhash64("text").alias("text_hash"), "text"
    )


def join_findings(
    docs: DataFrame,
    findings: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``findings`` to ``docs`` and set the columns returned by ``build_columns``.

    ``build_columns`` receives each document's ``finding``, which may be null. ``findings`` must
    have at most one row per ``ROW_KEY``. The texts are shuffled once and are not sorted.
    """
    temp_name = make_unique_name("_found", {column.lower() for column in docs.columns})
    match = col(temp_name)
    lookup = findings.select(struct(*ROW_KEY, "finding").alias(temp_name)).hint(
        "shuffle_hash"
    )
    condition = col("doc_id").eqNullSafe(match.doc_id) & (
        xxhash64("text") == match.text_hash
    )
    return (
        docs.join(lookup, condition, "left")
        .withColumns(build_columns(match.finding))
        .drop(temp_name)
    )


def text_columns(docs: DataFrame, text: Column) -> dict[str, Column]:
    """Return the column updates for a changed text: ``text``, plus ``n_chars`` if present."""
    if "n_chars" not in docs.columns:
        return {"text": text}
    return {"text": text, "n_chars": length(text).cast("long")}


def materialize(df: DataFrame) -> DataFrame:
    """Stage ``df`` in the shared directory and delete upstream shuffle files to free disk space."""
    eager_cleanup = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with configured(df.sparkSession, eager_cleanup):
        return stage(df)
