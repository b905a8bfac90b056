"""Match fields in landed files to stored columns to resolve schema drift.

Matching uses three signals: name similarity, value distribution similarity, and co-occurrence. A
field that appears in the same records as a column's established field cannot be a renamed version
of it.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    greatest,
    length,
    levenshtein,
    lit,
    lower,
    max_by,
    regexp_replace,
    struct,
    substring_index,
    trim,
    when,
    zeroifnull,
)

from driftload.functions.expressions import quoted
from driftload.functions.variants import SCALAR_KINDS
from driftload.operators.documents import explode_json_records
from driftload.operators.json_walk import FIELD, explode_json_values
from driftload.operators.skew import join_lookup
from driftload.sources.scratch import stage
from driftload.sources.warehouse import Warehouse
from driftload.staff import FILE_SUFFIX, LINEAGE_COLUMNS

# Each feature is hashed into this many histogram buckets, so a profile has a fixed size.
_HISTOGRAM_BUCKETS = 1024
_FEATURE_EXPRESSIONS = (
    # The full value, which distinguishes columns with different value domains.
    "text",
    # Prefix and suffix, which generalize to values not yet in the table.
    "left(text, 2)",
    "right(text, 2)",
    # The pattern of letters, digits and symbols, and the length.
    r"regexp_replace(regexp_replace(text, r'\p{L}+', 'a'), r'\d+', '9')",
    "string(length(text))",
)
_NAME_WEIGHT = 0.25
_MIN_SCORE = 0.6
# Fraction of a renamed field's records that may also hold the established field, e.g. in a cutover.
_MAX_OVERLAP = 0.2


def match_drifted_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an ``employees`` column for every field in the valid landed files.

    See ``match_fields`` for the result.
    """
    warehouse = Warehouse(spark, data_dir)
    target_df = warehouse.read("employees").drop(*LINEAGE_COLUMNS)
    return match_fields(warehouse.landed_files(FILE_SUFFIX), target_df)


def match_fields(files: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return one row per field with its target ``column_name`` and match scores.

    The ``verdict`` is ``established`` for a column's primary source field, ``renamed`` for another
    field that maps to that column, and ``new`` for a field that needs its own column. For new
    fields, ``column_name`` is null and ``nearest_column`` shows the closest candidate.
    """
    values = stage(
        explode_json_values(explode_json_records(files), FIELD)
        .where(col("kind").isin(*SCALAR_KINDS))
        .selectExpr("path", "record_no", "field", "string(value) AS text")
    )
    best_matches = stage(_best_matching_columns(values, target_df))
    plausible_matches = best_matches.where(col("score") >= _MIN_SCORE)
    priority = struct(col("name_score") == 1, "value_count", "field")
    established = plausible_matches.groupBy("nearest_column").agg(
        max_by("field", priority).alias("main")
    )
    # Safe to broadcast: there is at most one row per target column.
    candidates = plausible_matches.join(
        broadcast(established), "nearest_column"
    ).select("field", "main")
    verdict = (
        when(col("field") == col("main"), "established")
        .when(col("overlap") <= _MAX_OVERLAP, "renamed")
        .otherwise("new")
    )
    return best_matches.join(
        _overlap_ratios(values, stage(candidates)), "field", "left"
    ).select(
        "field",
        when(verdict != "new", col("nearest_column")).alias("column_name"),
        verdict.alias("verdict"),
        "nearest_column",
        "score",
        "name_score",
        "value_score",
        when(verdict != "established", col("overlap")).alias("overlap"),
        "value_count",
    )


def _best_matching_columns(values: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return the highest-scoring target column for each field."""
    target_strings = target_df.select(
        *(quoted(name).cast("string").alias(name) for name in target_df.columns)
    )
    column_histograms = _histograms(
        target_strings.unpivot([], None, "source", "text").dropna()
    )
    field_histograms = _histograms(values.selectExpr("field AS source", "text"))
    # Bhattacharyya coefficient, averaged over the features. The broadcast size is bounded by
    # the number of columns times the number of buckets.
    value_scores = (
        field_histograms.selectExpr("source AS field", "cell", "share AS field_share")
        .join(broadcast(column_histograms), "cell")
        .groupBy("field", col("source").alias("nearest_column"))
        .agg(expr("sum(sqrt(field_share * share))").alias("value_score"))
    )
    name_score = _name_similarity(
        substring_index("field", ".", -1), col("nearest_column")
    )
    weighted_score = _NAME_WEIGHT * col("name_score") + (1 - _NAME_WEIGHT) * col(
        "value_score"
    )
    # A matching name meets the threshold even if the column's values have drifted or it is empty.
    score = greatest(weighted_score, when(col("name_score") == 1, _MIN_SCORE))
    value_score = F.round(zeroifnull("value_score"), 6)
    return (
        field_histograms.selectExpr("source AS field", "value_count")
        .distinct()
        .withColumn("nearest_column", explode(lit(target_df.columns)))
        .join(value_scores, ["field", "nearest_column"], "left")
        .withColumns({"name_score": name_score, "value_score": value_score})
        .withColumn("score", score)
        .groupBy("field", "value_count")
        .agg(
            F.max(struct("score", "nearest_column", "name_score", "value_score")).alias(
                "best"
            )
        )
        .select("field", "value_count", "best.*")
    )


def _histograms(texts: DataFrame) -> DataFrame:
    """Compute ``value_count`` and the ``share`` of each bucket (``cell``) per ``source``."""
    bucket_exprs = (
        f"{n * _HISTOGRAM_BUCKETS} + pmod(hash({feature}), {_HISTOGRAM_BUCKETS})"
        for n, feature in enumerate(_FEATURE_EXPRESSIONS)
    )
    counts = stage(
        texts.groupBy("source", "text")
        .count()
        # Treat 9.0 and 9 as the same value.
        .withColumn("text", regexp_replace(lower(trim("text")), r"(?<=\d)\.0\z", ""))
        .selectExpr(
            "source", "count", f"explode(array({', '.join(bucket_exprs)})) AS cell"
        )
        .groupBy("source", "cell")
        .agg(F.sum("count").alias("count"))
    )
    total = F.sum("count").over(Window.partitionBy("source"))
    return counts.select(
        "source",
        "cell",
        (col("count") / total).alias("share"),
        (total / len(_FEATURE_EXPRESSIONS)).cast("bigint").alias("value_count"),
    )


def _name_similarity(left: Column, right: Column) -> Column:
    """Return the Levenshtein similarity from 0 to 1, ignoring case and separators."""
    left, right = (
        regexp_replace(lower(name), r"[^\p{L}\d]", "") for name in (left, right)
    )
    return 1 - levenshtein(left, right) / greatest(length(left), length(right), lit(1))


def _overlap_ratios(values: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the fraction of each candidate's records that also contain its column's main field."""
    # Track field presence in bitmaps: one bit per record, 64 records per row.
    bitmaps = values.groupBy("field", "path", expr("record_no div 64 AS block")).agg(
        expr("bit_or(shiftleft(1L, int(record_no % 64))) AS records")
    )
    main_bitmaps = bitmaps.toDF("main", "path", "block", "main_records")
    overlap_expr = (
        "sum(bit_count(records & nvl(main_records, 0))) / sum(bit_count(records))"
    )
    return (
        join_lookup(bitmaps, candidates, ["field"])
        .join(main_bitmaps, ["main", "path", "block"], "left")
        .groupBy("field", "main")
        .agg(expr(overlap_expr).alias("overlap"))
    )
