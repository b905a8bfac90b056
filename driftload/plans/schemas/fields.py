"""Field usage profiling for landed files, used to detect renames and exporter versions."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from driftload.operators.components import component_roots
from driftload.operators.documents import is_loadable, explode_json_records
from driftload.operators.json_walk import FIELD, explode_json_values
from driftload.operators.schemas import file_layouts, inspect_files
from driftload.operators.shapes import may_hide_fields
from driftload.operators.similar_names import find_similar_pairs
from driftload.operators.skew import join_lookup
from driftload.sources.scratch import stage
from driftload.sources.warehouse import Warehouse
from driftload.staff import FILE_SUFFIX


def json_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values, records and files for each field and JSON value type."""
    records_df = explode_json_records(
        Warehouse(spark, data_dir).landed_files(FILE_SUFFIX)
    )
    # Count distinct records with a bitmap, so 64 records collapse into one row before the shuffle.
    record_bitmap = expr("bit_or(shiftleft(1L, int(record_no % 64)))")
    return (
        explode_json_values(records_df, FIELD, containers=True)
        .where("field IS NOT NULL")
        .groupBy("field", "kind", "path", expr("record_no div 64"))
        .agg(count("*").alias("values"), bit_count(record_bitmap).alias("records"))
        .groupBy("field", "kind")
        .agg(
            F.sum("values").alias("value_count"),
            F.sum("records").alias("record_count"),
            count_distinct("path").alias("file_count"),
        )
    )


def field_rename_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find field pairs within edit distance 2 and count the files that use each field and both.

    Similar names that rarely co-occur are most likely the same field, misspelled or renamed.
    """
    layouts_df = _distinct_layouts(_read_landed_layouts(Warehouse(spark, data_dir)))
    usage_df = stage(
        layouts_df.select("sample_path", "files", explode("layout").alias("field"))
    )
    file_counts_df = usage_df.groupBy("field").agg(F.sum("files"))
    pairs_df = find_similar_pairs(file_counts_df.select("field")).toDF(
        "field_a", "field_b", "distance"
    )
    pairs_df = join_lookup(
        stage(pairs_df), file_counts_df.toDF("field_a", "files_a"), ["field_a"]
    )
    pairs_df = join_lookup(
        pairs_df, file_counts_df.toDF("field_b", "files_b"), ["field_b"]
    )
    # Check for co-occurrence only in layouts that contain the pair's less frequent field.
    probes_df = pairs_df.selectExpr(
        "*",
        "if(files_a <= files_b, field_a, field_b) AS field",
        "if(files_a <= files_b, field_b, field_a) AS sought",
    )
    other_usage_df = usage_df.selectExpr(
        "sample_path", "field AS sought", "files AS together"
    )
    return (
        join_lookup(usage_df, probes_df, ["field"])
        .join(other_usage_df, ["sample_path", "sought"], "left")
        .groupBy("field_a", "field_b", "distance", "files_a", "files_b")
        .agg(zeroifnull(F.sum("together")).alias("files_both"))
    )


def sampled_schema_inference(
    spark: SparkSession,
    data_dir: str,
    tolerance: float = 0.03,
    failure_prob: float = 1e-7,
) -> DataFrame:
    """Estimate the fraction of valid files that use each field, parsing only a sample.

    The sample size comes from Hoeffding's inequality: a field's error exceeds ``tolerance`` with
    probability at most ``failure_prob``, regardless of backlog size. Files are sampled by path
    hash, so the result is deterministic for a given backlog.
    """
    warehouse = Warehouse(spark, data_dir)
    min_sample_size = math.log(2 / failure_prob) / (2 * tolerance**2)
    file_count = (
        warehouse.read("landing_files").where(col("path").endswith(FILE_SUFFIX)).count()
    )
    normalized_hash = pmod(xxhash64("path"), lit(2**53)) / 2**53

    # Invalid files do not count, so grow the sample until it contains enough valid ones.
    fraction = 1.25 * min_sample_size / max(file_count, 1)
    while True:
        sampled_files_df = warehouse.landed_files(FILE_SUFFIX).where(
            normalized_hash < fraction
        )
        inspected_df = inspect_files(sampled_files_df, keep_records=may_hide_fields())
        sample_size = inspected_df.where(is_loadable()).count()
        if sample_size >= min_sample_size or fraction >= 1:
            break
        fraction *= max(2, 1.25 * min_sample_size / max(sample_size, 1))
    fields_df = file_layouts(inspected_df).select(explode("layout").alias("field"))
    return fields_df.groupBy("field").agg(
        (count("*") / sample_size).alias("file_share")
    )


def group_schema_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group files into connected components, linking field sets that differ by exactly one field.

    A family represents one exporter version with its optional fields, named by its minimum path.
    """
    files_df = stage(_read_landed_layouts(Warehouse(spark, data_dir)))
    # Identify each layout by the 128-bit XOR of its field hashes, so the hash of the layout with
    # any one field removed takes just one more XOR.
    layouts_df = stage(
        _distinct_layouts(files_df).selectExpr(
            "layout",
            "files",
            "sample_path AS node",
            "aggregate(layout, 0L, (all, field) -> all ^ xxhash64(1, field)) AS high",
            "aggregate(layout, 0L, (all, field) -> all ^ xxhash64(2, field)) AS low",
        )
    )
    subset_hashes_df = layouts_df.withColumn("field", explode("layout")).selectExpr(
        "node AS larger",
        "high ^ xxhash64(1, field) AS high",
        "low ^ xxhash64(2, field) AS low",
    )
    edges_df = join_lookup(
        subset_hashes_df, layouts_df.select("high", "low", "node"), ["high", "low"]
    )
    roots_df = component_roots(edges_df.select("larger", "node"))
    members_df = layouts_df.join(roots_df, "node", "left").selectExpr(
        "layout", "files", "nvl(root, node) AS family"
    )
    family_stats_df = members_df.groupBy("family").agg(
        F.sum("files").alias("file_count"), count("*").alias("layout_count")
    )
    layout_families_df = stage(join_lookup(members_df, family_stats_df, ["family"]))
    return join_lookup(files_df, layout_families_df, ["layout"]).select(
        "path", "family", "file_count", "layout_count"
    )


def _read_landed_layouts(warehouse: Warehouse) -> DataFrame:
    files_df = warehouse.landed_files(FILE_SUFFIX)
    return file_layouts(inspect_files(files_df, keep_records=may_hide_fields()))


def _distinct_layouts(layouts_df: DataFrame) -> DataFrame:
    """Return one row per ``layout``, with its file count and minimum path."""
    return layouts_df.groupBy("layout").agg(
        count("*").alias("files"), F.min("path").alias("sample_path")
    )
