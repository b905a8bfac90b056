"""Infer each file's schema separately, in a single job that parses each file once.

The job needs no shuffle and keeps one small row per file. See ``shapes`` for terminology.
"""

from typing import Self

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)

from driftload.functions.expressions import once
from driftload.functions.variants import SCALAR_KINDS
from driftload.operators.documents import (
    FILE_ORDER,
    TOO_LARGE,
    is_loadable,
    parse_documents,
    explode_parsed_records,
)
from driftload.operators.json_walk import FIELD, explode_json_values
from driftload.operators.shapes import (
    to_leaf_struct,
    common_shape,
    common_type,
    describe_shapes,
    field_of,
    is_leaf,
    may_hide_fields,
    shape_of_documents,
    with_nodes,
)
from driftload.operators.skew import join_lookup
from driftload.session import in_own_tasks
from driftload.sources.scratch import stage

_LONG_DIGITS = r"[0-9](?<![.0-9].)[0-9]{15}"


def inspect_files(
    files: DataFrame, keep_records: Column | bool = False, keep_bad: bool = False
) -> DataFrame:
    """Add ``verdict``, ``record_count`` and, if a file has records, ``shape`` and ``shape_id``.

    ``shape_id`` is a hash used instead of the long shape string in joins and sorts. The result is
    staged and retains the parsed ``documents`` of files matching ``keep_records``. That condition
    may reference the shape and ``has_long_digits``, which flags numbers that may exceed double
    precision. With ``keep_bad``, invalid files retain their ``content`` and ``too_large`` is
    reported as a verdict instead of raising an error.
    """
    shape = when(col("record_count") > 0, shape_of_documents())
    has_long_digits = lit(keep_records is not False) & col("content").rlike(
        _LONG_DIGITS
    )
    flags = {"has_long_digits": has_long_digits, "lacks_content": isnull("content")}
    inspected = (
        parse_documents(files, report_too_large=keep_bad)
        .withColumns(flags)
        .withColumn("content", when(~is_loadable() & keep_bad, col("content")))
        .withColumn("shape", once(shape))
        .withColumns({"shape_id": sha2("shape", 256), "opens_file": lit(True)})
        .withColumn("documents", when(lit(keep_records), col("documents")))
    )
    observation = Observation()
    flag_counts = (count_if(name).alias(name) for name in flags)
    staged = _stage_shapes(inspected.observe(observation, *flag_counts))
    # Replace flags that are false for every file with literals to skip jobs that scan for them.
    return staged.withColumns(
        {name: lit(False) for name, count in observation.get.items() if not count}
    )


def inspect_parts(parts: DataFrame) -> DataFrame:
    """Like ``inspect_files``, for files split by ``read_parts``. Keeps all records but no content.

    Each file has one summary row without documents, so ``one_row_per_file`` reads none of its
    parts. Each part of a valid file has an additional row with its own documents and the
    file-level metadata.
    """
    inspected = inspect_files(parts, keep_records=True, keep_bad=True)
    verdicts = collect_set(
        when(col("lacks_content"), TOO_LARGE).otherwise(col("verdict"))
    )
    has_empty_part = array_contains(verdicts, "no_records") & (F.count("*") > 1)
    verdict_precedence = lit(
        ["blank", "malformed", TOO_LARGE, "not_records", "no_records", "ok"]
    )
    verdict = when(has_empty_part, "malformed").otherwise(
        array_intersect(verdict_precedence, verdicts)[0]
    )
    file_summaries = inspected.groupBy("path").agg(
        *(F.min(name).alias(name) for name in ("modified_at", "size", "shape")),
        verdict.alias("verdict"),
        F.sum("record_count").alias("record_count"),
    )
    valid_file_cols = {
        "record_count": col("record_count"),
        "shape": coalesce("merged", "shape"),
    }
    files = _stage_shapes(
        file_summaries.join(_merged_shapes(inspected), "path", "left")
        .withColumns(
            {
                name: when(is_loadable(), value)
                for name, value in valid_file_cols.items()
            }
        )
        .withColumn("shape_id", sha2("shape", 256))
        .drop("merged")
    )
    part_documents = inspected.select(
        "path", "documents", "has_long_digits", "lacks_content"
    )
    part_rows = join_lookup(part_documents, files.where(is_loadable()), ["path"])
    return files.withColumn("opens_file", lit(True)).unionByName(
        part_rows.withColumn("opens_file", lit(False)), allowMissingColumns=True
    )


def _merged_shapes(parts: DataFrame) -> DataFrame:
    """Return ``path`` and the ``merged`` shape of each file whose inspected parts differ in shape.

    A part's shape covers all its records, so only one part per distinct shape needs to be read.
    """
    representative_parts = stage(
        parts.where("shape_id IS NOT NULL")
        .repartition("path")
        .groupBy("path", "shape_id")
        .agg(F.min("start").alias("start"))
        .withColumn("shape_count", F.count("*").over(Window.partitionBy("path")))
        .where("shape_count > 1")
        .select("path", "start")
    )
    documents = parts.select("path", "start", "documents")
    records = explode_parsed_records(
        join_lookup(documents, representative_parts, ["path", "start"], "left_semi")
    )
    return records.groupBy("path").agg(common_shape(col("record")).alias("merged"))


def one_row_per_file(inspected: DataFrame) -> DataFrame:
    """Return one row per inspected file, dropping the per-part rows of split files."""
    return inspected.where("opens_file")


def _stage_shapes(df: DataFrame) -> DataFrame:
    """Stage case-sensitively, since type merging may otherwise conflate keys that differ in case."""
    with in_own_tasks(df.sparkSession, "spark.sql.caseSensitive", "true"):
        return stage(df, bulky=True)


class FileSchemas:
    """The schemas of the ``inspected`` files that have records.

    Attributes:
        files: ``modified_at``, ``path`` and ``shape_id`` of each file.
        shapes: One row per ``shape_id`` with the columns added by ``describe_shapes``, its
            ``file_count``, its ``first`` and ``last`` file as (``modified_at``, ``path``),
            ``total_records`` across its files and ``most_records``, the maximum in any one file.
    """

    def __init__(self, inspected: DataFrame):
        files_with_records = one_row_per_file(inspected).where("shape_id IS NOT NULL")
        self.files = files_with_records.select(*FILE_ORDER, "shape_id")
        shape_stats = files_with_records.groupBy("shape_id", "shape").agg(
            F.count("*").alias("file_count"),
            F.min(struct(*FILE_ORDER)).alias("first"),
            F.max(struct(*FILE_ORDER)).alias("last"),
            F.sum("record_count").alias("total_records"),
            F.max("record_count").alias("most_records"),
        )
        self.shapes = stage(describe_shapes(shape_stats).drop("shape"))

    @classmethod
    def infer(cls, files: DataFrame) -> Self:
        """Infer the schemas of files with ``path``, ``modified_at`` and ``content`` columns."""
        return cls(inspect_files(files))

    def per_file(self, shape_results: DataFrame) -> DataFrame:
        """Join the files to ``shape_results`` on ``shape_id``."""
        return join_lookup(self.files, shape_results, ["shape_id"]).drop("shape_id")

    def with_descriptions(self, *shape_cols: Column | str) -> DataFrame:
        """Return the files with the given columns or expressions selected from ``shapes``."""
        return self.per_file(self.shapes.select("shape_id", *shape_cols))

    def leaves(self, *passthrough_cols: str) -> DataFrame:
        """Return ``passthrough_cols``, ``field``, ``field_type`` and ``route`` per shape and leaf."""
        return self.shapes.select(*passthrough_cols, inline("leaves"))

    def common_leaves(self) -> DataFrame:
        """Return the leaf fields of the schema merged across all files."""
        nodes = self.shapes.select(inline("nodes"))
        nodes = stage(nodes.groupBy("route").agg(common_type("type").alias("type")))
        mixed_nodes = nodes.where("type = 'mixed'").selectExpr(
            "route AS above", "true AS hides"
        )
        node = struct("route", "type")
        ancestors = expr(
            "explode(transform(route, (key, place) -> slice(route, 1, place)))"
        )
        leaves = nodes.where(is_leaf(node)).withColumn("above", ancestors)
        return (
            join_lookup(leaves, mixed_nodes, ["above"], "left")
            .groupBy("route", "type")
            .agg(F.count("hides").alias("hidden_by"))
            .where("hidden_by = 0")
            .groupBy(field_of(col("route")))
            .agg(F.max("route").alias("route"), common_type("type").alias("type"))
            .select(to_leaf_struct(col("route"), col("type")).alias("leaf"))
            .select("leaf.*")
        )


def file_layouts(inspected: DataFrame) -> DataFrame:
    """Return each file's ``path`` and ``layout``: its sorted string, number and boolean fields.

    Files with no such fields are omitted. The layout is derived from the shape unless
    ``may_hide_fields`` is true. Only those files are scanned value by value, so their records must
    have been retained.
    """
    derivable_files = inspected.where(~may_hide_fields())
    non_null_leaves = F.filter(
        "nodes", lambda node: is_leaf(node) & (node["type"] != "void")
    )
    layout = sort_array(array_distinct(transform(non_null_leaves["route"], field_of)))
    shapes = with_nodes(derivable_files.select("shape_id", "shape").distinct())
    layouts = stage(shapes.select("shape_id", layout.alias("layout"))).where(
        "size(layout) > 0"
    )
    by_shape = join_lookup(
        derivable_files.select("path", "shape_id"), layouts, ["shape_id"]
    )

    records = explode_parsed_records(
        inspected.where(may_hide_fields()).select("path", "documents")
    )
    by_value = (
        explode_json_values(records, FIELD)
        .where(col("kind").isin(*SCALAR_KINDS))
        .select("path", "field")
        .distinct()
        .groupBy("path")
        .agg(sort_array(collect_list("field")).alias("layout"))
    )
    return by_shape.drop("shape_id").unionByName(by_value)
