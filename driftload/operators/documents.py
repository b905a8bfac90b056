"""Parse ingested files into JSON records and report why a file yields none."""

from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exists,
    explode,
    flatten,
    forall,
    is_valid_utf8,
    isnotnull,
    lit,
    octet_length,
    posexplode,
    posexplode_outer,
    raise_error,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    try_parse_json,
    when,
)

from driftload.functions.expressions import let, once
from driftload.functions.json_text import (
    PARSED_WHOLE,
    exceeds_parser_limits,
    is_too_deep,
    extract_outer_values,
    json_skeleton,
)
from driftload.functions.variants import VARIANT_MAP_TYPE, is_object, parse_strict

# Sort key that determines the order in which files are applied.
FILE_ORDER = ("modified_at", "path")

VALID_VERDICTS = ("ok", "no_records")
TOO_LARGE = "too_large"

_NOT_BLANK = r"[^ \t\r\n]"


def parse_documents(files: DataFrame, report_too_large: bool = False) -> DataFrame:
    """Parse each file's ``content`` and add ``verdict``, ``record_count`` and ``documents``.

    A valid file is one strict JSON value: an object, or an array containing only objects. Its
    verdict is ``ok``, or ``no_records`` for an empty array. Any other file is rejected entirely as
    ``blank``, ``malformed`` or ``not_records``, with null ``record_count`` and ``documents``.

    Each document is a record or an array of records. Large files are parsed record by record, so
    file size does not matter. A single record that exceeds the parser's limits on size, number or
    key length, or nesting depth raises an error with the file's ``path``. With
    ``report_too_large``, the file gets the verdict ``too_large`` instead.
    """
    parsed = col("_parsed")
    is_valid = parsed.verdict.isin(*VALID_VERDICTS)
    return files.withColumn(
        "_parsed", _parsed_content(PARSED_WHOLE, report_too_large)
    ).select(
        *files.columns,
        parsed.verdict.alias("verdict"),
        when(is_valid, parsed.records).alias("record_count"),
        when(is_valid, parsed.documents).alias("documents"),
    )


def parse_value(text: Column, source: Column) -> Column:
    """Like ``parse_strict``, but raise an error naming ``source`` if the value is too large."""
    is_large_json = (octet_length(text) > PARSED_WHOLE) & parse_strict(
        json_skeleton(text)
    ).isNotNull()
    size_error = when(
        is_large_json | exceeds_parser_limits(text), too_large_error(source)
    )
    return coalesce(parse_strict(text), size_error)


def is_loadable() -> Column:
    """Return whether a file's ``verdict`` allows it to be loaded."""
    return col("verdict").isin(*VALID_VERDICTS)


def as_record_array(document: Column, record_type: str = "variant") -> Column:
    """Cast a document to an array of records, wrapping a single record if needed."""
    singleton = when(document.isNotNull(), array(document.try_cast(record_type)))
    return coalesce(document.try_cast(f"array<{record_type}>"), singleton)


def explode_json_records(files: DataFrame) -> DataFrame:
    """Return one row per record of each valid file, with ``record_no`` (1-based) and ``record``.

    All file columns except ``content`` are passed through.
    """
    passthrough_cols = [name for name in files.columns if name != "content"]
    return explode_parsed_records(
        parse_documents(files).select(*passthrough_cols, "documents")
    )


def explode_parsed_records(files: DataFrame) -> DataFrame:
    """Like ``explode_json_records``, for files whose ``documents`` are already parsed."""
    records = posexplode_outer(
        flatten(transform("documents", lambda doc: as_record_array(doc)))
    )
    passthrough_cols = [name for name in files.columns if name != "documents"]
    return (
        files.select(*passthrough_cols, records.alias("_place", "record"))
        .where("_place IS NOT NULL")
        .selectExpr(*passthrough_cols, "bigint(_place + 1) AS record_no", "record")
    )


def explode_record_maps(files: DataFrame, name: str) -> DataFrame:
    """Return one row per record in ``documents``, with its members in the map column ``name``."""
    documents = files.withColumn("_document", explode("documents")).drop("documents")
    record_map = explode(as_record_array(col("_document"), VARIANT_MAP_TYPE))
    return documents.withColumn(name, record_map).drop("_document")


def json_lines(files: DataFrame) -> DataFrame:
    """Return one row per non-blank line: ``path``, ``line_no``, ``line`` and ``record``.

    ``record`` is null unless the line is exactly one strict JSON object.
    """
    parsed = col("_parsed")
    return (
        files.select("path", posexplode(split("content", "\n")).alias("_place", "line"))
        .where(col("line").rlike(_NOT_BLANK))
        .withColumn("_parsed", once(parse_value(col("line"), col("path"))))
        .select(
            "path",
            (col("_place") + 1).cast("bigint").alias("line_no"),
            regexp_replace("line", r"\r\z", "").alias("line"),
            when(is_object(parsed), parsed).alias("record"),
        )
    )


@cache
def _parsed_content(most_bytes: int, report_too_large: bool) -> Column:
    """Build the parsing expression. Cached because building it takes thousands of JVM calls."""
    content = col("content")
    too_large = lit(TOO_LARGE) if report_too_large else too_large_error(col("path"))
    limit_verdict = when(exceeds_parser_limits(content), too_large)
    whole_file = let(
        parse_strict(content),
        lambda value: _build_verdict(value, array(value), excuse=limit_verdict),
    )
    by_record = when(
        octet_length(content) > most_bytes, _parse_by_record(content, too_large)
    )
    return once(by_record.otherwise(whole_file))


def _parse_by_record(content: Column, too_large: Column) -> Column:
    def parse_record(text: Column) -> Column:
        def flag_malformed(value: Column) -> Column:
            is_malformed = value.isNull() & is_small & ~exceeds_parser_limits(text)
            return struct(value.alias("value"), is_malformed.alias("is_broken"))

        is_small = octet_length(text) <= PARSED_WHOLE
        return let(try_parse_json(text), flag_malformed)

    def validate_records(values: Column, skeleton: Column) -> Column:
        has_malformed = exists(values, lambda record: record.is_broken)
        record_error = (
            when(has_malformed | ~is_valid_utf8(content), "malformed")
            .when(exists(values, lambda record: record.value.isNull()), too_large)
            .when(
                exists(values, lambda record: ~is_object(record.value)), "not_records"
            )
        )
        limit_verdict = when(is_too_deep(skeleton), too_large)
        return let(
            parse_strict(skeleton),
            lambda parsed: _build_verdict(
                parsed, values.value, record_error, limit_verdict
            ),
        )

    values = transform(extract_outer_values(content), parse_record)
    return let(
        values,
        lambda records: let(json_skeleton(content), partial(validate_records, records)),
    )


def _build_verdict(
    document: Column,
    documents: Column,
    record_error: Column | None = None,
    excuse: Column | None = None,
) -> Column:
    """Build the verdict struct for a parsed file or JSON skeleton.

    A non-null ``record_error`` overrides the verdict when parsing succeeded. A non-null ``excuse``
    (the reason the document could not be parsed) overrides it when parsing failed.
    """

    def build_result(count: Column) -> Column:
        unparsed_verdict = when(
            col("content").rlike(_NOT_BLANK), "malformed"
        ).otherwise("blank")
        parsed_verdict = (
            when(count > 0, "ok")
            .when(count == 0, "no_records")
            .otherwise("not_records")
        )
        unparsed_verdict = coalesce(lit(excuse), unparsed_verdict)
        parsed_verdict = coalesce(lit(record_error), parsed_verdict)
        verdict = when(document.isNull(), unparsed_verdict).otherwise(parsed_verdict)
        fields = {"verdict": verdict, "records": count, "documents": documents}
        return struct(*(field.alias(name) for name, field in fields.items()))

    # Casting to an empty struct turns non-objects into null without copying any values.
    objects = as_record_array(document, "struct<>")
    return let(
        when(forall(objects, isnotnull), size(objects).cast("bigint")), build_result
    )


def too_large_error(source: Column) -> Column:
    """Build an error expression naming the file or row whose value exceeds the parser's limits."""
    message = lit(" holds a single JSON value that is too large to be parsed.")
    return raise_error(concat(source, message))
