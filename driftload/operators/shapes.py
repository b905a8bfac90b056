"""Infer the *shape* of a JSON document and derive schema metadata from it.

A shape is the schema string that Spark's ``schema_of_variant`` returns for the document's records,
such as ``OBJECT<id: STRING, tags: ARRAY<VOID>>``. It is cheap to compute and many files share one,
so all further processing runs once per distinct shape.

A shape is parsed into *nodes*. Each node has a ``route`` (its key path, with null for array
elements) and a ``type``: ``struct``, ``array``, ``boolean``, ``bigint``, ``double``, ``string``,
``void`` if it is always null, or ``mixed`` if it holds different JSON types, in which case the
shape omits any nested fields. The last two are exposed as strings.
The shape above has the nodes ``[id]`` string, ``[tags]`` array and ``[tags, null]`` void.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_except,
    array_join,
    arrays_zip,
    col,
    collect_set,
    concat,
    expr,
    get,
    lit,
    map_from_arrays,
    map_values,
    map_zip_with,
    regexp_extract_all,
    regexp_replace,
    replace,
    schema_of_variant,
    schema_of_variant_agg,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    to_variant_object,
    transform,
    when,
)

from driftload.functions.expressions import let, once

# Matches one node of a shape: its optional key, its type, and any trailing brackets.
_TOKEN = r"(?:((?:`[^`]*`)++|\w++): )?([A-Z]++)(<?>*)"

# Skip the first token, which is the record itself. ``descent`` is the depth delta to the next node.
_STEPS = """transform(slice(tokens, 2, size(tokens)), token -> struct(
    if(startswith(token.key, '`'),
       replace(substr(token.key, 2, length(token.key) - 2), '``', '`'),
       nullif(token.key, '')) AS key,
    CASE token.type WHEN 'OBJECT' THEN 'struct' WHEN 'DECIMAL' THEN 'double'
                    WHEN 'VARIANT' THEN 'mixed' ELSE lower(token.type) END AS type,
    if(startswith(token.brackets, '<'), 2, 0) - length(token.brackets) AS descent))"""

# ``open`` is the route of the next node's parent container.
_NODES = f"""aggregate(
    {_STEPS},
    struct(CAST(array() AS array<string>) AS open,
           CAST(array() AS array<struct<route: array<string>, type: string>>) AS nodes),
    (seen, step) -> struct(
        slice(seen.open || array(step.key), 1, greatest(size(seen.open) + step.descent, 0)) AS open,
        seen.nodes || array(struct(seen.open || array(step.key) AS route, step.type AS type))
            AS nodes),
    seen -> sort_array(seen.nodes))"""

# For each node, close the containers that ended before it, then emit its name and type.
_OPEN_AFTER = "size({0}.route) + int({0}.type IN ('struct', 'array'))"
_SCHEMA_TEXT = f"""concat(
    'struct<',
    array_join(transform(nodes, (node, place) -> concat(
        if(place = 0 OR size(node.route) > size(nodes[place - 1].route), '',
           repeat('>', {_OPEN_AFTER.format("nodes[place - 1]")} - size(node.route)) || ','),
        nvl(element_at(node.route, -1) || ':', ''),
        CASE WHEN node.type IN ('struct', 'array') THEN node.type || '<'
             WHEN node.type IN ('void', 'mixed') THEN 'string'
             ELSE node.type END)), ''),
    repeat('>', nvl({_OPEN_AFTER.format("try_element_at(nodes, -1)")}, 1)))"""

_FINGERPRINT = """sha2(array_join(
    sort_array(transform(leaves, leaf -> leaf.field || ':' || leaf.field_type)), ','), 256)"""


def shape_of(document: Column) -> Column:
    """Return the shape of an object, or the merged shape of an array of objects.

    When merging array elements, Spark may treat keys that differ only in case as the same key,
    unless ``spark.sql.caseSensitive`` is enabled at execution time.
    """
    return _normalize_shape(schema_of_variant(document))


@cache
def shape_of_documents() -> Column:
    """Return the merged shape of a file's ``documents``, using one sample per distinct type."""
    documents = col("documents")

    def sample_per_type(entries: Column) -> Column:
        distinct = F.filter(
            entries, lambda x, i: ~x.type.eqNullSafe(get(entries, i - 1).type)
        )
        return to_variant_object(transform(distinct, lambda x: documents[x.at]))

    document_types = transform(
        documents,
        lambda doc, i: struct(schema_of_variant(doc).alias("type"), i.alias("at")),
    )
    samples = let(sort_array(document_types), sample_per_type)
    return shape_of(when(size(documents) == 1, documents[0]).otherwise(samples))


def common_shape(record: Column) -> Column:
    """Aggregate records across rows into their merged shape."""
    return _normalize_shape(schema_of_variant_agg(record))


def _normalize_shape(variant_schema: Column) -> Column:
    record_type = regexp_replace(variant_schema, r"(?s)\AARRAY<(.*)>\z", "$1")
    # Strip decimal precision and scale, which vary by value. Quoted keys are left unchanged.
    return regexp_replace(record_type, r"(`[^`]*`)|\(\d+,\d+\)", "$1")


def may_hide_fields() -> Column:
    """Check if ``shape`` may have a mixed node, whose nested fields must be read from records."""
    return col("shape").contains("VARIANT")


def with_nodes(shapes: DataFrame) -> DataFrame:
    """Add the ``nodes`` of each ``shape``, in code point order with parents before children."""
    capture_groups = (
        regexp_extract_all("shape", lit(_TOKEN), group).alias(name)
        for group, name in enumerate(["key", "type", "brackets"], 1)
    )
    tokenized = shapes.withColumn("tokens", arrays_zip(*capture_groups))
    return tokenized.select(*shapes.columns, once(expr(_NODES)).alias("nodes"))


def describe_shapes(shapes: DataFrame) -> DataFrame:
    """Add ``nodes`` and the following metadata columns for each ``shape``.

    - ``leaves``: an array of (``field``, ``field_type``, ``route``), ordered by field.
    - ``fingerprint``: a hash of the leaves that changes with any rename or type change.
    - ``schema``: the record schema string, such as ``struct<id:string,tags:array<string>>``.
    - ``version``: the ``schema_version`` hash of that string.
    """
    return (
        with_nodes(shapes)
        .withColumns({"leaves": _leaf_fields(), "schema": expr(_SCHEMA_TEXT)})
        .withColumns(
            {"fingerprint": expr(_FINGERPRINT), "version": schema_version("schema")}
        )
    )


@cache
def _leaf_fields() -> Column:
    named_leaves = transform(
        F.filter("nodes", is_leaf),
        lambda node: struct(field_of(node["route"]).alias("field"), node.alias("node")),
    )
    return let(sort_array(named_leaves), _merge_leaves_by_field)


def _merge_leaves_by_field(named: Column) -> Column:
    """Merge leaves with the same field path (key 'a.b' and 'b' nested in 'a') to a common type."""

    def merge_leaf(leaf: Column, i: Column) -> Column:
        same_field = F.filter(named, lambda other: other.field == leaf.field)
        is_duplicate = leaf.field == get(named, i - 1).field
        node_type = when(is_duplicate, _resolve_type(same_field.node.type)).otherwise(
            leaf.node.type
        )
        is_last = ~leaf.field.eqNullSafe(get(named, i + 1).field)
        return when(is_last, to_leaf_struct(leaf.node.route, node_type))

    return array_compact(transform(named, merge_leaf))


def is_leaf(node: Column) -> Column:
    """Check if a node is neither a struct nor an array."""
    return ~node["type"].isin("struct", "array")


def to_leaf_struct(route: Column, node_type: Column) -> Column:
    """Build the public representation of a node: ``field``, ``field_type`` and ``route``."""
    field_type = when(node_type.isin("void", "mixed"), "string").otherwise(node_type)
    field = field_of(route)
    return struct(
        field.alias("field"), field_type.alias("field_type"), route.alias("route")
    )


def field_of(route: Column) -> Column:
    """A route as people write it, such as ``salaryValues[].value``."""
    segments = transform(route, lambda key: concat(lit("."), key))
    return substr(array_join(segments, "", null_replacement="[]"), lit(2))


def common_type(node_type: Column | str) -> Column:
    """Aggregate node types across rows into their common type."""
    return _resolve_type(collect_set(node_type))


def _resolve_type(node_types: Column) -> Column:
    distinct_types = sort_array(array_except(node_types, lit(["void"])))
    return (
        when(size(distinct_types) == 0, "void")
        .when(size(distinct_types) == 1, distinct_types[0])
        .when(distinct_types == lit(["bigint", "double"]), "double")
        .otherwise("mixed")
    )


def schema_version(schema_text: Column | str) -> Column:
    """Return the schema history version: a SHA-256 of the text's sorted non-space characters.

    The hash ignores field order, but schemas that are anagrams of each other also collide.
    ``fingerprint`` does not have this limitation.
    """
    characters = sort_array(split(replace(schema_text, lit(" ")), ""))
    return sha2(array_join(characters, ""), 256)


def diff_leaves(old: Column, new: Column) -> Column:
    """Compute the schema diff between two arrays of leaves.

    Returns an array of (``field``, ``change``, ``old_type``, ``new_type``), where ``change`` is
    ``added``, ``removed`` or ``type_changed``.
    """

    def diff_field(field: Column, old_type: Column, new_type: Column) -> Column:
        change = (
            when(old_type.isNull(), "added")
            .when(new_type.isNull(), "removed")
            .when(old_type != new_type, "type_changed")
        )
        return struct(
            field.alias("field"),
            change.alias("change"),
            old_type.alias("old_type"),
            new_type.alias("new_type"),
        )

    type_maps = (
        map_from_arrays(leaves["field"], leaves["field_type"]) for leaves in (old, new)
    )
    diffs = map_values(map_zip_with(*type_maps, diff_field))
    return F.filter(diffs, lambda diff: diff["change"].isNotNull())
