"""Traverse every value in JSON records, at any depth, in one pass and without a shuffle.

A *node* is a value being traversed: its ``_address``, the ``_value`` itself and ``_entered``, the
containers in which it is the first value. Each container is therefore tracked by exactly one leaf.

The record ``{"a": [1, {"b": 2}]}`` produces two nodes: 1 at ``a[]``, whose ``_entered`` holds the
record and ``a``, and 2 at ``a[].b``, whose ``_entered`` holds the object at ``a[]``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from driftload.functions.expressions import once
from driftload.functions.variants import kind_of

# Number of nesting levels expanded by compiled generators. Deeper levels fall back to a slower
# per-row loop, so this setting only affects performance.
_UNROLLED_LEVELS = 4

# Nesting depth of ``_value``: the maximum bracket depth of its JSON text, ignoring string literals.
_NESTING_DEPTH = r"""aggregate(
    split(regexp_replace(to_json(_value), r'"(?:[^"\\]++|\\.)*+"|[^"\[\]{}]++', ''), ''),
    named_struct('open', 0, 'most', 0),
    (seen, bracket) -> named_struct(
        'open', seen.open + if(bracket IN ('[', '{'), 1, -1),
        'most', greatest(seen.open, seen.most)),
    seen -> seen.most)"""


@dataclass(frozen=True)
class Addressing:
    """A path notation for locating a value within its record.

    ``step`` is a SQL template for a value's address, given the ``{parent}`` address (null for the
    record itself), the value's ``{key}`` (null for an array element) and its ``{position}``.
    """

    column: str
    step: str


# Human-readable field path: salaryValues[].value
FIELD = Addressing(
    "field", "if({key} IS NULL, {parent} || '[]', concat_ws('.', {parent}, {key}))"
)
# JSON Pointer (RFC 6901) identifying a single value: /salaryValues/0/value
POINTER = Addressing(
    "pointer",
    "nvl({parent}, '') || '/' || "
    "nvl(replace(replace({key}, '~', '~0'), '/', '~1'), string({position}))",
)


def explode_json_values(
    records: DataFrame, addressing: Addressing, containers: bool = False
) -> DataFrame:
    """Return one row per value in each ``record``, with its address, ``kind`` and ``value``.

    Scalars, nulls and empty containers always produce a row. With ``containers``, the result also
    includes non-empty objects and arrays (with a null ``value``) and the record itself (with a
    null address). Other columns are passed through.
    """
    passthrough_cols = [name for name in records.columns if name != "record"]
    nodes = records.selectExpr(
        *passthrough_cols,
        "string(NULL) AS _address",
        "record AS _value",
        "CAST(NULL AS array<struct<address: string, kind: string>>) AS _entered",
    )
    for _ in range(_UNROLLED_LEVELS):
        nodes = _expand_one_level(nodes, passthrough_cols, addressing, containers)
    nodes = _expand_remaining_levels(nodes, passthrough_cols, addressing, containers)

    values = nodes.withColumn("kind", once(kind_of(col("_value"))))
    if containers:
        values = values.withColumn(
            "_above", expr("explode_outer(_entered || array(NULL))")
        )
        values = values.selectExpr(
            *passthrough_cols,
            "if(_above IS NULL, _address, _above.address) AS _address",
            "if(_above IS NULL, kind, _above.kind) AS kind",
            "if(_above IS NULL, _value, NULL) AS _value",
        )
    else:
        values = values.where("_address IS NOT NULL")
    return values.selectExpr(
        *passthrough_cols, f"_address AS {addressing.column}", "kind", "_value AS value"
    )


def _child_expressions(
    addressing: Addressing,
    containers: bool,
    prefix: str,
    key: str,
    position: str,
    value: str,
) -> dict[str, str]:
    """Build SQL for a child node's fields. ``prefix`` qualifies the parent node's fields."""
    parent = f"{prefix}_address"
    container = f"named_struct('address', {parent}, 'kind', if({key} IS NULL, 'array', 'object'))"
    entered = f"if({position} = 0, nvl({prefix}_entered, array()) || array({container}), NULL)"
    return {
        "_address": addressing.step.format(parent=parent, key=key, position=position),
        "_value": value,
        "_entered": entered if containers else f"{prefix}_entered",
    }


def _expand_one_level(
    nodes: DataFrame,
    passthrough_cols: list[str],
    addressing: Addressing,
    containers: bool,
) -> DataFrame:
    """Replace each non-leaf node with its children; ``_moved`` flags the new nodes."""
    members = nodes.sparkSession.tvf.variant_explode_outer(col("_value").outer()).alias(
        "member"
    )
    child_exprs = _child_expressions(
        addressing, containers, "", "member.key", "member.pos", "member.value"
    )
    return nodes.lateralJoin(members).selectExpr(
        *passthrough_cols,
        *(
            f"if(member.pos IS NULL, {name}, {sql}) AS {name}"
            for name, sql in child_exprs.items()
        ),
        "member.pos IS NOT NULL AS _moved",
    )


def _expand_remaining_levels(
    nodes: DataFrame,
    passthrough_cols: list[str],
    addressing: Addressing,
    containers: bool,
) -> DataFrame:
    """Replace each remaining non-leaf node with all of its descendant leaves."""

    def build_child_sql(key: str, value: str) -> str:
        child_exprs = _child_expressions(
            addressing, containers, "node.", key, "place", value
        )
        return (
            "struct("
            + ", ".join(f"{sql} AS {name}" for name, sql in child_exprs.items())
            + ")"
        )

    members = f"""coalesce(
        transform(map_entries(try_cast(node._value AS map<string,variant>)),
                  (entry, place) -> {build_child_sql("entry.key", "entry.value")}),
        transform(try_cast(node._value AS array<variant>),
                  (element, place) -> {build_child_sql("string(NULL)", "element")}))"""
    leaves = f"""aggregate(
        array_repeat(0, {_NESTING_DEPTH}),
        array(struct(_address, _value, _entered)),
        (level, unused) -> flatten(zip_with(
            level, transform(level, node -> {members}),
            (node, found) -> if(array_size(found) > 0, found, array(node)))))"""
    node_cols = ("_address", "_value", "_entered")
    expanded = nodes.withColumn(
        "_leaf", expr(f"explode_outer(if(_moved, {leaves}, NULL))")
    )
    return expanded.selectExpr(
        *passthrough_cols,
        *(f"if(_leaf IS NULL, {name}, _leaf.{name}) AS {name}" for name in node_cols),
    )
