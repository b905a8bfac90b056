"""Flatten typed nested records into rows and columns using only their schema."""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import count
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    posexplode,
    posexplode_outer,
)
from pyspark.sql.types import ArrayType, DataType, LongType, StructType

from driftload.functions.expressions import quoted
from driftload.functions.naming import make_unique_name


class _NestedField(NamedTuple):
    """A field within a record: its key path, column expression and data type."""

    keys: tuple[str, ...]
    value: Column
    data_type: DataType


def flatten(
    records: DataFrame,
    *,
    arrays: Literal["cross", "zip"] = "cross",
    keep_empty: bool = False,
    positions: Mapping[str, str] | None = None,
    max_depth: int | None = None,
    on_clash: Literal["prefix", "fail"] = "prefix",
) -> DataFrame:
    """Flatten nested fields into columns and explode arrays into rows, without a shuffle.

    Args:
        arrays: ``"cross"`` produces the Cartesian product of a record's arrays. ``"zip"`` aligns
            them by position, so that every element appears exactly once.
        keep_empty: Treat a null or empty array as one null element instead of dropping the record.
        positions: Maps an array's dotted path to the name of a column for its 1-based element
            positions. Zipped arrays share the same positions.
        max_depth: Do not expand structs and arrays nested more than this many keys deep.
        on_clash: Each column is named after its last key. On a case-insensitive name collision,
            the outermost field keeps its name and the others use their full key path, joined by
            ``_``. With ``"fail"``, a collision raises an error.
    """
    if arrays not in ("cross", "zip"):
        raise ValueError(f"Arrays are flattened by 'cross' or 'zip', not {arrays!r}.")
    positions = positions or {}
    df, fields = records, _top_level_fields(records)
    for step in count():
        fields = list(_flatten_structs(fields, max_depth))
        array_fields = [
            field for field in fields if _is_expandable(field, ArrayType, max_depth)
        ]
        if not array_fields:
            break
        to_explode = array_fields if arrays == "zip" else array_fields[:1]
        df, position, elements = _explode_arrays(df, to_explode, keep_empty, step)
        exploded_paths = {field.keys for field in to_explode}
        position_cols = (positions.get(".".join(field.keys)) for field in to_explode)
        fields = [field for field in fields if field.keys not in exploded_paths]
        fields += [
            _NestedField((name,), position, LongType())
            for name in position_cols
            if name
        ] + elements
    names = _column_names([field.keys for field in fields], on_clash)
    return df.select(
        *(field.value.alias(name) for field, name in zip(fields, names, strict=True))
    )


def split_arrays(
    records: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Split records into a flat parent table and one flat child table per array.

    Each child table is named after its array and keyed by the parent's ``key`` and ``element_no``.
    Nested arrays become children of that child table, additionally keyed by ``<child>_no``.
    """
    fields = list(_flatten_structs(_top_level_fields(records), None))
    fields_by_name = dict(
        zip(
            _column_names([field.keys for field in fields], "prefix"),
            fields,
            strict=True,
        )
    )
    array_fields = {
        name: field
        for name, field in fields_by_name.items()
        if isinstance(field.data_type, ArrayType)
    }
    parent_cols = (
        field.value.alias(name)
        for name, field in fields_by_name.items()
        if name not in array_fields
    )
    parent = records.select(*parent_cols)

    children = {}
    for name, field in array_fields.items():
        position_col = make_unique_name(
            f"{name}_no", {column.lower() for column in key}
        )
        exploded, position, (element,) = _explode_arrays(
            records, [field], keep_empty=False, step=0
        )
        elements = exploded.select(
            *map(quoted, key), position.alias(position_col), element.value.alias(name)
        )
        child, grandchildren = split_arrays(elements, [*key, position_col])
        children[name] = child.withColumnRenamed(position_col, "element_no")
        children.update(
            {
                f"{name}_{nested_name}": table
                for nested_name, table in grandchildren.items()
            }
        )
    return parent, children


def _top_level_fields(records: DataFrame) -> list[_NestedField]:
    """Return the top-level fields, with non-struct fields first."""
    fields = (
        _NestedField((f.name,), quoted(f.name), f.dataType) for f in records.schema
    )
    return sorted(fields, key=lambda field: isinstance(field.data_type, StructType))


def _is_expandable(
    field: _NestedField, container_type: type, max_depth: int | None
) -> bool:
    within_max_depth = max_depth is None or len(field.keys) <= max_depth
    return within_max_depth and isinstance(field.data_type, container_type)


def _flatten_structs(
    fields: list[_NestedField], max_depth: int | None
) -> Iterator[_NestedField]:
    for field in fields:
        if _is_expandable(field, StructType, max_depth):
            children = [
                _NestedField(
                    (*field.keys, child.name),
                    field.value.getField(child.name),
                    child.dataType,
                )
                for child in field.data_type
            ]
            yield from _flatten_structs(children, max_depth)
        else:
            yield field


def _explode_arrays(
    df: DataFrame, array_fields: list[_NestedField], keep_empty: bool, step: int
) -> tuple[DataFrame, Column, list[_NestedField]]:
    """Explode arrays by position. Return the rows, 1-based position and each array's element."""
    position_col = f"_place_{step}"
    element_col = f"_element_{step}"
    if len(array_fields) == 1:
        source, values = array_fields[0].value, [col(element_col)]
    else:
        non_null_arrays = (
            coalesce(field.value, array()).alias(str(i))
            for i, field in enumerate(array_fields)
        )
        source = arrays_zip(*non_null_arrays)
        values = [col(element_col).getField(str(i)) for i in range(len(array_fields))]
    explode_fn = posexplode_outer if keep_empty else posexplode
    elements = [
        _NestedField(field.keys, value, field.data_type.elementType)
        for field, value in zip(array_fields, values, strict=True)
    ]
    exploded = df.select("*", explode_fn(source).alias(position_col, element_col))
    return exploded, (col(position_col) + 1).cast("bigint"), elements


def _column_names(paths: list[tuple[str, ...]], on_clash: str) -> list[str]:
    name_counts = Counter(keys[-1].lower() for keys in paths)
    if on_clash == "fail" and (
        collisions := [k for k in paths if name_counts[k[-1].lower()] > 1]
    ):
        raise ValueError(
            f"Fields clash when flattened: {', '.join(map('.'.join, collisions))}"
        )

    def is_outermost(keys: tuple[str, ...]) -> bool:
        candidates = (
            k
            for k in paths
            if k[-1].lower() == keys[-1].lower() and len(k) <= len(keys)
        )
        return name_counts[keys[-1].lower()] == 1 or sum(1 for _ in candidates) == 1

    names: dict[int, str] = {}
    used_names: set[str] = set()
    for index, keys in sorted(
        enumerate(paths), key=lambda item: not is_outermost(item[1])
    ):
        names[index] = make_unique_name(
            keys[-1] if is_outermost(keys) else "_".join(keys), used_names
        )
        used_names.add(names[index].lower())
    return [names[index] for index in range(len(paths))]
