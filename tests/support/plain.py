"""Pure-Python reference implementation of the JSON ingestion rules, applied file by file."""

import hashlib
import json
import re
from collections.abc import Iterator
from datetime import datetime
from itertools import product
from typing import NamedTuple

from tests.support.awkward import SUFFIX
from tests.support.tables import read_rows

SCALAR_TYPES = ("string", "boolean", "integer", "float")


class ValidFile(NamedTuple):
    modified_at: datetime
    path: str
    records: list[dict]


def parse_strict_json(text: str):
    """Parse JSON, raising ValueError on invalid syntax, duplicate keys, NaN or Infinity."""

    def reject_duplicate_keys(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated key")
        return dict(pairs)

    def reject_constant(constant):
        raise ValueError(constant)

    return json.loads(
        text, object_pairs_hook=reject_duplicate_keys, parse_constant=reject_constant
    )


def validate_file(text: str) -> tuple[str, list[dict] | None]:
    """Return a file's validation verdict and its records (None if the file is invalid)."""
    if not text.strip(" \t\r\n"):
        return "blank", None
    try:
        document = parse_strict_json(text)
    except ValueError:
        return "malformed", None
    records = document if isinstance(document, list) else [document]
    if not all(isinstance(record, dict) for record in records):
        return "not_records", None
    return "ok" if records else "no_records", records


def parse_single_object(text: str | None) -> dict | None:
    """Parse the text as a single JSON object, or return None if it is anything else."""
    verdict, records = validate_file(text or "")
    return records[0] if verdict == "ok" and text.lstrip().startswith("{") else None


def read_valid_files(data_dir: str) -> list[ValidFile]:
    """Return the valid files in ``landing_files``, in arrival order."""
    matching_rows = (
        row
        for row in read_rows(data_dir, "landing_files")
        if row["path"].endswith(SUFFIX)
    )
    parsed_files = (
        ValidFile(row["modified_at"], row["path"], validate_file(row["content"])[1])
        for row in matching_rows
    )
    return sorted(file for file in parsed_files if file.records is not None)


def kind(value) -> str:
    if type(value) is int and not -(2**63) <= value < 2**63:
        return "float"
    type_names = {
        str: "string",
        bool: "boolean",
        int: "integer",
        float: "float",
        dict: "object",
    }
    return "null" if value is None else type_names.get(type(value), "array")


def walk(value, path: tuple = ()) -> Iterator[tuple[tuple, object]]:
    """Recursively yield (path, value) for each nested value. A path holds keys and indexes."""
    if isinstance(value, dict | list):
        for segment, child in (
            value.items() if isinstance(value, dict) else enumerate(value)
        ):
            yield (*path, segment), child
            yield from walk(child, (*path, segment))


def field(path: tuple) -> str:
    return "".join(
        f".{segment}" if isinstance(segment, str) else "[]" for segment in path
    )[1:]


def used_fields(records: list[dict]) -> frozenset[str]:
    return frozenset(
        field(path)
        for r in records
        for path, value in walk(r)
        if kind(value) in SCALAR_TYPES
    )


def infer(values: list):
    """Infer a common type: a dict for a struct, a one-element list for an array, or a type name."""
    values = [value for value in values if value is not None]
    kinds = set(map(kind, values))
    if kinds == {"object"}:
        return {
            key: infer([v.get(key) for v in values])
            for key in sorted(set().union(*values))
        }
    if kinds == {"array"}:
        return [infer([element for value in values for element in value])]
    if kinds and kinds <= {"integer", "float"}:
        return "double" if "float" in kinds else "bigint"
    return "boolean" if kinds == {"boolean"} else "string"


def leaf_types_by_path(records: list[dict]) -> dict[tuple, str]:
    return {
        path: dtype for path, dtype in walk(infer(records)) if isinstance(dtype, str)
    }


def leaves(records: list[dict]) -> dict[str, str]:
    """Infer each leaf field's type, combining the values of paths with the same dotted name."""
    leaf_types = leaf_types_by_path(records)
    values_by_field = {field(path): [] for path in leaf_types}
    for path, value in (entry for record in records for entry in walk(record)):
        if (
            tuple(segment if isinstance(segment, str) else 0 for segment in path)
            in leaf_types
        ):
            values_by_field[field(path)].append(value)
    return {name: infer(values) for name, values in values_by_field.items()}


def format_type(dtype) -> str:
    if isinstance(dtype, dict):
        return (
            "struct<"
            + ",".join(f"{k}:{format_type(t)}" for k, t in dtype.items())
            + ">"
        )
    return f"array<{format_type(dtype[0])}>" if isinstance(dtype, list) else dtype


def version(schema: str) -> str:
    return hashlib.sha256("".join(sorted(schema.replace(" ", ""))).encode()).hexdigest()


def fingerprint(records: list[dict]) -> str:
    typed_fields = sorted(
        f"{name}:{type_name}" for name, type_name in leaves(records).items()
    )
    return hashlib.sha256(",".join(typed_fields).encode()).hexdigest()


def extend_history(
    history: list[dict], files: list[ValidFile], run_time: datetime
) -> list[tuple]:
    rows = sorted(tuple(row.values()) for row in history)
    for file in files:
        schema = format_type(infer(file.records))
        if file.records and (not rows or rows[-1][2] != version(schema)):
            next_id = rows[-1][0] + 1 if rows else 1
            rows.append(
                (next_id, schema, version(schema), file.path.split("/")[-1], run_time)
            )
    return rows


def get(node, *keys: str):
    """Return the nested value at the given key path, or None if it is missing."""
    for key in keys:
        node = node.get(key) if isinstance(node, dict) else None
    return node


def as_text(value) -> str | None:
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), sort_keys=True, ensure_ascii=False)


def as_number(value) -> float | None:
    is_numeric_text = isinstance(value, str) and re.fullmatch(r"-?\d+(\.\d+)?", value)
    return (
        float(value) if is_numeric_text or kind(value) in ("integer", "float") else None
    )


def overview_rows(file: ValidFile) -> list[tuple]:
    """Flatten one file's records into rows with the staff overview columns."""
    schema = infer(file.records) if file.records else {}
    array_fields = [key for key, dtype in schema.items() if isinstance(dtype, list)]
    rows = []
    for record in file.records:
        for elements in product(*(record.get(key) or [] for key in array_fields)):
            row = {
                k.lower(): v
                for k, v in (record | dict(zip(array_fields, elements))).items()
            }
            rows.append(
                (
                    *(
                        as_text(row.get(key))
                        for key in ("id", "name", "email", "department")
                    ),
                    as_text(get(row, "attributes", "position")),
                    as_number(get(row, "attributes", "satisfactionScore")),
                    as_text(get(row, "address", "city")),
                    as_text(get(row, "salaryvalues", "type")),
                    as_text(get(row, "salaryvalues", "currency")),
                    as_number(get(row, "salaryvalues", "value")),
                    file.path.split("/")[-1],
                )
            )
    return rows


def load_sequentially(table: list[tuple], files: list[ValidFile]) -> list[tuple]:
    """Upsert each file in order and return the resulting overview rows."""
    for file in files:
        if rows := overview_rows(file):
            replaced_ids = {None, *(row[0] for row in rows)}
            table = [row for row in table if row[0] not in replaced_ids] + rows
    return table


def connected_components(nodes, edges) -> dict:
    """Map each node to its connected component, a set shared by all of its members."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def edit_distance(left: str, right: str) -> int:
    previous = list(range(len(right) + 1))
    for row, a in enumerate(left, 1):
        current = [row]
        for column, b in enumerate(right, 1):
            current.append(
                min(
                    previous[column] + 1,
                    current[-1] + 1,
                    previous[column - 1] + (a != b),
                )
            )
        previous = current
    return previous[-1]
