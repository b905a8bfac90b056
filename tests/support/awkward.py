"""Tables sampled from small pools of edge-case values, so ties, duplicates and nulls are common.

All names, contact details and malformed files here are synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa

from tests.support.tables import SCHEMAS, add_rows

SUFFIX = "_employees_details.json"
NAN, INFINITY = float("nan"), float("inf")

TIMES = [
    datetime(2024, 11, 3, 1, 30),
    datetime(2025, 1, 31, 23, 59, 59, 999000),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 4, 1),
    datetime(2025, 4, 1, 0, 0, 0, 1000),
    datetime(2025, 5, 1),
    datetime(2025, 6, 1),
    datetime(2025, 6, 30, 12),
]
FILE_NAMES = [
    prefix + SUFFIX
    for prefix in (
        "20250101_a",
        "20250331_a",
        "20250331_é",
        "20250231_b",
        "2025033_c",
        "20260101",
    )
]
VALUE_POOLS = {
    "id": [
        None,
        "",
        " ",
        "a",
        "A",
        " a",
        "a ",
        "o'neil",
        "😀",
        "￮",
        *map(str, range(40)),
    ],
    "name": [None, "", "Ada", "Ada ", "Žofie\nŘ", 'say "hi"\\', "x" * 40_000],
    "email": [None] * 30
    + ["", "none", " A@X.example", *(f"{c}@x.example" for c in "abcdefg")],
    "phone": [None] * 60
    + ["n/a", "12-34-56", "+1 555 0100", "15550100", "555 0199", "٥٥٥٠١٩٩"],
    "position": [None, "", "Clerk", "clerk", "Lead Clerk"],
    "joinedon": [
        None,
        "",
        "2021-03-04",
        "2021-02-30",
        "04/03/2021",
        "2021-03-04T08:15:22.123Z",
        "2021-03-01T02:00:00+05:30",
        "2021-03-31T22:00:00.5-05:00",
        "2021-03-04T24:00:00Z",
        "2021-03-04T08:15:22",
        "2021-03-04T08:15:22.1234567Z",
        "2021-03-04\n",
    ],
    "currency": [None, "USD", "usd", "USD ", "EUR"],
    "type": [None, "Base", "Base", "base", "Bonus", "BENEFITS", "Base ", "Other"],
    "satisfactionscoe": [None] * 40 + [4.5, NAN],
    "file_name": FILE_NAMES,
    "state": [None, "", "North"],
    "task_key": [
        *(
            f"{workflow}__{task}__20240101"
            for workflow in "ab"
            for task in ("record_schema", "load_file")
        ),
        "a__archive_file__20240101",
        "b__archive_file",
        "plain",
        "__",
        "a___x",
    ],
    "run_ts": [
        None,
        "2024-06-17T06:37:17.997645+00:00",
        "2024-03-10T02:30:00-0500",
        "2024-06-17T06:37:17Z",
        "2024-13-17T06:37:17Z",
        "2024-06-17T06:37:60Z",
        "2024-06-17T06:37:17",
        "2024-06-17 06:37:17Z",
    ],
    "file_path": [None, "", "bare.json", *(f"hr/s/new/{n}.json" for n in range(40))],
}
VALUE_POOLS_BY_TYPE = {
    pa.string(): [None, "", "7", " +007 ", "4.0", "n/a", "7\n", "99999999999999999999"],
    pa.int64(): [None, 0, 1, -1, 7, 50_000],
    pa.int32(): [1, 2],
    pa.float64(): [None, 0.0, 9.0, 9.5, -3.25, NAN, INFINITY, 2.0**63],
    pa.bool_(): [None, False, False, False, True],
    pa.timestamp("us"): TIMES,
}

BROKEN_TEXTS = [
    "",
    " \r\n\t",
    "[]",
    "{}",
    "[{}]",
    "null",
    "7",
    '"text"',
    "[1, 2]",
    '[{"id": "a"}, null]',
    '[[{"id": "a"}]]',
    '{"id": "a"',
    '{"id": "a",}',
    '[{"id": "a"},]',
    '{"id": "a"} x',
    '{"id": "a"}]',
    '{"id": "a"}, 1]',
    '{"id": "a"}{"id": "b"}',
    '{"id": "a", "id": "b"}',
    '{"id": "a", "deep": [{"k": 1, "\\u006b": 2}]}',
    "{'id': 'a'}",
    '{"id": NaN}',
    '{"id": 01}',
    '{"id": "a"} // note',
    '\ufeff{"id": "a"}',
    '{"id": "tab\there"}',
    "\x0c",
    "<html>timeout</html>",
]


def write_edge_case_tables(data_dir: Path, seed: int = 0, empty: bool = False) -> str:
    """Write each input table as two files (one empty file if ``empty``) and return ``data_dir``."""
    rng = random.Random(seed)
    for table_name, rows in _random_tables(rng).items():
        for batch in ([[]] if empty else [rows[::2], rows[1::2]]):
            add_rows(data_dir, table_name, batch)
    return str(data_dir)


def make_edge_case_files(rng: random.Random, count: int = 60) -> list[dict]:
    """Build ``landing_files`` rows with schema drift, duplicates, bad JSON and other extensions."""
    texts = [_document(rng) for _ in range(count)]
    texts += [*rng.choices(texts, k=count // 6), *BROKEN_TEXTS, ""]
    texts += ['{"id": "a", "ab": 1}', '{"id": "b", "ba": 1}', '{"id": "c", "a b": 1}']
    jsonl_text = (
        "\r\n".join(
            [*BROKEN_TEXTS, *(json.dumps(_random_record(rng, [])) for _ in range(9))]
        )
        + "\n"
    )
    rng.shuffle(texts)
    folders = ["", "hr/a/new/", "hr/renew (x) 5%/new/", "hr/é/", "hr/a/new/deeper/"]
    files = [
        (f"{rng.choice(folders)}{index}{rng.choice(FILE_NAMES)}", text)
        for index, text in enumerate(texts)
    ]
    files += [
        (folder + name, _document(rng)) for folder in folders[:2] for name in FILE_NAMES
    ]
    files += [
        (f"hr/a/new/x{SUFFIX}{extra_suffix}", jsonl_text)
        for extra_suffix in ("l", ".bak")
    ]
    return [
        {"path": path, "modified_at": rng.choice(TIMES), "content": text}
        for path, text in files
    ]


def _random_tables(rng: random.Random) -> dict[str, list[dict]]:
    def make_rows(
        table_name: str, count: int, id_column: str | None = None
    ) -> list[dict]:
        rows = [
            {c: _value(rng, c, t) for c, t in SCHEMAS[table_name].items()}
            for _ in range(count)
        ]
        if id_column is None:
            return rows + rng.choices(rows, k=count // 5)
        rows += rng.choices(rows, k=count // 5)
        return [row | {id_column: 3 * index} for index, row in enumerate(rows)]

    states = ["running", "success", "retry", "failed", "Failed"]
    delays = [timedelta(hours=hours) for hours in (*range(9), 150, 170)]
    task_events = [
        row
        | {
            "run_id": rng.randrange(40),
            "state": rng.choice(states),
            "logged_at": rng.choice(TIMES[:3]) + rng.choice(delays),
        }
        for row in make_rows("task_events", 250, "event_id")
    ]
    schema = "struct<id:string,name:string,x y.z:array<struct<a:bigint>>>"
    history = [
        row | {"schema": schema, "version": "v"}
        for row in make_rows("schema_history", 5, "id")
    ]
    archived = [
        {
            "path": folder + name,
            "size_bytes": rng.choice([0, 0, 9]),
            "modified_at": TIMES[0],
        }
        for name in [*FILE_NAMES[2:], "other.json"]
        for folder in ("hr/a/processed/", "hr/a/processed/restored/")
    ]
    props = [
        None,
        *BROKEN_TEXTS,
        *(json.dumps(_random_record(rng, ["tags", "n"])) for _ in range(20)),
    ]
    props += [
        '{"whole": 1, "real": 1, "flag": true, "list": []}',
        '{"real": 1.0, "whole": null}',
    ]
    return {
        "landing_files": make_edge_case_files(rng),
        "archived_files": archived,
        "employee_records": make_rows("employee_records", 150, "record_id"),
        "profile_records": make_rows("profile_records", 60, "profile_id"),
        "employees": make_rows("employees", 80),
        "staged_employees": make_rows("staged_employees", 40),
        "schema_history": history,
        "task_events": task_events + rng.choices(task_events, k=40),
        "events": [
            {"event_id": n % 7, "props": text} for n, text in enumerate(props * 2)
        ],
    }


def _value(rng: random.Random, field_name: str, data_type: pa.DataType):
    if pa.types.is_nested(data_type) and rng.random() < 0.15:
        return None
    if pa.types.is_struct(data_type):
        return {field.name: _value(rng, field.name, field.type) for field in data_type}
    if pa.types.is_list(data_type):
        return [
            _value(rng, field_name, data_type.value_type)
            for _ in range(rng.randrange(4))
        ]
    is_string_id = field_name == "id" and data_type == pa.string()
    pool = VALUE_POOLS.get(field_name) if field_name != "id" or is_string_id else None
    return rng.choice(pool or VALUE_POOLS_BY_TYPE[data_type])


def _document(rng: random.Random) -> str:
    keys = [
        "Email",
        "tags",
        "x y.z",
        "a/~b",
        "",
        "é",
        "😀",
        "￮",
        "it's \"?`",
        "file_name",
        "_key",
    ]
    extra_keys = rng.sample([*keys, "manager", "department"], rng.randrange(3))
    records = [_random_record(rng, extra_keys) for _ in range(rng.randrange(1, 5))]
    document = records[0] if rng.random() < 0.3 else records
    return json.dumps(
        document, indent=rng.choice([None, 2]), ensure_ascii=rng.random() < 0.5
    )


def _random_record(rng: random.Random, extra_keys: list[str]) -> dict:
    def make_pay_line() -> dict | None:
        value = rng.choice(
            [1, 100, 2.5, 1e-7, 12345678.5, "300", "n/a", None, True, 2**63]
        )
        line = {
            "type": rng.choice(["Base", "Bonus", None]),
            "currency": "USD",
            "value": value,
        }
        return rng.choice([line] * 9 + [None])

    pay_lines = [make_pay_line() for _ in range(rng.randrange(4))]
    score_keys = ["satisfactionScore", "satisfactionScoe"]
    attributes = {
        "position": rng.choice(["Clerk", "Clerk", None, 3]),
        rng.choice(score_keys): rng.choice([9, 9.0, 9.5, "8", None]),
        "teamSize": rng.choice([4, 4, 4.0, "4", 2**63, -(2**63)]),
        "name": "inner",
    }
    record = {
        "id": rng.choice([None, "", "o'neil", 7, "7", *"abcdefghijklmnopqrstuvwxyz"]),
        "name": rng.choice(["Ada", "Ada", "Ž\n", None, True, {"first": "A"}]),
        "isDeleted": rng.choice([False, True, "no", 0]),
        "attributes": rng.choice([attributes] * 8 + [None, "text", {}]),
        "address": {"city": "Town", "zip": rng.choice(["0123", 123, 123.0])},
        "salaryValues": rng.choice([pay_lines] * 8 + [None, make_pay_line()]),
    }
    record |= {key: _random_json_value(rng, 7) for key in extra_keys}
    for key in {"Email", "department"} & record.keys():
        record[key] = rng.choice(["b@x.example", None, 5])
    if "Email" not in record or rng.random() < 0.3:
        record["email"] = record.pop("Email", "a@x.example")
    return {key: value for key, value in record.items() if rng.random() < 0.93}


def _random_json_value(rng: random.Random, max_depth: int):
    kind = rng.randrange(5) if max_depth else 0
    if kind in (1, 2):
        return {
            key: _random_json_value(rng, max_depth - 1)
            for key in rng.sample(["id", "k"], kind)
        }
    if kind == 3:
        return [_random_json_value(rng, max_depth - 1) for _ in range(rng.randrange(3))]
    return rng.choice([None, 1, 1.5, "]}", True, {}, []])
