"""Small synthetic test corpora, generated from syllables with fixed seeds."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = "ka lo mi nu pe ra si to vu we an er in on ul é ü".split()

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = (
    "_found _place _salt a.b content count finding group high kind label line member other page "
    "pattern people piece root shard size start text_hash value"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n\n",
    "one",
    "  Two   words\n",
    "İstanbul ſtraße KELVIN K \x00 end",
    "no break  wide　 space\u0085 next",
    "漢字だけの文です。次の文！ 😀🎉 \U0010ffff",
]


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def sentences(rng: random.Random, count: int) -> list[str]:
    return [
        " ".join(words(rng, rng.randint(1, 20))).capitalize() + "."
        for _ in range(count)
    ]


def random_prose(rng: random.Random, line_count: int) -> str:
    return "\n".join(
        " ".join(sentences(rng, rng.randint(1, 4))) for _ in range(line_count)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition DataFrame from ``(doc_id, text)`` rows."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    """Add a column for each of ``CLASHING_NAMES``, with the column name as its value."""
    return docs.select("*", *(lit(name).alias(name) for name in CLASHING_NAMES))


def preserves_clashing_columns(rows: list) -> bool:
    return all(row[name] == name for row in rows for name in CLASHING_NAMES)
