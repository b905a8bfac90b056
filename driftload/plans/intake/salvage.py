"""Recover intact records from files that the load rejects."""

import json
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, pandas_udf, posexplode

from driftload.functions.variants import is_object
from driftload.operators.documents import is_loadable, parse_documents, parse_value
from driftload.sources.scratch import stage
from driftload.sources.warehouse import Warehouse
from driftload.staff import FILE_SUFFIX

# Separators allowed between records: whitespace, a byte order mark, commas and array brackets.
_RECORD_SEPARATOR_PATTERN = re.compile(r"[ \t\r\n\ufeff,\[\]]*")


def salvage_broken_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write complete records from unreadable files to ``salvaged_records`` for review.

    Handles truncated files, concatenated documents, byte order marks, trailing commas and
    non-object values between records. Records are never repaired, and parsing stops at the first
    corrupt one. Returns every unreadable file with the number of records recovered and the
    fraction of its text they cover.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    parsed_files = parse_documents(warehouse.landed_files(FILE_SUFFIX))
    corrupt_files = stage(
        parsed_files.where(~is_loadable()).select("path", "verdict", "content")
    )
    totals = (
        warehouse.publish("salvaged_records", extract_complete_records(corrupt_files))
        .groupBy("path")
        .agg(count("*").alias("records"), F.sum(length("record")).alias("characters"))
    )
    return corrupt_files.join(totals, "path", "left").selectExpr(
        "path",
        "verdict",
        "nvl(records, 0) AS salvaged_records",
        "nvl(characters / length(content), 0) AS salvaged_share",
    )


def extract_complete_records(files: DataFrame) -> DataFrame:
    """Extract the strictly valid JSON objects that precede each file's first parse error.

    Returns ``path``, ``value_no`` and the object's text as ``record``.
    """
    return (
        files.select(
            "path",
            posexplode(_split_leading_json_values("content")).alias("place", "record"),
        )
        .where(is_object(parse_value(col("record"), col("path"))))
        .selectExpr("path", "bigint(place + 1) AS value_no", "record")
    )


def _split_leading_json_values(content_column: str) -> Column:
    """Split text into JSON values, stopping at the first parse error.

    Uses a pandas UDF because Spark's parser does not report where a value ends.
    """

    def split_values(text: str) -> list[str]:
        decoder = json.JSONDecoder(strict=False)
        values = []
        end = 0
        while (start := _RECORD_SEPARATOR_PATTERN.match(text, end).end()) < len(text):
            try:
                _, end = decoder.raw_decode(text, start)
            except (ValueError, RecursionError):
                break
            values.append(text[start:end])
        return values

    return pandas_udf(lambda texts: texts.map(split_values), "array<string>")(
        content_column
    )
