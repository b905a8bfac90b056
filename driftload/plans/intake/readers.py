"""Read JSON with the declared schema and rescue values that do not match it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, explode, expr, when
from pyspark.sql.types import StructType

from driftload.functions.expressions import once
from driftload.functions.schema_forms import field_name, leaves_of_type
from driftload.functions.variants import (
    COMPATIBLE_KINDS,
    VARIANT_MAP_TYPE,
    SCALAR_KINDS,
    TYPE_OF_KIND,
    array_length,
    cast_to_declared_type,
    kind_of,
    number_value,
    get_field_as_text,
    text_value,
    get_typed_field,
)
from driftload.operators.documents import json_lines, explode_json_records, parse_value
from driftload.operators.json_walk import FIELD, explode_json_values
from driftload.operators.shapes import common_type
from driftload.operators.skew import join_lookup
from driftload.sources.scratch import stage, workspace
from driftload.sources.store import Table
from driftload.sources.warehouse import Warehouse
from driftload.staff import DECLARED_RECORD_SCHEMA, FILE_SUFFIX, LINES_SUFFIX


def land_typed_records(files: DataFrame, table: Table) -> DataFrame:
    """Cast records from the loadable ``files`` to the declared schema and write them, still nested.

    Downstream jobs can then read columns instead of parsing text. Returns the main fields from the
    written table.
    """
    fields = (
        cast_to_declared_type(col("record"), field.dataType, [field.name]).alias(
            field.name
        )
        for field in StructType.fromDDL(DECLARED_RECORD_SCHEMA)
    )
    table.replace(explode_json_records(files).select("path", "record_no", *fields))
    return table.read().selectExpr(
        "path",
        "record_no",
        "id",
        "name",
        "isDeleted AS isdeleted",
        "email",
        "attributes.position",
        "attributes.joinedOn AS joinedon",
        "attributes.satisfactionScore AS satisfactionscore",
        "attributes.teamSize AS teamsize",
        "address.city",
        "address.zip",
        "bigint(array_size(salaryValues)) AS salary_lines",
    )


def read_json_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read JSON Lines exports, where a malformed line does not affect the rest of the file.

    Valid lines go to ``line_records`` and invalid ones to ``quarantined_lines``. Returns both.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    record = col("record")
    lines = json_lines(warehouse.landed_files(LINES_SUFFIX)).select(
        "path",
        "line_no",
        when(record.isNull(), "bad").otherwise("ok").alias("status"),
        get_typed_field(record, ["id"], "string").alias("id"),
        get_typed_field(record, ["name"], "string").alias("name"),
        array_length(record, ["salaryValues"]).alias("salary_lines"),
        "line",
    )
    with workspace(spark):
        lines = stage(lines)
        valid = lines.where("status = 'ok'").withColumnRenamed("line", "record")
        invalid = lines.selectExpr("path", "line_no", "status", "line AS bad_text")
        valid = warehouse.publish("line_records", valid)
        invalid = warehouse.publish(
            "quarantined_lines", invalid.where("status = 'bad'")
        )
    return valid.drop("record").unionByName(invalid, allowMissingColumns=True)


def rescue_undeclared_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write values that the declared schema would drop or coerce to ``rescued_values``.

    The reason is ``undeclared`` if the field is not in the schema, or ``wrong_type`` if the value
    is incompatible with the declared type. Returns value counts per record, field and reason.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    allowed_kinds = {
        field_name(field_path): COMPATIBLE_KINDS[type_name]
        for field_path, type_name in leaves_of_type(
            StructType.fromDDL(DECLARED_RECORD_SCHEMA)
        )
    }
    matches_schema = concat_ws(" ", "kind", "field").isin(
        [f"{kind} {field}" for field, kinds in allowed_kinds.items() for kind in kinds]
    )
    reason = when(col("field").isin(*allowed_kinds), "wrong_type").otherwise(
        "undeclared"
    )
    rescued = (
        explode_json_values(
            explode_json_records(warehouse.landed_files(FILE_SUFFIX)), FIELD
        )
        .where(col("kind").isin(*SCALAR_KINDS) & ~matches_schema)
        .withColumns({"reason": reason, "value": get_field_as_text(col("value"))})
    )
    return (
        warehouse.publish("rescued_values", rescued)
        .groupBy("path", "record_no", "field", "reason")
        .agg(count("*").alias("value_count"))
    )


def expand_json_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the JSON objects in ``events.props`` into one row per key with a non-null value.

    Each row includes the type inferred for its key across the whole table.
    """
    props = parse_value(col("props"), expr("'Event ' || event_id")).try_cast(
        VARIANT_MAP_TYPE
    )
    value, kind = col("value"), col("kind")
    values = stage(
        Warehouse(spark, data_dir)
        .read("events")
        .select("event_id", explode(props).alias("field", "value"))
        .withColumn("kind", once(kind_of(value)))
        .where(kind != "null")
        .select(
            "event_id",
            "field",
            "kind",
            number_value(value, kind).alias("number_value"),
            text_value(value, kind).alias("text_value"),
        )
    )
    observed_types = (
        values.select("field", "kind").distinct().replace(TYPE_OF_KIND, subset=["kind"])
    )
    field_types = observed_types.groupBy("field").agg(
        common_type("kind").alias("field_type")
    )
    # Stage the types so their size is known; if they are small, the join avoids shuffling values.
    field_types = stage(field_types.replace("mixed", "string", "field_type"))
    return join_lookup(values, field_types, ["field"]).select(
        "event_id", "field", "field_type", "number_value", "text_value"
    )
