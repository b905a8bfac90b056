"""Streaming jobs for landing files: continuous ingestion and a catalog of their schemas."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col

from driftload.functions.times import current_second
from driftload.ingest.loader import Loader
from driftload.operators.schemas import FileSchemas
from driftload.sources.scratch import workspace
from driftload.sources.warehouse import Warehouse
from driftload.staff import FILE_SUFFIX, LANDING_FILES_SCHEMA
from driftload.streaming.runner import (
    CATCH_UP,
    TriggerConfig,
    read_or_empty,
    run_stream,
)

_CATALOG_SCHEMA = """fingerprint string, field_count bigint, file_count bigint,
    first_seen timestamp_ntz, last_seen timestamp_ntz"""


def watch_landing(
    loader: Loader,
    pace: TriggerConfig = CATCH_UP,
    clock: Callable[[], datetime] = current_second,
) -> None:
    """Load files as they arrive. ``clock`` supplies the run time of each load.

    A stream has a fixed schema but file schemas vary, so the stream carries only file names, and
    each batch reads its files and infers their schemas. A batch replayed after a restart sees only
    the files that are still pending, and the loader ensures that each is loaded exactly once.
    """

    def write_batch(pending_files: DataFrame, batch_label: str) -> int:
        return loader.load_listed(pending_files, clock(), most=pace.files_per_batch)

    files = loader.locations.pending_stream(loader.spark, loader.feed)
    checkpoint_path = f"{loader.locations.tables}/landing_progress"
    run_stream(files, write_batch, checkpoint_path, pace, until_drained=True)


def stream_schema_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Track every schema in ``schema_catalog``, with its ``fields`` and first/last seen times."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    catalog = warehouse.keyed_output("schema_catalog", ["fingerprint"])
    files = warehouse.stream(
        "landing_files", LANDING_FILES_SCHEMA, pace.files_per_batch
    )

    def write_batch(batch: DataFrame, batch_label: str) -> None:
        with workspace(spark):
            entries = FileSchemas.infer(batch).shapes.selectExpr(
                "fingerprint",
                "bigint(size(leaves)) AS field_count",
                "file_count",
                "first.modified_at AS first_seen",
                "last.modified_at AS last_seen",
                "leaves AS fields",
            )
            if (existing := catalog.read_if_exists(without=batch_label)) is not None:
                entries = entries.unionByName(
                    existing.join(entries, "fingerprint", "left_semi")
                )
            catalog.put(_aggregate_catalog_entries(entries), batch_label)

    staff_files = warehouse.dealt_out(files.where(col("path").endswith(FILE_SUFFIX)))
    run_stream(
        staff_files, write_batch, warehouse.output_path("schema_catalog_progress"), pace
    )
    return read_or_empty(catalog, _CATALOG_SCHEMA).drop("fields")


def _aggregate_catalog_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy("fingerprint").agg(
        F.max("field_count").alias("field_count"),
        F.sum("file_count").alias("file_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        any_value("fields").alias("fields"),
    )
