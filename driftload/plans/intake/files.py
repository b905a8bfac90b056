"""Discover pending files, quarantine unreadable ones and detect duplicate deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, sha2, struct, when

from driftload.functions.paths import file_date, file_name
from driftload.operators.documents import FILE_ORDER, is_loadable, parse_documents
from driftload.operators.ordered import count_before, order_rows, min_before
from driftload.operators.skew import join_lookup
from driftload.sources.scratch import stage
from driftload.sources.warehouse import Warehouse
from driftload.staff import FILE_SUFFIX


def discover_pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files to load, numbered by the date in the file name, with undated files last.

    ``seen_before`` flags file names that already exist anywhere in the archive.
    """
    warehouse = Warehouse(spark, data_dir)
    pending = (
        warehouse.read("landing_files")
        .where(col("path").endswith(FILE_SUFFIX))
        .select("path", file_name("path").alias("file_name"))
        .withColumn("file_date", file_date("file_name"))
        .withColumn("undated", isnull("file_date"))
    )
    archived = warehouse.read("archived_files").select(
        file_name("path").alias("file_name")
    )
    sort_columns = ["undated", "file_date", "file_name", "path"]
    queue = order_rows(pending, sort_columns).add(ahead=count_before())
    archived_names = archived.distinct().withColumn("seen", lit(True))
    return join_lookup(queue.rows, archived_names, ["file_name"], "left").selectExpr(
        "path",
        "file_name",
        "file_date",
        "ahead + 1 AS queue_position",
        "seen IS NOT NULL AS seen_before",
    )


def quarantine_bad_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write unreadable files as is to ``quarantined_files`` and return each landed file's verdict.

    Files without the staff file suffix are marked ``ignored`` and never parsed.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    is_bad = ~is_loadable()
    parsed_files = stage(
        parse_documents(warehouse.landed_files(FILE_SUFFIX))
        .drop("documents")
        .withColumn("content", when(is_bad, col("content")))
    )
    warehouse.output("quarantined_files").replace(
        parsed_files.where(is_bad).drop("record_count")
    )
    ignored = warehouse.read("landing_files").where(~col("path").endswith(FILE_SUFFIX))
    return parsed_files.select("path", "verdict", "record_count").unionByName(
        ignored.select("path", lit("ignored").alias("verdict")),
        allowMissingColumns=True,
    )


def detect_redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return files that exactly duplicate an earlier file, each with the first occurrence.

    Loading a duplicate would revert its employees to older data. Content is hashed before the
    shuffle.
    """
    hashed = (
        Warehouse(spark, data_dir)
        .read("landing_files")
        .where(col("path").endswith(FILE_SUFFIX))
        .select(*FILE_ORDER, sha2("content", 256).alias("content_sha256"))
    )
    copies = order_rows(stage(hashed), FILE_ORDER, within=["content_sha256"]).add(
        earlier=count_before(), first=min_before(struct(*FILE_ORDER))
    )
    return copies.rows.where("earlier > 0").selectExpr(
        "path",
        "first.path AS first_path",
        "first.modified_at AS first_modified_at",
        "earlier + 1 AS copy_no",
        "content_sha256",
    )
