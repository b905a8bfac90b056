"""Access to a job's input and output table directories."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from driftload.operators.sizes import estimate_size_bytes
from driftload.sources.folders import Folder
from driftload.sources.keyed_table import KeyedTable
from driftload.sources.scratch import new_scratch_path
from driftload.sources.store import Table
from driftload.staff import FIXED_SCHEMAS

# By default, the file stream source ignores files more than a week older than the newest file.
_MAX_FILE_AGE = "36500d"
# Below this many bytes per core, a table has too few row groups to use all cores.
_SPLIT_BYTES = 16 * 2**20


class Warehouse:
    """Provides a job's input and output tables.

    Inputs are read-only files or directories at ``<data_dir>/<name>.parquet``. Outputs are tables
    under ``output_dir``, which defaults to a new directory in the shared checkpoint location so
    that the job starts with no prior state.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ):
        self._spark = spark
        self._data_dir = data_dir.rstrip("/")
        self._output_dir = output_dir
        self._inputs: dict[str, DataFrame] = {}

    def read(self, name: str) -> DataFrame:
        """Read an input table, inferring its schema unless ``FIXED_SCHEMAS`` defines one."""
        if name not in self._inputs:
            path = f"{self._data_dir}/{name}.parquet"
            self._inputs[name] = self._spark.read.load(
                path, "parquet", FIXED_SCHEMAS.get(name)
            )
        return self._inputs[name]

    def stream(
        self, name: str, schema: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read an input table as a file stream, oldest file first, regardless of file age."""
        reader = self._spark.readStream.schema(schema).option(
            "maxFileAge", _MAX_FILE_AGE
        )
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source only accepts a single file if its path is a glob pattern.
        return reader.parquet(f"{self._data_dir}/{{{name}.parquet}}")

    def landed_files(self, suffix: str) -> DataFrame:
        """Return ``landing_files`` rows whose path ends in ``suffix``, partitioned for parsing."""
        return self.dealt_out(
            self.read("landing_files").where(col("path").endswith(suffix))
        )

    def dealt_out(self, files: DataFrame) -> DataFrame:
        """Repartition ``landing_files`` rows across all cores if the table is too small to split.

        Parsing text costs far more than shuffling it. Large tables are not shuffled.
        """
        cores = self._spark.sparkContext.defaultParallelism
        if estimate_size_bytes(self.read("landing_files")) >= cores * _SPLIT_BYTES:
            return files
        return files.repartition(cores, "path")

    def output_path(self, name: str) -> str:
        """Return the path of the named output."""
        self._output_dir = self._output_dir or new_scratch_path(self._spark, "output")
        return f"{self._output_dir}/{name}"

    def next_edition(self, name: str) -> str:
        """Return the next version directory for a non-table output, such as a model or an export.

        Versions from earlier runs are retained alongside it.
        """
        path = self.output_path(name)
        versions = (
            int(entry) for entry in Folder(self._spark, path).names() if entry.isdigit()
        )
        return f"{path}/{max(versions, default=0) + 1:06d}"

    def output(self, name: str) -> Table:
        """Return the named output table."""
        return Table(self._spark, self.output_path(name))

    def keyed_output(self, name: str, key_columns: Sequence[str]) -> KeyedTable:
        """Return an output table that supports upserts by key."""
        return KeyedTable(
            self._spark, self.output_path(name), key_columns, unkeyed="drop"
        )

    def working_copy(self, name: str) -> Table:
        """Return an output table seeded from the input table of the same name, if it exists."""
        exists = Folder(self._spark, self._data_dir).holds(f"{name}.parquet")
        return Table(
            self._spark, self.output_path(name), self.read(name) if exists else None
        )

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite an output table with ``df`` and read it back."""
        table = self.output(name)
        table.replace(df)
        return table.read()
