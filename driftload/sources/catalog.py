"""A table exposed to SQL users by name through the Spark catalog."""

from pyspark.sql import DataFrame

from driftload.sources.folders import Folder
from driftload.sources.store import Table


class CatalogTable:
    """A Parquet ``table`` with a view ``name`` that tracks its current data and schema.

    The view only points at committed versions, so it never exposes a partial write.
    """

    def __init__(self, table: Table, name: str):
        self._table = table
        self._name = name

    def exists(self) -> bool:
        """Return whether the table exists. A missing view is recreated by the next write."""
        return self._table.exists()

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self._table.read()

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df`` and point the view at the new version."""
        self._table.replace(df)
        (version_dir,) = self._table.snapshot().folders
        path = Folder(self._table.spark, version_dir).full_name().replace("`", "``")
        self._table.spark.sql(
            f"CREATE OR REPLACE VIEW {self._name} AS TABLE parquet.`{path}`"
        )
