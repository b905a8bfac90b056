"""A merge-on-read table whose upsert cost scales with the new rows rather than the table size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from driftload.functions.expressions import quoted
from driftload.operators.reconcile import reconcile_schemas
from driftload.operators.sizes import estimate_size_bytes
from driftload.operators.upsert import NullKeyPolicy, get_latest_rows, upsert
from driftload.sources.store import Snapshot, Table

# Rewrite the base table once the change log exceeds this fraction of its size.
_REWRITE_SHARE = 0.25
# Until then, compact the change log at this many writes so readers open few directories.
_MOST_PUTS = 16
_WRITE_SEQUENCE_COLUMN = "_put_no"


class KeyedTable(Table):
    """A ``Table`` with a small change log that is merged on read.

    The change log lives in a hidden directory under its base version, so each new version starts
    with an empty log. A key may have any number of rows, and the schema may vary between writes.
    ``unkeyed`` sets the policy for rows with a null key, as in ``upsert``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        initial_df: DataFrame | None = None,
        unkeyed: NullKeyPolicy = "replace",
        keep_versions: int = 1,
    ):
        super().__init__(spark, path, initial_df, keep_versions=keep_versions)
        self._key = list(key)
        self._unkeyed = unkeyed
        self._changes: Table | None = None

    def read_if_exists(self, without: str | None = None) -> DataFrame | None:
        """Return each key's most recently written rows, excluding the write labeled ``without``."""
        base = self.snapshot(without)
        changes_df = self._changes_to(base).read_if_exists(without)
        return base.rows if changes_df is None else self._merged(base.rows, changes_df)

    def put(self, df: DataFrame, label: str | None = None) -> None:
        """Atomically upsert ``df``, replacing all rows for its keys. ``df`` is evaluated once."""
        base = self.snapshot(without=label)
        if base.rows is None:
            self.replace(df, label)
            return
        change_log = self._changes_to(base)
        changes_df, change_dirs = change_log.snapshot(without=label)
        if change_dirs and estimate_size_bytes(
            changes_df
        ) > _REWRITE_SHARE * estimate_size_bytes(base.rows):
            self.replace(self._merged(base.rows, changes_df))
            change_log = self._changes_to(self.snapshot())
            change_dirs = []

        df = df.withColumn(_WRITE_SEQUENCE_COLUMN, lit(change_log.next_number()))
        if change_dirs:
            # The change log has a single schema, so rewrite it if the new rows widen that schema.
            widened_df, df = reconcile_schemas(changes_df, df)
            if (
                set(widened_df.dtypes) != set(changes_df.dtypes)
                or len(change_dirs) >= _MOST_PUTS
            ):
                change_log.replace(
                    get_latest_rows(
                        widened_df, self._key, [_WRITE_SEQUENCE_COLUMN], self._unkeyed
                    )
                )
        change_log.append(df, label)

    def _changes_to(self, base: Snapshot) -> Table:
        path = f"{base.folders[-1] if base.folders else self.path}/_changes"
        if self._changes is None or self._changes.path != path:
            self._changes = Table(self.spark, path)
        return self._changes

    def _merged(self, base_df: DataFrame | None, changes_df: DataFrame) -> DataFrame:
        merged_df = upsert(
            base_df, changes_df, self._key, [_WRITE_SEQUENCE_COLUMN], self._unkeyed
        ).drop(_WRITE_SEQUENCE_COLUMN)
        if base_df is not None and len(merged_df.columns) == len(base_df.columns):
            return merged_df.select(*map(quoted, base_df.columns))
        return merged_df
