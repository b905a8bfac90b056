"""Scratch directories in the cluster's shared checkpoint location.

Intermediate results are written there as Parquet, so a job survives the loss of any executor.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from driftload.sources.folders import Folder

_current_workspace: ContextVar[str | None] = ContextVar("workspace", default=None)

# By default Parquet buffers 100 rows before checking their size, and one row can be several MB.
_WRITE_OPTIONS = {"parquet.page.size.row.check.min": 4}
# A scan decodes thousands of rows per batch regardless of size, but never spans row groups.
# With statistics enabled, the writer would retain two full values per group until the file closes.
_BULKY_WRITE_OPTIONS = {
    "parquet.block.size": 4 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 4,
    "parquet.column.statistics.enabled": False,
}


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="driftload-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def stage(df: DataFrame, bulky: bool = False) -> DataFrame:
    """Materialize ``df`` as Parquet and read it back, so it can be reused without recomputation.

    Unlike a checkpoint, the copy supports column pruning and gives the optimizer size statistics.
    Outside a ``workspace`` it persists until the scratch root is cleaned up, as a checkpoint does.
    Set ``bulky`` for rows that may be megabytes each, so tasks read them in small batches.
    """
    return _materialize(df, _new_staging_path(df.sparkSession), bulky)


class IterationStager:
    """Stages the results of an iterative computation, retaining only the latest one."""

    def __init__(self):
        self._last: Folder | None = None

    def stage(self, df: DataFrame) -> DataFrame:
        """Stage ``df``, then delete the previous result. ``df`` may be derived from that result."""
        path = _new_staging_path(df.sparkSession)
        staged_df = _materialize(df, path)
        if self._last is not None:
            self._last.remove()
        self._last = Folder(df.sparkSession, path)
        return staged_df


@contextmanager
def workspace(spark: SparkSession) -> Iterator[None]:
    """Scope staged data to a temporary directory that is deleted on exit."""
    workspace_dir = new_scratch_path(spark, "workspace")
    token = _current_workspace.set(workspace_dir)
    try:
        yield
    finally:
        _current_workspace.reset(token)
        Folder(spark, workspace_dir).remove()


def _new_staging_path(spark: SparkSession) -> str:
    return f"{_current_workspace.get() or get_scratch_root(spark)}/staged-{uuid.uuid4().hex}"


def _materialize(df: DataFrame, path: str, bulky: bool = False) -> DataFrame:
    df.write.options(**(_BULKY_WRITE_OPTIONS if bulky else _WRITE_OPTIONS)).parquet(
        path
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)
