"""Spark session helpers for scratch directories and small literal DataFrames.

The caller owns the session, and this module never modifies its SQL configuration.
"""

import re
import tempfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salesmart.files import TemporaryFolder

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_scoped_scratch_dirs: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scoped_folders", default=None
)


def is_local_mode(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def _get_shared_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="salesmart-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a directory shared by all executors, kept until its `scratch_scope` or the application ends."""
    return _create_temp_dir(spark, purpose).path


def _create_temp_dir(spark: SparkSession, purpose: str) -> TemporaryFolder:
    temp_dir = TemporaryFolder(spark, _get_shared_dir(spark), f"salesmart-{purpose}")
    scoped_dirs = _scoped_scratch_dirs.get()
    if scoped_dirs is not None:
        scoped_dirs.append(temp_dir)
    return temp_dir


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit, so that they do not accumulate in long-running jobs.

    DataFrames backed by those directories cannot be used after the block.
    """
    scoped_dirs: list[TemporaryFolder] = []
    token = _scoped_scratch_dirs.set(scoped_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for temp_dir in scoped_dirs:
            temp_dir.remove()


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as a new Parquet table and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a shared scratch directory and return a DataFrame backed by those files.

    Unlike a cache, the files survive executor loss. This also truncates the lineage and gives
    downstream joins the actual size instead of an estimate.
    """
    return write_and_read(df, f"{create_scratch_dir(df.sparkSession, 'step')}/rows")


class LoopState:
    """Checkpoint for a DataFrame that is replaced on each iteration. Only the latest version is retained."""

    def __init__(self):
        self._folder: TemporaryFolder | None = None

    def replace_with(self, df: DataFrame) -> DataFrame:
        """Materialize `df` and delete the previous version.

        `df` may depend on the previous version, but that version cannot be used afterwards.
        """
        previous_dir, self._folder = self._folder, _create_temp_dir(
            df.sparkSession, "loop"
        )
        materialized_df = write_and_read(df, f"{self._folder.path}/rows")
        if previous_dir:
            previous_dir.remove()
        return materialized_df


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from local values such as job parameters. Arrow avoids starting Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
