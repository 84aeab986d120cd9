"""Working space in the folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.storage.files import Location

_scoped_folders: ContextVar[list[Location] | None] = ContextVar(
    "scratch_folders", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfpulse-"))
    return sc.getCheckpointDir()


def _create_folder(spark: SparkSession, purpose: str) -> Location:
    directory = Location(
        spark, f"{shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    )
    directory.make_folder()
    return directory


def create_application_folder(spark: SparkSession, purpose: str) -> Location:
    """Create an empty directory that is deleted when the application exits."""
    directory = _create_folder(spark, purpose)
    directory.discard_at_exit()
    return directory


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory, deleted when the enclosing :func:`temporary_tables` block or the application exits."""
    if (scratch_dirs := _scoped_folders.get()) is None:
        return create_application_folder(spark, purpose).path
    scratch_dirs.append(_create_folder(spark, purpose))
    return scratch_dirs[-1].path


@contextmanager
def temporary_tables() -> Iterator[None]:
    """On exit, delete the scratch directories created inside the block. Intended for work that runs repeatedly."""
    scratch_dirs: list[Location] = []
    token = _scoped_folders.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for directory in scratch_dirs:
            directory.discard()


def materialize(rows: DataFrame, *partition_columns: str) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so it is computed only once.

    This truncates the lineage, survives executor loss, and gives the planner real sizes for later joins.
    Filters on ``partition_columns`` then benefit from partition pruning.
    """
    path = f"{create_scratch_folder(rows.sparkSession, 'table')}/rows"
    rows.write.partitionBy(*partition_columns).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
