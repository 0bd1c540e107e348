"""Work folders on shared storage that all executors can access and that survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from ridecast.sources import folders

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_cleanup_stack: ContextVar[ExitStack] = ContextVar("block_end")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session that runs on a single machine may go without one. It gets a temporary folder,
    which is removed when the process ends.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = _get_local_temp_folder().name
    return folder.rstrip("/")


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="ridecast-", ignore_cleanup_errors=True)


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder. It is only cleaned up inside ``scratch_space``."""
    folder = f"{get_shared_folder(spark)}/ridecast-{purpose}-{uuid.uuid4().hex}"
    folders.claim(spark, folder)
    _cleanup_stack.get(ExitStack()).callback(folders.remove_if_own, spark, folder)
    return folder


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size and unpersist it when the ``scratch_space`` exits."""
    broadcast_var = spark.sparkContext.broadcast(value)
    _cleanup_stack.get(ExitStack()).callback(broadcast_var.unpersist)
    return broadcast_var


def cache_in_scope(rows: DataFrame) -> DataFrame:
    """Persist the DataFrame, preserving its partitioning, until the ``scratch_space`` exits."""
    _cleanup_stack.get(ExitStack()).callback(rows.unpersist)
    return rows.persist()


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Remove the work folders created in the block on exit. Consume their data before then.

    Fails fast, rather than halfway through a job, if the cluster has no shared folder configured.
    """
    get_shared_folder(spark)
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and read it back."""
    writer = rows.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=partition_by)
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return written_df.select(*rows.columns) if partition_by else written_df


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the DataFrame once and store it as a table in the shared folder.

    This truncates the lineage and lets several consumers reuse the result. It also gives the
    planner accurate size statistics for choosing between a broadcast join and a shuffle join.
    """
    return write_table(rows, new_work_folder(rows.sparkSession, "table"))


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and remove its intermediate tables."""
    folder = new_work_folder(spark, "table")
    with scratch_space(spark):
        return write_table(compute(), folder)
