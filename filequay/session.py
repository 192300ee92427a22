"""Spark session setup, shared work folders and concurrent job execution."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from filequay.storage import Storage

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_PARALLEL_JOBS = 12

# These settings do not affect results. Ingestion repeats the same few query plans for each chunk
# and in each stream's cloned session, and these settings let those runs share compiled code.
SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def get_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session for ingestion jobs. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("filequay").config(
        map=SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def _get_shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a session on one machine may lack it."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="filequay-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the cluster's shared folder."""
    parent_dir = _temporary_folder.get() or _get_shared_folder(spark)
    return f"{parent_dir}/filequay-{label}-{uuid.uuid4().hex[:16]}"


@contextmanager
def temporary_work(spark: SparkSession) -> Iterator[None]:
    """Delete work folders created in this context on exit. Use for jobs that end in a write."""
    with Storage(spark).staging_folder(_get_shared_folder(spark)) as staging_dir:
        token = _temporary_folder.set(staging_dir)
        try:
            yield
        finally:
            _temporary_folder.reset(token)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a work folder as Parquet and read it back.

    Later passes see the same rows even after executor loss, and benefit from column pruning.
    """
    spark = df.sparkSession
    path = new_work_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def pin_file_splits(spark: SparkSession) -> None:
    """Pin any file split settings that the session has not already configured.

    Spark sizes splits by the cores currently available, so executor loss between passes would shift
    split boundaries. Stable splits let one pass number rows using the counts from another.

    The default 4 MB file open cost would leave a large file among many small ones to a single task.
    The default 128 MB partitions take so long to parse that most cores would idle on stragglers.
    """
    split_settings = {
        "spark.sql.files.minPartitionNum": spark.sparkContext.defaultParallelism,
        "spark.sql.files.openCostInBytes": 64 * 2**10,
        "spark.sql.files.maxPartitionBytes": 32 * 2**20,
    }
    for key, value in split_settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Call ``job`` on each item in a thread pool, so that their Spark stages share the cluster.

    All calls finish before the first exception, if any, is raised.
    """
    with ThreadPoolExecutor(MAX_PARALLEL_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
