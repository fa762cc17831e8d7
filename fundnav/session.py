"""Spark session setup, the shared scratch directory and concurrent job submission."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundnav.sources.files import Folder

Item = TypeVar("Item")
Result = TypeVar("Result")

# Results do not depend on these settings; they only improve performance and skew handling.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Parquet options for tables with surrogate keys. Zstandard halves the size of hex strings; Snappy cannot compress them.
ZSTD_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

# Without statistics, the optimizer estimates a size of about Long.MaxValue, which is far above this threshold.
_UNKNOWN_SIZE_THRESHOLD = 1 << 56

_SCOPED_SCRATCH_DIR: ContextVar[str | None] = ContextVar("scoped_scratch", default=None)


def get_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. If ``master`` is omitted, spark-submit provides it."""
    builder = SparkSession.builder.appName("fundnav").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session, which has no other machines, falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fundnav-"))
    return sc.getCheckpointDir()


def get_scratch_dir(spark: SparkSession, name: str | None = None) -> str:
    """Return a scratch path for this application under the shared directory. It is unique unless ``name`` is given."""
    return f"{get_shared_dir(spark)}/fundnav/{spark.sparkContext.applicationId}/{name or uuid.uuid4().hex}"


@contextmanager
def temporary_intermediates(spark: SparkSession) -> Iterator[None]:
    """Write DataFrames materialized inside the block to a new scratch directory, and delete it on exit."""
    scratch_dir = get_scratch_dir(spark)
    token = _SCOPED_SCRATCH_DIR.set(scratch_dir)
    try:
        yield
    finally:
        _SCOPED_SCRATCH_DIR.reset(token)
        Folder(spark, scratch_dir).remove()


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Write ``rows`` to the shared directory with the given Parquet options, and read them back.

    This truncates the lineage in a way that survives executor loss. It also gives the optimizer accurate size
    statistics, so the result is broadcast only if it really is small.
    """
    path = (
        f"{scratch_dir}/{uuid.uuid4().hex}"
        if (scratch_dir := _SCOPED_SCRATCH_DIR.get())
        else get_scratch_dir(rows.sparkSession)
    )
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_all(*tables: DataFrame, **options: str) -> list[DataFrame]:
    return map_concurrently(
        tables[0].sparkSession, lambda rows: materialize(rows, **options), tables
    )


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute``, and delete the intermediates it created."""
    outer_context = copy_context()
    with temporary_intermediates(spark):
        return outer_context.run(materialize, compute())


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(null_columns).where(F.lit(False))


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few metadata rows. Uses Arrow so that executors need no Python workers to read it."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def spread(rows: DataFrame) -> DataFrame:
    """Repartition round-robin across all cores.

    Spark sizes tasks by bytes, so it would otherwise pack small but compute-heavy rows into a few tasks.
    """
    spark = rows.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return rows.repartition(num_partitions)


def stored_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes for a file-backed DataFrame, or 0 if it is unknown."""
    size = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size if size < _UNKNOWN_SIZE_THRESHOLD else 0


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether a file-backed DataFrame is within Spark's auto-broadcast join threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return 0 < stored_bytes(rows) <= threshold


def coalesce_small_table(df: DataFrame, task_bytes: int = 8 << 20) -> DataFrame:
    """Coalesce a small stored table into a few partitions.

    Spark would otherwise split the scan across all cores, which mostly adds task startup overhead.
    """
    num_partitions = stored_bytes(df) // task_bytes + 1
    return (
        df.coalesce(num_partitions)
        if num_partitions < df.sparkSession.sparkContext.defaultParallelism
        else df
    )


@contextmanager
def job_pool(spark: SparkSession, width: int) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits an action and its arguments to a pool of ``width`` threads.

    Each action inherits the caller's context variables and Spark local properties.
    """
    with ThreadPoolExecutor(width) as pool:
        yield lambda action, *args: pool.submit(
            copy_context().run, inheritable_thread_target(spark)(action), *args
        )


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    width: int = 8,
) -> list[Result]:
    """Run an independent Spark action for each item concurrently, so that stragglers do not leave the cluster idle."""
    with job_pool(spark, width) as submit:
        futures = [submit(action, item) for item in items]
        return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run zero-argument actions through ``map_concurrently`` and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)
