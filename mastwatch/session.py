"""Spark session helpers and the shared directory for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from mastwatch.files import Folder
from mastwatch.schemas import Columns, to_struct_type

Item = TypeVar("Item")
Result = TypeVar("Result")

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_MAX_CONCURRENT_JOBS = 8


def build_session(app_name: str = "mastwatch") -> SparkSession:
    """Build a session with recommended settings. Master and sizing come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="mastwatch-"))
    return spark.sparkContext.getCheckpointDir()


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/mastwatch/{prefix}-{uuid.uuid4().hex}"


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Eagerly write the DataFrame to a reliable checkpoint that survives executor loss.

    Use this for aggregates that are reused by several branches of a plan or across iterations.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(df.sparkSession))
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, prefix: str = "spool") -> DataFrame:
    """Write the DataFrame to the shared directory as Parquet and read it back.

    This costs more than :func:`checkpoint_df`, but is compact, supports pruning and gives the
    optimizer size statistics. The files are deleted when the application exits.
    """
    spark = df.sparkSession
    folder = Folder(spark, f"{get_shared_dir(spark)}/mastwatch")
    name = folder.claim(f"{prefix}-")
    df.write.parquet(f"{folder.path}/{name}")
    folder.discard_at_exit(name)
    return spark.read.schema(df.schema).parquet(f"{folder.path}/{name}")


def from_records(
    spark: SparkSession, records: list[dict], columns: Columns
) -> DataFrame:
    """Create a DataFrame from a few local records, using Arrow to avoid starting Python workers."""
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(to_struct_type(columns)))
    )


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark job per item concurrently, so straggler tasks don't block the other jobs."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
