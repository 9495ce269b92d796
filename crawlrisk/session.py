"""Spark session setup, the shared working directory, and cluster-dependent helpers."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# The JVM does not JIT-compile methods above this size. Whole-stage codegen on wide feature tables exceeds it and
# then runs several times slower than the unfused operators that Spark falls back to with this limit set.
WIDE_TABLE_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a call site for every column operation makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Gradient boosting sends thousands of tiny broadcasts, and each allocates at least one block.
    "spark.broadcast.blockSize": "512k",
    **WIDE_TABLE_SETTINGS,
}

# Spark does not split a file scan into partitions smaller than this.
_MIN_SCAN_BYTES = 4 << 20
# Below this compressed input size, the overhead of a separate task outweighs the extra parallelism.
_MIN_TASK_BYTES = 64 << 10


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with defaults tuned for these jobs. The jobs also run on any other session."""
    builder = SparkSession.builder.appName("crawlrisk").config(
        map={**_DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply the given SQL settings, skipping any that are already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured in `spark.checkpoint.dir`.

    If no checkpoint directory is set, use a temporary directory in local mode and raise an error on a cluster.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="crawlrisk-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/crawlrisk/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory, so that they are computed once and survive executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def write_parquet(rows: DataFrame, folder: str) -> DataFrame:
    """Write `rows` as Parquet to a new directory and read them back."""
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet. Slower to start than `materialize`, but gives later joins size statistics."""
    return write_parquet(rows, new_work_folder(rows.sparkSession, "table"))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is derived from file sizes without running a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(rows: DataFrame, max_bytes: float = math.inf) -> bool:
    """Whether the rows are estimated to fit both `max_bytes` and `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= min(max_bytes, threshold)


def spread(rows: DataFrame, n_bytes: int | None = None) -> DataFrame:
    """Repartition an input that is too small for its scan to use every core, ahead of expensive per-row work.

    Larger inputs are returned unchanged, so this never shuffles bulk data.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_bytes = estimate_size_bytes(rows) if n_bytes is None else n_bytes
    if n_bytes <= _MIN_TASK_BYTES or n_bytes >= n_cores * _MIN_SCAN_BYTES:
        return rows
    return rows.repartition(min(n_cores, math.ceil(n_bytes / _MIN_TASK_BYTES)))


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of fitted statistics, as an Arrow local relation (known size, no tasks)."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, jobs: Sequence[Callable[[], T]], max_workers: int | None = None
) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max_workers or max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
