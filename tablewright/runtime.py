"""Runtime helpers for all jobs: shared storage, checkpointing, repartitioning, bounded collects and concurrency."""

import gc
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import wraps
from typing import Any
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8
MAX_CONCURRENT_ROWS = 45_000_000
METHOD_SIZE_SETTING = "spark.sql.codegen.hugeMethodLimit"
MAX_COMPILED_METHOD_BYTES = 8_000

_wide_jobs = Counter()
_wide_jobs_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all machines of the cluster can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="tablewright-")
    shared_dir = shared_dir.rstrip("/")
    checkpoint_dir = sc.getCheckpointDir()
    if checkpoint_dir is None or urlparse(shared_dir).path not in checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def resolve_output_dir(spark: SparkSession, out_dir: str | None = None) -> str:
    """Return `out_dir` if given, otherwise a unique run directory on shared storage."""
    return (
        str(out_dir).rstrip("/")
        if out_dir
        else f"{get_shared_dir(spark)}/run-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage to truncate its lineage and survive executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_table(df: DataFrame) -> DataFrame:
    """Like `materialize`, but write Parquet, which enables scan pruning and accurate size statistics.

    Use this for a join side that is usually small but derived from a large table. Spark would otherwise estimate
    its size from that table and shuffle both sides; this way it is broadcast whenever it is under the threshold.
    """
    path = f"{get_shared_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df` without triggering a Spark job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def on_wide_rows(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job that computes dozens of columns at once so that its generated code can be JIT-compiled.

    Whole-stage codegen fuses a stage into one method, which the JVM only interprets above `MAX_COMPILED_METHOD_BYTES`.
    While decorated jobs run, such stages skip whole-stage codegen, unless the session already sets its own limit.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args: Any, **kwargs: Any) -> DataFrame:
        with _wide_jobs_lock:
            if (
                manages_limit := _wide_jobs[spark]
                or spark.conf.get(METHOD_SIZE_SETTING, None) is None
            ):
                spark.conf.set(METHOD_SIZE_SETTING, MAX_COMPILED_METHOD_BYTES)
                _wide_jobs[spark] += 1
        try:
            return job(spark, *args, **kwargs)
        finally:
            if manages_limit:
                with _wide_jobs_lock:
                    _wide_jobs[spark] -= 1
                    if not _wide_jobs[spark]:
                        del _wide_jobs[spark]
                        spark.conf.unset(METHOD_SIZE_SETTING)

    return wrapper


def repartition_for_fan_out(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions, round-robin or by key, before a step that multiplies rows.

    AQE coalesces partitions by input size, so it would put a small but expensive input in a single task.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], rows_per_task: int, rows: int | None = None
) -> DataFrame:
    """Repartition by key, scaling the partition count with the row count so that sorts and aggregations fit in memory.

    Pass `rows` to avoid an expensive count. The session's shuffle partition count is the minimum.
    """
    num_partitions = -(-(df.count() if rows is None else rows) // rows_per_task)
    return df.repartition(
        max(num_partitions, get_shuffle_partitions(df.sparkSession)), *keys
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan with few splits up to the default parallelism, before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, such as a vocabulary. Raise instead of truncating if it exceeds `limit` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}, found more.")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from local rows, such as fitted parameters or metrics, using Arrow to avoid Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Any], Any],
    items: Iterable,
    at_once: int = MAX_CONCURRENT_ACTIONS,
) -> list:
    """Run a Spark action per item concurrently so that small jobs share the cluster. Results are in input order."""
    with ThreadPoolExecutor(at_once) as pool:
        # Wrap each action separately, because each needs its own copy of Spark's local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def release_shuffles(spark: SparkSession) -> None:
    """Trigger garbage collection on the driver so that Spark cleans up unreferenced shuffle files."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def map_throttled(
    spark: SparkSession, action: Callable[[Any], Any], items: Iterable, rows_each: int
) -> list:
    """Like `map_concurrently`, but for actions that each shuffle `rows_each` rows repeatedly.

    Concurrency decreases as `rows_each` grows, and shuffle files are released after each action.
    """

    def run_with_cleanup(item: Any) -> Any:
        result = action(item)
        release_shuffles(spark)
        return result

    at_once = min(
        max(MAX_CONCURRENT_ROWS // max(rows_each, 1), 1), MAX_CONCURRENT_ACTIONS
    )
    return map_concurrently(spark, run_with_cleanup, items, at_once)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions, such as a job's writes, concurrently."""
    return map_concurrently(spark, lambda action: action(), actions)
