"""Spark session setup, execution helpers, and shared storage for recovering from executor loss."""

import pickle
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from ledgercast.errors import ConfigurationError, SizeLimitError

T = TypeVar("T")

BROADCAST_LIMIT_BYTES = 64 << 20
MAX_CONCURRENT_JOBS = 4

# Performance tuning only; these settings do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile larger methods, so skip whole-stage codegen above this size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Prices and JSON compress so well that even a small file is worth splitting between tasks.
    "spark.sql.files.openCostInBytes": "256k",
    # Some streams keep state for every key they have seen, which is too much to store on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# Without this, Spark treats JSON objects with duplicate keys as malformed.
REQUIRED_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

_CHOOSING_FOLDER = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings, extended or overridden by ``settings``."""
    builder = SparkSession.builder.appName("ledgercast").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return prepare_session(
        (builder.master(master) if master else builder).getOrCreate()
    )


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the settings required for correct results to an existing session. Operators never modify a session."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _CHOOSING_FOLDER:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise ConfigurationError(
                    "set spark.checkpoint.dir to a folder that all executors can reach"
                )
            sc.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="ledgercast-")
            )
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so its rows survive executor loss unchanged."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(
    df: DataFrame, max_rows: int, array_length: int = 1
) -> DataFrame:
    """Add a broadcast hint to ``df`` if ``max_rows`` rows fit the broadcast limit; otherwise return it unchanged.

    ``array_length`` is the maximum array or map size. Strings are assumed to be short identifiers, not free text.
    """
    return F.broadcast(df) if fits_broadcast_limit(df, max_rows, array_length) else df


def fits_broadcast_limit(df: DataFrame, max_rows: int, array_length: int = 1) -> bool:
    """Return whether the estimated size of ``df`` fits the broadcast limit. See :func:`broadcast_if_small`."""

    def estimate_size(data_type: DataType) -> int:
        match data_type:
            case StructType():
                return 8 + sum(estimate_size(field.dataType) for field in data_type)
            case ArrayType():
                return 24 + array_length * estimate_size(data_type.elementType)
            case MapType():
                return 48 + array_length * (
                    estimate_size(data_type.keyType)
                    + estimate_size(data_type.valueType)
                )
            case StringType():
                return 128
        return 8

    return max_rows * estimate_size(df.schema) <= BROADCAST_LIMIT_BYTES


@contextmanager
def shared_value(
    spark: SparkSession, value: T, max_bytes: int
) -> Iterator[Callable[[], T]]:
    """Broadcast ``value`` and yield a getter for tasks to call. The broadcast is destroyed on exit."""
    pickled = cloudpickle.dumps(value)
    if len(pickled) > max_bytes:
        raise SizeLimitError(f"{len(pickled)} bytes are too many to send to every task")
    broadcast = spark.sparkContext.broadcast(pickled)
    try:
        yield lambda: pickle.loads(broadcast.value)
    finally:
        broadcast.destroy()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent sequences of Spark actions concurrently so that small stages do not leave cores idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def get_parallelism(spark: SparkSession) -> int:
    """Return the session's target parallelism, even when dynamic allocation has scaled executors down."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def estimate_num_partitions(
    spark: SparkSession, n_rows: int, rows_per_task: int
) -> int | None:
    """Return a partition count that keeps tasks within ``rows_per_task``, or ``None`` if all rows fit in one task.

    Spark sizes partitions by compressed bytes, which is a poor predictor of in-memory size.
    """
    return (
        max(get_parallelism(spark), -(-n_rows // rows_per_task))
        if n_rows > rows_per_task
        else None
    )


def repartition_by_key(
    df: DataFrame, key: str, num_partitions: int | None
) -> DataFrame:
    """Repartition by ``key``, letting Spark choose the partition count if ``num_partitions`` is ``None``."""
    return (
        df.repartition(key)
        if num_partitions is None
        else df.repartition(num_partitions, key)
    )
