"""Spark session utilities and the shared directory for intermediate results."""

import tempfile
import threading
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline
from pyspark.sql.types import StructType

from fixledger.errors import InputError
from fixledger.functions.expressions import ColumnOrName, collection_literal

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Rows with a hot key compress well, so a skewed partition can be slow even when its byte size is small.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Use a shuffled hash join to avoid a sort when the lookup's partitions are within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The JVM applies the same Unicode uppercasing rules and avoids the seconds spent loading ICU's tables.
    "spark.sql.icu.caseMappings.enabled": "false",
    # A run compiles more classes than the default cache size of 100, and streams reuse them in every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every expression makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Parquet codec for findings, which every step rewrites. It compresses IDs and names much better than Snappy.
HIGH_COMPRESSION_CODEC = "zstd"

_BYTES_PER_HEAVY_TASK = 8 << 20

# Per-session state for ``joins_in_place``: a reference count and the ExitStack that restores the setting.
_active_overrides: dict[SparkSession, tuple[int, ExitStack]] = {}
_active_overrides_lock = threading.Lock()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. ``master`` defaults to the spark-submit value."""
    builder = SparkSession.builder.appName("fixledger").config(
        map={**SESSION_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit file listing to one task per core. By default, a file stream starts one task per file."""
    cores = spark.sparkContext.defaultParallelism
    return session_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": cores}
    )


@contextmanager
def joins_in_place(spark: SparkSession) -> Iterator[None]:
    """Temporarily allow tables co-partitioned on a subset of their join keys to be joined without a shuffle.

    The override is session-wide. Contexts may overlap across threads; the last to exit restores the setting.
    """
    with _active_overrides_lock:
        ref_count, exit_stack = _active_overrides.get(spark, (0, ExitStack()))
        if not ref_count:
            exit_stack.enter_context(
                session_settings(
                    spark, {"spark.sql.requireAllClusterKeysForCoPartition": False}
                )
            )
        _active_overrides[spark] = ref_count + 1, exit_stack
    try:
        yield
    finally:
        with _active_overrides_lock:
            ref_count, _ = _active_overrides.pop(spark)
            if ref_count > 1:
                _active_overrides[spark] = ref_count - 1, exit_stack
            else:
                exit_stack.close()


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total input size of ``df`` from plan statistics, without running a job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )


def repartition_across_cores(df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Repartition by ``keys`` into at least one partition per core, for work that is expensive for its input size."""
    spark = df.sparkSession
    num_partitions = min(
        estimate_input_bytes(df) // _BYTES_PER_HEAVY_TASK,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return df.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def shared_folder(spark: SparkSession) -> str:
    """The session's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not context.master.startswith("local"):
            raise InputError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(
            checkpoint_dir or tempfile.mkdtemp(prefix="fixledger-")
        )
    return context.getCheckpointDir()


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, preserving its partitions and their row order."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, prefix: str, codec: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet in the shared directory and read it back.

    Prefer this to a checkpoint when downstream steps benefit from column pruning, or join on the result
    and need accurate size statistics.
    """
    path = work_folder(df.sparkSession, prefix)
    df.write.parquet(path, compression=codec)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals. Unlike ``createDataFrame``, this does not start a Python worker."""
    struct = StructType.fromDDL(schema)
    records = collection_literal(
        [dict(zip(struct.names, row)) for row in rows],
        f"array<{struct.simpleString()}>",
    )
    return spark.range(1, numPartitions=1).select(inline(records))
