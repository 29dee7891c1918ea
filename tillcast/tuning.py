"""Spark tuning configs for individual steps. They are scoped to a block and never affect results."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Whole-stage codegen emits one method per stage. With dozens of columns the JIT compiles it slowly
# and repeatedly, or beyond 8,000 bytes not at all, so the non-fused fallback is several times faster.
WIDE_ROW_CODEGEN_CONF = {
    "spark.sql.codegen.maxFields": "32",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# Keeping one writer open per partition value lets tasks skip the sort before writing.
CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}

# The feature matrix compresses about 30x, so a task reading a default-sized split would cache gigabytes.
SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "16m"}

# Fixed-width numeric rows need no byte limit on top of the row limit. With any other value,
# Spark recomputes the size of every column in an Arrow batch after appending each row.
FIXED_WIDTH_ARROW_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)}

# Use sort-based aggregation on sorted input. Otherwise Spark re-sorts the rows to collect lists,
# and serialises every list between the partial and final aggregation.
SORT_AGGREGATE_CONF = {"spark.sql.execution.replaceHashWithSortAgg": "true"}

# Without this, shuffle files remain on disk until the driver next runs garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Number of rows a task can sort or aggregate without spilling.
ROWS_PER_PARTITION = 250_000

_lock = threading.Lock()
_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


def get_shuffle_conf(spark: SparkSession, n_rows: int) -> dict[str, str]:
    """Return configs that scale the shuffle partition count with ``n_rows`` to limit partition size."""
    n_partitions = n_rows // ROWS_PER_PARTITION
    if n_partitions <= int(spark.conf.get("spark.sql.shuffle.partitions")):
        return {}
    return {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(n_partitions),
        # AQE coalesces partitions by compressed size, which is a fraction of their in-memory size.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    }


@contextmanager
def tuned(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply configs the user has not set, unsetting each when the last block using it exits."""
    with _lock:
        configured_keys = {key for key in settings if spark.conf.get(key, None)}
        managed_keys = [
            key
            for key in settings
            if _conf_ref_counts[spark, key] or key not in configured_keys
        ]
        for key in managed_keys:
            _conf_ref_counts[spark, key] += 1
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _lock:
            for key in managed_keys:
                _conf_ref_counts[spark, key] -= 1
                if not _conf_ref_counts[spark, key]:
                    del _conf_ref_counts[spark, key]
                    spark.conf.unset(key)
