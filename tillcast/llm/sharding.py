"""Shard assignment by Maglev consistent hashing, using only built-in DataFrame functions.

Each shard has its own permutation of the slots in a prime-sized lookup table, and shards claim
their next free slot in round-robin order (Eisenbud et al., "Maglev", 2016). A row is hashed to a
slot and assigned to the shard that owns it. Slot counts differ by at most one between shards, and
adding or removing a shard moves few rows between the others.
"""

import hashlib
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count, cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_SLOTS = 1 << 21
MIN_SLOTS = 1 << 16
SLOTS_PER_SHARD = 100


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % factor for factor in range(2, math.isqrt(number) + 1)
    )


def _iter_preferred_slots(shard: int, n_slots: int) -> Iterator[int]:
    """Cycle through a shard's slot permutation. ``n_slots`` is prime, so no slot is skipped."""
    seed = int.from_bytes(hashlib.sha256(str(shard).encode()).digest())
    quotient, offset = divmod(seed, n_slots)
    step = quotient % (n_slots - 1) + 1
    return (slot % n_slots for slot in count(offset, step))


@dataclass(frozen=True)
class ShardTable:
    """Slot-to-shard lookup table, with at most ``MAX_SLOTS`` entries regardless of data size."""

    owners: tuple[int, ...]

    @classmethod
    def fill(cls, shards: Sequence[int], n_slots: int | None = None) -> "ShardTable":
        """Assign slots to shards in round-robin order. A shard listed twice has double weight.

        By default there are at least 100 slots per entry in ``shards``. Assignments are only stable
        across tables of the same size, so pass the previous ``n_slots`` when the shards change.
        """
        if n_slots is None:
            n_slots = next(
                filter(_is_prime, count(max(MIN_SLOTS, SLOTS_PER_SHARD * len(shards))))
            )
        if not (0 < len(shards) <= n_slots <= MAX_SLOTS and _is_prime(n_slots)):
            raise ValueError(
                f"Need shards, and a prime number of slots for them up to {MAX_SLOTS}"
            )
        preferences = {shard: _iter_preferred_slots(shard, n_slots) for shard in shards}
        owners = [None] * n_slots
        for shard in islice(cycle(sorted(shards)), n_slots):
            owners[
                next(slot for slot in preferences[shard] if owners[slot] is None)
            ] = shard
        return cls(tuple(owners))

    @property
    def n_slots(self) -> int:
        """The number of slots in the table."""
        return len(self.owners)

    def frame(self, spark: SparkSession) -> DataFrame:
        """Return the table as a DataFrame with ``slot`` and ``shard`` columns."""
        owners = F.split(F.lit(",".join(map(str, self.owners))), ",").cast("array<int>")
        return spark.range(1, numPartitions=1).select(
            F.posexplode(owners).alias("slot", "shard")
        )


def assign_shards(
    df: DataFrame, table: ShardTable, key_columns: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add or replace the ``slot`` and ``shard`` columns without a shuffle.

    Assignment depends only on ``key_columns``, so it is deterministic across runs and independent
    of partitioning. Rows with equal keys, including null keys, go to the same shard. Empty input
    returns an empty DataFrame.
    """
    slot = F.pmod(F.xxhash64(*key_columns), F.lit(table.n_slots)).cast("int")
    slotted_df = df.withColumn("slot", slot).drop("shard")
    lookup_df = table.frame(df.sparkSession)
    joined_df = slotted_df.join(
        F.broadcast(lookup_df), slotted_df["slot"] == lookup_df["slot"]
    )
    return joined_df.select(slotted_df["*"], lookup_df["shard"])


def write_shards(
    df: DataFrame,
    table: ShardTable,
    path: str,
    key_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Write Parquet partitioned by ``shard`` to a new path and return the written rows.

    Spark splits large shards across several tasks and files, so neither a low shard count nor a
    hot key causes a straggler task.
    """
    sharded_df = assign_shards(df, table, key_columns)
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return df.sparkSession.read.schema(sharded_df.schema).parquet(path)
