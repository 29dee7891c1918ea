"""Hot key detection and skew-tolerant joins."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.sources.folders import materialize

GROUP_LIMIT_SETTING = "spark.tillcast.maxGroupRows"
DEFAULT_GROUP_LIMIT = 200_000
MAX_LISTED_KEYS = 1000

# Spark applies the broadcast threshold to file sizes. Allow this multiple of it once decompressed.
_DECOMPRESSED_SIZE_FACTOR = 4
# Skip the row count for tables at least this many times smaller than the threshold.
_NEGLIGIBLE = 100
_HASHED_ROW_BYTES, _FIELD_BYTES = 64, 8

Transform = Callable[[DataFrame], DataFrame]


def get_group_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task may process."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))


def require_within_limit(sizes: DataFrame, suggestion: str) -> None:
    """Raise a ``ValueError`` identifying the largest group if it exceeds the group limit.

    The last column of ``sizes`` is the row count, and the others are the grouping keys.
    """
    limit = get_group_limit(sizes.sparkSession)
    size_column = sizes.columns[-1]
    if (
        largest := sizes.where(F.col(size_column) > limit)
        .orderBy(F.desc(size_column))
        .first()
    ):
        group = largest.asDict()
        n_rows = group.pop(size_column)
        raise ValueError(
            f"{group} would bring {n_rows} rows together, but {GROUP_LIMIT_SETTING} is {limit}. "
            f"{suggestion}."
        )


@dataclass(frozen=True)
class HotKeys:
    """The keys of a DataFrame whose row count exceeds :func:`get_group_limit`.

    Keys are identified by hash, which supports any number and type of key columns. A collision only
    routes a non-hot key through the hot key path, which gives the same result. At most
    ``MAX_LISTED_KEYS`` are listed. If there are more, every key is treated as hot.

    The result also holds for any subset or aggregate of the rows, so a job can detect hot keys
    once and reuse them in all its steps.
    """

    key_types: Mapping[str, str]
    pieces_by_hash: Mapping[int, int]
    more_than_listed: bool = False
    without_ordinary: bool = False

    @classmethod
    def find(cls, rows: DataFrame, columns: Sequence[str]) -> "HotKeys":
        """Detect hot keys by row count, reading only the key columns and pre-aggregating."""
        spark = rows.sparkSession
        limit = get_group_limit(spark)
        max_buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
        key_counts = (
            rows.groupBy(F.xxhash64(*columns).alias("key"))
            .count()
            .where(F.col("count") > limit)
            .orderBy(F.desc("count"), "key")
            .take(MAX_LISTED_KEYS + 1)
        )
        buckets_by_hash = {
            key_hash: min(2 ** math.ceil(math.log2(count / limit)), max_buckets)
            for key_hash, count in key_counts[:MAX_LISTED_KEYS]
        }
        key_types = dict(rows.select(*columns).dtypes)
        return cls(
            key_types,
            buckets_by_hash,
            more_than_listed=len(key_counts) > MAX_LISTED_KEYS,
        )

    @property
    def exist(self) -> bool:
        """Whether any key is hot."""
        return bool(self.pieces_by_hash)

    def only(self) -> "HotKeys":
        """Return a copy for use with a DataFrame already filtered to the hot keys."""
        return replace(self, without_ordinary=True)

    def route(self, rows: DataFrame, whole: Transform, split: Transform) -> DataFrame:
        """Apply ``split`` to rows with hot keys and ``whole`` to the rest, and union the results.

        ``whole`` may process all rows of a key in one task. ``split`` must not.
        """
        if not self.exist:
            return whole(rows)
        if self.more_than_listed or self.without_ordinary:
            return split(rows)
        is_hot = self._among(self.pieces_by_hash)
        return whole(rows.where(~is_hot)).unionByName(split(rows.where(is_hot)))

    def apart(
        self, rows: DataFrame, transform: Callable[[DataFrame, "HotKeys"], DataFrame]
    ) -> DataFrame:
        """Apply ``transform`` to hot and non-hot rows separately, each with its own ``HotKeys``.

        Non-hot rows stay unsalted and keep their partitioning between steps. Hot rows match so few
        entries of any lookup table that they usually need no shuffle at all.
        """
        no_hot = HotKeys(self.key_types, {})
        only_hot = self.only()
        return self.route(
            rows, lambda df: transform(df, no_hot), lambda df: transform(df, only_hot)
        )

    def needed_part(self, lookup_df: DataFrame) -> DataFrame:
        """Filter and materialize a lookup table if only the listed hot keys can match it."""
        if self.without_ordinary and not self.more_than_listed:
            return materialize(lookup_df.where(self._among(self.pieces_by_hash)))
        return lookup_df

    def pieces(self) -> Column:
        """Return the number of salt buckets for each row's key.

        If there are too many hot keys to list, every unlisted key uses the bucket count of the
        smallest listed key, which has at least as many rows.
        """
        default_buckets = (
            min(self.pieces_by_hash.values()) if self.more_than_listed else 1
        )
        hashes_by_count = defaultdict(list)
        for key_hash, n_buckets in self.pieces_by_hash.items():
            hashes_by_count[n_buckets].append(key_hash)
        cases = [
            F.when(self._among(hashes), n_buckets)
            for n_buckets, hashes in hashes_by_count.items()
        ]
        return F.coalesce(*cases, F.lit(default_buckets))

    def _among(self, hashes: Iterable[int]) -> Column:
        # Cast first: hashes depend on the data type, and a joined table's key types may differ.
        keys = [
            F.col(name).try_cast(type_name)
            for name, type_name in self.key_types.items()
        ]
        return F.xxhash64(*keys).isin(list(hashes))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a scan is based on compressed file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether both Spark's size estimate and the decompressed size allow a broadcast.

    A few megabytes of Parquet can hold millions of rows, all of which the driver would hash.
    """
    threshold = _broadcast_threshold(df.sparkSession)
    estimate = estimate_size_bytes(df)
    if estimate > threshold:
        return False
    if estimate * _NEGLIGIBLE <= threshold:
        return True
    row_bytes = _HASHED_ROW_BYTES + _FIELD_BYTES * len(df.columns)
    return df.count() * row_bytes <= _DECOMPRESSED_SIZE_FACTOR * threshold


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_columns: Sequence[Column | str],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Left-join a lookup table that has one or a few rows per key.

    The table is broadcast if it passes :func:`fits_broadcast`. Otherwise a shuffle join is used,
    salting each hot key across several tasks and replicating only that key's lookup rows.
    The salt is a hash rather than a random number, so task retries are deterministic.

    Args:
        salt_columns: Columns of ``rows`` that vary within a key, ideally the row ID.
        hot: The hot keys of ``rows``, if already known.
    """
    can_broadcast = fits_broadcast(lookup_df)
    if hot and not can_broadcast:
        lookup_df = hot.needed_part(lookup_df)
        can_broadcast = fits_broadcast(lookup_df)
    if can_broadcast:
        return rows.join(F.broadcast(lookup_df), list(join_keys), "left")
    if estimate_size_bytes(lookup_df) <= _broadcast_threshold(lookup_df.sparkSession):
        # Force a sort-merge join, or Spark would auto-broadcast based on its own size estimate.
        lookup_df = lookup_df.hint("merge")
    hot = hot or HotKeys.find(rows, join_keys)
    if not hot.exist:
        return rows.join(lookup_df, list(join_keys), "left")
    salted_df = rows.withColumn("_piece", F.pmod(F.hash(*salt_columns), hot.pieces()))
    replicated_df = lookup_df.withColumn(
        "_piece", F.explode(F.sequence(F.lit(0), hot.pieces() - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, "_piece"], "left").drop("_piece")
