"""A merge-on-read table that is updated incrementally, one batch at a time."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillcast.sources.records import create_arrow_dataframe
from tillcast.sources.versions import Version, VersionedFolder

Merge = Callable[[DataFrame], DataFrame]

_BATCH_PREFIX = "batch-"
_MERGED_PREFIX = "merged-"


class MergedTable:
    """A table that stores each batch's partial result and combines them on read with ``merge``.

    ``merge`` must be associative and commutative, like a sum or latest-record deduplication.
    Without it, the table is append-only. The cost of adding a batch depends on the batch size,
    not the table size. Whenever ``fan_in`` parts with the same batch count accumulate, they are
    compacted into one, so reads merge few parts and write amplification is logarithmic.
    Concurrent writers are supported only when ``fan_in`` is ``None``.

    Superseded parts are removed from the version list that every batch reads, so per-batch cost
    does not grow with table age. With ``expire``, superseded parts written by this instance also
    have their files deleted, one compaction later so that in-flight reads can finish.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        merge: Merge | None = None,
        fan_in: int | None = 8,
        expire: bool = False,
    ):
        if fan_in is not None and fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self._spark = spark
        self._folder = VersionedFolder(spark, location)
        self._schema = schema
        self._merge = merge
        self._fan_in = fan_in
        self._expire = expire
        self._replaced: list[Version] = []

    def add(self, batch_id: str, df: DataFrame) -> bool:
        """Add a batch idempotently. Return whether ``batch_id`` was new."""
        if self._folder.find(_BATCH_PREFIX + batch_id) or self._folder.find_retired(
            _BATCH_PREFIX + batch_id
        ):
            return False
        with self._folder.publish(_BATCH_PREFIX + batch_id) as batch_dir:
            (self._merge(df) if self._merge else df).write.parquet(batch_dir)
        self._compact()
        return True

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self._combine(_get_active_parts(self._folder.versions()))

    def read_batch(self, batch_id: str) -> DataFrame:
        """Read the partial result of one batch, which must not have expired."""
        batch_dir = self._folder.find_retired(
            _BATCH_PREFIX + batch_id
        ) or self._folder.latest(_BATCH_PREFIX + batch_id)
        return self._spark.read.schema(self._schema).parquet(batch_dir)

    def _combine(self, parts: list[Version]) -> DataFrame:
        if not parts:
            return create_arrow_dataframe(self._spark, [], self._schema)
        df = self._spark.read.schema(self._schema).parquet(
            *[part.folder for part in parts]
        )
        return self._merge(df) if self._merge and len(parts) > 1 else df

    def _compact(self) -> None:
        if not self._fan_in:
            return
        while True:
            versions = self._folder.versions()
            active_parts = _get_active_parts(versions)
            candidates = active_parts[-self._fan_in :]
            start_versions, batch_counts = zip(*map(_get_batch_span, candidates))
            if len(candidates) < self._fan_in or len(set(batch_counts)) > 1:
                break
            with self._folder.publish(
                f"{_MERGED_PREFIX}{start_versions[0]}-{sum(batch_counts)}"
            ) as merged_dir:
                self._combine(candidates).write.parquet(merged_dir)
        superseded_parts = [
            version for version in versions if version not in active_parts
        ]
        for version in superseded_parts:
            self._folder.retire(version)
        if superseded_parts and self._expire:
            for version in self._replaced:
                self._folder.discard(version)
            self._replaced = superseded_parts


def _get_batch_span(part: Version) -> tuple[int, int]:
    """Return the first version number and the number of batches that a part covers."""
    if not part.label.startswith(_MERGED_PREFIX):
        return part.number, 1
    start_version, n_batches = part.label.removeprefix(_MERGED_PREFIX).split("-")
    return int(start_version), int(n_batches)


def _get_active_parts(versions: list[Version]) -> list[Version]:
    """Filter out superseded parts, which an interrupted job may have left in the version list."""
    active_parts = []
    for version in versions:
        start_version, _ = _get_batch_span(version)
        while (
            start_version < version.number
            and active_parts
            and active_parts[-1].number >= start_version
        ):
            active_parts.pop()
        active_parts.append(version)
    return active_parts
