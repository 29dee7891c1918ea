"""File utilities built on the Hadoop FileSystem API to support local paths and object stores."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.tuning import SHUFFLE_CLEANUP_CONF, WIDE_ROW_CODEGEN_CONF, tuned

ROWS_PER_TURN = 5_000_000
# Each write pass rescans the inputs, so cap the number of passes regardless of table size.
_MAX_WRITE_PASSES = 3

# Directory of the innermost active ``working_tables`` context.
_active_working_dir: ContextVar[str | None] = ContextVar("open_block", default=None)


def join(base: str, *names: str) -> str:
    """Join the components of a path or URI."""
    return "/".join([str(base).rstrip("/"), *names])


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory within one file system. The target must not exist."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Cannot move {source} to {target}")


def remove(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory, which the caller must have created in this application."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach: the session's ``spark.checkpoint.dir``.

    Only a single-machine session may go without one; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillcast-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch directory under the shared directory, to be deleted on application exit."""
    scratch_dir = join(shared_folder(spark), "tillcast", "scratch", uuid.uuid4().hex)
    fs, hadoop_path = _resolve_hadoop_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return scratch_dir


def _new_scoped_folder(spark: SparkSession, block: str | None) -> str:
    return join(block, uuid.uuid4().hex) if block else create_scratch_folder(spark)


def new_working_folder(spark: SparkSession) -> str:
    """Return a new directory scoped to the active ``working_tables`` context or the application."""
    return _new_scoped_folder(spark, _active_working_dir.get())


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete tables materialized without an explicit path when the context exits, even on error.

    Yields a callback that runs :func:`materialize` in the enclosing scope, so its result outlives
    the context. Any other plan that reads a working table is invalid after exit.
    """
    outer_dir = _active_working_dir.get()
    working_dir = create_scratch_folder(spark)
    token = _active_working_dir.set(working_dir)
    try:
        yield lambda frame: materialize(
            frame, join(_new_scoped_folder(spark, outer_dir), "table")
        )
    finally:
        _active_working_dir.reset(token)
        remove(spark, working_dir)


def materialize(frame: DataFrame, path: str | None = None, **options: str) -> DataFrame:
    """Write a DataFrame to Parquet, by default in a working directory, and read it back.

    The result survives executor loss. Unlike a checkpoint, it is columnar and provides accurate
    size statistics for join planning. ``options`` are passed to the Parquet writer.
    """
    spark = frame.sparkSession
    path = path or join(new_working_folder(spark), "table")
    with tuned(spark, WIDE_ROW_CODEGEN_CONF):
        frame.write.options(**options).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_in_batches(
    frame: DataFrame,
    key: str,
    n_rows: int,
    path: str | None = None,
    split_by: str | None = None,
    **options: str,
) -> DataFrame:
    """Write a DataFrame whose plan shuffles about ``n_rows`` rows by ``key``, and read it back.

    Shuffle files are larger than the output and remain until the write finishes. To limit peak
    disk usage, large tables are written in batches of hashed keys, with shuffle cleanup after each.
    Later batches are smaller because their shuffle files share the disk with more written output.
    """
    spark = frame.sparkSession
    path = path or join(new_working_folder(spark), "table")
    n_batches = min(1 + n_rows // ROWS_PER_TURN, _MAX_WRITE_PASSES)
    bucket_bounds = [0, *accumulate(range(n_batches + 1, 1, -1))]
    bucket = F.pmod(F.xxhash64(key), bucket_bounds[-1])
    with tuned(spark, SHUFFLE_CLEANUP_CONF):
        for start, end in pairwise(bucket_bounds):
            batch_df = (
                frame.where(bucket.isin(*range(start, end))) if n_batches > 1 else frame
            )
            batch_df.write.options(**options).parquet(
                path, "append" if start else "error", split_by
            )
    return spark.read.schema(frame.schema).parquet(path)
