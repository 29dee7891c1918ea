"""Workspace paths for job artifacts: feature matrices, models, runs, reports and forecasts."""

from pyspark.sql import SparkSession

from tillcast.sources import folders
from tillcast.sources.versions import digest


def workspace_path(
    spark: SparkSession, data_dir: str, workspace: str | None, *path_parts: str
) -> str:
    """Return a path in the given workspace, or in the default workspace for ``data_dir``.

    The default is under the session's shared directory, so jobs with the same inputs can reuse
    each other's feature matrices and models without extra configuration.
    """
    if workspace is None:
        data_dir_hash = digest(folders.qualify_path(spark, data_dir))
        workspace = folders.join(
            folders.shared_folder(spark), "tillcast", "workspaces", data_dir_hash
        )
    return folders.join(workspace, *path_parts)


def state_path(spark: SparkSession, workspace: str | None, *path_parts: str) -> str:
    """Return the path of a state table that accumulates across runs.

    Without a workspace there is no state to resume, so the job uses an empty scratch directory.
    """
    return folders.join(workspace or folders.create_scratch_folder(spark), *path_parts)
