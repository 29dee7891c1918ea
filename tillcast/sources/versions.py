"""Atomic, versioned publishing of results without overwriting existing data."""

import hashlib
import json
import logging
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tillcast.sources import folders

SAFE_NAME_PATTERN = r"[a-z0-9][a-z0-9_.-]{0,79}"
_MARKERS = "_published"
_RETIRED = "_retired"

log = logging.getLogger(__name__)


def digest(*values: object) -> str:
    """Return a short, deterministic hash of the given values."""
    serialized = json.dumps(values, sort_keys=True, default=str)
    return hashlib.sha256(serialized.encode()).hexdigest()[:20]


def to_safe_filename(label: str) -> str:
    """Return the label if it is a portable file name, otherwise its digest."""
    return label if re.fullmatch(SAFE_NAME_PATTERN, label) else digest(label)


@dataclass(frozen=True)
class Version:
    """A committed write."""

    number: int
    label: str
    folder: str


class VersionedFolder:
    """A directory where each write goes to a new subdirectory and becomes visible on commit.

    A write commits by creating an empty marker file, which is also atomic on object stores.
    An interrupted or failed write has no marker, so readers keep seeing the previous version.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)
        self._written_here: set[str] = set()

    def versions(self) -> list[Version]:
        """List the committed versions, oldest first."""
        committed = []
        for name in folders.list_names(self.spark, folders.join(self.root, _MARKERS)):
            number, _, label = name.split("_", 2)
            committed.append(Version(int(number), label, folders.join(self.root, name)))
        return committed

    def find(self, label: str | None = None) -> Version | None:
        """Return the latest committed version, optionally filtered by label, or ``None``."""
        for version in reversed(self.versions()):
            if label is None or version.label == to_safe_filename(label):
                return version
        return None

    def latest(self, label: str | None = None) -> str:
        """Return the directory of the version selected by :meth:`find`, or raise if none exists."""
        version = self.find(label)
        if version is None:
            raise FileNotFoundError(f"No published {label or 'version'} in {self.root}")
        return version.folder

    @contextmanager
    def publish(self, label: str = "table") -> Iterator[str]:
        """Yield a new version directory to write to, and commit it if the block succeeds."""
        latest_version = self.find()
        next_number = latest_version.number + 1 if latest_version else 1
        name = f"{next_number:010d}_{uuid.uuid4().hex[:8]}_{to_safe_filename(label)}"
        version_dir = folders.join(self.root, name)
        yield version_dir
        folders.write_text(self.spark, folders.join(self.root, _MARKERS, name), "")
        self._written_here.add(version_dir)
        log.info("Published %s", version_dir)

    def retire(self, version: Version) -> None:
        """Archive a version's commit marker to keep the version list short. Data files are kept."""
        name = version.folder.rpartition("/")[2]
        marker_path = folders.join(self.root, _MARKERS, name)
        folders.move(
            self.spark,
            marker_path,
            folders.join(self.root, _RETIRED, version.label, name),
        )

    def find_retired(self, label: str) -> str | None:
        """Return the directory of this label's latest retired version, without a full listing."""
        names = folders.list_names(
            self.spark, folders.join(self.root, _RETIRED, to_safe_filename(label))
        )
        return folders.join(self.root, names[-1]) if names else None

    def discard(self, version: Version) -> None:
        """Delete a retired version's files, but only if this instance wrote them."""
        if version.folder in self._written_here:
            self._written_here.remove(version.folder)
            folders.remove(self.spark, version.folder)
