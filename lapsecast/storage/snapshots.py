"""Named snapshots with atomic commits.

Each write goes to a new directory, `<root>/<label>=<name>/attempt=<n>`, and becomes visible only once it contains a
commit marker. Readers use the latest committed attempt for a name. A rerun therefore replaces a snapshot without
modifying files that may be in use, and an interrupted run never exposes partial output. Directories are never renamed
or deleted, which also suits object stores.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import SparkSession

from lapsecast.storage.files import HadoopFileSystem

_COMMIT_MARKER = "_COMPLETE"
_MANIFEST_FILE = "_manifest.json"


class SnapshotNotFoundError(LookupError):
    """The folder holds no complete snapshot of the name asked for, or none at all."""


@dataclass
class SnapshotDraft:
    """An uncommitted snapshot. Write data files under `path` and add their metadata to `manifest`."""

    name: str
    path: str
    manifest: dict = field(default_factory=dict)


@dataclass(frozen=True)
class Snapshot:
    """A committed snapshot."""

    name: str
    path: str
    files: HadoopFileSystem = field(repr=False, compare=False)

    @cached_property
    def manifest(self) -> dict:
        """The metadata recorded when the snapshot was written."""
        return self.files.read_json(f"{self.path}/{_MANIFEST_FILE}")


class SnapshotStore:
    """A directory of snapshots, named by run stamp by default."""

    def __init__(self, spark: SparkSession, root: str, label: str = "run_stamp"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.label = label
        self.files = HadoopFileSystem(spark, self.root)

    def begin(self, name: str) -> SnapshotDraft:
        """Return a draft with a unique path for a new attempt at writing snapshot `name`."""
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", name):
            raise ValueError(
                f"{name!r} cannot name a snapshot: use letters, digits, dots, dashes and underscores"
            )
        prefix = f"{self.root}/{self.label}={name}/attempt="
        previous_attempts = [
            int(path.rpartition("=")[2].partition("-")[0])
            for path in self.files.glob(f"{prefix}*")
        ]
        return SnapshotDraft(
            name,
            f"{prefix}{max(previous_attempts, default=0) + 1:06d}-{uuid.uuid4().hex[:8]}",
        )

    def commit(self, draft: SnapshotDraft) -> Snapshot:
        """Publish a finished draft by writing its manifest, if any, and then the commit marker."""
        if draft.manifest:
            self.files.write_json(f"{draft.path}/{_MANIFEST_FILE}", draft.manifest)
        self.files.create(f"{draft.path}/{_COMMIT_MARKER}")
        return Snapshot(draft.name, draft.path, self.files)

    @contextmanager
    def publishing(self, name: str) -> Iterator[SnapshotDraft]:
        """Yield a draft and commit it if the block exits without an exception."""
        draft = self.begin(name)
        yield draft
        self.commit(draft)

    def _complete(self, pattern: str) -> list[Snapshot]:
        latest_by_name = {}
        for marker_path in self.files.glob(
            f"{self.root}/{self.label}={pattern}/attempt=*/{_COMMIT_MARKER}"
        ):
            snapshot_dir, attempt_dir = marker_path.split("/")[-3:-1]
            name = snapshot_dir.partition("=")[2]
            latest_by_name[name] = Snapshot(
                name, f"{self.root}/{snapshot_dir}/{attempt_dir}", self.files
            )
        return [latest_by_name[name] for name in sorted(latest_by_name)]

    def all(self) -> list[Snapshot]:
        """Return all committed snapshots, sorted by name."""
        return self._complete("*")

    def newest_first(self) -> Iterator[Snapshot]:
        """Yield committed snapshots in descending name order. Names are listed once and each is resolved lazily."""
        for snapshot_dir in reversed(self.files.glob(f"{self.root}/{self.label}=*")):
            yield from self._complete(snapshot_dir.rpartition("=")[2])

    def find(self, name: str | None = None) -> Snapshot | None:
        """Return the committed snapshot `name` (by default, the last in name order), or None if there isn't one."""
        return next(
            reversed(self._complete(name)) if name else self.newest_first(), None
        )

    def get(self, name: str | None = None) -> Snapshot:
        """Like `find`, but raise `SnapshotNotFoundError` if the snapshot is missing."""
        snapshot = self.find(name)
        if snapshot is None:
            description = f"snapshot {name}" if name else "snapshot"
            raise SnapshotNotFoundError(f"{self.root} holds no complete {description}")
        return snapshot
