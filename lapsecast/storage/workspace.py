"""Storage layout for job outputs."""

from pyspark.sql import SparkSession

from lapsecast.session import new_scratch_path
from lapsecast.storage.runs import RunHistory
from lapsecast.storage.snapshots import SnapshotStore


class Workspace:
    """A root directory on shared storage, with a fixed subdirectory for each output type."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Workspace":
        """Create an empty workspace in the cluster's shared scratch directory, for jobs that keep no history."""
        return cls(spark, new_scratch_path(spark, "workspace"))

    def path(self, name: str) -> str:
        """Return the path of a table or directory within the workspace."""
        return f"{self.root}/{name}"

    @property
    def raw(self) -> SnapshotStore:
        """Extracted source data, keyed by run stamp."""
        return SnapshotStore(self.spark, self.path("raw"))

    @property
    def features(self) -> SnapshotStore:
        """Labelled feature matrices, keyed by run stamp."""
        return SnapshotStore(self.spark, self.path("features"))

    @property
    def models(self) -> SnapshotStore:
        """Trained dropout models with their reports, keyed by run stamp."""
        return SnapshotStore(self.spark, self.path("models"))

    @property
    def predictions(self) -> SnapshotStore:
        """Published prediction records, keyed by run stamp."""
        return SnapshotStore(self.spark, self.path("predictions"))

    @property
    def prepared(self) -> SnapshotStore:
        """Published runs in a serving-optimised layout, keyed by run stamp."""
        return SnapshotStore(self.spark, self.path("prepared"))

    @property
    def answers(self) -> SnapshotStore:
        """Responses to requests, in numbered batches."""
        return SnapshotStore(self.spark, self.path("answers"), "batch")

    @property
    def runs(self) -> RunHistory:
        """Parameters and metrics of every run."""
        return RunHistory(self.spark, self.path("runs"))

    def reports(self, kind: str) -> SnapshotStore:
        """Return the store of reports and quarantined rows of the given kind, keyed by run stamp."""
        return SnapshotStore(self.spark, self.path(f"reports/{kind}"))
