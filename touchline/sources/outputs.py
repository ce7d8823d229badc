"""Shared output directory layout, so that each pipeline stage can locate upstream outputs."""

from pyspark.sql import DataFrame, SparkSession

from touchline.sources.snapshots import TableLayout, commit
from touchline.workspace import new_workspace_path


class OutputPaths:
    """Output paths under ``root``, which defaults to a new directory in the shared workspace."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.root = (
            str(root).rstrip("/") if root else new_workspace_path(spark, "output")
        )
        self.tables = f"{self.root}/tables"
        self.training = f"{self.root}/training"
        self.model = f"{self.root}/model"
        self.predictions = f"{self.root}/predictions"
        self.outlook = f"{self.root}/outlook"
        self.plans = f"{self.root}/plans"
        self.reports = f"{self.root}/reports"

    def table(self, name: str) -> str:
        """Return the path of a typed table maintained by a batch or streaming job."""
        return f"{self.tables}/{name}"

    def quarantine(self, name: str, rejected_df: DataFrame) -> None:
        """Publish rejected records and their rejection reasons to ``quarantine/<name>``."""
        with commit(rejected_df.sparkSession, self.root) as transaction:
            transaction.replace(f"quarantine/{name}", rejected_df)

    def summarise(self, name: str, summary_df: DataFrame) -> None:
        """Publish a short CSV run summary, such as a list of skipped inputs, to ``summaries/<name>``."""
        with commit(summary_df.sparkSession, self.root) as transaction:
            transaction.replace(f"summaries/{name}", summary_df, TableLayout("csv"))

    def progress(self, name: str) -> str:
        """Return the checkpoint path for an incremental job."""
        return f"{self.root}/progress/{name}"
