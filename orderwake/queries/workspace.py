"""Input, output and checkpoint paths for a single job run."""

from __future__ import annotations

from pyspark.sql import SparkSession

from orderwake.session import new_work_folder
from orderwake.sources.tables import table_path


class Workspace:
    """Job paths: inputs in ``data_dir``, outputs and the checkpoint in a new directory shared by all executors."""

    def __init__(self, spark: SparkSession, data_dir: str, label: str):
        self._data_dir = data_dir
        self._folder = new_work_folder(spark, label)
        self.output = self.path("output")
        self.aside = self.path("aside")
        self.checkpoint = self.path("checkpoint")

    def __getitem__(self, table: str) -> str:
        return table_path(self._data_dir, table)

    def path(self, name: str) -> str:
        """Return the path for ``name`` under this run's work directory."""
        return f"{self._folder}/{name}"
