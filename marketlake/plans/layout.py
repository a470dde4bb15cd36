"""Where each layer lives below a work folder.

::

    <base>/lake/raw/ingestion_date=D/<file>.csv         landed deliveries
    <base>/lake/bronze/<table>/ingestion_date=D/...     typed Parquet per delivery
    <base>/warehouse/stg/<table>/v=.../                 staging versions (+ _manifests)
    <base>/warehouse/analytics/<table>/v=.../           star schema versions
    <base>/models/<name>/                               fitted models
    <base>/streams/<name>/                              stream checkpoints and targets
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from marketlake.session import lake_root, package_digest
from marketlake.sources import fs


@dataclass(frozen=True)
class Layout:
    base: str
    inputs: str = "given"  # identifies the state of the source's files, and the code

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir: str) -> "Layout":
        """The stable work folder of jobs over ``source_dir`` (in the shared folder)."""
        return cls(lake_root(spark, source_dir, "work"),
                   f"{fs.stamp(spark, source_dir, deep=True)}-{package_digest()[:8]}")

    @property
    def lake(self) -> str:
        return f"{self.base}/lake"

    @property
    def raw(self) -> str:
        return f"{self.base}/lake/raw"

    @property
    def bronze(self) -> str:
        """Bronze of the source as it is now.

        A changed source gets a new folder, so finished dates can be trusted and
        tables that were read before a change stay readable.
        """
        return f"{self.base}/{self.inputs}/lake/bronze"

    @property
    def reports(self) -> str:
        """Reports of the loads from the source as it is now."""
        return f"{self.base}/{self.inputs}/reports"

    @property
    def staging(self) -> str:
        return f"{self.base}/warehouse/stg"

    @property
    def analytics(self) -> str:
        return f"{self.base}/warehouse/analytics"

    def model(self, name: str) -> str:
        return f"{self.base}/models/{name}"

    def stream(self, name: str) -> str:
        return f"{self.base}/streams/{name}"

    def state(self, name: str) -> str:
        return f"{self.base}/state/{name}"
