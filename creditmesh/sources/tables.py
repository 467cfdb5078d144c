"""Access to a folder of Parquet tables, one ``<name>.parquet`` file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: The raw tables of a warehouse folder.
TABLES = (
    "address_books", "applications", "borrowers", "call_logs", "carrier_checks", "carrier_crawls", "carrier_reports",
    "contact_slots", "emergency_contacts", "loan_labels", "loans", "repay_history", "repay_plan", "risk_reports",
)


class TableSet:
    """Lazily opens the tables of one warehouse folder.

    Each table is read with ``spark.read.parquet`` so that filters and column
    selections of the jobs are pushed into the scan.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)
