"""Jobs that flatten fraud reports into long feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditmesh.operators import reports
from creditmesh.sources.stages import replace_table
from creditmesh.sources.tables import TableSet


def fraud_report_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Replace the long table of rule features of every usable fraud report."""
    flat = reports.flatten_reports(TableSet(spark, root).risk_reports)
    return replace_table(flat, "fraud_report_features", out)


def report_set_features(spark: SparkSession, root: str) -> DataFrame:
    """Rule families whose feature is the result of the last matching condition."""
    return reports.flatten_reports(TableSet(spark, root).risk_reports, ["set"])


def report_count_features(spark: SparkSession, root: str) -> DataFrame:
    """Rule families whose feature counts hits, conditions, keywords or tags."""
    return reports.flatten_reports(TableSet(spark, root).risk_reports, ["count"])


def report_partner_features(spark: SparkSession, root: str) -> DataFrame:
    """Partner and discredit rule families, with features from nested hit lists."""
    return reports.flatten_reports(TableSet(spark, root).risk_reports, ["partner"])


def report_distance_team_features(spark: SparkSession, root: str) -> DataFrame:
    """Distance and suspected-team rule families."""
    return reports.flatten_reports(TableSet(spark, root).risk_reports, ["distance_team"])
