"""A Spark session with the settings the jobs are tuned for.

Adaptive query execution coalesces small shuffle partitions and splits skewed join
partitions (a hub phone's rows) at run time; times are handled without a zone.
Settings the caller passes win over these defaults.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Partitions of a union are matched by number only, which adaptive execution can upset.
    "spark.sql.unionOutputPartitioning": "false",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(app_name: str = "creditmesh", conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    for key, value in {**DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
