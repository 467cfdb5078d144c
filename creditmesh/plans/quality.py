"""Jobs that validate the call-log increments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditmesh.operators import quality
from creditmesh.plans import sql_fragments as _q
from creditmesh.sources.stages import replace_table
from creditmesh.sources.tables import TableSet


def call_log_quality_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Problem counts per day and channel; invalid rows are written to a quarantine table."""
    t = TableSet(spark, root)
    replace_table(quality.quarantine(t.call_logs), "call_log_quarantine", out)
    return quality.quality_report(t.call_logs, t.applications)


# DuckDB SQL over the raw tables (as views) restating what the report returns; the tests compare the job with it.
CALL_LOG_QUALITY_REPORT_SQL = f"""WITH d AS (
  SELECT task_id, channel, mobile, other_mobile, direction, call_time, duration, dt, count(*) AS n
  FROM call_logs GROUP BY ALL),
first_day AS (SELECT task_id, channel, min(CAST(apply_ts AS DATE)) AS first_day FROM applications GROUP BY ALL),
f AS (
  SELECT d.*, f.first_day,
    call_time IS NULL OR ({_q.parse_time('call_time')}) IS NULL AS bad_time,
    {_q.norm('other_mobile')} IS NULL OR NOT {_q.loose(_q.norm('other_mobile'))} AS bad_phone,
    direction IS NULL OR direction NOT IN ('012001001', '012001002') AS bad_direction
  FROM d LEFT JOIN first_day f ON d.task_id = f.task_id AND d.channel = f.channel)
SELECT dt, channel, sum(n) AS rows, sum(n - 1) AS repeats,
  sum(CASE WHEN bad_time THEN n ELSE 0 END) AS bad_time, sum(CASE WHEN bad_phone THEN n ELSE 0 END) AS bad_phone,
  sum(CASE WHEN bad_direction THEN n ELSE 0 END) AS bad_direction,
  sum(CASE WHEN dt > first_day THEN n ELSE 0 END) AS late, sum(CASE WHEN first_day IS NULL THEN n ELSE 0 END) AS orphan
FROM f GROUP BY dt, channel"""
