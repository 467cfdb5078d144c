"""Validation of call-log increments: problem counts per day and channel, quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmesh.functions import INCOMING, OUTGOING, loose_valid, normalize_phone, parse_call_time


def call_problems(calls: DataFrame) -> DataFrame:
    """Call rows with one flag per problem and the list of reasons."""
    bad_time = F.col("call_time").isNull() | parse_call_time("call_time").isNull()
    phone = normalize_phone("other_mobile")
    bad_phone = phone.isNull() | ~loose_valid(phone)
    bad_dir = ~F.coalesce(F.col("direction").isin(OUTGOING, INCOMING), F.lit(False))
    reasons = F.filter(
        F.array(
            F.when(bad_time, F.lit("time")), F.when(bad_phone, F.lit("phone")), F.when(bad_dir, F.lit("direction"))
        ),
        lambda r: r.isNotNull(),
    )
    return calls.select(
        "*", bad_time.alias("bad_time"), bad_phone.alias("bad_phone"), bad_dir.alias("bad_direction"),
        reasons.alias("reasons"),
    )


def quality_report(calls: DataFrame, applications: DataFrame) -> DataFrame:
    """Per (dt, channel): rows, repeats, bad time / phone / direction, late and orphan rows.

    Identical rows are first counted once with their multiplicity, a map-side
    combined group-by, so a heavily repeated row costs one record in the shuffle.
    A row is late when its dt is after the day of an application with its task,
    and orphan when no application has its task.
    """
    cols = calls.columns
    distinct = calls.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    first_day = applications.groupBy("task_id", "channel").agg(F.min(F.to_date("apply_ts")).alias("first_day"))
    flagged = call_problems(distinct).join(first_day, ["task_id", "channel"], "left")
    n = F.col("n")
    return flagged.groupBy("dt", "channel").agg(
        F.sum(n).alias("rows"),
        F.sum(n - 1).alias("repeats"),
        F.sum(F.when(F.col("bad_time"), n).otherwise(0)).alias("bad_time"),
        F.sum(F.when(F.col("bad_phone"), n).otherwise(0)).alias("bad_phone"),
        F.sum(F.when(F.col("bad_direction"), n).otherwise(0)).alias("bad_direction"),
        F.sum(F.when(F.col("dt") > F.col("first_day"), n).otherwise(0)).alias("late"),
        F.sum(F.when(F.col("first_day").isNull(), n).otherwise(0)).alias("orphan"),
    )


def quarantine(calls: DataFrame) -> DataFrame:
    """Rows with a bad time, phone or direction, with their reasons."""
    flagged = call_problems(calls)
    return flagged.where(F.size("reasons") > 0).select(*calls.columns, "reasons")
