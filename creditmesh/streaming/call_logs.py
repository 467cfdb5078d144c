"""Streaming ingest of call-log increments with de-duplication of redelivered rows.

Files land in a folder partitioned by ``dt`` and are read in arrival order. Each
micro-batch is cleaned like the daily call-log job, collapsed to one row per
distinct raw row (all columns but ``dt``, keeping the earliest ``dt``), and
appended to the cleaned table after removing rows the table already holds.

Only the last ``lateness_days`` of the cleaned table can hold a copy of an
incoming row, so the look-up reads just those ``dt`` partitions: the state the job
consults is bounded by the lateness window, not by the table. The look-up also
makes every batch idempotent: a batch replayed after a failure finds its own rows
and appends nothing twice. Progress lives in the stream checkpoint.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from creditmesh.operators.cleaning import cleaned_call_columns

CALL_LOG_SCHEMA = (
    "task_id bigint, channel string, mobile string, other_mobile string, direction string,"
    " call_time string, duration string, dt date"
)
RAW_KEY_COLUMNS = ["task_id", "channel", "mobile", "other_mobile", "direction", "call_time", "duration"]
OUTPUT_COLUMNS = [
    "task_id", "channel", "mobile", "other_mobile", "other_mobile_norm", "direction_kind", "call_ts",
    "duration_s", "dt",
]


def row_key() -> F.Column:
    """A digest of every raw column but dt; nulls and values are told apart."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in RAW_KEY_COLUMNS])), 256)


def _existing_keys(spark: SparkSession, target: str, since: _dt.date) -> DataFrame | None:
    """Row keys the cleaned table holds from ``since`` on; None before the first write."""
    try:
        table = spark.read.parquet(target)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
    return table.where(F.col("dt") >= F.lit(since)).select("row_key")


def dedup_batch(batch: DataFrame, target: str, lateness_days: int) -> DataFrame:
    """The rows of one micro-batch that the cleaned table does not hold yet.

    The batch is shuffled once, by the bytes of the row key: copies meet each other and the
    stored keys there.
    """
    keyed = batch.withColumn("key", F.unhex(row_key())).repartition("key")
    rows = keyed.groupBy("key", *RAW_KEY_COLUMNS).agg(F.min("dt").alias("dt"))
    lo = batch.agg(F.min("dt")).first()[0]
    if lo is not None:
        existing = _existing_keys(batch.sparkSession, target, lo - _dt.timedelta(days=lateness_days))
        if existing is not None:
            rows = rows.join(existing.select(F.unhex("row_key").alias("key")), "key", "left_anti")
    return rows.select(F.lower(F.hex("key")).alias("row_key"), *cleaned_call_columns())


def start_call_log_ingest(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    lateness_days: int = 30,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest stream from ``landing`` into the cleaned table at ``target``."""
    reader = spark.readStream.schema(CALL_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            dedup_batch(batch, target, lateness_days).write.mode("append").partitionBy("dt").parquet(target)
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_cleaned(spark: SparkSession, target: str) -> DataFrame:
    """The cleaned call table written by the ingest stream."""
    return spark.read.parquet(target).select(*OUTPUT_COLUMNS)
