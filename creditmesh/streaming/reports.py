"""Streaming upsert of vendor replies: the latest delivery per vendor order.

Replies land in a folder and are read as a stream. The latest delivery of each (vendor,
risk_id) - by ``received_ts``, ties to the larger ``report_id`` - and the number of
deliveries are kept in the stream's state. Each micro-batch writes only the orders that it
changed, to a folder of its own, so a batch replayed after a failure replaces its own rows.
Readers take each order's row with the most deliveries, which is its newest. Deliveries may
arrive in any order. Replies without ``risk_id`` go to a quarantine folder by a second stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creditmesh.sources.stages import read_stage

RISK_REPORT_SCHEMA = (
    "report_id bigint, vendor string, source string, channel string, user_id bigint, risk_id string,"
    " received_ts timestamp_ntz, body string"
)
KEY = ["vendor", "risk_id"]
LATEST_COLUMNS = ["vendor", "risk_id", "report_id", "user_id", "channel", "received_ts", "deliveries"]


def latest_per_order(rows: DataFrame) -> DataFrame:
    """One row per order: latest delivery and the number of deliveries."""
    agg = rows.groupBy(*KEY).agg(
        F.max(F.struct("received_ts", "report_id", "user_id", "channel")).alias("l"),
        F.sum("deliveries").alias("deliveries"),
    )
    return agg.select(*KEY, "l.report_id", "l.user_id", "l.channel", "l.received_ts", "deliveries")


def read_latest(spark: SparkSession, table_root: str) -> DataFrame:
    """The latest delivery of every order."""
    changes = read_stage(spark, f"{table_root}/latest")
    newest = changes.groupBy(*KEY).agg(F.max_by(F.struct(*LATEST_COLUMNS), "deliveries").alias("r"))
    return newest.select("r.*")


def start_report_upsert(
    spark: SparkSession,
    landing: str,
    table_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start the streams from ``landing`` into the tables under ``table_root``: orders and quarantine."""
    reader = spark.readStream.schema(RISK_REPORT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing)

    def write_batch(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{table_root}/latest/batch={batch_id}")

    orders = stream.where(F.col("risk_id").isNotNull()).withColumn("deliveries", F.lit(1).cast("bigint"))
    unnamed = stream.where(F.col("risk_id").isNull())
    writers = {
        "latest": latest_per_order(orders).writeStream.outputMode("update").foreachBatch(write_batch),
        "quarantine": unnamed.writeStream.format("parquet").option("path", f"{table_root}/quarantine"),
    }
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return [w.option("checkpointLocation", f"{checkpoint}/{n}").trigger(**trigger).start() for n, w in writers.items()]
