"""Streams stopped and started again between deliveries."""

import datetime

from creditmesh.streaming import call_logs, reports

NOON = datetime.datetime(2026, 5, 1, 12)


def _later(hours):
    return NOON + datetime.timedelta(hours=hours)


def test_latest_reply_per_order_survives_restarts(spark, out_dir):
    # Made-up replies: (report_id, risk_id, hours after noon), in three deliveries that arrive out of order.
    deliveries = [[(1, "a", 0), (2, "b", 5), (3, None, 1)], [(4, "a", 3), (5, "b", 2), (6, "b", 5)], [(7, None, 9), (8, "c", 0)]]
    for i, replies in enumerate(deliveries):
        rows = [(n, "fraud", "pt", "qc", n * 10, order, _later(h), "{}") for n, order, h in replies]
        spark.createDataFrame(rows, reports.RISK_REPORT_SCHEMA).coalesce(1).write.parquet(f"{out_dir}/landing/{i}")
        for query in reports.start_report_upsert(spark, f"{out_dir}/landing/*", f"{out_dir}/tables", f"{out_dir}/state"):
            query.awaitTermination()
    got = {r.risk_id: (r.report_id, r.user_id, r.deliveries) for r in reports.read_latest(spark, f"{out_dir}/tables").collect()}
    assert got == {"a": (4, 40, 2), "b": (6, 60, 3), "c": (8, 80, 1)}
    assert sorted(r.report_id for r in spark.read.parquet(f"{out_dir}/tables/quarantine").collect()) == [3, 7]
    changed = spark.read.parquet(f"{out_dir}/tables/latest")
    assert changed.where("risk_id = 'a'").count() == 2 and changed.where("risk_id = 'c'").count() == 1


def test_redelivered_calls_are_kept_once(spark, out_dir):
    # Made-up calls: the first day's call is delivered again with the second day's.
    call = (1, "qc", "13000000001", "13000000002", "012001001", "2026-05-01 10:00:00", "5")
    other = (*call[:-1], None)
    first, second = datetime.date(2026, 5, 1), datetime.date(2026, 5, 2)
    for i, rows in enumerate([[(*call, first), (*call, first)], [(*call, second), (*other, second)]]):
        spark.createDataFrame(rows, call_logs.CALL_LOG_SCHEMA).coalesce(1).write.parquet(f"{out_dir}/landing/{i}")
        call_logs.start_call_log_ingest(spark, f"{out_dir}/landing/*", f"{out_dir}/calls", f"{out_dir}/state").awaitTermination()
    got = call_logs.read_cleaned(spark, f"{out_dir}/calls").collect()
    assert sorted((r.dt, r.duration_s) for r in got) == [(first, 5), (second, None)]


def test_a_batch_is_gathered_only_once(spark, out_dir):
    # A made-up call, delivered twice.
    call = (1, "qc", "13000000001", "13000000002", "012001001", "2026-05-01 10:00:00", "5", datetime.date(2026, 5, 1))
    batch = spark.createDataFrame([call, call], call_logs.CALL_LOG_SCHEMA)
    spark.sparkContext.setJobGroup(out_dir, "look up the first day of a batch")
    rows = call_logs.dedup_batch(batch, f"{out_dir}/calls", 30)
    tracker = spark.sparkContext.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup(out_dir) for s in tracker.getJobInfo(job).stageIds}
    spark.sparkContext.setJobGroup("", "")
    assert len(stages) <= 3
    assert rows.count() == 1
