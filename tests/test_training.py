import os

import pytest
from pyspark.sql import functions as F
from creditmesh.plans import network
from creditmesh.plans import training as jobs
from creditmesh.plans.context import Inputs
from creditmesh.sources.stages import (
    MissingStageError, read_stage, read_table, replace_table, write_json, write_parquet,
)
from tests.oracle import duckdb_for, rows_equal


def test_two_increments_equal_a_full_build(spark, sf001, out_dir):
    full = jobs.labelled_loans(spark, sf001, out=out_dir)
    days = [r[0] for r in full.select(F.to_date("loan_ts")).distinct().orderBy(F.desc(F.to_date("loan_ts"))).take(2)]
    last, before = days[0], days[1]
    # build the day before, then the last day on top of it
    jobs.append_daily_increment(spark, sf001, run_date=before, out=out_dir)
    today = jobs.append_daily_increment(spark, sf001, run_date=last, out=out_dir)
    want = full.where(F.to_date("loan_ts") <= F.lit(last))
    assert today.exceptAll(want).isEmpty() and want.exceptAll(today).isEmpty()
    rows = today.count()
    # rerunning the day replaces its output instead of appending
    again = jobs.append_daily_increment(spark, sf001, run_date=last, out=out_dir)
    assert again.count() == rows


def test_stage_write_modes(spark, out_dir):
    path = f"{out_dir}/stage/run_date=2026-07-01"
    with pytest.raises(MissingStageError, match="run_date=2026-07-01"):
        read_stage(spark, path)
    df = spark.createDataFrame([(1,), (2,)], "x int")
    assert write_parquet(df, path, "overwrite")
    assert not write_parquet(df.limit(0), path, "overwrite")  # empty input leaves the target alone
    assert read_stage(spark, path).count() == 2
    write_parquet(df, path, "append")
    assert read_stage(spark, path).count() == 4
    write_parquet(df, path, "overwrite")
    assert sorted(r.x for r in read_stage(spark, path).collect()) == [1, 2]


def test_daily_features_equal_the_full_table(spark, sf001, out_dir):
    from creditmesh.plans import network

    apps = spark.read.parquet(f"{sf001}/applications.parquet")
    day = apps.where(F.col("status").isNull() | (F.col("status") != "001002001")).agg(F.max(F.to_date("apply_ts"))).first()[0]
    daily = network.daily_application_features(spark, sf001, apply_day=day, out=out_dir).drop("apply_day")
    full = network.application_network_features(spark, sf001, out=out_dir)
    want = full.where(F.to_date("apply_ts") == F.lit(day))
    assert daily.count() > 0
    assert daily.exceptAll(want).isEmpty() and want.exceptAll(daily).isEmpty()


def test_a_daily_run_stores_only_calls_that_its_features_need(spark, sf001):
    day = spark.read.parquet(f"{sf001}/applications.parquet").agg(F.max(F.to_date("apply_ts"))).first()[0]
    inp = Inputs(spark, sf001, apply_day=day)
    called = inp.app_calls.select(F.col("phone").alias("mobile")).distinct()
    needed = inp.events.join(called, "mobile").select("credit_id", "channel").distinct()
    stored = inp.second_hop_calls.select("credit_id", "channel").distinct()
    assert stored.exceptAll(needed).isEmpty()
    assert inp.second_hop_calls.count() < Inputs(spark, sf001).app_calls.count() / 2


def test_feature_materialization_runs_sql_and_replaces_folders(spark, sf001, out_dir):
    sql = (
        "SELECT channel, count(*) AS n, CAST(max(apply_ts) AS DATE) AS event_day FROM applications"
        " WHERE CAST(apply_ts AS DATE) <= :run_date GROUP BY channel"
    )
    for _ in range(2):  # a rerun replaces the dated folder
        summary = jobs.feature_materialization(
            spark, sf001, run_date="2026-07-01", feature_queries={"apps_per_channel": sql}, out=out_dir
        ).collect()
    (row,) = summary
    stored = spark.read.parquet(row.path)
    assert row.rows == stored.count() > 0
    want = spark.read.parquet(f"{sf001}/applications.parquet").select("channel").distinct().count()
    assert stored.count() == want


def test_empty_json_replaces_the_old_lines(spark, out_dir):
    df = spark.createDataFrame([(1,)], "x long")
    write_json(df, f"{out_dir}/j")
    write_json(df.limit(0), f"{out_dir}/j")
    assert spark.read.schema("x long").json(f"{out_dir}/j").isEmpty()


def test_a_new_table_version_leaves_the_old_one_readable(spark, out_dir):
    old = replace_table(spark.range(3), "t", out_dir)
    new = replace_table(spark.range(5), "t", out_dir)
    assert (old.count(), new.count()) == (3, 5)
    assert replace_table(spark.range(0), "t", out_dir).isEmpty()


def test_full_training_table_merges_stored_features(spark, sf001, out_dir):
    got = jobs.training_table_full(spark, sf001, out=out_dir)
    want = duckdb_for(sf001).execute(jobs.LABELLED_LOANS_SQL).fetchall()
    assert rows_equal(got.collect(), want) == (True, "")
    assert rows_equal(read_table(spark, "labelled_loans", out_dir).collect(), want) == (True, "")
