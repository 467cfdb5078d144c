"""Published tables: readers by name get one complete version; the nightly refresh reports changes."""

import datetime
import os

import pytest
from pyspark.sql import functions as F
from creditmesh.plans import entities, nightly
from creditmesh.sources.stages import MissingStageError, read_days, read_table, replace_table, table_versions

DAY = datetime.date(2026, 7, 1)


def test_a_table_read_by_name_has_the_rows_of_one_run(spark, sf001, out_dir):
    first = entities.loan_events(spark, sf001, out=out_dir)
    again = entities.loan_events(spark, sf001, out=out_dir)
    assert read_table(spark, "loan_events", out_dir).count() == again.count() == first.count() > 0
    assert len(table_versions(spark, "loan_events", out_dir)) == 2


def test_a_half_written_version_is_ignored(spark, out_dir):
    replace_table(spark.range(3), "t", out_dir)
    spark.range(9).write.parquet(f"{out_dir}/t/_version-99990101T000000000000-half")  # data without a commit
    assert read_table(spark, "t", out_dir).count() == 3
    replace_table(spark.range(0).withColumn("new", F.lit("x")), "t", out_dir)
    assert read_table(spark, "t", out_dir).columns == ["id", "new"]  # an empty version keeps its schema
    with pytest.raises(MissingStageError):
        read_table(spark, "unknown", out_dir)


def test_versions_by_day(spark, out_dir):
    for n, day in enumerate((DAY - datetime.timedelta(days=1), DAY, DAY)):
        replace_table(spark.range(n + 1), "t", out_dir, day=day)
    assert read_table(spark, "t", out_dir).count() == 3
    assert read_table(spark, "t", out_dir, before=DAY).count() == 1
    with pytest.raises(MissingStageError):
        read_table(spark, "t", out_dir, before=datetime.date(2020, 1, 1))


def test_all_days_of_a_table_in_their_last_version(spark, out_dir):
    yesterday = DAY - datetime.timedelta(days=1)
    for n, day in ((2, yesterday), (5, DAY), (3, yesterday)):
        replace_table(spark.range(n), "t", out_dir, day=day)
    assert read_days(spark, "t", out_dir).count() == 8
    replace_table(spark.range(0), "t", out_dir, day=DAY)  # a rerun that finds nothing empties the day
    assert read_days(spark, "t", out_dir).count() == 3


def test_nightly_refresh(spark, sf001, out_dir):
    first = sorted(map(tuple, nightly.nightly_table_refresh(spark, sf001, out=out_dir).collect()))
    assert [r[0] for r in first] == sorted(nightly.BASE_TABLES) and {r[1] for r in first} == {DAY}
    assert all(previous + added - removed == rows for _, _, rows, previous, added, removed in first)
    calls = spark.read.parquet(f"{sf001}/call_logs.parquet").where(F.col("dt") <= DAY)
    assert first[1][2:] == (calls.count(), calls.where(F.col("dt") < DAY).count(), calls.where(F.col("dt") == DAY).count(), 0)
    nightly.publish_base_tables(spark, sf001, DAY, out_dir)
    assert sorted(map(tuple, nightly.table_changes(spark, out_dir).collect())) == first
