import datetime as dt

from pyspark.sql import functions as F

from creditmesh.functions import (
    carrier_valid,
    digits_valid,
    epoch_millis,
    format_seconds,
    loose_valid,
    normalize_phone,
    parse_call_time,
)


def test_phone_prefixes(spark):
    cases = {
        "+8613812345678": "13812345678",
        "008613812345678": "13812345678",
        "8613812345678": "13812345678",
        "0013812345678": "13812345678",
        "13812345678": "13812345678",
        "+86138123456789": "+86138123456789",  # 12 characters remain: unchanged
        "8623812345678": "8623812345678",  # remainder does not start with 1
        " 8613812345678": " 8613812345678",  # no trimming
        "8613812345678\n": "8613812345678\n",
        "86": "86",
        "": "",
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "raw string")
    got = {r.raw: r.n for r in df.select("raw", normalize_phone("raw").alias("n")).collect()}
    assert got.pop(None) is None
    assert got == cases


def test_validity_rules(spark):
    rows = [
        ("13812345678", True, True, True),
        ("16612345678", False, True, True),
        ("1381234567.", False, True, False),
        ("1381234567a", True, True, False),
        ("23812345678", False, False, False),
        ("1381234567", False, False, False),
        ("１３８１２３４５６７８", False, False, False),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "p string")
    got = df.select("p", carrier_valid("p").alias("c"), loose_valid("p").alias("l"), digits_valid("p").alias("d")).collect()
    assert sorted(tuple(r) for r in got) == sorted(rows)
    # carrier and digits each imply loose
    for _, c, lo, d in rows:
        assert (not c or lo) and (not d or lo)


def test_call_time_parsing(spark):
    rows = [
        ("2025-03-01 10:20:30", dt.datetime(2025, 3, 1, 10, 20, 30)),
        ("2025-03-01 10:20:30.0", dt.datetime(2025, 3, 1, 10, 20, 30)),
        ("2025-03-01 10:20:30.25", dt.datetime(2025, 3, 1, 10, 20, 30, 250000)),
        ("1736076559000", dt.datetime(2025, 1, 5, 11, 29, 19)),
        ("0", dt.datetime(1970, 1, 1)),
        ("2025-02-30 10:00:00", None),
        ("2025-3-1 10:20:30", None),
        ("99999999999999999999", None),
        ("1m20s", None),
        ("", None),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "raw string")
    out = df.select("raw", parse_call_time("raw").alias("ts"))
    got = {r.raw: r.ts for r in out.collect()}
    assert got == dict(rows)
    back = out.select(
        "ts", epoch_millis("ts").alias("ms"), format_seconds("ts").alias("txt")
    ).where(F.col("ts").isNotNull()).collect()
    for r in back:
        assert r.txt == r.ts.strftime("%Y-%m-%d %H:%M:%S")
        assert r.ms == int((r.ts - dt.datetime(1970, 1, 1)).total_seconds() * 1000)


def test_epoch_digits_may_have_leading_zeros(spark):
    from creditmesh.functions.times import parse_call_time

    df = spark.createDataFrame([("0001736076559000",), ("1736076559000",), ("9" * 30,)], "t string")
    got = [r[0] for r in df.select(parse_call_time("t")).collect()]
    assert got[0] == got[1] and got[0] is not None and got[2] is None
