import datetime as dt

from creditmesh.sources import text


def lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_delimited_calls(spark):
    got = text.parse_delimited_calls(lines(spark, [
        "11,qc,13800000001,012001001,2025-01-01 10:00:00",
        "11,qc,NULL,NULL,1736076559000",
        "11,qc,13800000001,012001001,NULL",  # no time: dropped
        "x1,qc,13800000001,012001001,2025-01-01 10:00:00",  # id not an integer: dropped
        "11,qc,13800000001,012001001",  # four fields: dropped
        "11,qc,1380000,0001,012001001,2025-01-01",  # six fields: dropped
        "11,qc,,012001001,2025-01-01 10:00:00",  # empty field stays empty text
        "11,qc,13800000001,012001001,2025-01-01 10:00:00",  # repeated line stays
    ])).collect()
    assert sorted((tuple(r) for r in got), key=repr) == sorted([
        (11, "qc", "13800000001", "012001001", "2025-01-01 10:00:00"),
        (11, "qc", None, None, "1736076559000"),
        (11, "qc", "", "012001001", "2025-01-01 10:00:00"),
        (11, "qc", "13800000001", "012001001", "2025-01-01 10:00:00"),
    ], key=repr)
    distinct = text.parse_delimited_calls(lines(spark, ["1,a,b,c,d", "1,a,b,c,d"]), distinct=True)
    assert distinct.count() == 1


def test_ragged_contacts(spark):
    got = text.parse_ragged_contacts(lines(spark, [
        "7,qc",  # no phone: padded
        "7,qc,13800000001",
        "7,qc,13800000001,13800000002,,13800000003",
        "7,qc,,13800000002",
        "7,qc,13800000001,",  # trailing empty field kept as a null extra
        "x,qc,13800000001",  # bad id: dropped
        "7",  # one field: dropped
    ])).collect()
    assert sorted(((r.user_id, r.channel, r.phone, tuple(r.extra)) for r in got), key=repr) == sorted([
        (7, "qc", None, ()),
        (7, "qc", "13800000001", ()),
        (7, "qc", "13800000001", ("13800000002", None, "13800000003")),
        (7, "qc", None, ("13800000002",)),
        (7, "qc", "13800000001", (None,)),
    ], key=repr)


def test_packed_profiles(spark):
    got = text.parse_packed_profiles(lines(spark, [
        "13800000001,7,qc==[(13800000002;012001001;2025-01-01 10:00:00),(13800000003;012001002;2025-01-02 11:00:00)]"
        "==[13800000009]==[13800000002,13800000004]==[]",
        "13800000005,8,el==NULL==NULL==NULL==NULL",
    ])).collect()
    rows = {r.mobile: r for r in got}
    first = rows["13800000001"]
    assert [tuple(c) for c in first.calls] == [
        ("13800000002", "012001001", dt.datetime(2025, 1, 1, 10)), ("13800000003", "012001002", dt.datetime(2025, 1, 2, 11)),
    ]
    assert first.call_aliases == ["13800000009"] and first.contacts == ["13800000002", "13800000004"]
    assert first.contact_aliases == []
    empty = rows["13800000005"]
    assert empty.calls == [] and empty.contacts == [] and empty.user_id == 8
