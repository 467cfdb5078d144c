import datetime as dt

from creditmesh.operators import cleaning, entities

AS_OF = dt.date(2026, 7, 1)
T = dt.datetime


def borrowers(spark, rows):
    return spark.createDataFrame(
        [(u, c, m, r, None, None, None, None, d) for u, c, m, r, d in rows],
        "user_id bigint, channel string, mobile string, reserve_mobile string, phone_registered_ts timestamp_ntz,"
        " first_credit_ts timestamp_ntz, first_loan_ts timestamp_ntz, max_overdue int, dt date",
    )


def test_alias_phones(spark):
    b = borrowers(spark, [
        (1, "qc", "13800000001", "8613800000002", AS_OF),
        (2, "el", "13800000001", "13800000003", AS_OF),
        (3, "el", "13800000001", "13800000001", AS_OF),  # same phone: not an alias
        (4, "pf", "13800000004", "", AS_OF),
        (5, "pf", "13800000005", "13800000009", AS_OF - dt.timedelta(days=1)),  # other snapshot
        (6, "pf", None, "13800000006", AS_OF),
    ])
    got = {r.mobile: r.aliases for r in entities.alias_phones(b, AS_OF).collect()}
    assert got == {"13800000001": ["13800000002", "13800000003"]}


def test_repayment_events_earliest_due_and_worst_overdue(spark):
    plan = spark.createDataFrame(
        [
            (1, 10, 7, "qc", 1, T(2026, 1, 1), dt.date(2026, 2, 1), 3, "002005003", AS_OF),
            (1, 10, 7, "qc", 1, T(2026, 1, 1), dt.date(2026, 2, 1), 3, "002005003", AS_OF),  # repeated row
            (2, 10, 7, "qc", 2, T(2026, 1, 1), dt.date(2026, 2, 1), None, "002005003", AS_OF),
            (4, 10, 7, "qc", 3, T(2026, 1, 1), dt.date(2026, 2, 1), 9, "002005003", AS_OF),
            (3, 10, 7, "qc", 4, T(2026, 1, 1), dt.date(2026, 8, 1), None, "002005001", AS_OF),  # not due
            (5, 11, 8, "el", 1, T(2026, 6, 1), dt.date(2026, 9, 1), -2, "002005002", AS_OF),  # repaid early
            (6, 12, 9, "el", 1, T(2026, 6, 1), dt.date(2026, 9, 1), None, "002005001", AS_OF),  # nothing counted
        ],
        "plan_id bigint, loan_id bigint, user_id bigint, channel string, instalment_no int, created_ts timestamp_ntz,"
        " due_day date, overdue_days int, status string, dt date",
    )
    loans = spark.createDataFrame(
        [(10, 7, "qc", 100, "cash", T(2026, 1, 1), 4, 1.0)],
        "loan_id bigint, user_id bigint, channel string, credit_id bigint, product string, loan_ts timestamp_ntz,"
        " instalments int, amount double",
    )
    b = borrowers(spark, [(7, "qc", "+8613800000007", None, AS_OF)])
    got = {r.loan_id: r for r in entities.repayment_events(plan, loans, b, AS_OF).collect()}
    assert set(got) == {10, 11}
    assert got[10].instalments == 3 and got[10].overdue_days == 9 and got[10].due_day == dt.date(2026, 2, 1)
    assert got[10].mobile == "13800000007" and got[10].created_ts == T(2026, 1, 1)
    assert got[11].instalments == 1 and got[11].overdue_days == -2 and got[11].mobile is None


def test_latest_applicants_ties(spark):
    apps = spark.createDataFrame(
        [
            (1, 7, "qc", "c", 11, T(2026, 1, 1), "001002004", AS_OF),
            (2, 7, "qc", "c", 12, T(2026, 1, 1), "001002002", AS_OF),  # same time: larger credit id wins
            (3, 7, "qc", "c", 13, T(2026, 2, 1), "001002001", AS_OF),  # excluded
            (4, 8, "el", "c", 14, T(2026, 1, 1), None, AS_OF),  # same phone, same time, channel el < qc
        ],
        "credit_id bigint, user_id bigint, channel string, carrier_id string, task_id bigint, apply_ts timestamp_ntz,"
        " status string, dt date",
    )
    b = borrowers(spark, [(7, "qc", "13800000001", None, AS_OF), (8, "el", "0013800000001", None, AS_OF)])
    rows = entities.latest_applicants(apps, b, AS_OF).collect()
    assert [(r.mobile, r.channel, r.credit_id, r.task_id) for r in rows] == [("13800000001", "el", 4, 14)]


def test_book_phones_split_and_dedup(spark):
    books = spark.createDataFrame(
        [(1, 7, "qc", T(2026, 1, 1), [("a", "13800000001,8613800000002"), ("b", None), ("c", "")]),
         (2, 7, "qc", T(2026, 2, 1), [("a", "13800000001")])],
        "book_id bigint, user_id bigint, channel string, uploaded_ts timestamp_ntz,"
        " entries array<struct<name:string,phone:string>>",
    )
    slots = spark.createDataFrame(
        [(7, "qc", "13800000003", None, None, None, "13800000001", T(2026, 1, 1))],
        "user_id bigint, channel string, phone1 string, phone2 string, phone3 string, phone4 string,"
        " phone5 string, updated_ts timestamp_ntz",
    )
    got = sorted(r.phone for r in cleaning.book_phones(books, slots).collect())
    assert got == ["13800000001", "13800000002", "13800000003"]


def test_consolidate_slots_latest_present(spark):
    slots = spark.createDataFrame(
        [
            (7, "qc", " 1", None, "NULL", "x", "b", T(2026, 1, 1)),
            (7, "qc", "  ", "2", None, "y", "a", T(2026, 2, 1)),
            (7, "qc", None, None, None, "z", "c", T(2026, 2, 1)),
        ],
        "user_id bigint, channel string, phone1 string, phone2 string, phone3 string, phone4 string,"
        " phone5 string, updated_ts timestamp_ntz",
    )
    (r,) = cleaning.consolidate_contact_slots(slots).collect()
    assert (r.phone1, r.phone2, r.phone3, r.phone4, r.phone5) == (" 1", "2", None, "z", "c")
    assert r.updated_ts == T(2026, 2, 1)


def test_neighbours_loans_are_not_gathered_again(spark, capsys):
    """An application may reach very many loans, so the joined rows pass on as they come."""
    near = spark.createDataFrame([(1, "c", "0"), (2, "c", "0")], "credit_id long, channel string, phone string")
    loan = "mobile string, loan_id long, user_id long, channel string, created_ts timestamp_ntz, overdue_days int"
    loans = spark.createDataFrame([("0", 5, 7, "d", None, 3), ("0", 5, 7, "d", None, 3), ("0", 6, 8, "d", None, None)], loan)
    found = entities.neighbour_repayments(near, loans)
    assert sorted((r.credit_id, r.loan_id) for r in found.collect()) == [(1, 5), (1, 6), (2, 5), (2, 6)]
    found.explain()
    assert "keys=[credit_id" not in capsys.readouterr().out


def test_neighbours_applications_are_not_gathered_again(spark, capsys):
    near = spark.createDataFrame([(1, "c", "0"), (2, "c", "0")], "credit_id long, channel string, phone string")
    event = "mobile string, credit_id long, channel string, user_id long, apply_ts timestamp_ntz, approved int"
    events = spark.createDataFrame([("0", 5, "d", 7, None, 1), ("0", 5, "d", 7, None, 1), ("0", 6, "d", 8, None, 0)], event)
    found = entities.neighbour_applications(near, events)
    assert sorted((r.credit_id, r.nb_credit_id) for r in found.collect()) == [(1, 5), (1, 6), (2, 5), (2, 6)]
    found.explain()
    assert "keys=[credit_id" not in capsys.readouterr().out
