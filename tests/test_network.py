import datetime as dt
import random

from creditmesh.operators import network

T = dt.datetime
t0 = T(2026, 3, 1, 12, 0, 0)
APPS = "credit_id bigint, channel string, user_id bigint, task_id bigint, apply_ts timestamp_ntz"
CALLS = (
    "task_id bigint, channel string, mobile string, other_mobile string, other_mobile_norm string,"
    " direction_kind string, call_ts timestamp_ntz, duration_s int, dt date"
)


def calls(spark, rows, app_rows=None):
    raw = spark.createDataFrame(
        [(task, "qc", "13800000000", p, p, d, ts, 1, dt.date(2026, 3, 1)) for task, p, d, ts in rows], CALLS
    )
    return network.application_calls(apps(spark, app_rows), raw)


def apps(spark, rows=None):
    return spark.createDataFrame(rows or [(1, "qc", 7, 100, t0), (2, "qc", 8, 200, t0)], APPS)


def test_outgoing_window_ends(spark):
    c = calls(spark, [
        (100, "13800000001", "out", t0),  # exactly at t
        (100, "13800000001", "out", t0 - dt.timedelta(days=180)),  # exactly 180 days before
        (100, "13800000001", "out", t0 - dt.timedelta(days=180, seconds=1)),  # one second outside
        (100, "13800000001", "out", t0 + dt.timedelta(seconds=1)),  # after t
        (100, "13800000001", "in", t0),  # incoming
        (100, "13800000001", "out", None),  # unparseable time
        (100, "13800000001", "out", t0),  # repeat counts again
    ])
    got = {r.credit_id: r.outgoing_monthly_avg for r in network.outgoing_monthly_avg(apps(spark), c).collect()}
    assert got == {1: 0.5, 2: 0.0}


def test_stable_contacts_buckets(spark):
    day = dt.timedelta(days=1)
    c = calls(spark, [
        # phone A: buckets 1 (age 0), 2 (age 30.5 days) and 6 (age 180) -> stable
        (100, "A", "out", t0), (100, "A", "out", t0 - 30.5 * day), (100, "A", "out", t0 - 180 * day),
        # phone B: ages exactly 30 and 60 days are buckets 1 and 2, plus bucket 1 again -> 2 buckets
        (100, "B", "out", t0 - 30 * day), (100, "B", "out", t0 - 60 * day), (100, "B", "out", t0 - 1 * day),
        # phone C: three buckets but one call is incoming
        (100, "C", "out", t0 - 10 * day), (100, "C", "out", t0 - 40 * day), (100, "C", "in", t0 - 70 * day),
    ])
    got = {r.credit_id: r.stable_contacts for r in network.stable_contacts(apps(spark), c).collect()}
    assert got == {1: 1, 2: 0}


NB_REPAY = (
    "credit_id bigint, channel string, loan_id bigint, phone string, nb_user_id bigint, nb_channel string,"
    " created_ts timestamp_ntz, overdue_days int"
)


def test_overdue_rate_thresholds(spark):
    early = t0 - dt.timedelta(days=10)
    rows = []
    # app 1: four accounts, one with worst overdue 8 (> 7) via a second loan -> 1/4 = 0.25
    for i, od in enumerate([7, 0, -3, 2]):
        rows.append((1, "qc", 10 + i, "p", 50 + i, "qc", early, od))
    rows.append((1, "qc", 20, "p", 50, "qc", early, 8))
    rows.append((1, "qc", 21, "p", 60, "qc", t0 + dt.timedelta(seconds=1), 30))  # created after t: ignored
    # app 2: three accounts -> 0.0
    for i in range(3):
        rows.append((2, "qc", 30 + i, "p", 70 + i, "qc", early, 20))
    # app 3: only a loan created after t -> NULL; max overdue NULL
    rows.append((3, "qc", 40, "p", 80, "qc", t0 + dt.timedelta(days=1), 5))
    nb = spark.createDataFrame(rows, NB_REPAY)
    a = apps(spark, [(1, "qc", 7, 100, t0), (2, "qc", 8, 200, t0), (3, "qc", 9, 300, t0), (4, "qc", 10, 400, t0)])
    rate = {r.credit_id: r.overdue_rate for r in network.neighbour_overdue_rate(a, nb).collect()}
    assert rate == {1: 0.25, 2: 0.0, 3: None, 4: None}
    worst = {r.credit_id: r.max_overdue for r in network.neighbour_max_overdue(a, nb).collect()}
    assert worst == {1: 8, 2: 20, 3: None, 4: None}


def test_neighbours_applied_window(spark):
    nb_apps = spark.createDataFrame(
        [
            (1, "qc", 11, "qc", "p", 50, t0 - dt.timedelta(days=7), 1),  # exactly 7 days before
            (1, "qc", 12, "qc", "p", 50, t0, 0),  # same account again
            (1, "qc", 13, "qc", "p", 51, t0 - dt.timedelta(days=7, seconds=1), 1),  # outside
            (1, "qc", 14, "el", "p", 52, t0, 1),  # other channel
            (1, "qc", 15, "qc", "p", 53, t0 + dt.timedelta(seconds=1), 1),  # after t
        ],
        "credit_id bigint, channel string, nb_credit_id bigint, nb_channel string, phone string,"
        " nb_user_id bigint, nb_apply_ts timestamp_ntz, nb_approved int",
    )
    got = {r.credit_id: r.neighbours_applied_7d for r in network.neighbours_applied(apps(spark), nb_apps).collect()}
    assert got == {1: 1, 2: 0}


def test_rolling_rate_uses_rows(spark):
    days = [dt.date(2026, 1, 1) + dt.timedelta(days=2 * i) for i in range(31)]
    daily = spark.createDataFrame([("qc", d, 1 if i == 0 else 0, 2) for i, d in enumerate(days)],
                                  "channel string, day date, approved long, reviewed long")
    got = {r.day: (r.rate, r.rate_e4) for r in network.rolling_approval_rate(daily).collect()}
    assert got[days[0]] == (0.5, 5000)
    assert got[days[29]] == (round(1 / 60, 4), 167)  # 30 rows still include the first
    assert got[days[30]] == (0.0, 0)  # the 31st row no longer does


def test_networks_share_rare_phones_and_hubs(spark):
    """Hubs pair no applications, yet every shared phone counts, also where all of them are hubs."""
    nets = {1: "hijkx", 2: "hijky", 3: "hijkz", 4: "abcdh", 5: "abcdi", 6: "abhij", 7: "abhij", 8: "bchik"}
    users = {n: n // 2 for n in nets}
    rows = [(n, "c", phone) for n, phones in nets.items() for phone in phones]
    neighbours = spark.createDataFrame(rows, "credit_id long, channel string, phone string")
    apps = spark.createDataFrame([(n, "c", u) for n, u in users.items()], "credit_id long, channel string, user_id long")
    want = {k: {(a, b, n) for a in nets for b in nets if a < b and users[a] != users[b]
                and (n := len(set(nets[a]) & set(nets[b]))) >= k} for k in (1, 3, 4)}
    for k in want:
        for common in (1, 3, 100):
            got = network.shared_neighbour_pairs(neighbours, apps, k, common).collect()
            assert len(got) == len(want[k]) and {(r.credit_id_a, r.credit_id_b, r.shared) for r in got} == want[k]


def test_few_loans_of_a_shared_phone_decide_the_worst_overdue(spark):
    day = T(2026, 1, 1)
    loans = [("0", i, day + dt.timedelta(i // 2), (i * 37) % 50) for i in range(200)] + [("1", 900, day, -2), (None, 901, day, 9)]
    df = spark.createDataFrame(loans, "mobile string, loan_id long, created_ts timestamp_ntz, overdue_days int")
    kept = [tuple(r) for r in network.rising_overdue(df).collect()]
    assert len(kept) < 10 and ("1", 900, day, -2) in kept
    for t in (day + dt.timedelta(n) for n in range(100)):
        assert max(o for m, _, c, o in kept if m == "0" and c <= t) == max(o for m, _, c, o in loans if m == "0" and c <= t)


def test_phones_of_many_applications_count_as_others(spark):
    """The strongest contacts are the same whether shared phones are expanded or summed by mix."""
    rng = random.Random(5)
    phones = [f"p{i:02}" for i in range(30)]
    app_rows = [(i, "qc", i, 1000 + i, t0) for i in range(60)]
    mobile = {i: phones[0] if i % 3 == 0 else phones[1] if i % 3 == 1 else phones[i % 30] for i in range(60)}
    c = calls(spark, [(1000 + i, rng.choice(phones), "out", t0) for i in range(60) for _ in range(6)], app_rows)
    events = spark.createDataFrame([(i, "qc", m, i % 4 > 0) for i, m in mobile.items()], "credit_id long, channel string, mobile string, ok boolean")
    events = events.selectExpr("credit_id", "channel", "mobile", "int(ok) approved")
    repayments = spark.createDataFrame([(p, i) for i, p in enumerate(phones)], "mobile string, overdue_days int")
    a = apps(spark, app_rows)
    for k in (1, 3):
        got = [
            sorted(map(tuple, network.second_degree_max_overdue(a, c, events, repayments, k, common=n).collect())) for n in (1, 15, 10**6)
        ]
        assert got[0] == got[1] == got[2] and len({value for *_, value in got[0]}) > 3


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_networks_are_gathered_once_for_their_aliases(spark):
    from creditmesh.operators import entities

    apps = spark.createDataFrame([(1, "qc", 7)], "credit_id long, channel string, user_id long")
    partners = spark.createDataFrame([(1, "qc", "13000000001"), (1, "qc", "2")], "credit_id long, channel string, phone string")
    book = spark.createDataFrame([(7, "qc", "13000000002")], "user_id long, channel string, phone string")
    aliases = spark.createDataFrame([("13000000001", ["13000000002", "3"]), ("2", ["4"])], "mobile string, aliases array<string>")
    found = entities.application_neighbours(apps, partners, book, aliases)
    assert sorted(r.phone for r in found.collect()) == ["13000000001", "13000000002", "2", "3"]
    assert _plan(found).count("Aggregate [") == 2


def test_overlap_joins_only_loans_that_raise_the_worst_overdue(spark):
    from creditmesh.operators import network

    keys = "credit_id long, channel string"
    apps = spark.sql("SELECT 1L AS credit_id, 'qc' AS channel, 7L AS user_id, TIMESTAMP_NTZ '2026-05-03 00:00:00' AS apply_ts")
    calls = spark.createDataFrame([(1, "qc", "unknown")], f"{keys}, phone string")
    book = spark.createDataFrame([(7, "qc", "unknown")], "user_id long, channel string, phone string")
    loans = spark.sql("""SELECT id AS loan_id, 'unknown' AS mobile, CAST(10 - id AS INT) AS overdue_days,
        TIMESTAMP_NTZ '2026-05-01 00:00:00' + make_dt_interval(0, CAST(id AS INT)) AS created_ts FROM range(9)""")
    found = network.overlap_max_overdue(apps, calls, book, loans)
    assert [r.overlap_max_overdue for r in found.collect()] == [10]
    assert network.rising_overdue(loans).count() == 1 and "Window [" in _plan(found)
