"""Jobs for the point-in-time network features of each application."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmesh.functions.codes import DEFAULT_AS_OF
from creditmesh.operators import entities, network
from creditmesh.operators.own_history import own_history
from creditmesh.plans import sql_fragments as _q
from creditmesh.plans.context import Inputs
from creditmesh.sources.stages import replace_table

APP_KEY = ["credit_id", "channel"]


def applied(inp: Inputs, days: int = 7) -> DataFrame:
    common = network.common_applicants(inp.apps, inp.common_neighbours, inp.events, days)
    return network.neighbours_applied(inp.apps, inp.few_apps, days, common)


def overdue_rate(inp: Inputs) -> DataFrame:
    common = network.common_borrowers(inp.apps, inp.common_neighbours, inp.repayments)
    return network.neighbour_overdue_rate(inp.apps, inp.few_repayments, common=common)


def relative_rate(inp: Inputs, rolling: DataFrame, days: int = 30) -> DataFrame:
    common = network.common_applicants(inp.apps, inp.common_neighbours, inp.events, days)
    return network.relative_approval_rate(inp.apps, inp.few_apps, rolling, days, common=common)


def outgoing_monthly_avg(spark: SparkSession, root: str, days: int = 180) -> DataFrame:
    """Average outgoing calls per month in the half year before each application."""
    inp = Inputs(spark, root)
    return network.outgoing_monthly_avg(inp.apps, inp.app_calls, days)


def stable_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Numbers dialled in at least three different 30-day periods before each application."""
    inp = Inputs(spark, root)
    return network.stable_contacts(inp.apps, inp.app_calls)


def distinct_book_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct address-book phones of each applicant, for applications with a call log."""
    inp = Inputs(spark, root)
    return network.distinct_book_contacts(inp.apps, inp.app_calls, inp.book)


def neighbours_applied_7d(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Distinct same-channel neighbour accounts that applied in the week before."""
    return applied(Inputs(spark, root, as_of).store("neighbours"), days)


def neighbours_funded_30d(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Distinct neighbour accounts, any channel, funded in the 30 days before."""
    inp = Inputs(spark, root, as_of)
    return network.neighbours_funded(inp.apps, inp.neighbours, inp.loans, days)


def neighbour_overdue_rate(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Share of neighbour borrowers more than seven days overdue, loans created by t."""
    return overdue_rate(Inputs(spark, root, as_of).store("neighbours"))


def neighbour_overdue_rate_as_of(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The overdue share among neighbours as known the day before applying, free of later outcomes."""
    inp = Inputs(spark, root, as_of).store("neighbours")
    return network.neighbour_overdue_rate_as_of(inp.apps, inp.neighbours, inp.loans, inp.tables.repay_history)


def neighbour_max_overdue(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Worst overdue among neighbour loans created by the application time."""
    inp = Inputs(spark, root, as_of)
    return network.neighbour_max_overdue(inp.apps, inp.nb_worst)


def overlap_max_overdue(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Worst overdue among numbers both called and in the address book."""
    inp = Inputs(spark, root, as_of)
    return network.overlap_max_overdue(inp.apps, inp.app_calls, inp.book, inp.repayments)


def rolling_approval_rate(spark: SparkSession, root: str, n: int = 30) -> DataFrame:
    """Per channel and day, the approval rate over that day and the 29 daily rows before."""
    inp = Inputs(spark, root)
    daily = network.daily_approvals(entities.active_applications(inp.tables.applications))
    return network.rolling_approval_rate(daily, n).drop("rate_e4")


def relative_approval_rate(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Neighbour approval rate in the month before, over the channel's rolling rate."""
    inp = Inputs(spark, root, as_of).store("neighbours")
    daily = network.daily_approvals(entities.active_applications(inp.tables.applications))
    return relative_rate(inp, network.rolling_approval_rate(daily))


def second_degree_max_overdue(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, k: int = 5) -> DataFrame:
    """Worst overdue among the five approved phones most tied to the applicant at two hops."""
    inp = Inputs(spark, root, as_of)
    return network.second_degree_max_overdue(inp.apps, inp.app_calls, inp.events, inp.repayments, k)


FEATURE_COLUMNS = [
    "outgoing_monthly_avg",
    "stable_contacts",
    "book_contacts",
    "neighbours_applied_7d",
    "neighbours_funded_30d",
    "overdue_rate",
    "max_overdue",
    "overlap_max_overdue",
    "relative_rate",
    "channel_rate_prev_day",
    "second_degree_max_overdue",
]


def network_features(inp: Inputs) -> DataFrame:
    """All eleven features as one row per application, by left joins on the app key.

    Every feature is already aggregated to one row per app and hash-partitioned on
    (credit_id, channel), so the joins line up on the same partitioning.
    """
    apps = inp.apps
    daily = network.daily_approvals(entities.active_applications(inp.tables.applications))
    rolling = network.rolling_approval_rate(daily)
    prev_day = apps.select(*APP_KEY, F.date_sub(F.to_date("apply_ts"), 1).alias("day")).join(
        rolling.select("channel", "day", F.col("rate").alias("channel_rate_prev_day")), ["channel", "day"], "left"
    ).select(*APP_KEY, "channel_rate_prev_day")
    parts = [
        network.outgoing_monthly_avg(apps, inp.app_calls),
        network.stable_contacts(apps, inp.app_calls),
        network.distinct_book_contacts(apps, inp.app_calls, inp.book),
        applied(inp),
        network.neighbours_funded(apps, inp.neighbours, inp.loans),
        overdue_rate(inp),
        network.neighbour_max_overdue(apps, inp.few_worst),
        network.overlap_max_overdue(apps, inp.app_calls, inp.book, inp.repayments),
        relative_rate(inp, rolling),
        prev_day,
        network.second_degree_max_overdue(
            apps, inp.app_calls, inp.events, inp.repayments, second_hop_calls=inp.second_hop_calls
        ).withColumnRenamed(
            "value", "second_degree_max_overdue"
        ),
    ]
    base = apps.select(*APP_KEY, "user_id", "apply_ts")
    wide = reduce(lambda acc, part: acc.join(part, APP_KEY, "left"), parts, base)
    return wide.select(*APP_KEY, "user_id", "apply_ts", *FEATURE_COLUMNS)


def application_network_features(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, out: str | None = None
) -> DataFrame:
    """Replace the feature table: one wide row per application with all eleven features.

    The shared inputs - applications, their events, loans and repayments, address
    books, aliases, the application calls and the neighbour network with its joins
    to loans and applications - are each written once as a stage and read back, so
    every raw table is scanned once, nothing is computed twice, and a lost executor
    recomputes from stored files rather than from the raw tables.
    """
    inp = Inputs(spark, root, as_of).stage()
    return replace_table(network_features(inp), "application_network_features", out)


def daily_application_features(
    spark: SparkSession, root: str, apply_day=None, as_of=DEFAULT_AS_OF, out: str | None = None
) -> DataFrame:
    """Network feature rows for the applications of one day, published as that day's version.

    Defaults to the latest application day. Of the call log, the run stores only the calls
    of the day's applicants and of the applicants they called. A rerun replaces the day,
    also by no rows, and leaves the other days alone; ``read_days`` returns all days.
    """
    inp = Inputs(spark, root, as_of)
    if apply_day is None:
        apply_day = inp.all_apps.agg(F.max(F.to_date("apply_ts"))).first()[0]
    day_inp = Inputs(spark, root, as_of, apply_day=apply_day).stage()
    rows = network_features(day_inp).withColumn("apply_day", F.to_date("apply_ts"))
    return replace_table(rows, "daily_application_features", out, day=day_inp.apply_day)


def applicant_own_history(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The applicant's own earlier applications and loans, as known when applying."""
    inp = Inputs(spark, root, as_of)
    return own_history(inp.events, inp.tables.loans, inp.tables.repay_history)


def black_neighbour_exposure(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per application, distinct neighbour phones in the black and grey risk segments."""
    from creditmesh.operators.graph import risk_segments

    inp = Inputs(spark, root, as_of)
    seg = risk_segments(inp.tables.borrowers, as_of).select(F.col("phone"), "segment")
    hits = inp.neighbours.join(seg.where(F.col("segment").isin("black", "grey")), "phone")
    counts = hits.groupBy(*APP_KEY).agg(
        F.count_if(F.col("segment") == "black").alias("black_neighbours"),
        F.count_if(F.col("segment") == "grey").alias("grey_neighbours"),
    )
    out = inp.apps.select(*APP_KEY).join(counts, APP_KEY, "left")
    return out.fillna(0, ["black_neighbours", "grey_neighbours"])


def channel_monthly_network_risk(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Monthly per-channel summary of the neighbour overdue features, to watch for drift."""
    inp = Inputs(spark, root, as_of).store("neighbours", "few_repayments")
    rate = overdue_rate(inp)
    worst = network.neighbour_max_overdue(inp.apps, inp.few_worst)
    rows = inp.apps.select(*APP_KEY, F.trunc("apply_ts", "month").alias("month")).join(rate, APP_KEY).join(worst, APP_KEY)
    return rows.groupBy("channel", "month").agg(
        F.count(F.lit(1)).alias("apps"),
        F.count("overdue_rate").alias("rated"),
        F.avg("overdue_rate").alias("avg_overdue_rate"),
        F.count_if(F.col("max_overdue") > 7).alias("exposed"),
    )


def approx_neighbour_reach(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, lg_k: int = 14) -> DataFrame:
    """Exact first-degree and sketched second-degree size of each applicant's network.

    One mergeable HLL sketch per application's neighbour set is unioned per phone
    holding those applications, then per app over its neighbour phones; no neighbour
    list of neighbours is ever materialized.
    """
    inp = Inputs(spark, root, as_of).store("neighbours")
    nb = inp.neighbours
    reach1 = nb.groupBy(*APP_KEY).agg(F.count(F.lit(1)).alias("reach1"))
    per_app_sketch = nb.groupBy(*APP_KEY).agg(F.hll_sketch_agg("phone", lg_k).alias("s"))
    holders = inp.events.where(F.col("mobile").isNotNull()).select(*APP_KEY, F.col("mobile").alias("holder"))
    per_phone = holders.join(per_app_sketch, APP_KEY).groupBy("holder").agg(F.hll_union_agg("s").alias("s"))
    reach2 = (
        nb.join(per_phone.withColumnRenamed("holder", "phone"), "phone")
        .groupBy(*APP_KEY)
        .agg(F.hll_sketch_estimate(F.hll_union_agg("s")).cast("double").alias("reach2"))
    )
    out = inp.apps.select(*APP_KEY).join(reach1, APP_KEY, "left").join(reach2, APP_KEY, "left")
    return out.select(
        *APP_KEY,
        F.coalesce("reach1", F.lit(0)).cast("bigint").alias("reach1"),
        F.coalesce("reach2", F.lit(0.0)).alias("reach2"),
    )


def shared_neighbour_pairs(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, k: int = 5) -> DataFrame:
    """Pairs of applications from different accounts whose networks share at least k phones."""
    inp = Inputs(spark, root, as_of).store("neighbours")
    return network.shared_neighbour_pairs(inp.neighbours, inp.apps, k)


def ring_components(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, k: int = 5) -> DataFrame:
    """Applicant rings: groups of applications linked by shared-neighbour pairs.

    Applications are joined into one ring when a chain of pairs, each sharing at
    least ``k`` phones, links them. Per ring: its applications and accounts, the
    labelled loans of those applications and how many of them went bad, so a ring
    can be judged as a whole rather than pair by pair. A ring is named by its least
    (credit_id, channel).
    """
    from creditmesh.operators.graph import connected_components

    inp = Inputs(spark, root, as_of).store("neighbours")
    pairs = network.shared_neighbour_pairs(inp.neighbours, inp.apps, k)
    edges = pairs.select(
        F.struct(F.col("credit_id_a").alias("credit_id"), F.col("channel_a").alias("channel")).alias("src"),
        F.struct(F.col("credit_id_b").alias("credit_id"), F.col("channel_b").alias("channel")).alias("dst"),
    )
    members = connected_components(edges).select(
        F.col("vertex.credit_id").alias("credit_id"), F.col("vertex.channel").alias("channel"),
        F.col("component.credit_id").alias("ring_credit_id"), F.col("component.channel").alias("ring_channel"),
    ).join(inp.apps.select(*APP_KEY, "user_id"), APP_KEY)
    labels = inp.tables.loan_labels.dropDuplicates(["loan_id"]).select("loan_id", "label")
    loans = inp.tables.loans.select("loan_id", "credit_id", "channel").join(labels, "loan_id")
    per_app = loans.groupBy(*APP_KEY).agg(F.count(F.lit(1)).alias("labelled"), F.sum("label").alias("bad"))
    rows = members.join(per_app, APP_KEY, "left")
    return rows.groupBy("ring_credit_id", "ring_channel").agg(
        F.count(F.lit(1)).alias("apps"),
        F.count_distinct("user_id", "channel").alias("accounts"),
        F.coalesce(F.sum("labelled"), F.lit(0)).cast("bigint").alias("labelled_loans"),
        F.coalesce(F.sum("bad"), F.lit(0)).cast("bigint").alias("bad_loans"),
    )


def hub_phone_report(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, top: int = 100) -> DataFrame:
    """The phones in the most applicants' networks, with position 1 to ``top``.

    The counts are a partial-aggregated group-by; the ranking is a distributed
    top-k (``orderBy().limit()``), so only ``top`` rows ever meet in one task.
    """
    from pyspark.sql import Window

    inp = Inputs(spark, root, as_of)
    nb = inp.neighbours.join(inp.apps.select(*APP_KEY, "user_id"), APP_KEY)
    per_phone = nb.groupBy("phone").agg(
        F.count(F.lit(1)).alias("apps"), F.count_distinct("user_id", "channel").alias("accounts")
    )
    best = per_phone.orderBy(F.desc("apps"), F.asc("phone")).limit(top)
    w = Window.orderBy(F.desc("apps"), F.asc("phone"))
    return best.select(F.row_number().over(w).alias("position"), "phone", "apps", "accounts")


# DuckDB SQL over the raw tables (as views) restating what each job returns; the tests compare each job with it.
_BASE = [_q.APPS, _q.CALLS, _q.BOOK, _q.ALIAS_PAIRS, _q.NEIGHBOURS, _q.SNAP]
_KEYS = "keys AS (SELECT DISTINCT credit_id, channel, user_id, task_id, apply_ts FROM apps)"
_OUT_IN_WINDOW = """out_calls AS (
  SELECT k.credit_id, k.channel, k.apply_ts, c.phone, c.call_ts FROM keys k
  JOIN calls c ON k.task_id = c.task_id AND k.channel = c.channel
  WHERE c.direction = '012001001' AND c.call_ts IS NOT NULL
    AND c.call_ts >= k.apply_ts - INTERVAL 180 DAY AND c.call_ts <= k.apply_ts)"""

OUTGOING_MONTHLY_AVG_SQL = _q.with_(_q.APPS, _q.CALLS, _KEYS, _OUT_IN_WINDOW) + f"""
SELECT k.credit_id, k.channel, {_q.ratio('coalesce(n, 0)', '6', 2)} AS outgoing_monthly_avg
FROM keys k LEFT JOIN (SELECT credit_id, channel, count(*) AS n FROM out_calls GROUP BY ALL) o USING (credit_id, channel)"""

STABLE_CONTACTS_SQL = _q.with_(_q.APPS, _q.CALLS, _KEYS, _OUT_IN_WINDOW) + """
, per_phone AS (
  SELECT credit_id, channel, phone,
         count(DISTINCT greatest(1, ceil(epoch_us(apply_ts - call_ts) / (30 * 86400 * 1000000.0)))) AS periods
  FROM out_calls WHERE phone IS NOT NULL GROUP BY ALL)
SELECT k.credit_id, k.channel, coalesce(s.n, 0) AS stable_contacts FROM keys k
LEFT JOIN (SELECT credit_id, channel, count(*) AS n FROM per_phone WHERE periods >= 3 GROUP BY ALL) s
USING (credit_id, channel)"""

DISTINCT_BOOK_CONTACTS_SQL = _q.with_(_q.APPS, _q.BOOK, _KEYS) + """
SELECT k.credit_id, k.channel,
  CASE WHEN EXISTS (SELECT 1 FROM call_logs c WHERE c.task_id = k.task_id AND c.channel = k.channel)
       THEN coalesce((SELECT count(*) FROM book b WHERE b.user_id = k.user_id AND b.channel = k.channel), 0) END
  AS book_contacts
FROM keys k"""

_NB_APPS_BASE = _BASE + [_q.EVENTS, _q.NB_APPS, _KEYS]
NEIGHBOURS_APPLIED_7D_SQL = _q.with_(*_NB_APPS_BASE) + """
SELECT k.credit_id, k.channel, count(DISTINCT n.nb_user_id) AS neighbours_applied_7d FROM keys k
LEFT JOIN nb_apps n ON n.credit_id = k.credit_id AND n.channel = k.channel AND n.nb_channel = k.channel
  AND n.nb_apply_ts >= k.apply_ts - INTERVAL 7 DAY AND n.nb_apply_ts <= k.apply_ts
GROUP BY k.credit_id, k.channel"""

NEIGHBOURS_FUNDED_30D_SQL = _q.with_(*_BASE, _KEYS) + """
, loan_phones AS (SELECT l.user_id, l.channel, l.loan_ts, s.mobile FROM loans l
  JOIN snap s ON l.user_id = s.user_id AND l.channel = s.channel WHERE s.mobile IS NOT NULL)
SELECT k.credit_id, k.channel,
  count(DISTINCT CASE WHEN lp.user_id IS NOT NULL THEN (lp.user_id, lp.channel) END) AS neighbours_funded_30d
FROM keys k LEFT JOIN neighbours n ON n.credit_id = k.credit_id AND n.channel = k.channel
LEFT JOIN loan_phones lp ON lp.mobile = n.phone AND lp.loan_ts >= k.apply_ts - INTERVAL 30 DAY
  AND lp.loan_ts <= k.apply_ts
GROUP BY k.credit_id, k.channel"""

_NB_REPAY_BASE = _BASE + [_q.REPAYMENTS, _q.NB_REPAYMENTS, _KEYS]
NEIGHBOUR_OVERDUE_RATE_SQL = _q.with_(*_NB_REPAY_BASE) + f"""
, per_account AS (
  SELECT r.credit_id, r.channel, r.nb_user_id, r.nb_channel, max(r.overdue_days) AS worst
  FROM nb_repayments r JOIN keys k ON r.credit_id = k.credit_id AND r.channel = k.channel
  WHERE r.created_ts IS NOT NULL AND r.created_ts <= k.apply_ts GROUP BY ALL),
per_app AS (SELECT credit_id, channel, count(*) AS n, count(*) FILTER (WHERE worst > 7) AS bad FROM per_account GROUP BY ALL)
SELECT k.credit_id, k.channel,
  CASE WHEN n >= 4 THEN {_q.ratio('bad', 'n', 2)} WHEN n >= 1 THEN 0.0 END AS overdue_rate
FROM keys k LEFT JOIN per_app p USING (credit_id, channel)"""

NEIGHBOUR_OVERDUE_RATE_AS_OF_SQL = _q.with_(_q.SNAP, _q.APPS, _q.CALLS, _q.BOOK, _q.ALIAS_PAIRS, _q.NEIGHBOURS) + f"""
, a AS (SELECT credit_id, channel, min(apply_ts) AS t FROM apps GROUP BY ALL),
pairs AS (
  SELECT DISTINCT a.credit_id, a.channel, CAST(a.t AS DATE) - 1 AS d, l.loan_id, l.user_id, l.channel AS lender
  FROM a JOIN neighbours n ON n.credit_id = a.credit_id AND n.channel = a.channel JOIN snap s ON s.mobile = n.phone
  JOIN loans l ON l.user_id = s.user_id AND l.channel = s.channel AND l.loan_ts <= a.t),
states AS (
  SELECT p.credit_id, p.channel, p.user_id, p.lender, p.d, p.loan_id, h.due_day, h.status, h.overdue_days
  FROM pairs p JOIN repay_history h ON h.loan_id = p.loan_id AND h.dt <= p.d
  QUALIFY row_number() OVER (PARTITION BY p.credit_id, p.channel, h.plan_id ORDER BY h.dt DESC) = 1),
first_due AS (
  SELECT * FROM states WHERE due_day <= d OR status = '002005002'
  QUALIFY rank() OVER (PARTITION BY credit_id, channel, loan_id ORDER BY due_day) = 1),
accounts AS (SELECT credit_id, channel, user_id, lender, max(overdue_days) AS worst FROM first_due GROUP BY ALL),
shares AS (SELECT credit_id, channel, count(*) AS n, count(*) FILTER (worst > 7) AS bad FROM accounts GROUP BY ALL)
SELECT a.credit_id, a.channel, CASE WHEN n >= 4 THEN {_q.ratio('bad', 'n', 2)} WHEN n >= 1 THEN 0.0 END AS overdue_rate_as_of
FROM a LEFT JOIN shares USING (credit_id, channel)"""

APPLICANT_OWN_HISTORY_SQL = _q.with_(_q.SNAP, _q.APPS) + f"""
, ev AS (SELECT DISTINCT a.credit_id, a.channel, a.user_id, a.apply_ts, s.mobile
  FROM apps a LEFT JOIN snap s ON s.user_id = a.user_id AND s.channel = a.channel),
mine AS (
  SELECT credit_id, channel, apply_ts AS t, user_id AS u, channel AS c FROM ev
  UNION
  SELECT e.credit_id, e.channel, e.apply_ts, o.user_id, o.channel FROM ev e JOIN ev o ON o.mobile = e.mobile
  WHERE {_q.digits('e.mobile')}),
past AS (
  SELECT m.credit_id, m.channel, count(*) AS n, max(o.apply_ts) AS last
  FROM mine m JOIN ev o ON o.user_id = m.u AND o.channel = m.c AND o.apply_ts < m.t GROUP BY ALL),
borrowed AS (
  SELECT m.credit_id, m.channel, CAST(m.t AS DATE) - 1 AS d, l.loan_id, l.amount
  FROM mine m JOIN loans l ON l.user_id = m.u AND l.channel = m.c AND CAST(l.loan_ts AS DATE) < CAST(m.t AS DATE)),
plans AS (
  SELECT b.credit_id, b.channel, b.loan_id, h.plan_id, arg_max(h.status, h.dt) AS status, max(h.overdue_days) AS worst
  FROM borrowed b JOIN repay_history h ON h.loan_id = b.loan_id AND h.dt <= b.d GROUP BY ALL),
states AS (
  SELECT credit_id, channel, loan_id, bool_or(status <> '002005002') AS is_open, max(worst) AS worst FROM plans GROUP BY ALL),
debts AS (
  SELECT credit_id, channel, count(*) AS loans, count(*) FILTER (is_open) AS open_loans,
         sum(amount) FILTER (is_open) AS open_amount, max(worst) AS worst
  FROM borrowed LEFT JOIN states USING (credit_id, channel, loan_id) GROUP BY ALL)
SELECT e.credit_id, e.channel, coalesce(p.n, 0), date_diff('day', CAST(p.last AS DATE), CAST(e.apply_ts AS DATE)),
  coalesce(d.loans, 0), coalesce(d.open_loans, 0), coalesce(d.open_amount, 0), d.worst
FROM ev e LEFT JOIN past p USING (credit_id, channel) LEFT JOIN debts d USING (credit_id, channel)"""

NEIGHBOUR_MAX_OVERDUE_SQL = _q.with_(*_NB_REPAY_BASE) + """
SELECT k.credit_id, k.channel, max(CASE WHEN r.loan_id IS NOT NULL THEN greatest(r.overdue_days, 0) END) AS max_overdue
FROM keys k
LEFT JOIN nb_repayments r ON r.credit_id = k.credit_id AND r.channel = k.channel
  AND r.created_ts <= k.apply_ts AND r.overdue_days IS NOT NULL
GROUP BY k.credit_id, k.channel"""

OVERLAP_MAX_OVERDUE_SQL = _q.with_(_q.APPS, _q.CALLS, _q.BOOK, _q.SNAP, _q.REPAYMENTS, _KEYS) + """
, overlap AS (
  SELECT DISTINCT k.credit_id, k.channel, c.phone FROM keys k
  JOIN calls c ON c.task_id = k.task_id AND c.channel = k.channel
  JOIN book b ON b.user_id = k.user_id AND b.channel = k.channel AND b.phone = c.phone),
worst AS (
  SELECT o.credit_id, o.channel, max(greatest(r.overdue_days, 0)) AS m FROM overlap o
  JOIN repayments r ON r.mobile = o.phone JOIN keys k ON k.credit_id = o.credit_id AND k.channel = o.channel
  WHERE r.overdue_days IS NOT NULL AND r.created_ts <= k.apply_ts GROUP BY ALL)
SELECT k.credit_id, k.channel, CASE WHEN w.m > 0 THEN w.m END AS overlap_max_overdue
FROM keys k LEFT JOIN worst w USING (credit_id, channel)"""

_ROLLING = f"""daily AS (
  SELECT channel, CAST(apply_ts AS DATE) AS day, count(*) FILTER (WHERE status = '001002004') AS approved,
         count(*) AS reviewed FROM apps GROUP BY ALL),
rolled AS (
  SELECT *, sum(approved) OVER w AS a, sum(reviewed) OVER w AS r FROM daily
  WINDOW w AS (PARTITION BY channel ORDER BY day ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)),
rolling AS (SELECT channel, day, approved, reviewed, CASE WHEN r > 0 THEN {_q.ratio('a', 'r', 4)} END AS rate,
  CASE WHEN r > 0 THEN (a * 20000 + r) // (2 * r) END AS rate_e4 FROM rolled)"""

ROLLING_APPROVAL_RATE_SQL = _q.with_(_q.APPS, _ROLLING) + "SELECT channel, day, approved, reviewed, rate FROM rolling"

RELATIVE_APPROVAL_RATE_SQL = _q.with_(*_NB_APPS_BASE, _ROLLING) + f"""
, per_app AS (
  SELECT n.credit_id, n.channel, count(DISTINCT n.nb_user_id) AS u,
         count(DISTINCT n.nb_user_id) FILTER (WHERE n.nb_approved = 1) AS a
  FROM nb_apps n JOIN keys k ON n.credit_id = k.credit_id AND n.channel = k.channel
  WHERE n.nb_channel = k.channel AND n.nb_apply_ts >= k.apply_ts - INTERVAL 30 DAY AND n.nb_apply_ts <= k.apply_ts
  GROUP BY ALL),
joined AS (
  SELECT p.*, b.rate_e4 FROM per_app p JOIN keys k ON p.credit_id = k.credit_id AND p.channel = k.channel
  LEFT JOIN rolling b ON b.channel = k.channel AND b.day = CAST(k.apply_ts AS DATE) - INTERVAL 1 DAY)
SELECT k.credit_id, k.channel,
  CASE WHEN u < 4 THEN 1.0 WHEN rate_e4 > 0 THEN {_q.ratio('((a * 20000 + u) // (2 * u))', 'rate_e4', 2)} END
  AS relative_rate
FROM keys k LEFT JOIN joined j USING (credit_id, channel)"""

SECOND_DEGREE_MAX_OVERDUE_SQL = _q.with_(_q.APPS, _q.CALLS, _q.SNAP, _q.EVENTS, _q.REPAYMENTS, _KEYS) + """
, w1 AS (SELECT k.credit_id, k.channel, c.phone AS b, count(*) AS w1 FROM keys k
  JOIN calls c ON c.task_id = k.task_id AND c.channel = k.channel WHERE c.phone IS NOT NULL GROUP BY ALL),
w2 AS (SELECT e.mobile AS b, c.phone AS c, count(*) AS w2 FROM events e
  JOIN calls c ON c.task_id = e.task_id AND c.channel = e.channel
  WHERE e.mobile IS NOT NULL AND c.phone IS NOT NULL GROUP BY ALL),
approved AS (SELECT DISTINCT mobile FROM events WHERE approved = 1 AND mobile IS NOT NULL),
scores AS (SELECT w1.credit_id, w1.channel, w2.c, sum(w1.w1 * w2.w2) AS score FROM w1 JOIN w2 ON w1.b = w2.b
  WHERE w2.c IN (SELECT mobile FROM approved) GROUP BY ALL),
cands AS (SELECT s.* FROM scores s LEFT JOIN events e ON e.credit_id = s.credit_id AND e.channel = s.channel
  WHERE s.score > 0 AND (e.mobile IS NULL OR s.c <> e.mobile)),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY credit_id, channel ORDER BY score DESC, c) AS rn
  FROM cands) WHERE rn <= 5),
per_app AS (SELECT t.credit_id, t.channel, coalesce(max(r.overdue_days), 0) AS value FROM top t
  LEFT JOIN repayments r ON r.mobile = t.c AND r.overdue_days IS NOT NULL GROUP BY ALL)
SELECT k.credit_id, k.channel, p.value FROM keys k LEFT JOIN per_app p USING (credit_id, channel)"""

BLACK_NEIGHBOUR_EXPOSURE_SQL = _q.with_(*_BASE, _KEYS, _q.SEGMENTS) + """
SELECT k.credit_id, k.channel, count(*) FILTER (WHERE s.segment = 'black') AS black_neighbours,
  count(*) FILTER (WHERE s.segment = 'grey') AS grey_neighbours
FROM keys k LEFT JOIN neighbours n ON n.credit_id = k.credit_id AND n.channel = k.channel
LEFT JOIN seg s ON s.phone = n.phone GROUP BY k.credit_id, k.channel"""

HUB_PHONE_REPORT_SQL = _q.with_(*_BASE, _KEYS) + """
, per_phone AS (SELECT n.phone, count(*) AS apps, count(DISTINCT (k.user_id, k.channel)) AS accounts
  FROM neighbours n JOIN keys k ON k.credit_id = n.credit_id AND k.channel = n.channel GROUP BY n.phone)
SELECT CAST(row_number() OVER (ORDER BY apps DESC, phone) AS INTEGER) AS position, phone, apps, accounts
FROM per_phone ORDER BY apps DESC, phone LIMIT 100"""

CHANNEL_MONTHLY_NETWORK_RISK_SQL = NEIGHBOUR_OVERDUE_RATE_SQL.replace(
    "SELECT k.credit_id, k.channel,\n  CASE WHEN n >= 4", "SELECT k.credit_id, k.channel, k.apply_ts,\n  CASE WHEN n >= 4", 1
).replace("WITH ", "WITH rate_rows AS (WITH ", 1) + """)
, worst AS (""" + NEIGHBOUR_MAX_OVERDUE_SQL + """)
SELECT r.channel, CAST(date_trunc('month', r.apply_ts) AS DATE) AS month, count(*) AS apps,
  count(r.overdue_rate) AS rated, avg(r.overdue_rate) AS avg_overdue_rate,
  count(*) FILTER (WHERE w.max_overdue > 7) AS exposed
FROM rate_rows r JOIN worst w ON w.credit_id = r.credit_id AND w.channel = r.channel
GROUP BY r.channel, month"""

SHARED_NEIGHBOUR_PAIRS_SQL = _q.with_(*_BASE, _KEYS) + """
, tagged AS (SELECT n.credit_id, n.channel, n.phone, k.user_id FROM neighbours n
  JOIN keys k ON k.credit_id = n.credit_id AND k.channel = n.channel)
SELECT a.credit_id AS credit_id_a, a.channel AS channel_a, b.credit_id AS credit_id_b, b.channel AS channel_b,
  count(*) AS shared
FROM tagged a JOIN tagged b ON a.phone = b.phone
  AND (a.credit_id < b.credit_id OR (a.credit_id = b.credit_id AND a.channel < b.channel))
  AND (a.user_id <> b.user_id OR a.channel <> b.channel)
GROUP BY ALL HAVING count(*) >= 5"""
