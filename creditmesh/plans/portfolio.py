"""Jobs for portfolio reporting and collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditmesh.functions import INCOMING, OUTGOING, digits_valid, normalize_phone, parse_call_time
from creditmesh.functions.codes import DEFAULT_AS_OF, REPAID
from creditmesh.operators import cleaning
from creditmesh.operators.graph import connected_components
from creditmesh.plans import sql_fragments as _q
from creditmesh.sources.tables import TableSet
from creditmesh.sources.warehouse import as_date, read_snapshot

ACCOUNT = ["user_id", "channel"]


def overdue_vintage_curve(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, over: int = 7) -> DataFrame:
    """Per channel and month of lending, the share of the amount that was late by each month's end.

    A loan is late from its first history row with more than ``over`` overdue days and
    stays late. Loans are counted by the age at which that happened, so only one small
    row per channel, month and age is accumulated.
    """
    t = TableSet(spark, root)
    end = F.lit(as_date(as_of))
    first_late = t.repay_history.where(F.col("overdue_days") > over).groupBy("loan_id").agg(F.min("dt").alias("late_dt"))
    vintage = F.trunc("loan_ts", "month")
    late_age = F.greatest(F.months_between(F.trunc("late_dt", "month"), "vintage").cast("int"), F.lit(0))
    loans = t.loans.select("loan_id", "channel", vintage.alias("vintage"), "amount").join(first_late, "loan_id", "left")
    by_age = loans.groupBy("channel", "vintage", F.when(F.col("late_dt").isNotNull(), late_age).alias("age")).agg(
        F.count("*").alias("n"), F.sum("amount").alias("lent")
    )
    last_age = F.months_between(F.trunc(F.date_add(end, 1), "month"), "vintage").cast("int") - 1
    cohorts = by_age.groupBy("channel", "vintage").agg(F.sum("n").alias("loans"), F.sum("lent").alias("amount"))
    ages = cohorts.where(last_age >= 0).withColumn("age", F.explode(F.sequence(F.lit(0), last_age)))
    so_far = Window.partitionBy("channel", "vintage").orderBy("age")
    curve = ages.join(by_age, ["channel", "vintage", "age"], "left").select(
        "channel", "vintage", "age", "loans", "amount",
        F.coalesce(F.sum("n").over(so_far), F.lit(0)).alias("late_loans"),
        F.coalesce(F.sum("lent").over(so_far), F.lit(0.0)).alias("late_amount"),
    )
    return curve.withColumn("late_share", F.try_divide("late_amount", "amount"))


def contact_directory(spark: SparkSession, root: str) -> DataFrame:
    """Every valid phone through which an account can be reached, and where it was seen.

    Stacks emergency contacts, address books, contact slots and answered or placed
    calls. Calls are counted per crawl and phone before they meet their account.
    """
    t = TableSet(spark, root)
    emergency = t.emergency_contacts.where("deleted = 0").select(
        *ACCOUNT, normalize_phone("mobile").alias("phone"), "relation"
    )
    calls = t.call_logs.where(F.col("direction").isin(OUTGOING, INCOMING))
    calls = calls.withColumn("phone", normalize_phone("other_mobile")).where(digits_valid("phone"))
    per_crawl = calls.drop("dt").distinct().groupBy("task_id", "channel", "phone").agg(
        F.count("*").alias("calls"), F.max(parse_call_time("call_time")).alias("last_call")
    )
    crawls = t.carrier_crawls.select("task_id", *ACCOUNT).distinct()
    seen = cleaning.union_sources({
        "emergency": emergency,
        "book": cleaning.vcard_phones(t.address_books),
        "slot": cleaning.slot_phones(t.contact_slots),
        "call": per_crawl.join(crawls, ["task_id", "channel"]).drop("task_id"),
    })
    return seen.where(digits_valid("phone")).groupBy(*ACCOUNT, "phone").agg(
        F.array_sort(F.collect_set("source")).alias("sources"),
        F.array_sort(F.collect_set("relation")).alias("relations"),
        F.coalesce(F.sum("calls"), F.lit(0)).alias("calls"),
        F.max("last_call").alias("last_call"),
    )


def shared_phone_exposure(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Accounts linked by shared phones, with the open loans and worst delay of their group.

    Phones are the vertices and an account with two phones is an edge, so a phone shared
    by many accounts makes no pairs.
    """
    t = TableSet(spark, root)
    phones = [F.when(digits_valid(p), p) for p in map(normalize_phone, ("mobile", "reserve_mobile"))]
    accounts = read_snapshot(t.borrowers, as_of).select(*ACCOUNT, phones[0].alias("src"), phones[1].alias("dst")).distinct()
    groups = connected_components(accounts.where("src != dst").select("src", "dst"))
    placed = accounts.withColumn("vertex", F.coalesce("src", "dst")).join(groups, "vertex", "left").withColumn(
        "group", F.coalesce("component", "vertex", F.concat_ws("/", F.lit("account"), *ACCOUNT))
    ).select(*ACCOUNT, "group")

    unpaid = t.repay_plan.where(F.col("status") != REPAID).groupBy("loan_id").agg(F.max("overdue_days").alias("worst"))
    exposure = t.loans.join(unpaid, "loan_id").groupBy(*ACCOUNT).agg(
        F.count("*").alias("n"), F.sum("amount").alias("amount"), F.max("worst").alias("worst")
    )
    totals = placed.join(exposure, ACCOUNT, "left").groupBy("group").agg(
        F.min(F.struct(*ACCOUNT)).alias("least"), F.count("*").alias("accounts"),
        F.count_distinct("channel").alias("channels"), F.coalesce(F.sum("n"), F.lit(0)).alias("open_loans"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("open_amount"), F.max("worst").alias("worst_overdue"),
    )
    return placed.join(totals, "group").select(
        *ACCOUNT, F.col("least.user_id").alias("group_user_id"), F.col("least.channel").alias("group_channel"),
        "accounts", "channels", "open_loans", "open_amount", "worst_overdue",
    )


# DuckDB SQL over the raw tables (as views) restating what each job returns; the tests compare each job with it.
OVERDUE_VINTAGE_CURVE_SQL = f"""WITH l AS (SELECT *, CAST(date_trunc('month', loan_ts) AS DATE) AS vintage FROM loans),
ages AS (SELECT DISTINCT channel, vintage, CAST(age AS INT) AS age, last_day(vintage + to_months(CAST(age AS INT))) AS e
  FROM l, range(0, 600) r(age) WHERE last_day(vintage + to_months(CAST(age AS INT))) <= {_q.AS_OF}),
late AS (SELECT loan_id, min(dt) AS dt FROM repay_history WHERE overdue_days > 7 GROUP BY loan_id)
SELECT a.channel, a.vintage, a.age, count(*) AS loans, sum(l.amount) AS amount,
  count(*) FILTER (late.dt <= a.e) AS late_loans, coalesce(sum(l.amount) FILTER (late.dt <= a.e), 0.0) AS late_amount,
  CASE WHEN sum(l.amount) <> 0 THEN coalesce(sum(l.amount) FILTER (late.dt <= a.e), 0.0) / sum(l.amount) END AS late_share
FROM ages a JOIN l USING (channel, vintage) LEFT JOIN late USING (loan_id) GROUP BY a.channel, a.vintage, a.age"""
CONTACT_DIRECTORY_SQL = f"""WITH c AS (
  SELECT DISTINCT task_id, channel, mobile, other_mobile, direction, call_time, duration FROM call_logs
  WHERE direction IN ('012001001', '012001002')),
seen AS (
  SELECT user_id, channel, mobile AS raw, 'emergency' AS source, relation, NULL AS call_time
  FROM emergency_contacts WHERE deleted = 0
  UNION ALL SELECT user_id, channel, unnest(string_split(e.phone, ',')), 'book', NULL, NULL
  FROM (SELECT user_id, channel, unnest(entries) AS e FROM address_books)
  UNION ALL SELECT user_id, channel, p, 'slot', NULL, NULL
  FROM contact_slots UNPIVOT (p FOR slot IN (phone1, phone2, phone3, phone4, phone5))
  UNION ALL SELECT k.user_id, k.channel, c.other_mobile, 'call', NULL, c.call_time
  FROM c JOIN (SELECT DISTINCT task_id, channel, user_id FROM carrier_crawls) k USING (task_id, channel))
SELECT user_id, channel, {_q.norm('raw')} AS phone, list_sort(list(DISTINCT source)) AS sources,
  coalesce(list_sort(list(DISTINCT relation) FILTER (relation IS NOT NULL)), []) AS relations,
  count(*) FILTER (source = 'call') AS calls, max({_q.parse_time('call_time')}) AS last_call
FROM seen WHERE {_q.digits(_q.norm('raw'))} GROUP BY ALL"""
SHARED_PHONE_EXPOSURE_SQL = f"""WITH RECURSIVE b AS (
  SELECT DISTINCT user_id, channel, {_q.norm('mobile')} AS m, {_q.norm('reserve_mobile')} AS r
  FROM borrowers WHERE dt = {_q.AS_OF}),
p AS (SELECT user_id, channel, m AS phone FROM b WHERE {_q.digits('m')}
  UNION SELECT user_id, channel, r FROM b WHERE {_q.digits('r')}),
pairs AS (SELECT DISTINCT x.user_id AS u, x.channel AS c, y.user_id AS v, y.channel AS d FROM p x JOIN p y USING (phone)),
reach AS (SELECT user_id AS u, channel AS c, user_id AS v, channel AS d FROM b
  UNION SELECT reach.u, reach.c, pairs.v, pairs.d FROM reach JOIN pairs ON reach.v = pairs.u AND reach.d = pairs.c),
unpaid AS (SELECT loan_id, max(overdue_days) AS worst FROM repay_plan WHERE status <> '002005002' GROUP BY loan_id),
x AS (SELECT user_id AS v, channel AS d, count(*) AS n, sum(amount) AS amount, max(worst) AS worst
  FROM loans JOIN unpaid USING (loan_id) GROUP BY ALL)
SELECT u, c, min((v, d))[1] AS group_user_id, min((v, d))[2] AS group_channel, count(*) AS accounts,
  count(DISTINCT d) AS channels, coalesce(sum(n), 0) AS open_loans, coalesce(sum(amount), 0.0) AS open_amount,
  max(worst) AS worst_overdue
FROM reach LEFT JOIN x USING (v, d) GROUP BY u, c"""
