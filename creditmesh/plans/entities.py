"""Jobs that publish the cleaned entity tables: calls, books, applicants, loans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmesh.functions.codes import DEFAULT_AS_OF
from creditmesh.operators import cleaning, entities
from creditmesh.plans import sql_fragments as _q
from creditmesh.plans.context import Inputs
from creditmesh.sources.stages import replace_table
from creditmesh.sources.tables import TableSet
from creditmesh.sources.warehouse import as_date, read_history, read_snapshot


def call_log_history(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Clean every call-log increment up to ``as_of`` and replace the cleaned call table.

    Rerunning a day rewrites the table, so the result does not depend on earlier runs.
    """
    calls = read_history(TableSet(spark, root).call_logs, as_of)
    return replace_table(cleaning.clean_calls(calls), "call_log_history", out)


def phone_normalization(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw call-partner phone with its normalized form."""
    return cleaning.phone_normalization(TableSet(spark, root).call_logs)


def mobile_validity(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct normalized call-partner phone under the carrier, loose and digits rules."""
    return cleaning.mobile_validity(TableSet(spark, root).call_logs)


def call_time_normalization(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw call time parsed, as epoch milliseconds and as canonical text."""
    return cleaning.call_time_normalization(TableSet(spark, root).call_logs)


def address_book_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Replace the table of each account's distinct address-book phones."""
    return replace_table(Inputs(spark, root).book, "address_book", out)


def consolidate_contact_slots(spark: SparkSession, root: str) -> DataFrame:
    """Each account's contact slots, every slot at its latest present value."""
    return cleaning.consolidate_contact_slots(TableSet(spark, root).contact_slots)


def alias_phones(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """For each registered phone, the bank-card phones of its accounts that differ from it."""
    return Inputs(spark, root, as_of).aliases


def borrower_snapshot(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One day's borrower snapshot, values unchanged."""
    snap = read_snapshot(TableSet(spark, root).borrowers, as_of)
    return snap.drop("dt")


def borrower_phone_changes(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Accounts whose registered phone changed between the two latest snapshots."""
    day = as_date(as_of)
    b = TableSet(spark, root).borrowers
    prev = entities.snapshot_mobiles(b, day.fromordinal(day.toordinal() - 1)).withColumnRenamed("mobile", "old_mobile")
    cur = entities.snapshot_mobiles(b, day).withColumnRenamed("mobile", "new_mobile")
    both = prev.join(cur, ["user_id", "channel"])
    return both.where(~F.col("old_mobile").eqNullSafe(F.col("new_mobile"))).select(
        "user_id", "channel", "old_mobile", "new_mobile"
    )


def latest_applicants(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The applicant behind each phone: latest application per account, then per phone."""
    t = TableSet(spark, root)
    return entities.latest_applicants(t.applications, t.borrowers, as_of)


def application_events(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Replace the table of non-excluded applications with phone and approval flag."""
    return replace_table(Inputs(spark, root, as_of).events, "application_events", out)


def loan_events(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Replace the table of disbursed loans with the borrower's phone."""
    return replace_table(Inputs(spark, root, as_of).loans, "loan_events", out)


def repayment_events(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Replace the table of per-loan repayment outcomes."""
    return replace_table(Inputs(spark, root, as_of).repayments, "repayment_events", out)


def contact_profiles(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Replace the nested profile table: per applicant phone, calls, book and aliases."""
    inp = Inputs(spark, root, as_of)
    applicants = entities.latest_applicants(inp.tables.applications, inp.tables.borrowers, as_of)
    profiles = entities.contact_profiles(applicants, inp.tables.call_logs, inp.book, inp.aliases)
    return replace_table(profiles, "contact_profiles", out)


def application_neighbours(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each application's first-degree phone network."""
    return Inputs(spark, root, as_of).neighbours


def neighbour_repayments(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each application's neighbours joined to the loans held by those phones."""
    return Inputs(spark, root, as_of).nb_repayments


def neighbour_applications(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each application's neighbours joined to the neighbours' own applications."""
    return Inputs(spark, root, as_of).nb_apps


# DuckDB SQL over the raw tables (as views) restating what each job returns; the tests compare each job with it.

PHONE_NORMALIZATION_SQL = (
    f"SELECT DISTINCT other_mobile AS raw, {_q.norm('other_mobile')} AS normalized FROM call_logs"
    " WHERE other_mobile IS NOT NULL"
)
MOBILE_VALIDITY_SQL = (
    f"SELECT phone, {_q.carrier('phone')} AS carrier, {_q.loose('phone')} AS loose, {_q.digits('phone')} AS digits"
    f" FROM (SELECT DISTINCT {_q.norm('other_mobile')} AS phone FROM call_logs) WHERE phone IS NOT NULL"
)
CALL_LOG_HISTORY_SQL = f"""SELECT task_id, channel, mobile, other_mobile, {_q.norm('other_mobile')} AS other_mobile_norm,
  CASE direction WHEN '012001001' THEN 'out' WHEN '012001002' THEN 'in' END AS direction_kind,
  {_q.parse_time('call_time')} AS call_ts,
  CASE WHEN regexp_full_match(duration, '[0-9]+') THEN try_cast(duration AS INTEGER) END AS duration_s, dt
FROM call_logs WHERE dt <= {_q.AS_OF}"""
ADDRESS_BOOK_TABLE_SQL = _q.with_(_q.BOOK) + "SELECT user_id, channel, phone FROM book"
ALIAS_PHONES_SQL = _q.with_(_q.ALIAS_PAIRS) + (
    "SELECT mobile, list_sort(list(alias)) AS aliases FROM alias_pairs GROUP BY mobile"
)
BORROWER_SNAPSHOT_SQL = (
    "SELECT user_id, channel, mobile, reserve_mobile, phone_registered_ts, first_credit_ts, first_loan_ts,"
    f" max_overdue FROM borrowers WHERE dt = {_q.AS_OF}"
)
BORROWER_PHONE_CHANGES_SQL = f"""SELECT o.user_id, o.channel, o.mobile AS old_mobile, n.mobile AS new_mobile
FROM (SELECT user_id, channel, {_q.norm('mobile')} AS mobile FROM borrowers WHERE dt = {_q.AS_OF} - INTERVAL 1 DAY) o
JOIN (SELECT user_id, channel, {_q.norm('mobile')} AS mobile FROM borrowers WHERE dt = {_q.AS_OF}) n
  ON o.user_id = n.user_id AND o.channel = n.channel
WHERE o.mobile IS DISTINCT FROM n.mobile"""
LATEST_APPLICANTS_SQL = _q.with_(_q.APPS, _q.SNAP, """per_account AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id, channel ORDER BY apply_ts DESC, credit_id DESC) rn
  FROM apps) WHERE rn = 1),
with_phone AS (
  SELECT s.mobile, p.user_id, p.channel, p.credit_id, p.task_id, p.apply_ts FROM per_account p
  JOIN snap s ON p.user_id = s.user_id AND p.channel = s.channel WHERE s.mobile IS NOT NULL)""") + """
SELECT mobile, user_id, channel, credit_id, task_id, apply_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY mobile ORDER BY apply_ts DESC, channel ASC, credit_id DESC) rn
  FROM with_phone) WHERE rn = 1"""
APPLICATION_EVENTS_SQL = _q.with_(_q.APPS, _q.SNAP, _q.EVENTS) + (
    "SELECT credit_id, channel, user_id, task_id, apply_ts, approved, mobile FROM events"
)
LOAN_EVENTS_SQL = _q.with_(_q.SNAP) + (
    "SELECT l.loan_id, l.user_id, l.channel, l.loan_ts, s.mobile FROM loans l"
    " LEFT JOIN snap s ON l.user_id = s.user_id AND l.channel = s.channel"
)
REPAYMENT_EVENTS_SQL = _q.with_(_q.SNAP, _q.REPAYMENTS) + "SELECT * FROM repayments"
APPLICATION_NEIGHBOURS_SQL = _q.with_(_q.APPS, _q.CALLS, _q.BOOK, _q.ALIAS_PAIRS, _q.NEIGHBOURS) + (
    "SELECT credit_id, channel, phone FROM neighbours"
)
NEIGHBOUR_REPAYMENTS_SQL = _q.with_(
    _q.APPS, _q.CALLS, _q.BOOK, _q.ALIAS_PAIRS, _q.NEIGHBOURS, _q.SNAP, _q.REPAYMENTS, _q.NB_REPAYMENTS
) + "SELECT * FROM nb_repayments"
NEIGHBOUR_APPLICATIONS_SQL = _q.with_(
    _q.APPS, _q.CALLS, _q.BOOK, _q.ALIAS_PAIRS, _q.NEIGHBOURS, _q.SNAP, _q.EVENTS, _q.NB_APPS
) + "SELECT * FROM nb_apps"
CONSOLIDATE_CONTACT_SLOTS_SQL = "SELECT user_id, channel, " + ", ".join(
    f"max_by(phone{i}, (CASE WHEN phone{i} IS NOT NULL AND trim(phone{i}) <> '' AND phone{i} <> 'NULL'"
    f" THEN updated_ts END, phone{i})) FILTER (WHERE phone{i} IS NOT NULL AND trim(phone{i}) <> ''"
    f" AND phone{i} <> 'NULL') AS phone{i}"
    for i in range(1, 6)
) + ", max(updated_ts) AS updated_ts FROM contact_slots GROUP BY user_id, channel"

CALL_TIME_NORMALIZATION_SQL = """SELECT raw, call_ts, epoch_ms(call_ts) AS epoch_ms,
  strftime(call_ts, '%Y-%m-%d %H:%M:%S') AS text
FROM (SELECT raw, {ts} AS call_ts FROM (SELECT DISTINCT call_time AS raw FROM call_logs WHERE call_time IS NOT NULL))
""".replace("{ts}", _q.parse_time("raw"))

CONTACT_PROFILES_SQL = _q.with_(_q.APPS, _q.SNAP, _q.BOOK, _q.ALIAS_PAIRS, """per_account AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id, channel ORDER BY apply_ts DESC, credit_id DESC) rn
  FROM apps) WHERE rn = 1),
with_phone AS (
  SELECT s.mobile, p.user_id, p.channel, p.credit_id, p.task_id, p.apply_ts FROM per_account p
  JOIN snap s ON p.user_id = s.user_id AND p.channel = s.channel WHERE s.mobile IS NOT NULL),
applicants AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY mobile ORDER BY apply_ts DESC, channel ASC, credit_id DESC) rn
  FROM with_phone) WHERE rn = 1)""", f"""rows AS (
  SELECT a.mobile, {_q.norm('c.other_mobile')} AS phone, c.direction, {_q.parse_time('c.call_time')} AS call_ts
  FROM applicants a JOIN call_logs c ON c.task_id = a.task_id AND c.channel = a.channel)""", f"""call_lists AS (
  SELECT mobile, list({{'other_mobile': phone, 'direction': direction, 'call_ts': call_ts}}) AS calls
  FROM rows WHERE call_ts IS NOT NULL GROUP BY mobile),
call_alias AS (
  SELECT r.mobile, list(DISTINCT al.alias) AS call_aliases FROM (SELECT DISTINCT mobile, phone FROM rows
  WHERE {_q.carrier('phone')}) r JOIN alias_pairs al ON al.mobile = r.phone GROUP BY r.mobile),
contacts AS (SELECT a.mobile, b.phone FROM applicants a JOIN book b ON b.user_id = a.user_id AND b.channel = a.channel),
contact_lists AS (SELECT mobile, list(phone) AS contacts FROM contacts GROUP BY mobile),
contact_alias AS (
  SELECT c.mobile, list(DISTINCT al.alias) AS contact_aliases FROM contacts c JOIN alias_pairs al ON al.mobile = c.phone
  WHERE {_q.carrier('c.phone')} GROUP BY c.mobile)""") + """
SELECT a.mobile, a.user_id, a.channel, a.credit_id, a.apply_ts, coalesce(cl.calls, []) AS calls,
  coalesce(ct.contacts, []) AS contacts, coalesce(ca.call_aliases, []) AS call_aliases,
  coalesce(xa.contact_aliases, []) AS contact_aliases
FROM applicants a LEFT JOIN call_lists cl ON cl.mobile = a.mobile LEFT JOIN contact_lists ct ON ct.mobile = a.mobile
LEFT JOIN call_alias ca ON ca.mobile = a.mobile LEFT JOIN contact_alias xa ON xa.mobile = a.mobile"""
