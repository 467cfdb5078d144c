"""Shared pieces of the DuckDB SQL that the tests compare the jobs with.

That SQL restates each job's definition over the raw tables, registered
as views under their table names, in plain SQL; it shares no code with the jobs.
"""

AS_OF = "DATE '2026-07-01'"


def norm(x: str) -> str:
    """One leading +86 / 0086 / 86 / 00 removed when 11 characters starting with 1 remain."""
    return f"regexp_replace({x}, '(?s)^(?:\\+86|0086|86|00)(1.{{10}})$', '\\1')"


def parse_time(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?')"
        f" THEN try_cast({x} AS TIMESTAMP)"
        f" WHEN regexp_full_match({x}, '[0-9]+') AND try_cast({x} AS BIGINT) <= 253402300799999"
        f" THEN epoch_ms(try_cast({x} AS BIGINT)) END"
    )


def loose(x: str) -> str:
    return f"(length({x}) = 11 AND starts_with({x}, '1'))"


def carrier(x: str) -> str:
    return f"(length({x}) = 11 AND NOT ends_with({x}, '.') AND substr({x}, 1, 2) IN ('13', '14', '15', '17', '18'))"


def digits(x: str) -> str:
    return f"regexp_full_match({x}, '1[0-9]{{10}}')"


def ratio(a: str, b: str, places: int) -> str:
    """a / b rounded half-up exactly, for a >= 0 and b > 0."""
    k = 10**places
    return f"(CAST((({a}) * {2 * k} + ({b})) // (2 * ({b})) AS DOUBLE) / {k})"


SNAP = f"snap AS (SELECT user_id, channel, {norm('mobile')} AS mobile FROM borrowers WHERE dt = {AS_OF})"

APPS = (
    "apps AS (SELECT DISTINCT credit_id, channel, user_id, task_id, apply_ts, status FROM applications"
    " WHERE status IS DISTINCT FROM '001002001')"
)

CALLS = (
    f"calls AS (SELECT task_id, channel, {norm('other_mobile')} AS phone, direction, {parse_time('call_time')} AS call_ts"
    " FROM call_logs)"
)

BOOK = f"""book AS (
  SELECT DISTINCT user_id, channel, phone FROM (
    SELECT user_id, channel, {norm('unnest(string_split(e.phone, \',\'))')} AS phone
      FROM (SELECT user_id, channel, unnest(entries) AS e FROM address_books)
    UNION ALL
    SELECT user_id, channel, {norm('p')} AS phone
      FROM contact_slots UNPIVOT (p FOR slot IN (phone1, phone2, phone3, phone4, phone5))
  ) WHERE phone IS NOT NULL AND phone <> '')"""

ALIAS_PAIRS = f"""alias_pairs AS (
  SELECT DISTINCT mobile, alias FROM (
    SELECT {norm('mobile')} AS mobile, {norm('reserve_mobile')} AS alias FROM borrowers WHERE dt = {AS_OF})
  WHERE mobile IS NOT NULL AND alias IS NOT NULL AND alias <> '' AND alias <> mobile)"""

NEIGHBOURS = f"""direct AS (
  SELECT DISTINCT credit_id, channel, phone FROM (
    SELECT a.credit_id, a.channel, c.phone FROM apps a JOIN calls c ON a.task_id = c.task_id AND a.channel = c.channel
    UNION ALL
    SELECT a.credit_id, a.channel, b.phone FROM apps a JOIN book b ON a.user_id = b.user_id AND a.channel = b.channel
  ) WHERE phone IS NOT NULL AND phone <> ''),
neighbours AS (
  SELECT credit_id, channel, phone FROM direct
  UNION
  SELECT d.credit_id, d.channel, al.alias FROM direct d JOIN alias_pairs al ON d.phone = al.mobile
  WHERE {carrier('d.phone')})"""

EVENTS = """events AS (
  SELECT a.credit_id, a.channel, a.user_id, a.task_id, a.apply_ts,
         CASE WHEN a.status = '001002004' THEN 1 ELSE 0 END AS approved, s.mobile
  FROM apps a LEFT JOIN snap s ON a.user_id = s.user_id AND a.channel = s.channel)"""

REPAYMENTS = f"""plan AS (SELECT DISTINCT plan_id, loan_id, user_id, channel, due_day, overdue_days, status FROM repay_plan),
counted AS (SELECT * FROM plan WHERE due_day <= {AS_OF} OR status = '002005002'),
per_loan AS (
  SELECT loan_id, min(user_id) AS user_id, min(channel) AS channel, count(*) AS instalments, min(due_day) AS due_day
  FROM counted GROUP BY loan_id),
first_due AS (
  SELECT c.loan_id, max(c.overdue_days) AS overdue_days FROM counted c
  JOIN per_loan p ON c.loan_id = p.loan_id AND c.due_day = p.due_day GROUP BY c.loan_id),
repayments AS (
  SELECT p.loan_id, p.user_id, p.channel, s.mobile, l.loan_ts AS created_ts, p.instalments, p.due_day, f.overdue_days
  FROM per_loan p JOIN first_due f ON p.loan_id = f.loan_id
  LEFT JOIN loans l ON p.loan_id = l.loan_id
  LEFT JOIN snap s ON p.user_id = s.user_id AND p.channel = s.channel)"""

NB_REPAYMENTS = """nb_repayments AS (
  SELECT n.credit_id, n.channel, r.loan_id, min(n.phone) AS phone, r.user_id AS nb_user_id, r.channel AS nb_channel,
         r.created_ts, r.overdue_days
  FROM neighbours n JOIN repayments r ON n.phone = r.mobile
  GROUP BY n.credit_id, n.channel, r.loan_id, r.user_id, r.channel, r.created_ts, r.overdue_days)"""

NB_APPS = """nb_apps AS (
  SELECT n.credit_id, n.channel, e.credit_id AS nb_credit_id, e.channel AS nb_channel, min(n.phone) AS phone,
         e.user_id AS nb_user_id, e.apply_ts AS nb_apply_ts, e.approved AS nb_approved
  FROM neighbours n JOIN events e ON n.phone = e.mobile
  GROUP BY n.credit_id, n.channel, e.credit_id, e.channel, e.user_id, e.apply_ts, e.approved)"""

SEGMENTS = f"""segments AS (
  SELECT phone, max(first_loan_ts) AS first_loan_ts, max(max_overdue) AS max_overdue FROM (
    SELECT {norm('mobile')} AS phone, first_loan_ts, max_overdue FROM borrowers
    WHERE dt = {AS_OF} AND first_credit_ts IS NOT NULL)
  WHERE phone IS NOT NULL GROUP BY phone),
seg AS (
  SELECT phone, first_loan_ts, max_overdue,
    CASE WHEN first_loan_ts IS NULL THEN 'never_borrowed'
         WHEN max_overdue IS NULL OR max_overdue <= 7 THEN 'white'
         WHEN max_overdue <= 14 THEN 'grey' ELSE 'black' END AS segment
  FROM segments)"""

EDGES = f"""oriented AS (
  SELECT CASE WHEN direction = '012001001' THEN a ELSE b END AS src,
         CASE WHEN direction = '012001001' THEN b ELSE a END AS dst, a AS holder, duration
  FROM (SELECT {norm('mobile')} AS a, {norm('other_mobile')} AS b, direction, duration FROM call_logs)
  WHERE direction IN ('012001001', '012001002')),
edges AS (SELECT DISTINCT src, dst FROM oriented WHERE {loose('src')} AND {loose('dst')})"""


def with_(*parts: str) -> str:
    return "WITH " + ",\n".join(parts) + "\n"
