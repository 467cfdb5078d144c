"""Feature tables from analysts' SQL: each query's result is stored, then all are merged and labelled.

Queries see every raw table under its name and the function ``normalize_phone``. A stored
result belongs to a query's name and a day; running one query again replaces only its own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from creditmesh.functions.codes import DEFAULT_AS_OF
from creditmesh.functions.phones import PREFIX_PATTERN
from creditmesh.operators import training
from creditmesh.plans import sql_fragments as _q
from creditmesh.sources.stages import read_table, replace_table
from creditmesh.sources.tables import TABLES, TableSet
from creditmesh.sources.warehouse import as_date


@dataclass(frozen=True)
class FeatureQuery:
    """SQL over the raw tables whose result has one row for each value of ``keys``."""

    sql: str
    keys: tuple[str, ...]


LOAN, PHONE = ("loan_id", "channel"), ("mobile", "channel")
DEFAULT_QUERIES = {
    "loan_terms": FeatureQuery("""
        SELECT l.loan_id, l.channel, l.amount, l.product, b.mobile FROM loans l LEFT JOIN (
          SELECT user_id, channel, max(normalize_phone(mobile)) AS mobile FROM borrowers WHERE dt = :run_date
          GROUP BY user_id, channel) b
        ON l.user_id = b.user_id AND l.channel = b.channel""", LOAN),
    "loan_crawls": FeatureQuery("""
        SELECT l.loan_id, l.channel, count(DISTINCT c.task_id) AS crawls FROM loans l LEFT JOIN carrier_crawls c
        ON l.user_id = c.user_id AND l.channel = c.channel AND c.created_ts <= l.loan_ts GROUP BY l.loan_id, l.channel""", LOAN),
    "loan_bureau_replies": FeatureQuery("""
        SELECT l.loan_id, l.channel, count(r.report_id) AS bureau_replies FROM loans l LEFT JOIN risk_reports r
        ON l.user_id = r.user_id AND l.channel = r.channel AND r.vendor = 'bureau' AND r.received_ts <= l.loan_ts
        GROUP BY l.loan_id, l.channel""", LOAN),
    "phone_calls": FeatureQuery("""
        SELECT normalize_phone(mobile) AS mobile, channel, count(*) AS calls FROM call_logs GROUP BY ALL""", PHONE),
    "phone_lender_score": FeatureQuery("""
        SELECT normalize_phone(r.mobile) AS mobile, r.channel, max(c.score) AS lender_score
        FROM carrier_reports r JOIN (SELECT report_id, explode(checks) AS c FROM carrier_checks) s ON r.report_id = s.report_id
        WHERE c.name = 'lender_calls' GROUP BY ALL""", PHONE),
    "phone_named_by": FeatureQuery("""
        SELECT normalize_phone(mobile) AS mobile, channel, count(DISTINCT user_id) AS named_by
        FROM emergency_contacts GROUP BY ALL""", PHONE),
}


def run_query(spark: SparkSession, root: str, sql: str, **args) -> DataFrame:
    """Run SQL over the raw tables of a folder; ``:name`` in it stands for the argument of that name."""
    tables = TableSet(spark, root)
    for name in TABLES:
        if name in sql:
            tables.table(name).createOrReplaceTempView(name)
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION normalize_phone(phone STRING) RETURNS STRING "
        f"RETURN regexp_replace(phone, r'{PREFIX_PATTERN}', '$1')"
    )
    return spark.sql(sql, args={k: v for k, v in args.items() if f":{k}" in sql})


def store_features(
    spark: SparkSession, root: str, name: str, query: FeatureQuery, as_of=DEFAULT_AS_OF, out: str | None = None
) -> DataFrame:
    """Run one query and replace its stored result for the day."""
    day = as_date(as_of)
    result = run_query(spark, root, query.sql, run_date=day)
    return replace_table(result, f"sql_features/{name}/{day.isoformat()}", out, day=day)


def merge_stored(spark: SparkSession, queries: dict[str, FeatureQuery], as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Full joins of the day's stored results, those per loan first. No query runs again.

    Results that share a column besides their keys are an error.
    """
    day = as_date(as_of).isoformat()
    ordered = sorted(queries.items(), key=lambda q: q[1].keys != LOAN)  # keeps the order within both kinds
    return training.merge_features([(read_table(spark, f"sql_features/{n}/{day}", out), list(q.keys)) for n, q in ordered])


def sql_feature_build(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, queries: dict[str, FeatureQuery] | None = None, out: str | None = None
) -> DataFrame:
    """Daily entry job: store each query's result, merge the stored ones and label them.

    Returns one row per labelled loan and replaces the day's version of the labelled table.
    """
    queries = queries or DEFAULT_QUERIES
    for name, query in queries.items():
        store_features(spark, root, name, query, as_of, out)
    merged = merge_stored(spark, queries, as_of, out)
    labels = TableSet(spark, root).loan_labels.select(*LOAN, "label")
    labelled = training.attach_labels(merged, labels)
    first = [c for c in ("loan_id", "channel", "mobile") if c in labelled.columns]
    labelled = labelled.select(*first, *[c for c in labelled.columns if c not in (*first, "label")], "label")
    return replace_table(labelled, f"sql_training_table/{as_date(as_of).isoformat()}", out, day=as_date(as_of))


# DuckDB SQL over the raw tables that restates the default build; the tests compare it with the job.
SQL_FEATURE_BUILD_SQL = f"""WITH {_q.SNAP},
crawled AS (SELECT l.loan_id, l.channel, count(DISTINCT c.task_id) AS n FROM loans l JOIN carrier_crawls c
  ON l.user_id = c.user_id AND l.channel = c.channel AND c.created_ts <= l.loan_ts GROUP BY ALL),
replies AS (SELECT l.loan_id, l.channel, count(*) AS n FROM loans l JOIN risk_reports r
  ON l.user_id = r.user_id AND l.channel = r.channel AND r.vendor = 'bureau' AND r.received_ts <= l.loan_ts GROUP BY ALL),
called AS (SELECT {_q.norm('mobile')} AS mobile, channel, count(*) AS n FROM call_logs GROUP BY ALL),
checked AS (SELECT report_id, unnest(checks) AS c FROM carrier_checks),
scored AS (SELECT {_q.norm('r.mobile')} AS mobile, r.channel, max(c.score) AS n FROM carrier_reports r
  JOIN checked k ON r.report_id = k.report_id WHERE c.name = 'lender_calls' GROUP BY ALL),
named AS (SELECT {_q.norm('mobile')} AS mobile, channel, count(DISTINCT user_id) AS n FROM emergency_contacts GROUP BY ALL)
SELECT l.loan_id, l.channel, s.mobile, l.amount, l.product, coalesce(a.n, 0), coalesce(b.n, 0), c.n, d.n, e.n, y.label
FROM loans l JOIN (SELECT DISTINCT loan_id, channel, label FROM loan_labels) y ON y.loan_id = l.loan_id AND y.channel = l.channel
LEFT JOIN (SELECT DISTINCT * FROM snap) s ON s.user_id = l.user_id AND s.channel = l.channel
LEFT JOIN crawled a ON a.loan_id = l.loan_id AND a.channel = l.channel
LEFT JOIN replies b ON b.loan_id = l.loan_id AND b.channel = l.channel
LEFT JOIN called c ON c.mobile = s.mobile AND c.channel = l.channel
LEFT JOIN scored d ON d.mobile = s.mobile AND d.channel = l.channel
LEFT JOIN named e ON e.mobile = s.mobile AND e.channel = l.channel"""
