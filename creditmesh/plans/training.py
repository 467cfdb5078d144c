"""Jobs that build the labelled training table, in full or by daily increment."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmesh.functions.codes import DEFAULT_AS_OF
from creditmesh.operators import training, vendor
from creditmesh.plans import sql_features
from creditmesh.plans import sql_fragments as _q
from creditmesh.plans.context import Inputs
from creditmesh.sources.stages import read_stage, replace_table, table_path, write_json, write_parquet
from creditmesh.sources.tables import TableSet
from creditmesh.sources.warehouse import as_date

MERGED_COLUMNS = [
    "loan_id", "channel", "mobile", "instalments", "due_day", "overdue_days", "loan_ts", "avg_bill",
]


def feature_tiers(inp: Inputs) -> list[tuple[DataFrame, list[str]]]:
    """The feature tables in merge order: two loan-level tables, then one phone-level."""
    repayments = inp.repayments.select("loan_id", "channel", "instalments", "due_day", "overdue_days")
    loans = inp.loans.select("loan_id", "channel", "loan_ts", "mobile")
    bills = vendor.bills_by_phone(inp.tables.carrier_reports)
    return [(repayments, ["loan_id", "channel"]), (loans, ["loan_id", "channel"]), (bills, ["mobile", "channel"])]


def merged_features(inp: Inputs) -> DataFrame:
    return training.merge_features(feature_tiers(inp)).select(*MERGED_COLUMNS)


def merge_feature_tables(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Replace the merged wide table of loan-level and phone-level features."""
    return replace_table(merged_features(Inputs(spark, root, as_of)), "merged_features", out)


def _label(merged: DataFrame, labels: DataFrame) -> DataFrame:
    labels = labels.select("loan_id", "channel", "label", "label_day")
    return training.attach_labels(merged, labels).select(*MERGED_COLUMNS, "label", "label_day")


def _labelled(inp: Inputs, out: str | None) -> DataFrame:
    return _label(replace_table(merged_features(inp), "merged_features", out), inp.tables.loan_labels)


def _publish_labelled(merged: DataFrame, labels: DataFrame, out: str | None) -> DataFrame:
    labelled = replace_table(_label(merged, labels), "labelled_loans", out)
    write_json(labelled, table_path(labelled.sparkSession, "labelled_loans_json", out))
    return labelled


def labelled_loans(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Join merged features with loan labels; write the training table as JSON lines."""
    inp = Inputs(spark, root, as_of)
    merged = replace_table(merged_features(inp), "merged_features", out)
    return _publish_labelled(merged, inp.tables.loan_labels, out)


def append_daily_increment(
    spark: SparkSession, root: str, run_date=None, as_of=DEFAULT_AS_OF, out: str | None = None
) -> DataFrame:
    """Form today's training table from yesterday's plus the loans of ``run_date``.

    Nothing is written when either side is empty: that is an error. Yesterday's dated
    folder is used if it holds exactly the labelled loans before ``run_date``; otherwise
    those loans are taken, and the folder stays as it is. The day's output folder is
    replaced on rerun. Defaults to the latest loan day.
    """
    inp = Inputs(spark, root, as_of)
    day = F.to_date("loan_ts")
    labels = inp.tables.loan_labels.select("loan_id", "channel").distinct()
    days = inp.tables.loans.join(labels, ["loan_id", "channel"]).select(day.alias("day"))
    d = as_date(run_date) if run_date is not None else days.agg(F.max("day")).first()[0]
    sides = days.agg(F.max(F.col("day") < F.lit(d)).alias("before"), F.max(F.col("day") == F.lit(d)).alias("on")).first()
    for side, found in sides.asDict().items():
        if not found:  # known from loans and labels alone, before anything is written
            raise training.EmptyInputError(f"no labelled loans {side} {d}")
    labelled = _labelled(inp, out)
    prev_day = d - _dt.timedelta(days=1)
    base = table_path(spark, "training_table", out)
    prev_path = f"{base}/run_date={prev_day.isoformat()}"
    before, increment = labelled.where(day < F.lit(d)), labelled.where(day == F.lit(d))
    try:
        previous = read_stage(spark, prev_path)
        if not training.same_rows(previous, before):
            previous = before
    except FileNotFoundError:
        previous = before
    today = training.append_increment(previous, increment)
    today_path = f"{base}/run_date={d.isoformat()}"
    today.write.mode("overwrite").parquet(today_path)
    return spark.read.parquet(today_path)


def parquet_stage_write(
    spark: SparkSession, root: str, run_date="2026-07-01", mode: str = "overwrite", as_of=DEFAULT_AS_OF,
    out: str | None = None,
) -> DataFrame:
    """Write the repayment stage to its dated folder and return it read back."""
    stage = Inputs(spark, root, as_of).repayments
    path = f"{table_path(spark, 'stages/repayment_events', out)}/run_date={as_date(run_date).isoformat()}"
    write_parquet(stage, path, mode)
    return read_stage(spark, path)


def default_feature_queries() -> dict[str, Callable[[Inputs], DataFrame]]:
    """The feature tiers materialized by the daily run, each with its event day column."""
    return {
        "repayment_events": lambda inp: inp.repayments.withColumn("event_day", F.to_date("created_ts")),
        "loan_events": lambda inp: inp.loans.withColumn("event_day", F.to_date("loan_ts")),
        "application_events": lambda inp: inp.events.withColumn("event_day", F.to_date("apply_ts")),
        "phone_bills": lambda inp: vendor.bills_by_phone(inp.tables.carrier_reports).withColumn(
            "event_day", F.lit(inp.as_of)
        ),
    }


def feature_materialization(
    spark: SparkSession, root: str, run_date=DEFAULT_AS_OF, incremental: bool = False,
    feature_queries: dict[str, Callable[[Inputs], DataFrame] | str] | None = None, out: str | None = None,
) -> DataFrame:
    """Run named feature queries and replace each one's dated output folder.

    A query is a function of the shared inputs or SQL text over the raw tables
    (registered as temporary views), with ``:run_date`` bound as a parameter. In
    incremental mode only rows whose ``event_day`` is the run date are written.
    Returns one row per feature with its folder and the rows written.
    """
    inp = Inputs(spark, root, run_date)
    d = as_date(run_date)
    queries = feature_queries or default_feature_queries()
    written = []
    for name, query in queries.items():
        if isinstance(query, str):
            df = sql_features.run_query(spark, root, query, run_date=d)
        else:
            df = query(inp)
        if incremental and "event_day" in df.columns:
            df = df.where(F.col("event_day") == F.lit(d))
        path = f"{table_path(spark, 'features/' + name, out)}/run_date={d.isoformat()}"
        df.write.mode("overwrite").parquet(path)
        written.append((name, d, "incremental" if incremental else "full", path))
    rows = [(n, day, m, p, spark.read.parquet(p).count()) for n, day, m, p in written]
    return spark.createDataFrame(rows, "feature string, run_date date, mode string, path string, rows bigint")


def training_table_full(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Daily entry job: store the feature tiers, merge what is stored, label it, write JSON lines.

    The merge reads only the day's stored features and the labels, so a tier that was computed
    once is never computed again.
    """
    stored = {r.feature: spark.read.parquet(r.path) for r in feature_materialization(spark, root, as_of, out=out).collect()}
    loan = ["loan_id", "channel"]
    tiers = [
        (stored["repayment_events"].select(*loan, "instalments", "due_day", "overdue_days"), loan),
        (stored["loan_events"].select(*loan, "loan_ts", "mobile"), loan),
        (stored["phone_bills"].drop("event_day"), ["mobile", "channel"]),
    ]
    merged = replace_table(training.merge_features(tiers).select(*MERGED_COLUMNS), "merged_features", out)
    return _publish_labelled(merged, TableSet(spark, root).loan_labels, out)


def latest_reports(loans: DataFrame, reports: DataFrame, vendor_name: str) -> DataFrame:
    """Per loan, the ``report_id`` of its account's latest reply of a vendor by the loan time."""
    replies = reports.where(F.col("vendor") == vendor_name).select("user_id", "channel", "report_id", "received_ts")
    known = loans.join(replies, ["user_id", "channel"]).where(F.col("received_ts") <= F.col("loan_ts"))
    latest = F.max(F.struct("received_ts", "report_id"))["report_id"]
    return known.groupBy("loan_id", "channel").agg(latest.alias("report_id"))


def training_features(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> dict[str, DataFrame]:
    """The feature families of the model, each stored as the day's new table and read back.

    Network features have one row per application, carrier features one per account,
    fraud and bureau features one per loan.
    """
    from creditmesh.operators import network, reports
    from creditmesh.plans.network import network_features

    inp = Inputs(spark, root, as_of).stage()
    t = inp.tables
    account, loan = ["user_id", "channel"], ["loan_id", "channel"]
    loans = t.loans.select("loan_id", "user_id", "channel", "loan_ts")
    known_rate = network.neighbour_overdue_rate_as_of(inp.apps, inp.neighbours, inp.loans, t.repay_history)
    carrier = [
        vendor.average_phone_bill(t.carrier_reports, t.borrowers, as_of),
        vendor.carrier_blacklist_contacts(t.carrier_reports, t.borrowers, as_of),
        vendor.phone_tenure_days(t.carrier_crawls, t.borrowers, as_of),
        vendor.emergency_contact_reuse(t.emergency_contacts),
    ]
    rules = reports.flatten_reports(t.risk_reports).groupBy("report_id").agg(
        F.map_from_entries(F.collect_list(F.struct("feature", "value"))).alias("fraud_features")
    )
    no_rules = F.create_map().cast("map<string, string>")
    fraud = latest_reports(loans, t.risk_reports, "fraud").join(
        vendor.multi_application_flag(t.risk_reports).select("report_id", "flag"), "report_id"
    ).join(rules, "report_id", "left").select(*loan, "flag", F.coalesce("fraud_features", no_rules).alias("fraud_features"))
    bureau = latest_reports(loans, t.risk_reports, "bureau").join(
        vendor.bureau_search_counts(t.risk_reports).select("report_id", "searches_30d", "orgs"), "report_id"
    ).drop("report_id")
    families = {
        "network": network_features(inp).join(known_rate, ["credit_id", "channel"], "left"),
        "carrier": training.merge_features([(df, account) for df in carrier]),
        "fraud": fraud,
        "bureau": bureau,
    }
    day = as_date(as_of).isoformat()
    return {name: replace_table(df, f"features_{name}/run_date={day}", out) for name, df in families.items()}


def training_table_all_features(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Every labelled loan with the features of all families, merged from their stored tables.

    Writes a new version of the day's training table. Loans without features stay.
    """
    stored = training_features(spark, root, as_of, out)
    t = Inputs(spark, root, as_of).tables
    loan = ["loan_id", "channel"]
    labels = t.loan_labels.select(*loan, "label").dropDuplicates(loan)
    merged = (
        t.loans.select(*loan, "user_id", "credit_id", "loan_ts").join(labels, loan)
        .join(stored["network"].drop("user_id"), ["credit_id", "channel"], "left")
        .join(stored["carrier"], ["user_id", "channel"], "left")
        .join(stored["fraud"], loan, "left")
        .join(stored["bureau"], loan, "left")
    )
    table = merged.select(
        *loan, "loan_ts", "label", "outgoing_monthly_avg", "stable_contacts", "book_contacts", "neighbours_applied_7d",
        "neighbours_funded_30d", "overdue_rate", "overdue_rate_as_of", "max_overdue", "overlap_max_overdue",
        "relative_rate", F.col("second_degree_max_overdue").alias("second_degree"), "avg_bill", "blacklist_contacts",
        "tenure_days", "reuse", "flag", "fraud_features", "searches_30d", "orgs",
    )
    return replace_table(table, f"training_table_all_features/run_date={as_date(as_of).isoformat()}", out)


# DuckDB SQL over the raw tables (as views) restating what each job returns; the tests compare each job with it.
_BILLS = f"""bills AS (
  SELECT {_q.norm('mobile')} AS mobile, channel,
    CAST(sum(CAST(coalesce(b.total_amt, 0) AS DECIMAL(38, 10))) * 10000000000 AS HUGEINT) AS total_e10, count(*) AS n
  FROM (SELECT mobile, channel, unnest(bills) AS b FROM carrier_reports) GROUP BY ALL),
phone_bills AS (SELECT mobile, channel, {_q.ratio('total_e10', 'n * 10000000000', 2)} AS avg_bill FROM bills)"""
_MERGED = """loan_ev AS (SELECT l.loan_id, l.channel, l.loan_ts, s.mobile FROM loans l
  LEFT JOIN snap s ON l.user_id = s.user_id AND l.channel = s.channel),
ab AS (
  SELECT coalesce(r.loan_id, e.loan_id) AS loan_id, coalesce(r.channel, e.channel) AS channel, r.instalments,
         r.due_day, r.overdue_days, e.loan_ts, e.mobile
  FROM repayments r FULL JOIN loan_ev e ON r.loan_id = e.loan_id AND r.channel = e.channel),
merged AS (
  SELECT ab.loan_id, coalesce(ab.channel, pb.channel) AS channel, coalesce(ab.mobile, pb.mobile) AS mobile,
         ab.instalments, ab.due_day, ab.overdue_days, ab.loan_ts, pb.avg_bill
  FROM ab FULL JOIN phone_bills pb ON ab.mobile = pb.mobile AND ab.channel = pb.channel)"""
MERGE_FEATURE_TABLES_SQL = _q.with_(_q.SNAP, _q.REPAYMENTS, _BILLS, _MERGED) + "SELECT * FROM merged"
LABELLED_LOANS_SQL = _q.with_(_q.SNAP, _q.REPAYMENTS, _BILLS, _MERGED) + """
SELECT m.*, l.label, l.label_day FROM merged m
JOIN (SELECT DISTINCT loan_id, channel, label, label_day FROM loan_labels) l
  ON m.loan_id = l.loan_id AND m.channel = l.channel"""
