"""User and vendor features: carrier reports, bureau and fraud replies, crawls,
emergency contacts and loan dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmesh.functions import CRAWL_SUCCESS, normalize_phone
from creditmesh.operators.cleaning import present
from creditmesh.sources.warehouse import as_date, read_snapshot

ACCOUNT = ["user_id", "channel"]
BLACK_INFO = "rawdata.report_data.user_info_check.check_black_info"

# Blacklist-map keys turned into columns by default.
DEFAULT_BLACK_INFO_KEYS = [
    "contacts_class1_blacklist_cnt",
    "contacts_class2_blacklist_cnt",
    "contacts_class1_cnt",
    "contacts_router_cnt",
    "searched_org_cnt",
]

# Fraud rule ids that all mean "identity tied to several applications in three months".
MULTI_APPLICATION_RULES = ["900101", "900102", "900103"]


# Behaviour checks of the carrier reports, by name; the last two carry a score only.
CARRIER_CHECKS = [
    "night_activity", "overseas_calls", "police_calls", "ambulance_calls", "lawyer_calls", "court_calls", "lender_calls",
    "bank_calls", "card_issuer_calls", "shop_address_age", "shop_use", "own_shop_use", "virtual_goods",
    "lottery_purchases", "address_changes",
]
SCORE_ONLY_CHECKS = ["phone_silence", "contact_credit_card"]


def checkpoint_columns(
    carrier_checks: DataFrame, checks: list[str] = CARRIER_CHECKS, score_only: list[str] = SCORE_ONLY_CHECKS
) -> DataFrame:
    """One row per report with columns for the result, evidence and score of each named check.

    Blank texts and 'NULL' are null. Of a repeated check the entry with the highest score
    counts. Each report is read on its own, so nothing is shuffled.
    """

    def text(c):
        return F.when(present(c), c)

    def entry(name: str):
        named = F.filter("checks", lambda c: c["name"] == name)
        return F.array_max(F.transform(named, lambda c: F.struct(
            c["score"].alias("score"), text(c["result"]).alias("result"), text(c["evidence"]).alias("evidence")
        )))

    found = carrier_checks.select("report_id", *[entry(name).alias(name) for name in [*checks, *score_only]])
    wanted = [(name, part) for name in checks for part in ("result", "evidence", "score")]
    wanted += [(name, "score") for name in score_only]
    return found.select("report_id", *[F.col(name)[part].alias(f"{name}_{part}") for name, part in wanted])


def _account_phones(borrowers: DataFrame, as_of) -> DataFrame:
    return read_snapshot(borrowers, as_of).select(
        "user_id", "channel", normalize_phone("mobile").alias("mobile")
    ).where(F.col("mobile").isNotNull())


def black_info_columns(carrier_reports: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One column per chosen blacklist-map key, values exactly as stored."""
    keys = keys or DEFAULT_BLACK_INFO_KEYS
    m = F.col(BLACK_INFO)
    return carrier_reports.select("report_id", *[F.try_element_at(m, F.lit(k)).alias(k) for k in keys])


def carrier_blacklist_contacts(
    carrier_reports: DataFrame, borrowers: DataFrame, as_of, key: str = "contacts_class2_blacklist_cnt"
) -> DataFrame:
    """Per account, second-class blacklisted contacts from that day's carrier report.

    A missing key, a null at any level or a non-integer value counts as 0.
    """
    day = carrier_reports.where(F.col("report_day") == F.lit(as_date(as_of)))
    raw = F.try_element_at(F.col(BLACK_INFO), F.lit(key))
    v = F.coalesce(F.when(F.trim(raw).rlike(r"^[+-]?[0-9]+\z"), F.trim(raw).try_cast("bigint")), F.lit(0))
    reports = day.select("channel", normalize_phone("mobile").alias("mobile"), v.alias("v")).where(
        F.col("mobile").isNotNull()
    )
    matched = reports.join(_account_phones(borrowers, as_of), ["channel", "mobile"])
    return matched.groupBy(*ACCOUNT).agg(F.max("v").alias("blacklist_contacts"))


def bills_by_phone(carrier_reports: DataFrame) -> DataFrame:
    """Average bill per (normalized mobile, channel) over all reports and days.

    Missing amounts count as 0 in the sum and as entries in the denominator. Amounts
    are summed as decimals, so rounding half-up to cents acts on the exact mean.
    """
    entries = carrier_reports.select(
        normalize_phone("mobile").alias("mobile"), "channel", F.explode("bills").alias("b")
    )
    amount = F.coalesce(F.col("b.total_amt"), F.lit(0.0)).cast("decimal(38,10)")
    agg = entries.groupBy("mobile", "channel").agg(F.sum(amount).alias("total"), F.count(F.lit(1)).alias("n"))
    avg = F.round(F.col("total") / F.col("n").cast("decimal(20,0)"), 2).cast("double")
    return agg.select("mobile", "channel", avg.alias("avg_bill"))


def average_phone_bill(carrier_reports: DataFrame, borrowers: DataFrame, as_of) -> DataFrame:
    """Per account, the average monthly phone bill of its phone."""
    per_phone = bills_by_phone(carrier_reports).where(F.col("mobile").isNotNull())
    return per_phone.join(_account_phones(borrowers, as_of), ["channel", "mobile"]).select(
        "user_id", "channel", "avg_bill"
    )


def _integer_field(c) -> F.Column:
    """A JSON number or numeric text read as an integer; -1 when missing or not numeric."""
    text = F.trim(c)
    as_int = F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("bigint"))
    as_dec = F.when(text.rlike(r"^[+-]?[0-9]+\.0*\z"), text.try_cast("decimal(38,10)").cast("bigint"))
    return F.coalesce(as_int, as_dec, F.lit(-1).cast("bigint"))


BUREAU_SCHEMA = (
    "reason_code string, data struct<history_search struct<search_cnt_recent_30_days string, org_cnt string>>,"
    " _corrupt string"
)


def bureau_search_counts(risk_reports: DataFrame) -> DataFrame:
    """Per bureau reply: recent searches and searching organisations, -1 when unusable."""
    rows = risk_reports.where(F.col("vendor") == "bureau")
    parsed = rows.select(
        "report_id", "user_id", "channel", "risk_id",
        F.from_json("body", BUREAU_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt"}).alias("p"),
    )
    usable = (
        F.col("p").isNotNull()
        & F.col("p._corrupt").isNull()
        & F.col("p.reason_code").isNotNull()
        & F.col("p.data.history_search").isNotNull()
    )
    hs = F.col("p.data.history_search")
    return parsed.select(
        "report_id", "user_id", "channel", "risk_id",
        F.when(usable, _integer_field(hs.search_cnt_recent_30_days)).otherwise(F.lit(-1)).cast("bigint").alias("searches_30d"),
        F.when(usable, _integer_field(hs.org_cnt)).otherwise(F.lit(-1)).cast("bigint").alias("orgs"),
    )


FRAUD_BODY_SCHEMA = "seqId string, rawData string, _corrupt string"


def parse_fraud_body(body) -> F.Column:
    """The fraud reply envelope: ``seqId`` and ``rawData`` (itself JSON text)."""
    return F.from_json(body, FRAUD_BODY_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt"})


def multi_application_flag(risk_reports: DataFrame, rule_ids: list[str] | None = None) -> DataFrame:
    """Per fraud reply: 1 when a listed rule was hit, 0 when none, -1 when unusable."""
    rule_ids = rule_ids or MULTI_APPLICATION_RULES
    rows = risk_reports.where(F.col("vendor") == "fraud").select(
        "report_id", "user_id", "channel", "risk_id", parse_fraud_body(F.col("body")).alias("env")
    )
    raw = rows.select(
        "*",
        F.from_json(
            "env.rawData", "reason_code string, rules array<struct<rule_id string>>, _corrupt string",
            {"columnNameOfCorruptRecord": "_corrupt"},
        ).alias("doc"),
    )
    valid = (
        F.col("env").isNotNull() & F.col("env._corrupt").isNull() & F.col("doc").isNotNull()
        & F.col("doc._corrupt").isNull() & (F.col("doc.reason_code") == "200")
    )
    hit = F.exists(F.coalesce(F.col("doc.rules"), F.array()), lambda r: r.rule_id.isin(rule_ids))
    flag = F.when(~valid | valid.isNull(), F.lit(-1)).when(hit, F.lit(1)).otherwise(F.lit(0))
    return raw.select("report_id", "user_id", "channel", "risk_id", flag.cast("int").alias("flag"))


def latest_successful_crawl(carrier_crawls: DataFrame) -> DataFrame:
    """Per account, the successful crawl with the largest task id and its creation time."""
    ok = carrier_crawls.where(F.col("status") == CRAWL_SUCCESS)
    best = ok.groupBy(*ACCOUNT).agg(F.max(F.struct("task_id", "created_ts")).alias("b"))
    return best.select(*ACCOUNT, F.col("b.task_id").alias("task_id"), F.col("b.created_ts").alias("crawl_ts"))


def phone_tenure_days(crawls: DataFrame, borrowers: DataFrame, as_of) -> DataFrame:
    """Signed days from phone registration to the latest successful crawl."""
    snap = read_snapshot(borrowers, as_of).where(F.col("phone_registered_ts").isNotNull()).select(
        *ACCOUNT, "phone_registered_ts"
    )
    joined = latest_successful_crawl(crawls).join(snap, ACCOUNT)
    return joined.select(
        *ACCOUNT, F.datediff(F.to_date("crawl_ts"), F.to_date("phone_registered_ts")).alias("tenure_days")
    )


def emergency_contact_reuse(contacts: DataFrame) -> DataFrame:
    """Per account, how often its undeleted emergency phones are named across all rows.

    Partner-source rows with a blank phone are dropped; null phones are ignored.
    The per-phone count is a partial-aggregated group-by with one row per phone, so
    joining it back stays linear even for a phone named by very many users.
    """
    rows = contacts.where(F.col("mobile").isNotNull()).where(
        ~((F.col("source") == "wb") & (F.trim("mobile") == ""))
    )
    uses = rows.groupBy("mobile").agg(F.count(F.lit(1)).alias("uses"))
    own = rows.where(F.col("deleted") == 0).select(*ACCOUNT, "mobile")
    return own.join(uses, "mobile").groupBy(*ACCOUNT).agg(F.sum("uses").alias("reuse"))


def elapsed_loan_features(repay_plan: DataFrame, max_bucket: int = 6) -> DataFrame:
    """Per instalment: calendar days, whole hours and a month bucket from loan to due day."""
    plan = repay_plan.dropDuplicates(["plan_id"])
    due_ts = F.col("due_day").cast("timestamp_ntz")
    months = (F.year("due_day") - F.year("created_ts")) * 12 + F.month("due_day") - F.month("created_ts")
    return plan.select(
        "plan_id",
        F.abs(F.datediff("due_day", F.to_date("created_ts"))).alias("days"),
        F.timestamp_diff("HOUR", F.col("created_ts"), due_ts).cast("bigint").alias("hours"),
        F.least(F.greatest(months, F.lit(0)), F.lit(max_bucket)).cast("int").alias("month_bucket"),
    )
