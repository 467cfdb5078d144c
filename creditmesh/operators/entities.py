"""Entity assembly: applicants, their phones, loans, repayments and phone networks.

Every operator takes flat DataFrames and returns a flat DataFrame with real key
columns. Per-key "latest" choices use a single max-of-struct aggregate or a
``row_number() = 1`` window, both of which Spark limits per partition before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmesh.functions import APPROVED, EXCLUDED, REPAID, carrier_valid, normalize_phone, parse_call_time
from creditmesh.sources.warehouse import as_date, read_snapshot

APP_KEY = ["credit_id", "channel"]
ACCOUNT = ["user_id", "channel"]


def snapshot_mobiles(borrowers: DataFrame, as_of) -> DataFrame:
    """(user_id, channel, mobile) of the snapshot ``dt = as_of``, mobile normalized."""
    return read_snapshot(borrowers, as_of).select(
        "user_id", "channel", normalize_phone("mobile").alias("mobile")
    )


def common_phones(borrowers: DataFrame, as_of, accounts: int) -> DataFrame:
    """The phones, mostly placeholders such as "unknown", that more than ``accounts`` accounts registered."""
    phones = snapshot_mobiles(borrowers, as_of).where(F.col("mobile").isNotNull()).groupBy(F.col("mobile").alias("phone"))
    return phones.agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > accounts).select("phone")


def alias_phones(borrowers: DataFrame, as_of) -> DataFrame:
    """Per registered phone, the sorted distinct bank-card phones that differ from it."""
    snap = read_snapshot(borrowers, as_of).select(
        normalize_phone("mobile").alias("mobile"), normalize_phone("reserve_mobile").alias("alias")
    )
    pairs = snap.where(
        F.col("mobile").isNotNull()
        & F.col("alias").isNotNull()
        & (F.col("alias") != "")
        & (F.col("alias") != F.col("mobile"))
    )
    # One shuffle: collect_set removes repeats map-side before the exchange.
    return pairs.groupBy("mobile").agg(F.array_sort(F.collect_set("alias")).alias("aliases"))


def active_applications(applications: DataFrame) -> DataFrame:
    """Applications once per (credit_id, channel), without the excluded status."""
    apps = applications.where(~F.col("status").eqNullSafe(EXCLUDED))
    return apps.dropDuplicates(APP_KEY)


def application_keys(applications: DataFrame) -> DataFrame:
    """The applications the per-application features are computed for."""
    return active_applications(applications).select("credit_id", "channel", "user_id", "task_id", "apply_ts")


def latest_applicants(applications: DataFrame, borrowers: DataFrame, as_of) -> DataFrame:
    """The applicant behind each phone, with the crawl task of that application."""
    apps = active_applications(applications)
    latest = apps.groupBy(*ACCOUNT).agg(
        F.max(F.struct("apply_ts", "credit_id", "task_id")).alias("a")
    )
    latest = latest.select(*ACCOUNT, "a.apply_ts", "a.credit_id", "a.task_id")
    with_phone = latest.join(snapshot_mobiles(borrowers, as_of), ACCOUNT).where(F.col("mobile").isNotNull())
    # Latest time, then channel ascending, then larger credit id: the least struct of
    # (negated time, channel, negated credit id). One aggregate, combined map-side, so
    # a phone shared by very many accounts never sorts in one task.
    neg_time = -F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("apply_ts"))
    best = with_phone.groupBy("mobile").agg(
        F.min(F.struct(
            neg_time.alias("t"), F.col("channel"), (-F.col("credit_id")).alias("c"),
            F.col("user_id"), F.col("credit_id"), F.col("task_id"), F.col("apply_ts"),
        )).alias("b")
    )
    return best.select("mobile", "b.user_id", "b.channel", "b.credit_id", "b.task_id", "b.apply_ts")


def application_events(applications: DataFrame, borrowers: DataFrame, as_of) -> DataFrame:
    """All non-excluded applications with the applicant's phone and an approval flag."""
    apps = active_applications(applications).select(
        "credit_id",
        "channel",
        "user_id",
        "task_id",
        "apply_ts",
        F.when(F.col("status") == APPROVED, 1).otherwise(0).alias("approved"),
    )
    out = apps.join(snapshot_mobiles(borrowers, as_of), ACCOUNT, "left")
    return out.select("credit_id", "channel", "user_id", "task_id", "apply_ts", "approved", "mobile")


def loan_events(loans: DataFrame, borrowers: DataFrame, as_of) -> DataFrame:
    """All disbursed loans with the borrower's phone."""
    out = loans.select("loan_id", "user_id", "channel", "loan_ts").join(
        snapshot_mobiles(borrowers, as_of), ACCOUNT, "left"
    )
    return out.select("loan_id", "user_id", "channel", "loan_ts", "mobile")


def repayment_events(repay_plan: DataFrame, loans: DataFrame, borrowers: DataFrame, as_of) -> DataFrame:
    """One row per loan: counted instalments, earliest counted due day and its overdue days.

    An instalment counts when it is due by ``as_of`` or repaid. The earliest due day
    and the worst non-null overdue on that day come from one ``min(struct)``
    aggregate: within the earliest day, non-null overdue sorts first and larger
    overdue before smaller. Overdue days reflect the snapshot, so they can show
    behaviour after a loan's creation.
    """
    plan = repay_plan.dropDuplicates(["plan_id"])
    counted = plan.where((F.col("due_day") <= F.lit(as_date(as_of))) | (F.col("status") == REPAID))
    per_loan = counted.groupBy("loan_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("channel").alias("channel"),
        F.count(F.lit(1)).alias("instalments"),
        F.min(
            F.struct(
                F.col("due_day").alias("d"),
                F.col("overdue_days").isNull().alias("n"),
                (-F.col("overdue_days")).alias("neg"),
                F.col("overdue_days").alias("o"),
            )
        ).alias("first"),
    )
    per_loan = per_loan.select(
        "loan_id", "user_id", "channel", "instalments",
        F.col("first.d").alias("due_day"), F.col("first.o").alias("overdue_days"),
    )
    created = loans.select("loan_id", F.col("loan_ts").alias("created_ts"))
    out = per_loan.join(created, "loan_id", "left").join(snapshot_mobiles(borrowers, as_of), ACCOUNT, "left")
    return out.select(
        "loan_id", "user_id", "channel", "mobile", "created_ts", "instalments", "due_day", "overdue_days"
    )


def application_neighbours(
    apps: DataFrame, partners: DataFrame, book: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Each application's first-degree phone network.

    ``partners`` holds (credit_id, channel, phone) per call row of the app, any
    direction or time. Adds the address-book phones of the
    account and the alias phones of the carrier-valid numbers among both. The
    applicant's own phone is kept. The alias table has one row per phone, so the
    join stays linear even for a hub number that sits in most networks. Only the
    aliases are held in memory for it; the networks pass by unsorted.
    """
    from_calls = partners.select("credit_id", "channel", "phone")
    from_book = apps.select("credit_id", "channel", "user_id").join(book, ACCOUNT).select(
        "credit_id", "channel", "phone"
    )
    direct = from_calls.unionByName(from_book).where(F.col("phone").isNotNull() & (F.col("phone") != "")).distinct()
    known = aliases.where(carrier_valid("mobile")).withColumnRenamed("mobile", "phone").hint("shuffle_hash")
    phones = F.concat(F.array("phone"), F.coalesce("aliases", F.array().cast("array<string>")))
    both = direct.join(known, "phone", "left").select("credit_id", "channel", F.explode(phones).alias("phone"))
    return both.where(F.col("phone").isNotNull() & (F.col("phone") != "")).distinct()


def neighbour_repayments(neighbours: DataFrame, repayments: DataFrame) -> DataFrame:
    """Each app's neighbours joined to the loans of the accounts holding those phones."""
    loans = repayments.select(
        F.col("mobile").alias("phone"),
        "loan_id",
        F.col("user_id").alias("nb_user_id"),
        F.col("channel").alias("nb_channel"),
        "created_ts",
        "overdue_days",
    ).where(F.col("phone").isNotNull())
    # A loan belongs to one account with one phone, so each application reaches it once.
    return neighbours.join(loans.distinct(), "phone").select(
        "credit_id", "channel", "loan_id", "phone", "nb_user_id", "nb_channel", "created_ts", "overdue_days"
    )


def neighbour_applications(neighbours: DataFrame, events: DataFrame) -> DataFrame:
    """Each app's neighbours joined to the neighbours' own applications (no time cut)."""
    nb = events.select(
        F.col("mobile").alias("phone"),
        F.col("credit_id").alias("nb_credit_id"),
        F.col("channel").alias("nb_channel"),
        F.col("user_id").alias("nb_user_id"),
        F.col("apply_ts").alias("nb_apply_ts"),
        F.col("approved").alias("nb_approved"),
    ).where(F.col("phone").isNotNull())
    # An application belongs to one account with one phone, so it is reached once.
    return neighbours.join(nb.distinct(), "phone").select(
        "credit_id", "channel", "nb_credit_id", "nb_channel", "phone", "nb_user_id", "nb_apply_ts", "nb_approved"
    )


def contact_profiles(
    applicants: DataFrame, call_logs: DataFrame, book: DataFrame, aliases: DataFrame
) -> DataFrame:
    """One nested profile per applicant phone: calls, address book and alias phones.

    ``call_logs`` is the raw call table; each call keeps its raw direction code, with
    the partner phone normalized and the time parsed, and calls whose time does not
    parse are left out. Lists are built per applicant from flat joins and are empty,
    never null, when nothing qualifies.
    """
    logs = call_logs.select(
        "task_id", "channel", normalize_phone("other_mobile").alias("phone"), "direction",
        parse_call_time("call_time").alias("call_ts"),
    )
    rows = applicants.select("mobile", "task_id", "channel").join(logs, ["task_id", "channel"])
    call_lists = rows.where(F.col("call_ts").isNotNull()).groupBy("mobile").agg(
        F.collect_list(
            F.struct(F.col("phone").alias("other_mobile"), F.col("direction"), F.col("call_ts"))
        ).alias("calls")
    )
    alias_exploded = aliases.select(F.col("mobile").alias("phone"), F.explode("aliases").alias("alias"))
    call_numbers = rows.where(carrier_valid("phone")).select("mobile", "phone").distinct()
    call_alias = (
        call_numbers.join(alias_exploded, "phone").select("mobile", "alias").distinct()
        .groupBy("mobile").agg(F.collect_list("alias").alias("call_aliases"))
    )
    contacts = applicants.select("mobile", "user_id", "channel").join(book, ACCOUNT).select("mobile", "phone")
    contact_lists = contacts.groupBy("mobile").agg(F.collect_list("phone").alias("contacts"))
    contact_alias = (
        contacts.where(carrier_valid("phone")).join(alias_exploded, "phone").select("mobile", "alias").distinct()
        .groupBy("mobile").agg(F.collect_list("alias").alias("contact_aliases"))
    )
    empty_calls = F.array().cast("array<struct<other_mobile:string,direction:string,call_ts:timestamp_ntz>>")
    empty = F.array().cast("array<string>")
    out = (
        applicants.select("mobile", "user_id", "channel", "credit_id", "apply_ts")
        .join(call_lists, "mobile", "left")
        .join(contact_lists, "mobile", "left")
        .join(call_alias, "mobile", "left")
        .join(contact_alias, "mobile", "left")
    )
    return out.select(
        "mobile", "user_id", "channel", "credit_id", "apply_ts",
        F.coalesce("calls", empty_calls).alias("calls"),
        F.coalesce("contacts", empty).alias("contacts"),
        F.coalesce("call_aliases", empty).alias("call_aliases"),
        F.coalesce("contact_aliases", empty).alias("contact_aliases"),
    )
