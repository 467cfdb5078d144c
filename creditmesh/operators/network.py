"""Point-in-time features over each application's phone network.

Every feature returns one row per application (credit_id, channel); ``t`` is the
application's ``apply_ts`` and time windows include both ends. Range conditions
are written as an equi-join on the real keys plus a filter, so Spark plans a hash
or sort-merge join and never a cartesian product. Counts are aggregated before
they are joined back to the applications.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditmesh.functions import APPROVED, round_half_up_ratio, scaled_ratio
from creditmesh.functions.codes import REPAID
from creditmesh.operators.common_phones import accounts_at, recent

APP_KEY = ["credit_id", "channel"]
US_PER_DAY = 86_400 * 1_000_000


def _days(n: int):
    return F.expr(f"INTERVAL {int(n)} DAYS")


def _with_apps(apps: DataFrame, feature: DataFrame, cols: list[str], fill=None) -> DataFrame:
    out = apps.select(*APP_KEY).join(feature, APP_KEY, "left")
    if fill is not None:
        out = out.fillna(fill, subset=[c for c in cols])
    return out.select(*APP_KEY, *cols)


def application_calls(apps: DataFrame, calls: DataFrame) -> DataFrame:
    """Every call row of every application: one equi-join on (task_id, channel).

    All call-based features read this one table, so the call log is scanned and
    parsed once per run however many features use it.
    """
    rows = calls.select(
        "task_id", "channel", F.col("other_mobile_norm").alias("phone"), "direction_kind", "call_ts"
    )
    return apps.select(*APP_KEY, "task_id", "apply_ts").join(rows, ["task_id", "channel"]).select(
        *APP_KEY, "apply_ts", "phone", "direction_kind", "call_ts"
    )


def called_applicants(all_apps: DataFrame, events: DataFrame, app_calls: DataFrame) -> DataFrame:
    """The applications whose phone occurs as a partner in ``app_calls``."""
    phones = app_calls.select("phone").distinct()
    holders = events.join(phones, F.col("mobile") == F.col("phone"), "left_semi")
    return all_apps.join(holders, APP_KEY, "left_semi")


def outgoing_calls_in_window(app_calls: DataFrame, days: int) -> DataFrame:
    """The app's outgoing call rows with a parsed time in [t - days, t]."""
    return app_calls.where(
        (F.col("direction_kind") == "out")
        & (F.col("call_ts") >= F.col("apply_ts") - _days(days))
        & (F.col("call_ts") <= F.col("apply_ts"))
    )


def outgoing_monthly_avg(apps: DataFrame, app_calls: DataFrame, days: int = 180, months: int = 6) -> DataFrame:
    """Outgoing calls in the half year before t, per month, rounded half-up to 2 places."""
    counts = outgoing_calls_in_window(app_calls, days).groupBy(*APP_KEY).agg(F.count(F.lit(1)).alias("n"))
    out = apps.select(*APP_KEY).join(counts, APP_KEY, "left")
    return out.select(
        *APP_KEY, round_half_up_ratio(F.coalesce("n", F.lit(0)), F.lit(months), 2).alias("outgoing_monthly_avg")
    )


def stable_contacts(
    apps: DataFrame, app_calls: DataFrame, days: int = 180, period_days: int = 30, min_periods: int = 3
) -> DataFrame:
    """Numbers dialled in at least ``min_periods`` distinct 30-day periods before t.

    Period = ceil(age in days / 30), with a call at exactly t in period 1.
    """
    rows = outgoing_calls_in_window(app_calls, days).where(F.col("phone").isNotNull())
    age_us = F.timestamp_diff("MICROSECOND", F.col("call_ts"), F.col("apply_ts"))
    bucket = F.greatest(F.lit(1), F.ceil(age_us / F.lit(float(period_days * US_PER_DAY))))
    per_phone = (
        rows.select(*APP_KEY, "phone", bucket.alias("bucket"))
        .groupBy(*APP_KEY, "phone")
        .agg(F.count_distinct("bucket").alias("periods"))
    )
    stable = per_phone.where(F.col("periods") >= min_periods).groupBy(*APP_KEY).agg(
        F.count(F.lit(1)).alias("stable_contacts")
    )
    return _with_apps(apps, stable, ["stable_contacts"], fill=0)


def distinct_book_contacts(apps: DataFrame, app_calls: DataFrame, book: DataFrame) -> DataFrame:
    """Distinct address-book phones of the account; NULL for apps without any call row."""
    per_account = book.groupBy("user_id", "channel").agg(F.count(F.lit(1)).alias("n"))
    with_log = apps.join(app_calls.select(*APP_KEY).distinct(), APP_KEY, "left_semi")
    counted = with_log.join(per_account, ["user_id", "channel"], "left").select(
        *APP_KEY, F.coalesce("n", F.lit(0)).alias("book_contacts")
    )
    return _with_apps(apps, counted, ["book_contacts"])


def _with_common(counts: DataFrame, common: DataFrame | None) -> DataFrame:
    """Counts per application, with those of the accounts that share common phones."""
    if common is None:
        return counts
    names = [c for c in counts.columns if c not in APP_KEY]
    return counts.unionByName(common).groupBy(*APP_KEY).agg(*[F.sum(n).alias(n) for n in names])


def common_applicants(apps: DataFrame, neighbours: DataFrame, events: DataFrame, days: int) -> DataFrame:
    """Per application, same-channel accounts behind ``neighbours`` that applied in [t - days, t], and those approved."""
    spans = recent(events, "apply_ts", days, u=F.lit(1), a=F.col("approved") == 1)
    return accounts_at(apps, neighbours, spans, ["u", "a"], same_channel=True)


def common_borrowers(apps: DataFrame, neighbours: DataFrame, repayments: DataFrame, over: int = 7) -> DataFrame:
    """Per application, the accounts behind ``neighbours`` with a loan created by t, and those too long overdue."""
    loans = repayments.where(F.col("mobile").isNotNull() & F.col("created_ts").isNotNull()).select(
        F.col("mobile").alias("phone"), F.col("user_id").alias("nb_user_id"), F.col("channel").alias("nb_channel"),
        F.col("created_ts").alias("since"), F.lit(None).cast("timestamp_ntz").alias("until"), F.lit(1).alias("n"),
        F.coalesce((F.col("overdue_days") > over).cast("int"), F.lit(0)).alias("bad"),
    )
    return accounts_at(apps, neighbours, loans, ["n", "bad"])


def _nb_apps_in_window(apps: DataFrame, nb_apps: DataFrame, days: int) -> DataFrame:
    joined = nb_apps.join(apps.select(*APP_KEY, "apply_ts"), APP_KEY)
    return joined.where(
        (F.col("nb_channel") == F.col("channel"))
        & (F.col("nb_apply_ts") >= F.col("apply_ts") - _days(days))
        & (F.col("nb_apply_ts") <= F.col("apply_ts"))
    )


def neighbours_applied(apps: DataFrame, nb_apps: DataFrame, days: int = 7, common: DataFrame | None = None) -> DataFrame:
    """Distinct same-channel neighbour accounts that applied in [t - days, t].

    ``common`` holds the ``common_applicants`` of the phones that ``nb_apps`` leaves out.
    """
    rows = _nb_apps_in_window(apps, nb_apps, days)
    counts = rows.groupBy(*APP_KEY).agg(F.count_distinct("nb_user_id", "nb_channel").alias("n"))
    counts = _with_common(counts, None if common is None else common.select(*APP_KEY, F.col("u").alias("n")))
    return _with_apps(apps, counts.withColumnRenamed("n", f"neighbours_applied_{days}d"), [f"neighbours_applied_{days}d"], fill=0)


def neighbours_funded(apps: DataFrame, neighbours: DataFrame, loans: DataFrame, days: int = 30) -> DataFrame:
    """Distinct neighbour accounts on any channel with a loan in [t - days, t]."""
    name = f"neighbours_funded_{days}d"
    counts = accounts_at(apps, neighbours, recent(loans, "loan_ts", days, **{name: F.lit(1)}), [name])
    return _with_apps(apps, counts, [name], fill=0)


def _repayments_by_t(apps: DataFrame, nb_repayments: DataFrame) -> DataFrame:
    joined = nb_repayments.join(apps.select(*APP_KEY, "apply_ts"), APP_KEY)
    return joined.where(F.col("created_ts").isNotNull() & (F.col("created_ts") <= F.col("apply_ts")))


def neighbour_overdue_rate(
    apps: DataFrame, nb_repayments: DataFrame, over: int = 7, min_users: int = 4, common: DataFrame | None = None
) -> DataFrame:
    """Share of neighbour borrowers whose worst overdue exceeds ``over`` days.

    Only loans created by t count. Rounded half-up to 2 places for ``min_users`` or
    more accounts, 0.0 for fewer, NULL for none. Overdue days come from the latest
    snapshot and may postdate t. ``common`` holds the ``common_borrowers`` of the phones that
    ``nb_repayments`` leaves out.
    """
    return _overdue_share(apps, _repayments_by_t(apps, nb_repayments), "overdue_rate", over, min_users, common)


def instalment_intervals(history: DataFrame) -> DataFrame:
    """The days, ``since`` to ``until``, for which each row of the instalments' history holds.

    A row holds until the day before the instalment's next one; the last has no ``until``. Of
    repeated rows all but one hold for no day.
    """
    later = F.lead("dt").over(Window.partitionBy("plan_id").orderBy("dt"))
    return history.select(
        "loan_id", "due_day", "status", "overdue_days", F.col("dt").alias("since"), F.date_sub(later, 1).alias("until")
    )


def loans_on_days(asked: DataFrame, history: DataFrame) -> DataFrame:
    """Overdue days of each asked (loan_id, day) with a counted instalment, as the loan stood on that day.

    Each instalment has one row, the one that held on that day; later rows change nothing.
    """
    asked, states = asked.alias("a"), instalment_intervals(history).alias("s")
    holds = F.col("day").between(F.col("since"), F.coalesce("until", "day"))
    counts = (F.col("due_day") <= F.col("day")) | (F.col("status") == REPAID)
    counted = asked.join(states, (F.col("a.loan_id") == F.col("s.loan_id")) & holds & counts).drop(F.col("s.loan_id"))
    # The least of these is the earliest due day with its largest known delay.
    first_due = F.min(F.struct("due_day", F.col("overdue_days").isNull(), (-F.col("overdue_days")).alias("ahead")))
    return counted.groupBy("loan_id", "day").agg((-first_due["ahead"]).alias("overdue_days"))


def neighbour_overdue_rate_as_of(
    apps: DataFrame, neighbours: DataFrame, loans: DataFrame, history: DataFrame, over: int = 7, min_users: int = 4,
    common: int = 50,
) -> DataFrame:
    """The same share as repayments stood at the end of the day before t.

    A loan's state is worked out once for each day on which an application asks for it. Loans of
    phones with more than ``common`` loans are not joined to applications but counted by time.
    """
    day = F.date_sub(F.to_date("apply_ts"), 1)
    borrowed = loans.where(F.col("mobile").isNotNull()).select(
        "loan_id", F.col("user_id").alias("nb_user_id"), F.col("channel").alias("nb_channel"), "loan_ts",
        F.col("mobile").alias("phone"),
    )
    shared = F.broadcast(borrowed.groupBy("phone").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > common).select("phone"))
    subjects = apps.select(*APP_KEY, "apply_ts", day.alias("day")).join(
        neighbours.select(*APP_KEY, "phone").join(shared, "phone", "left_anti"), APP_KEY
    )
    pairs = subjects.join(borrowed, "phone").where(F.col("loan_ts") <= F.col("apply_ts"))
    known = loans_on_days(pairs.select("loan_id", "day").distinct(), history)

    days = F.broadcast(apps.select(day.alias("day")).distinct())
    of_shared = borrowed.join(shared, "phone", "left_semi")
    daily = of_shared.join(days, F.date_sub(F.to_date("loan_ts"), 1) <= F.col("day")).select("loan_id", "day").distinct()
    spans = of_shared.join(loans_on_days(daily, history), "loan_id").select(
        "phone", "nb_user_id", "nb_channel",
        F.greatest("loan_ts", F.date_add("day", 1).cast("timestamp_ntz")).alias("since"),
        F.date_add("day", 2).cast("timestamp_ntz").alias("until"),
        F.lit(1).alias("n"), F.coalesce((F.col("overdue_days") > over).cast("int"), F.lit(0)).alias("bad"),
    )
    counted = accounts_at(apps, neighbours.join(shared, "phone", "left_semi"), spans, ["n", "bad"])
    return _overdue_share(apps, pairs.join(known, ["loan_id", "day"]), "overdue_rate_as_of", over, min_users, counted)


def _overdue_share(
    apps: DataFrame, rows: DataFrame, name: str, over: int, min_users: int, common: DataFrame | None = None
) -> DataFrame:
    per_account = rows.groupBy(*APP_KEY, "nb_user_id", "nb_channel").agg(F.max("overdue_days").alias("worst"))
    per_app = _with_common(per_account.groupBy(*APP_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("worst") > over).alias("bad")
    ), common)
    rate = (
        F.when(F.col("n") >= min_users, round_half_up_ratio("bad", "n", 2))
        .when(F.col("n") >= 1, F.lit(0.0))
    )
    return _with_apps(apps, per_app.select(*APP_KEY, rate.alias(name)), [name])


def rising_overdue(repayments: DataFrame) -> DataFrame:
    """The loans that were worse overdue than every earlier loan of the same phone.

    The worst of a phone's loans up to any time is among them, and a phone has few, however
    many accounts share it.
    """
    known = repayments.where(F.col("mobile").isNotNull() & F.col("created_ts").isNotNull() & F.col("overdue_days").isNotNull())
    earlier = Window.partitionBy("mobile").orderBy("created_ts", F.desc("overdue_days")).rowsBetween(Window.unboundedPreceding, -1)
    worst = known.withColumn("worst", F.max("overdue_days").over(earlier))
    return worst.where(F.col("worst").isNull() | (F.col("overdue_days") > F.col("worst"))).drop("worst")


def neighbour_max_overdue(apps: DataFrame, nb_repayments: DataFrame) -> DataFrame:
    """Worst overdue (floored at 0) among neighbour loans created by t; NULL for none."""
    rows = _repayments_by_t(apps, nb_repayments).where(F.col("overdue_days").isNotNull())
    worst = rows.groupBy(*APP_KEY).agg(F.max(F.greatest(F.col("overdue_days"), F.lit(0))).alias("max_overdue"))
    return _with_apps(apps, worst, ["max_overdue"])


def overlap_max_overdue(
    apps: DataFrame, app_calls: DataFrame, book: DataFrame, repayments: DataFrame
) -> DataFrame:
    """Worst overdue among loans of numbers both called and in the address book.

    NULL when there is no such loan or nobody was overdue.
    """
    called = (
        app_calls.where(F.col("phone").isNotNull())
        .select(*APP_KEY, "phone")
        .distinct()
        .join(apps.select(*APP_KEY, "user_id"), APP_KEY)
    )
    overlap = called.join(book, ["user_id", "channel", "phone"], "left_semi").select(*APP_KEY, "phone")
    loans = rising_overdue(repayments).select(F.col("mobile").alias("phone"), "created_ts", "overdue_days")
    rows = overlap.join(loans, "phone").join(apps.select(*APP_KEY, "apply_ts"), APP_KEY).where(
        F.col("created_ts") <= F.col("apply_ts")
    )
    worst = rows.groupBy(*APP_KEY).agg(F.max(F.greatest(F.col("overdue_days"), F.lit(0))).alias("m"))
    worst = worst.select(*APP_KEY, F.when(F.col("m") > 0, F.col("m")).alias("overlap_max_overdue"))
    return _with_apps(apps, worst, ["overlap_max_overdue"])


def daily_approvals(applications_active: DataFrame) -> DataFrame:
    """Per channel and calendar day of apply_ts: approved and reviewed applications."""
    return applications_active.groupBy("channel", F.to_date("apply_ts").alias("day")).agg(
        F.count_if(F.col("status") == APPROVED).alias("approved"),
        F.count(F.lit(1)).alias("reviewed"),
    )


def rolling_approval_rate(daily: DataFrame, n: int = 30) -> DataFrame:
    """Sum approved / sum reviewed over this daily row and the n - 1 rows before it.

    Rows, not days: a day without applications has no row. The window partitions by
    channel over the daily series, which has one row per channel and day, so it is
    small whatever the size of the application table. ``rate_e4`` keeps the rate as
    an exact integer count of ten-thousandths for later exact division.
    """
    w = Window.partitionBy("channel").orderBy("day").rowsBetween(-(n - 1), 0)
    rolled = daily.select(
        "channel", "day", "approved", "reviewed",
        F.sum("approved").over(w).alias("a"), F.sum("reviewed").over(w).alias("r"),
    )
    return rolled.select(
        "channel", "day", "approved", "reviewed",
        round_half_up_ratio("a", "r", 4).alias("rate"),
        F.when(F.col("r") > 0, scaled_ratio("a", "r", 4)).alias("rate_e4"),
    )


def relative_approval_rate(
    apps: DataFrame, nb_apps: DataFrame, rolling: DataFrame, days: int = 30, min_users: int = 4,
    common: DataFrame | None = None,
) -> DataFrame:
    """Approval rate of same-channel neighbour applicants in [t - days, t] over the
    channel's rolling rate on the day before t.

    NULL for no neighbour applicant, 1.0 for fewer than ``min_users``; otherwise the
    4-place rate divided by the 4-place baseline, rounded half-up to 2 places, NULL
    when the baseline is missing or 0. Both rates are exact ten-thousandths, so the
    quotient is computed exactly as a ratio of integers. ``common`` holds the
    ``common_applicants`` of the phones that ``nb_apps`` leaves out.
    """
    rows = _nb_apps_in_window(apps, nb_apps, days)
    per_app = _with_common(rows.groupBy(*APP_KEY).agg(
        F.count_distinct("nb_user_id").alias("u"),
        F.count_distinct(F.when(F.col("nb_approved") == 1, F.col("nb_user_id"))).alias("a"),
    ), common).where(F.col("u") > 0)
    base = rolling.select("channel", F.date_add("day", 1).alias("next_day"), "rate_e4")
    with_day = per_app.join(apps.select(*APP_KEY, F.to_date("apply_ts").alias("next_day")), APP_KEY)
    joined = with_day.join(base, ["channel", "next_day"], "left")
    r_e4 = scaled_ratio("a", "u", 4)
    rel = (
        F.when(F.col("u") < min_users, F.lit(1.0))
        .when(F.col("rate_e4") > 0, round_half_up_ratio(r_e4, F.col("rate_e4"), 2))
    )
    return _with_apps(apps, joined.select(*APP_KEY, rel.alias("relative_rate")), ["relative_rate"])


def second_degree_max_overdue(
    apps: DataFrame, app_calls: DataFrame, events: DataFrame, repayments: DataFrame, k: int = 5,
    second_hop_calls: DataFrame | None = None, common: int = 50,
) -> DataFrame:
    """Worst overdue among the k approved phones most strongly tied to the applicant
    through two call hops.

    w1(a, b) counts app a's call rows with partner b; w2(b, c) counts partner c over
    the call rows of every application whose phone is b; score(a, c) = sum_b w1 * w2.
    Both sides are counted before the hop join, w2 keeps only approved phones c, and
    the hop join only sees phones b that are some application's phone. Top k per
    app by score, ties by phone; NULL when no candidate, 0 when none has a record.
    When ``app_calls`` covers only some applications, ``second_hop_calls`` holds at least
    the calls of the applicants they called.

    Phones b of more than ``common`` applications, mostly placeholders, are not expanded for each
    application. Their scores are summed once for every mix of them that occurs in a call log.
    An application then needs only the best phones c of its mix, and the sums of those c that it
    also reaches through other phones.
    """

    def per_phone(rows: DataFrame) -> DataFrame:
        return rows.where(F.col("phone").isNotNull()).groupBy(*APP_KEY, F.col("phone").alias("b")).agg(
            F.count(F.lit(1)).alias("w1")
        )

    w1 = per_phone(app_calls)
    w_all = w1 if second_hop_calls is None else per_phone(second_hop_calls)
    holders = events.where(F.col("mobile").isNotNull()).select(*APP_KEY, F.col("mobile").alias("b"))
    approved = events.where((F.col("approved") == 1) & F.col("mobile").isNotNull()).select(
        F.col("mobile").alias("c")
    ).distinct()
    w2 = (
        w_all.withColumnRenamed("b", "c").join(approved, "c", "left_semi")
        .join(holders, APP_KEY)
        .groupBy("b", "c").agg(F.sum("w1").alias("w2"))
    )
    hop = w1.join(holders.select("b").distinct(), "b", "left_semi")
    shared = F.broadcast(holders.groupBy("b").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > common).select("b"))
    mixes = hop.join(shared, "b", "left_semi").groupBy(*APP_KEY).agg(
        F.array_sort(F.collect_list(F.struct("b", "w1"))).alias("mix")
    )
    of_mix = mixes.select("mix").distinct().select("mix", F.inline("mix")).join(w2.join(shared, "b", "left_semi"), "b").groupBy(
        "mix", "c"
    ).agg(F.sum(F.col("w1") * F.col("w2")).alias("mixed"))
    strongest = Window.partitionBy("mix").orderBy(F.desc("mixed"), F.asc("c"))
    # One more than k, since the applicant's own phone may be among them.
    best = of_mix.withColumn("rn", F.row_number().over(strongest)).where(F.col("rn") <= k + 1)
    reached = hop.join(shared, "b", "left_anti").join(w2, "b").select(*APP_KEY, "c", (F.col("w1") * F.col("w2")).alias("score"))
    reached = reached.unionByName(mixes.join(best, "mix").select(*APP_KEY, "c", F.lit(0).cast("bigint").alias("score")))
    scores = reached.groupBy(*APP_KEY, "c").agg(F.sum("score").alias("score")).join(mixes, APP_KEY, "left").join(
        of_mix, ["mix", "c"], "left"
    ).select(*APP_KEY, "c", (F.col("score") + F.coalesce("mixed", F.lit(0))).alias("score"))
    own = events.select(*APP_KEY, F.col("mobile").alias("own"))
    cands = scores.join(own, APP_KEY, "left").where(
        (F.col("score") > 0) & (F.col("own").isNull() | (F.col("c") != F.col("own")))
    )
    w = Window.partitionBy(*APP_KEY).orderBy(F.desc("score"), F.asc("c"))
    top = cands.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= k)
    worst_by_phone = repayments.where(F.col("overdue_days").isNotNull() & F.col("mobile").isNotNull()).groupBy(
        F.col("mobile").alias("c")
    ).agg(F.max("overdue_days").alias("worst"))
    per_app = top.join(worst_by_phone, "c", "left").groupBy(*APP_KEY).agg(
        F.coalesce(F.max("worst"), F.lit(0)).alias("value")
    )
    return _with_apps(apps, per_app, ["value"])


def shared_neighbour_pairs(neighbours: DataFrame, apps: DataFrame, k: int = 5, common: int = 200) -> DataFrame:
    """Pairs of applications of different accounts whose networks share at least k phones.

    Exact, without pairs through hub numbers. Phones in at most ``common`` networks pair their
    applications, and each pair's phones are counted. Phones in more networks pair nobody: each
    application keeps the list of its own, and the lists are compared only for pairs that
    could still reach k. Two networks may also share k such phones and no other; they then
    share one that is not among the k - 1 most common of either.
    """
    freq = neighbours.groupBy("phone").agg(F.count(F.lit(1)).alias("freq"))
    hubs = neighbours.join(freq.where(F.col("freq") > common), "phone").groupBy(*APP_KEY).agg(
        F.array_sort(F.collect_list(F.struct("freq", "phone"))).alias("ranked")
    ).select(*APP_KEY, F.col("ranked.phone").alias("hubs"))
    none = F.array().cast("array<string>")
    owners = apps.select(*APP_KEY, "user_id").dropDuplicates(APP_KEY).join(hubs, APP_KEY, "left")
    n_hubs = F.size(F.coalesce("hubs", none)).alias("n_hubs")
    rare = neighbours.join(freq.where(F.col("freq").between(2, common)), "phone").select(*APP_KEY, "phone").join(
        owners.select(*APP_KEY, "user_id", n_hubs), APP_KEY
    )
    prefix = F.explode(F.slice("hubs", 1, F.size("hubs") - (k - 1))).alias("phone")
    among_hubs = owners.where(F.size("hubs") >= k).select(*APP_KEY, "user_id", n_hubs, prefix)

    def side(rows: DataFrame, s: str) -> DataFrame:
        return rows.select("phone", *[F.col(c).alias(f"{c}_{s}") for c in (*APP_KEY, "user_id", "n_hubs")])

    a_before_b = (F.col("credit_id_a") < F.col("credit_id_b")) | (
        (F.col("credit_id_a") == F.col("credit_id_b")) & (F.col("channel_a") < F.col("channel_b"))
    )
    strangers = (F.col("user_id_a") != F.col("user_id_b")) | (F.col("channel_a") != F.col("channel_b"))
    pair = ["credit_id_a", "channel_a", "credit_id_b", "channel_b"]

    def met(rows: DataFrame, counted: int) -> DataFrame:
        both = side(rows, "a").join(side(rows, "b"), "phone").where(a_before_b & strangers)
        return both.select(*pair, F.least("n_hubs_a", "n_hubs_b").alias("hubs"), F.lit(counted).alias("rare"))

    pairs = met(rare, 1).unionByName(met(among_hubs, 0)).groupBy(*pair).agg(
        F.sum("rare").alias("rare"), F.max("hubs").alias("hubs")
    ).where(F.col("rare") + F.col("hubs") >= k).drop("hubs")
    for s in ("a", "b"):
        own = hubs.select(*[F.col(c).alias(f"{c}_{s}") for c in (*APP_KEY, "hubs")])
        pairs = pairs.join(own, [f"credit_id_{s}", f"channel_{s}"], "left")
    of_hubs = F.size(F.array_intersect(F.coalesce("hubs_a", none), F.coalesce("hubs_b", none)))
    return pairs.select(*pair, (F.col("rare") + of_hubs).cast("bigint").alias("shared")).where(F.col("shared") >= k)
