"""What a lender already knew about an applicant: earlier applications and loans.

Accounts with the same well-formed phone belong to one person. Everything that happens to a
person is summed up by day, so a running total over a person's days answers for every
application, and a person with very many rows is no more than their days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditmesh.functions import digits_valid
from creditmesh.functions.codes import REPAID

APP_KEY = ["credit_id", "channel"]
#: What is known of a person by the end of a day.
TOTALS = {"apps": F.sum, "last_app": F.max, "loans": F.sum, "open": F.sum, "amount": F.sum, "overdue": F.max}


def _person() -> F.Column:
    """The phone, or the account where it has no well-formed phone."""
    return F.when(digits_valid("mobile"), F.col("mobile")).otherwise(F.concat_ws("/", "channel", F.col("user_id").cast("string")))


def loan_changes(loans: DataFrame, history: DataFrame) -> DataFrame:
    """Per loan and day with news: ``open`` is 1 when it opens and -1 when all is repaid; the largest overdue days.

    ``loans`` has loan_id, made (day), amount and person. News from before the loan count on its day.
    """
    def before(c: str, *keys: str, order: str) -> F.Column:
        return F.coalesce(F.lag(c).over(Window.partitionBy(*keys).orderBy(order)), F.lit(0))

    due = history.select("loan_id", "plan_id", "dt", "overdue_days", (F.col("status") != REPAID).cast("int").alias("due"))
    steps = due.withColumn("step", F.col("due") - before("due", "loan_id", "plan_id", order="dt"))
    daily = steps.join(loans, "loan_id").groupBy("loan_id", "person", "amount", F.greatest("dt", "made").alias("day")).agg(
        F.sum("step").alias("step"), F.max("overdue_days").alias("overdue")
    )
    so_far = Window.partitionBy("loan_id").orderBy("day")
    state = daily.withColumn("is_open", (F.sum("step").over(so_far) > 0).cast("int"))
    return state.withColumn("open", F.col("is_open") - before("is_open", "loan_id", order="day"))


def own_history(events: DataFrame, loans: DataFrame, history: DataFrame) -> DataFrame:
    """One row per application: the person's earlier applications, and loans as they stood the day before.

    ``events`` are the applications with the phone of their account. Applications count up
    to the moment of applying; loans and repayments up to the end of the day before. Counts
    and sums are 0 and the others null when there is nothing earlier.
    """
    apps = events.select(*APP_KEY, "user_id", "apply_ts", _person().alias("person"), F.to_date("apply_ts").alias("applied"))
    people = apps.select("user_id", "channel", "person").distinct()
    borrowed = loans.join(people, ["user_id", "channel"]).select(
        "loan_id", "person", F.to_date("loan_ts").alias("made"), F.col("amount").cast("decimal(28,6)").alias("amount")
    )
    moments = apps.groupBy("person", "applied", "apply_ts").agg(F.count(F.lit(1)).alias("n"))
    news = [
        moments.select("person", F.col("applied").alias("day"), F.col("n").alias("apps"), F.col("apply_ts").alias("last_app")),
        moments.select("person", F.date_sub("applied", 1).alias("day")),
        borrowed.select("person", F.col("made").alias("day"), F.lit(1).alias("loans")),
        loan_changes(borrowed, history).select(
            "person", "day", "open", (F.col("open") * F.col("amount")).alias("amount"), "overdue"
        ),
    ]
    merged = news[0]
    for part in news[1:]:
        merged = merged.unionByName(part, allowMissingColumns=True)
    days = merged.groupBy("person", "day").agg(*[total(c).alias(c) for c, total in TOTALS.items()])
    until = Window.partitionBy("person").orderBy("day")
    known = days.select("person", F.date_add("day", 1).alias("applied"), *[t(c).over(until).alias(c) for c, t in TOTALS.items()])
    same_day = Window.partitionBy("person", "applied").orderBy("apply_ts").rowsBetween(Window.unboundedPreceding, -1)
    today = moments.select(
        "person", "applied", "apply_ts", F.sum("n").over(same_day).alias("apps_today"),
        F.max("apply_ts").over(same_day).alias("last_today"),
    )
    rows = apps.join(today, ["person", "applied", "apply_ts"]).join(known, ["person", "applied"])
    zero = F.lit(0)
    return rows.select(
        *APP_KEY, (F.coalesce("apps", zero) + F.coalesce("apps_today", zero)).alias("earlier_apps"),
        F.date_diff("applied", F.to_date(F.coalesce("last_today", "last_app"))).alias("days_since_last"),
        F.coalesce("loans", zero).cast("long").alias("earlier_loans"), F.coalesce("open", zero).cast("long").alias("open_loans"),
        F.coalesce(F.col("amount").cast("double"), F.lit(0.0)).alias("open_amount"), F.col("overdue").alias("worst_overdue"),
    )
