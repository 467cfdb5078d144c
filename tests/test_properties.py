"""Point-in-time and partitioning properties of the network features."""

import datetime as dt

from pyspark.sql import functions as F

from creditmesh.operators import entities, network
from creditmesh.plans.context import Inputs

KEY = ["credit_id", "channel"]


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_later_events_do_not_change_features(spark, sf001):
    inp = Inputs(spark, sf001)
    apps = inp.apps
    # Made-up events dated a day after each application: extra calls, neighbour
    # applications and neighbour loans.
    later_calls = inp.app_calls.withColumn("call_ts", F.col("apply_ts") + F.expr("INTERVAL 1 DAY"))
    calls_plus = inp.app_calls.unionByName(later_calls)
    later_apps = inp.nb_apps.join(apps.select(*KEY, "apply_ts"), KEY).select(
        *KEY, (-F.col("nb_credit_id")).alias("nb_credit_id"), "nb_channel", "phone", "nb_user_id",
        (F.col("apply_ts") + F.expr("INTERVAL 1 SECOND")).alias("nb_apply_ts"), F.lit(1).alias("nb_approved"),
    )
    nb_apps_plus = inp.nb_apps.unionByName(later_apps)
    later_repay = inp.nb_repayments.join(apps.select(*KEY, "apply_ts"), KEY).select(
        *KEY, (-F.col("loan_id")).alias("loan_id"), "phone", "nb_user_id", "nb_channel",
        (F.col("apply_ts") + F.expr("INTERVAL 1 SECOND")).alias("created_ts"), F.lit(99).alias("overdue_days"),
    )
    repay_plus = inp.nb_repayments.unionByName(later_repay)
    daily = network.daily_approvals(entities.active_applications(inp.tables.applications))
    rolling = network.rolling_approval_rate(daily)
    assert same(network.outgoing_monthly_avg(apps, inp.app_calls), network.outgoing_monthly_avg(apps, calls_plus))
    assert same(network.stable_contacts(apps, inp.app_calls), network.stable_contacts(apps, calls_plus))
    assert same(network.neighbours_applied(apps, inp.nb_apps), network.neighbours_applied(apps, nb_apps_plus))
    assert same(network.relative_approval_rate(apps, inp.nb_apps, rolling),
                network.relative_approval_rate(apps, nb_apps_plus, rolling))
    assert same(network.neighbour_overdue_rate(apps, inp.nb_repayments), network.neighbour_overdue_rate(apps, repay_plus))
    assert same(network.neighbour_max_overdue(apps, inp.nb_repayments), network.neighbour_max_overdue(apps, repay_plus))


def test_results_do_not_depend_on_partitioning(spark, sf001):
    inp = Inputs(spark, sf001)
    base = network.neighbour_overdue_rate(inp.apps, inp.nb_repayments)
    spread = network.neighbour_overdue_rate(inp.apps.repartition(13), inp.nb_repayments.repartition(29, "phone"))
    single = network.neighbour_overdue_rate(inp.apps.coalesce(1), inp.nb_repayments.coalesce(1))
    assert same(base, spread) and same(base, single)


def test_component_profile_counts_sum_to_size(spark, sf001):
    from creditmesh.plans import graph as graph_jobs

    prof = graph_jobs.component_risk_profile(spark, sf001)
    bad = prof.where(
        F.col("black") + F.col("grey") + F.col("white") + F.col("never_borrowed") + F.col("unsegmented") != F.col("size")
    )
    assert prof.count() > 0 and bad.isEmpty()
