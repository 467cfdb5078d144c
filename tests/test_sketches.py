from pyspark.sql import functions as F
from creditmesh.plans import network as network_jobs
from creditmesh.plans.context import Inputs


def within(estimate, exact):
    return abs(estimate - exact) <= (1 if exact < 20 else 0.05 * exact)


def test_neighbour_reach_sketch_accuracy(spark, sf001):
    got = network_jobs.approx_neighbour_reach(spark, sf001)
    inp = Inputs(spark, sf001)
    nb = inp.neighbours
    holders = inp.events.where(F.col("mobile").isNotNull()).select(
        F.col("credit_id").alias("x_credit"), F.col("channel").alias("x_channel"), F.col("mobile").alias("phone")
    )
    second = (
        nb.join(holders, "phone")
        .join(nb.select(F.col("credit_id").alias("x_credit"), F.col("channel").alias("x_channel"),
                        F.col("phone").alias("p2")), ["x_credit", "x_channel"])
        .groupBy("credit_id", "channel").agg(F.count_distinct("p2").alias("exact2"))
    )
    first = nb.groupBy("credit_id", "channel").agg(F.count("*").alias("exact1"))
    rows = got.join(first, ["credit_id", "channel"], "left").join(second, ["credit_id", "channel"], "left").collect()
    for r in rows:
        assert r.reach1 == (r.exact1 or 0)
        assert within(r.reach2, r.exact2 or 0)
