from collections import Counter

from pyspark.sql import functions as F

from creditmesh.llm.sharding import Shard, assign_shards, shard_of, shard_tree, with_new_shard


def placed(spark, n, tree):
    return {r[0]: r[1] for r in spark.range(n).select("id", shard_of([F.col("id")], tree)).collect()}


def test_slots_are_gapless_and_rows_whole(spark, docs, no_docs):
    got = assign_shards(docs, "doc_id", shard_tree(4), buckets=8).select("doc_id", "shard", "slot").collect()
    assert Counter(r.doc_id for r in got) == Counter(r.doc_id for r in docs.select("doc_id").collect())
    for shard in {r.shard for r in got}:
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert assign_shards(no_docs, "doc_id", shard_tree(4)).isEmpty()


def test_null_keys_share_a_shard(spark):
    df = spark.createDataFrame([(None,), (None,), (1,)], "doc_id long")
    got = assign_shards(df, "doc_id", shard_tree(9)).where("doc_id is null").collect()
    assert len(got) == 2 and len({r.shard for r in got}) == 1 and {r.slot for r in got} <= {0, 1, 2}


def test_new_shard_takes_rows_only_into_itself(spark):
    tree = shard_tree(10, shards_per_rack=3, racks_per_region=2)
    before, after = placed(spark, 4000, tree), placed(spark, 4000, with_new_shard(tree))
    moved = {k for k in before if before[k] != after[k]}
    assert {after[k] for k in moved} == {10} and 250 < len(moved) < 480


def test_weights_set_shares_and_confine_movement(spark):
    tree = [Shard(0, 0, 0), Shard(1, 0, 0), Shard(2, 1, 0), Shard(3, 2, 1, 3.0), Shard(4, 2, 1, 0.0)]
    before = placed(spark, 6000, tree)
    counts = Counter(before.values())
    assert 4 not in counts and 2700 < counts[3] < 3300
    # Rack 0 and rack 1 trade places in weight: region 1 keeps its rows.
    changed = [Shard(0, 0, 0, 0.5), Shard(1, 0, 0, 0.5), Shard(2, 1, 0, 2.0), *tree[3:]]
    after = placed(spark, 6000, changed)
    assert all(after[k] == 3 for k in before if before[k] == 3)
    assert all(after[k] == 2 for k in before if before[k] != after[k])
