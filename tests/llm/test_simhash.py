import random
from itertools import combinations

import xxhash

from creditmesh.llm.components import connected_components
from creditmesh.llm.simhash import drop_near_duplicates, near_duplicates, similar_fingerprints


def plain_simhash(text, size=3):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in words.replace("\r", " ").replace("\n", " ").replace("\t", " ").split(" ") if w]
    if not words:
        return 0
    runs = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), seed=42) for r in runs]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def components(numbers, linked):
    label = {n: n for n in numbers}
    for _ in numbers:
        for a, b in linked:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_groups_match_all_pairs(docs, no_docs):
    rows = docs.select("doc_id", "text").collect()
    prints = {r.doc_id: plain_simhash(r.text) for r in rows}
    links = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 2]
    want = components(sorted(prints), links)
    got = near_duplicates(docs).collect()
    assert len(got) == len(rows)
    assert all(r.fingerprint == f"{prints[r.doc_id]:016x}" and r.component_id == want[r.doc_id] for r in got)
    assert near_duplicates(no_docs).isEmpty()
    kept = drop_near_duplicates(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values())) and kept.columns == docs.columns
    assert drop_near_duplicates(no_docs).isEmpty()


def test_index_finds_every_close_pair(spark):
    rng = random.Random(5)
    numbers = {rng.getrandbits(64) for _ in range(40)}
    for n in list(numbers):
        numbers |= {n ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(6)}
    signed = [n - (1 << 64) if n >> 63 else n for n in numbers]
    df = spark.createDataFrame([(n,) for n in signed], "fingerprint long")
    for bits in (0, 1, 2, 3):
        want = {(a, b) for a, b in combinations(sorted(signed), 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= bits}
        assert {tuple(r) for r in similar_fingerprints(df, max_bits=bits).collect()} == want


def test_lists_are_not_broadcast(spark, out_dir, capsys):
    spark.range(1000).withColumnRenamed("id", "fingerprint").write.parquet(f"{out_dir}/prints")
    similar_fingerprints(spark.read.parquet(f"{out_dir}/prints")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_of_a_long_chain_and_ties(spark):
    chain = [(i, i + 1) for i in range(200)] + [(500, 501), (501, 500), (700, 700), (None, 3)]
    got = connected_components(spark.createDataFrame(chain, "a long, b long"), "a", "b").collect()
    assert {r.vertex: r.component for r in got} == {**{i: 0 for i in range(201)}, 500: 500, 501: 500}
    assert len(got) == 203


def test_rows_without_an_id_stay(spark):
    df = spark.createDataFrame([(None, "x y z"), (None, "x y z"), (4, "x y z"), (2, "x y z")], "doc_id long, text string")
    assert sorted(r.doc_id or -1 for r in drop_near_duplicates(df).collect()) == [-1, -1, 2]
