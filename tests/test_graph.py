import random

import pytest


def plain_pagerank(edges, reset=0.15, rounds=300):
    vs = sorted({v for e in edges for v in e})
    out = {}
    for s, d in edges:
        out.setdefault(s, set()).add(d)
    r = {v: 1.0 for v in vs}
    for _ in range(rounds):
        nxt = {v: reset for v in vs}
        for s, ds in out.items():
            for d in ds:
                nxt[d] += (1 - reset) * r[s] / len(ds)
        r = nxt
    return r


def plain_scc(edges):
    vs = sorted({v for e in edges for v in e})
    adj = {v: set() for v in vs}
    for s, d in edges:
        adj[s].add(d)

    def reach(v):
        seen, stack = {v}, [v]
        while stack:
            for w in adj[stack.pop()]:
                if w not in seen:
                    seen.add(w)
                    stack.append(w)
        return seen

    r = {v: reach(v) for v in vs}
    return {v: min(w for w in vs if w in r[v] and v in r[w]) for v in vs}


def small_graphs():
    # two cycles joined one way, a sink, a self-loop and a chain
    yield [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("d", "e"), ("e", "d"), ("e", "f"), ("g", "g"), ("h", "a")]
    rnd = random.Random(7)
    names = [f"1{i:010d}" for i in range(25)]
    yield list({(rnd.choice(names), rnd.choice(names)) for _ in range(60)})


def plain_components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    vs = {v for e in edges for v in e if e[0] != e[1]}
    return {v: min(w for w in vs if find(w) == find(v)) for v in vs}


def test_top_ranks_per_segment(spark, sf001):
    from creditmesh.plans import graph as jobs

    ranks = {r.phone: r["rank"] for r in jobs.call_graph_pagerank(spark, sf001).collect()}
    want = {}
    for r in jobs.risk_segments(spark, sf001).collect():
        if r.phone in ranks:
            want.setdefault(r.segment, []).append((-ranks[r.phone], r.phone))
    got = {}
    for r in jobs.segment_pagerank_top(spark, sf001, top=3).orderBy("segment", "position").collect():
        got.setdefault(r.segment, []).append(r["rank"])
    assert got.keys() == want.keys()
    for segment, found in got.items():
        assert found == pytest.approx([-rank for rank, _ in sorted(want[segment])[:3]], rel=1e-6)
