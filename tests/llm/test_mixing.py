from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from creditmesh.llm import byte_bpe, jobs
from creditmesh.llm.mixing import leaf_budgets, mix_sources

LEVELS = ["lang", "source"]


def test_shortages_go_to_siblings_before_ancestors(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 900), ("b", "z", 900)], "lang string, source string, supply long")
    budget = F.lit(400.0)
    got = {r.source: r.budget for r in leaf_budgets(leaves, LEVELS, {}, budget, 1).collect()}
    assert got == pytest.approx({"x": 10, "y": 190, "z": 200})
    got = {r.source: r.budget for r in leaf_budgets(leaves, LEVELS, {("b",): 3.0}, budget, 1).collect()}
    assert got == pytest.approx({"x": 10, "y": 90, "z": 300})


def test_prefix_of_epochs(spark, docs, no_docs):
    rows = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.when(F.col("id") < 100, "small").otherwise("big").alias("source"))
    got = mix_sources(rows, LEVELS, F.lit(1), budget=0.2, max_epochs=4).collect()
    counts = Counter(r.source for r in got)
    assert counts == {"small": 300, "big": 300}
    assert Counter(r.epoch for r in got if r.source == "small") == {1: 100, 2: 100, 3: 100}
    whole = mix_sources(docs, LEVELS, F.lit(1), budget=1.0)
    assert whole.count() == docs.count()
    assert mix_sources(no_docs, LEVELS, F.lit(1)).isEmpty()


def test_languages_get_equal_tokens_whatever_their_bytes(spark, out_dir):
    # Made-up texts: a token of the one language has far more bytes than one of the other.
    texts = {"en": "the people of this country have a government ", "zh": "龘靐齉爩麤灪"}
    rows = [(i, texts[lang] * (3 + i % 5), lang, "src1") for i, lang in enumerate(["en", "zh"] * 400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs.write.parquet(f"{out_dir}/documents.parquet")
    coder = byte_bpe.ByteBpe(byte_bpe.read_ranks(byte_bpe.rank_file()))
    exact = {i: len(ids) // 4 for (i, *_), ids in zip(rows, coder.encode_all([r[1] for r in rows]), strict=True)}
    mixed = jobs.source_mix(spark, out_dir, budget=0.3, max_epochs=1).collect()
    assert all(r.n_tokens == exact[r.doc_id] for r in mixed)
    half = corpus_pipeline.mix_sources(spark, docs, out_dir).collect()
    for got, budget in ((mixed, 0.3), (half, 0.5)):
        tokens = Counter()
        for r in got:
            tokens[r.lang] += exact[r.doc_id]
        supply = {lang: sum(exact[i] for i, _, x, _ in rows if x == lang) for lang in texts}
        least = min(supply.values())
        even = min(budget * sum(supply.values()) / 2, least)
        assert tokens[min(supply, key=supply.get)] == pytest.approx(even, rel=0.05)
        assert sum(tokens.values()) == pytest.approx(budget * sum(supply.values()), rel=0.05)
