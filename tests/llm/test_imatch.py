from creditmesh.llm import imatch


def test_equal_texts_agree_and_edits_stay_near(spark, docs, no_docs):
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(600)]
    texts = [" ".join(words[i * 7 : i * 7 + 80]) for i in range(60)]
    rows = [(i, t, " ".join(t.split()[:70]), texts[(i + 30) % 60]) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, cut string, far string")
    lexicon = imatch.lexicon(df, max_share=0.5)
    marked = imatch.fingerprints(df, lexicon, {"a": "text", "b": "cut", "c": "far"})
    for r in marked.select(imatch.likeness("a", "b").alias("near"), imatch.likeness("a", "c").alias("far")).collect():
        assert r.near > 0.5 > 0.1 > r.far
    got = imatch.fingerprints(docs, lexicon, {"fingerprint": "text"}).collect()
    assert len(got) == docs.count() and all(r.fingerprint for r in got)
    by_text = {}
    assert all(by_text.setdefault(r.text or "", r.fingerprint) == r.fingerprint for r in got)
    assert imatch.fingerprints(no_docs, imatch.lexicon(no_docs), {"f": "text"}).isEmpty()
