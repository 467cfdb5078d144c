from creditmesh.llm.url_templates import Rule, judge_urls

RULES = [Rule("org", "/", "allow"), Rule("example.org", "/en/1", "block")]


def test_rules_and_learnt_templates(spark):
    # Made-up labels: only the casino branch of one host is bad.
    labelled = [(f"http://h.net/{b}/{i}", b == "casino") for b in ("news", "casino", "shop") for i in range(80)]
    urls = [
        "http://H.net/casino/999?x", "http://h.net/news/5", "http://h.net/other/5", "https://a.example.org/en/17#t",
        "https://badexample.org/en/17", None, "no scheme", "http://new.net/", "http://h.net/casino/999?x",
    ]
    df = spark.createDataFrame([(i, u, 1) for i, u in enumerate(urls)], "page_id long, url string, rule int")
    labels = spark.createDataFrame([*labelled, (None, None)], "url string, bad boolean")
    got = {r.page_id: r for r in judge_urls(df, labels, RULES).collect()}
    assert [got[i].verdict for i in range(9)] == ["block", "allow", "allow", "block", "allow", "allow", "allow", "allow", "block"]
    assert (got[0].host, got[0].path, got[0].template) == ("h.net", "/casino/999", "/casino/*")
    assert [got[i].rule for i in (3, 4, 5)] == ["example.org/en/1", "org/", None] and (got[5].host, got[6].path) == ("", "")
    assert judge_urls(df.limit(0), labels.limit(0), RULES).isEmpty()


def test_a_bad_branch_below_a_date_is_told_apart(spark):
    # Made-up labels: one branch is bad, five levels down.
    labelled = [
        (f"http://h.net/blog/2024/05/{i % 28 + 1}/{b}/{i}/view", b == "casino") for b in ("news", "casino", "sport") for i in range(80)
    ]
    labels = spark.createDataFrame(labelled, "url string, bad boolean")
    urls = [f"http://h.net/blog/2023/11/7/{b}/5/view" for b in ("casino", "news")] + ["http://h.net/blog/2023/11/7/casino/5/view/a/b"]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    casino, news, deeper = judge_urls(df, labels, []).orderBy("page_id").collect()
    assert (casino.verdict, casino.template) == ("block", "/*/*/*/*/casino/*/*") and casino.purity < 0.2
    assert (news.verdict, news.template) == ("allow", "/*/*/*/*/news/*/*") and news.purity > 0.9
    assert (deeper.verdict, deeper.template) == ("block", casino.template)
