import re
from collections import Counter

from creditmesh.llm.quality import quality_rules


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    triples = Counter(zip(words, words[1:], words[2:], strict=False))
    inside = {i + k for i in range(len(words) - 2) if triples[tuple(words[i : i + 3])] > 1 for k in range(3)}
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside)


def test_measures_match_plain_python(docs, no_docs):
    for r in quality_rules(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measures(r.text), r.doc_id
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
    assert quality_rules(no_docs).isEmpty()


def test_bad_lines_go_and_mostly_bad_documents_are_rejected(spark):
    prose = "\n".join(" ".join(f"word{i * k % 97}" for k in range(2, 14)) + "." for i in range(3, 12))
    menu = "\n".join(f"home{i} | about{i} | news{i} | login{i} | help{i} | shop{i}" for i in range(30))
    shout = " ".join(f"BUY{i}!!" for i in range(80))
    rows = [(1, prose), (2, prose + "\nhome | about | news\nAll rights reserved."), (3, prose + "\n" + menu), (4, shout)]
    got = {r.doc_id: r for r in quality_rules(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i].kept for i in (1, 2, 3, 4)] == [True, True, False, False]
    assert got[2].clean_text == prose and got[1].clean_text == prose and got[4].clean_text == ""


def test_words_of_a_line_may_stand_between_tabs(spark):
    table = "\n".join("\t".join(f"word{i * k % 97}" for k in range(2, 14)) for i in range(3, 12))
    shout = "\t".join(f"BUY{i}!!" for i in range(80))
    kept, rejected = quality_rules(spark.createDataFrame([(1, table), (2, shout)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert kept.kept and kept.clean_text == table
    assert not rejected.kept and rejected.clean_text == ""


def test_stock_phrases_condemn_short_lines_only(spark):
    # Made-up page furniture in four languages around one long paragraph that mentions such a phrase.
    prose = "In parliament the privacy policy was debated, " + " ".join(f"word{i}" for i in range(300)) + "."
    furniture = ["We use cookies.", "Alle Rechte vorbehalten.", "Politique de confidentialité.", "Volver arriba.", "© 2020. All rights reserved."]
    df = spark.createDataFrame([(1, prose), (2, "\n".join([furniture[0], prose, *furniture[1:]]))], "doc_id long, text string")
    for r in quality_rules(df).collect():
        assert r.kept and r.clean_text == prose
