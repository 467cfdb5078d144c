import pytest
from pyspark.sql import functions as F

#: Texts made up for the tests, odd ones included.
TEXTS = [
    None, "", "   \n\t ", "one", "Two words", "A a A a a a b", "The quick brown fox jumps over the lazy dog. " * 9,
    "the quick BROWN fox jumps over the lazy dog. " * 9, "déjà vu — 漢字かな 😀 ½ İstanbul ΣΑΣ\r\n\r\n x  y\t z ",
    "home | about | news | contact | login\n" * 12, "no-space-" * 9000, "a b c d " * 9000, "<|endoftext|> tail<|startoftext|>",
]


@pytest.fixture(scope="session")
def texts():
    return TEXTS


@pytest.fixture(scope="session")
def docs(spark, texts):
    """Documents with nulls, a repeated row, and extra columns named like results."""
    rows = [(i, t, "en", f"src{i % 3}" if i % 5 else None) for i, t in enumerate([*texts, *texts[5:8]])]
    rows.append(rows[6])
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return df.withColumns({c: F.lit(7) for c in ("slot", "shard", "n_words", "n_tokens", "component_id", "epoch")})


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)
