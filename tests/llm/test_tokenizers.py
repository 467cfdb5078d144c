import os
import struct

import pytest
import tiktoken

from creditmesh.llm import byte_bpe, token_counts
from creditmesh.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, rank_file, read_ranks


def numbers(packed):
    return list(struct.unpack(f"<{len(packed) // 4}I", packed))


@pytest.fixture(scope="module")
def reference():
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(rank_file()), special_tokens={})


def test_ids_match_the_rank_library_and_round_trip(docs, no_docs, reference):
    path = rank_file()
    got = byte_bpe.decode_texts(byte_bpe.encode_texts(docs, path), path).collect()
    assert len(got) == docs.count()
    for r in got:
        assert numbers(r.token_ids) == reference.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode() and r.n_tokens * 4 == len(r.token_ids)
    assert byte_bpe.encode_texts(no_docs, path).isEmpty()


def test_one_pass_gives_the_same_ids_and_bytes(docs, no_docs):
    path = rank_file()
    two = byte_bpe.decode_texts(byte_bpe.encode_texts(docs, path), path).select("doc_id", "token_ids", "decoded")
    one = docs.select("doc_id", byte_bpe.round_trip_column("text", path).alias("c")).select("doc_id", "c.*")
    assert one.exceptAll(two).isEmpty() and two.exceptAll(one).isEmpty()
    assert no_docs.select(byte_bpe.round_trip_column("text", path)).isEmpty()


def test_counts_are_those_of_the_ids(docs, no_docs, reference):
    path = rank_file()
    for r in docs.select("text", byte_bpe.count_column("text", path).alias("n")).collect():
        assert r.n == len(reference.encode_ordinary(r.text or ""))
    assert no_docs.select(byte_bpe.count_column("text", path)).isEmpty()


def test_every_vocabulary_entry_that_is_text(reference):
    ranks = read_ranks(rank_file())
    words = [t.decode() for t in list(ranks)[::17] if b"\xef\xbf\xbd" not in t and t.decode("utf-8", "ignore").encode() == t]
    assert list(map(numbers, ByteBpe(ranks).encode_all(words))) == [reference.encode_ordinary(w) for w in words]


def test_ranks_must_have_no_gap():
    with pytest.raises(ValueError):
        byte_bpe.sentencepiece_model({b"a": 0, b"b": 2})


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize(("chunk", "overlap"), [(16, 3), (100, 10), (4000, 50)])
def test_spliced_chunks_give_the_whole_text_count(texts, tokenizer_path, chunk, overlap):
    counter = token_counts.TokenCounter(tokenizer_path, chunk, overlap)
    for text in [t for t in texts if t] + ["漢字" * 900, "don't'll've " * 99, "<|endoftext|>" * 50]:
        text = text[:6000]
        whole = len(counter.tokenizer.encode(text, add_special_tokens=False).ids)
        assert counter.count_parts(text) == whole
        if len(text) > chunk:
            assert counter.count_huge(text) == whole


def test_counts_of_a_table(docs, no_docs, tokenizer_path):
    counter = token_counts.TokenCounter(tokenizer_path)
    got = token_counts.count_tokens(docs, tokenizer_path, chunk=5000, overlap=64).collect()
    assert len(got) == docs.count()
    for r in got:
        whole = len(counter.tokenizer.encode(r.text or "", add_special_tokens=False).ids)
        assert (r.n_tokens, r.n_bytes, r.over_limit) == (whole, len((r.text or "").encode()), whole > 2048)
    assert token_counts.count_tokens(no_docs, tokenizer_path).isEmpty()
