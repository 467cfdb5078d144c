"""Jobs that apply the operators of this package to the tables of a data folder.

Each takes ``(spark, root)``, reads whole tables and returns one row per document or page.
"""

from __future__ import annotations

import datetime
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmesh.llm import byte_bpe, html_text, mixing, quality, sharding, simhash, token_counts, url_templates, warc
from creditmesh.llm.columns import utf8_size
from creditmesh.llm.url_templates import Rule
from creditmesh.sources.stages import run_folder, store_stage

#: Bytes that a stored row needs beside its text.
ROW_BYTES = 16
URL_RULES = [
    Rule("org", "/", "allow"), Rule("example.org", "/es/", "block"), Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"), Rule("com", "/de/", "block"),
]


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def document_shards(spark: SparkSession, root: str, n_shards: int = 40) -> DataFrame:
    """The shard and slot of every document, and its shard once one more is added.

    The document's id and the shards decide alone (law ``key``).
    """
    tree = sharding.shard_tree(n_shards)
    checksum = F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).cast("long")
    docs = _documents(spark, root).select(
        "doc_id", (utf8_size(F.col("text")) + ROW_BYTES).alias("size"), checksum.alias("text_crc32")
    )
    grown = sharding.shard_of([F.col("doc_id")], sharding.with_new_shard(tree))
    return sharding.assign_shards(docs, "doc_id", tree).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        grown.alias("grown_shard"),
    )


def byte_bpe_round_trip(spark: SparkSession, root: str, ranks_path: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both."""
    path = ranks_path or byte_bpe.rank_file()
    coded = _documents(spark, root).select("doc_id", byte_bpe.round_trip_column("text", path).alias("coded"))
    return coded.select(
        "doc_id", (F.octet_length("coded.token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.token_ids", 256).alias("ids_sha256"), F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, root: str, tokenizer_path: str | None = None) -> DataFrame:
    """The exact number of tokens of every document, and whether it exceeds 2,048."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = _documents(spark, root).select("doc_id", "text")
    return token_counts.count_tokens(docs, path).select("doc_id", "n_bytes", "n_tokens", "over_limit")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash fingerprint of every document and its group of near-duplicates."""
    return simhash.near_duplicates(_documents(spark, root), shingle=3, max_bits=2)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The measures and the verdict of the quality rules for every document."""
    return quality.quality_rules(_documents(spark, root).select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_share"
    )


def _document_number(url: str) -> Column:
    """The document that a page shows: the number after the language in its path."""
    return F.regexp_extract(url, r"://[^/?#]*/[^/?#]*/([0-9]+)", 1).try_cast("long")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its URL.

    A page counts as bad for the purity of its template when the document that it shows is
    labelled as of low quality or toxic.
    """
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
    labels = spark.read.parquet(f"{root}/labels.parquet").select(
        "doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad")
    )
    labelled = pages.withColumn("doc_id", _document_number("url")).join(labels, "doc_id").select("url", "bad")
    return url_templates.judge_urls(pages, labelled, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC archives, read these back, and return one row per record."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    path = f"{run_folder(spark)}/archives"
    now = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    warc.write_warc(pages, path, "page_id", "url", "html", now)

    def page(c: str) -> Column:
        return F.regexp_extract(c, r"^<urn:record:(-?[0-9]+)>$", 1).try_cast("long")

    return warc.read_warc_records(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"),
    )


def source_domain(source: str = "source") -> Column:
    """The domain of a source: sources are numbered, five to a domain."""
    number = F.regexp_extract(source, r"([0-9]+)$", 1).try_cast("long")
    return F.concat(F.lit("domain"), F.floor(number / 5).cast("string"))


def source_mix(
    spark: SparkSession, root: str, budget: float = 0.5, weights: dict[tuple[str, ...], float] | None = None,
    max_epochs: int = 4, ranks_path: str | None = None,
) -> DataFrame:
    """Half of the corpus' tokens, spread over domains, languages and sources by weight.

    Tokens are those of the byte-level BPE vocabulary, counted once for each document.
    """
    n_tokens = byte_bpe.count_column("text", ranks_path or byte_bpe.rank_file())
    docs = _documents(spark, root).select(
        "doc_id", source_domain().alias("domain"), "lang", "source", n_tokens.alias("n_tokens")
    )
    docs = store_stage(docs, f"{run_folder(spark)}/tokens")
    return mixing.mix_sources(docs, ["domain", "lang", "source"], F.col("n_tokens"), budget, weights, max_epochs)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article of every page as plain text, without menus, notices, adverts and comments."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    text = html_text.main_text("html", html_text.fit_pages(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))
