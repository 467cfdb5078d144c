"""A training corpus from raw documents, in four stages.

Each stage takes ``(spark, docs, sf_dir)``, works on all documents that the stage before
kept, and returns a DataFrame. ``run`` writes every result as Parquet to a new folder
that all executors share, and the next stage reads it from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmesh.llm import byte_bpe, jobs, mixing, quality, simhash
from creditmesh.sources.stages import run_folder, store_stage


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and bad lines from the others.

    The text and its length are those that remain. Null and blank texts fail.
    """
    judged = quality.quality_rules(docs).where("kept").withColumn("text", F.col("clean_text"))
    if "n_chars" in docs.columns:
        judged = judged.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return judged.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=3, max_bits=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select half of the tokens, spread evenly over domains, languages and sources.

    Tokens are counted with the vocabulary that encodes the documents afterwards.
    No document is taken twice, so the result stays free of duplicates.
    """
    placed = docs.withColumn("_domain", jobs.source_domain())
    n_tokens = byte_bpe.count_column("text", byte_bpe.rank_file())
    mixed = mixing.mix_sources(placed, ["_domain", "lang", "source"], n_tokens, budget=0.5, epoch="_epoch")
    return mixed.select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text and decode its ids again.

    Returns doc_id, the number of tokens, the packed token ids, and ``intact``: whether the
    decoded bytes equal the text.
    """
    coded = docs.select("doc_id", "text", byte_bpe.round_trip_column("text", byte_bpe.rank_file()).alias("coded"))
    return coded.select(
        "doc_id", (F.octet_length("coded.token_ids") / 4).cast("long").alias("n_tokens"), "coded.token_ids",
        (F.col("coded.decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("intact"),
    )


STAGES = [
    ("quality rules", clean_documents),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("byte-level BPE", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_folder(spark)
    for i, (_, stage) in enumerate(STAGES):
        docs = store_stage(stage(spark, docs, sf_dir), f"{folder}/stage-{i}")
    return docs
