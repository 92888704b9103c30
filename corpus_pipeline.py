"""From raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

Each stage takes (spark, docs, sf_dir) and works on all that the stage before it kept. Every stage but
the last returns the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefold.llm.benchmark_leaks import drop_leaks
from changefold.llm.byte_pairs import decode_ids, encode_texts
from changefold.llm.near_copies import drop_near_copies
from changefold.llm.queries import read, surrogate_key, tokenizer_file
from changefold.llm.surrogates import replace_entities
from changefold.llm.toxicity import learn, score_toxicity
from changefold.session import scratch_dir


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents more likely clean than toxic."""
    scored = score_toxicity(docs, learn(docs, read(spark, sf_dir, "labels")))
    return scored.filter("toxicity < 0.5").drop("toxicity", "toxic_evidence")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-copies, linked from a similarity of 0.8."""
    return drop_near_copies(docs, 80)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return drop_leaks(docs, read(spark, sf_dir, "benchmark"))


def with_surrogates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, personal data replaced."""
    return replace_entities(docs, surrogate_key(spark)).drop("n_entities").withColumn("n_chars", F.char_length("text").cast("long"))


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their token ids, and the text as decoded from these."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    return decode_ids(encode_texts(docs, ranks), ranks).withColumn("text", F.col("decoded").cast("string")).drop("decoded")


STAGES = [
    ("toxicity", without_toxic),
    ("near_copies", without_near_copies),
    ("benchmark_leaks", without_benchmark),
    ("surrogates", with_surrogates),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each one's result is stored before the next begins."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
