"""The text operators over a folder of Parquet tables: each query takes (spark, tables_dir)."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changefold.llm.backoff_model import score_texts
from changefold.llm.benchmark_leaks import find_leaks
from changefold.llm.byte_pairs import decode_ids, encode_texts
from changefold.llm.leaked_secrets import BASE_KINDS, find_secrets
from changefold.llm.near_copies import near_copies
from changefold.llm.order_minhash import fingerprints, likeness, with_next
from changefold.llm.ranked_search import best_documents
from changefold.llm.repeats import remove_repeats
from changefold.llm.shingle_join import similar_texts
from changefold.llm.surrogates import replace_entities
from changefold.llm.tables import fold
from changefold.llm.token_files import read_token_files, write_token_files
from changefold.llm.toxicity import learn, score_toxicity
from changefold.llm.whitening import fit_whitening, fixed_point, whiten
from changefold.session import scratch_dir


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file from a folder on the driver, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def surrogate_key(spark: SparkSession) -> bytes:
    """The secret in spark.changefold.surrogateKey; without it surrogates are consistent but not secret."""
    return spark.conf.get("spark.changefold.surrogateKey", "changefold").encode()


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four folds in five."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, learn(docs, read(spark, tables_dir, "labels"), fold() != 0))
    return scored.select("doc_id", (fold() == 0).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "toxic_evidence")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed from every document because 35 of them in a row occur elsewhere too."""
    kept = remove_repeats(read(spark, tables_dir, "documents"), 35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as compressed token files, and where each lies in them with a checksum."""
    path = scratch_dir(spark, "tokens")
    write_token_files(read(spark, tables_dir, "documents"), path, tokenizer_file("word_bpe_49k.json").decode(), end=1)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near-copies."""
    return near_copies(read(spark, tables_dir, "documents"), 85).drop("text_id")


def texts_with_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with surrogates for personal data."""
    return replace_entities(read(spark, tables_dir, "documents").select("doc_id", "text"), surrogate_key(spark))


def byte_pair_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text decoded from them."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    decoded = decode_ids(encode_texts(read(spark, tables_dir, "documents").select("doc_id", "text"), ranks), ranks)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return find_leaks(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: how many of each kind, and where."""
    found = find_secrets(read(spark, tables_dir, "documents"))
    number = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda secrets: F.array_join(F.transform(secrets, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    base = F.filter("secrets", lambda x: x["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *map(number, BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
                        F.size(F.filter("secrets", lambda x: x["live"])).cast("long").alias("n_live"))


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a model of four folds in five."""
    scored = score_texts(read(spark, tables_dir, "documents"), fold() != 1)
    return scored.withColumn("held_out", fold() == 1)


def edit_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document, of its edited text, whose second half comes from the next document,
    and how alike they are."""
    rows = with_next(read(spark, tables_dir, "documents"))
    size = F.char_length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - half), F.substring("next_text", F.lit(1), half))
    rows = rows.withColumn("edited", F.when(~F.col("guest"), edited)).withColumn("n_chars", size.cast("long")).withColumn("edited_sha256", F.sha2("edited", 256))
    # What is known of a document travels with its texts, so that these are dealt out only once.
    facts = F.when(~F.col("guest"), F.struct("doc_id", "n_chars", "edited_sha256"))
    both = rows.select("bucket", "seat", facts.alias("facts"),
                       F.inline(F.array(*(F.struct(F.lit(name == "edited").alias("is_edited"), F.col(name).alias("text")) for name in ("text", "edited")))))
    prints = fingerprints(both.filter("text is not null"), ["bucket", "seat", "facts", "is_edited"])
    of = lambda is_edited, name: F.first(F.when(F.col("is_edited") == is_edited, F.col("fingerprint")), ignorenulls=True).alias(name)
    prints = prints.groupBy("bucket", "seat").agg(F.first("facts").alias("facts"), of(False, "own"), of(True, "changed"))
    prints = prints.withColumn("following", F.lead("own").over(Window.partitionBy("bucket").orderBy("seat")))
    text: Callable[[str], Column] = lambda name: F.array_join(F.transform(name, lambda x: F.lpad(F.hex(x.bitwiseAND(0xFFFFFFFF)), 8, "0")), "")
    return prints.filter("facts is not null").select(
        "facts.*", text("own").alias("fingerprint"), text("changed").alias("edited_fingerprint"),
        likeness("own", "changed").alias("near_edited"), likeness("own", "following").alias("near_next"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding's coordinates along the 16 strongest components, each of variance one."""
    vectors = fixed_point(read(spark, tables_dir, "embeddings"))
    model = fit_whitening(vectors)
    parts = F.lit(model.explained.tolist()).cast("array<double>")
    return (whiten(vectors, model).filter("whitened is not null")
            .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
                    F.element_at(parts, F.col("place") + 1).alias("explained"), F.lit(model.identity_error).alias("identity_error")))


def best_documents_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return best_documents(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"), 10)


def similar_text_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of texts that share 90 percent of their three-word shingles."""
    return similar_texts(read(spark, tables_dir, "documents"), 90, 3)
