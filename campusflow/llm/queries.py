"""Jobs over the corpus tables of a folder: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm import (
    language, mixing, packing, quality, repeats, secret_scan, shingle_join, token_alignment, token_counts, token_store,
    top_products, vector_groups, whitening)
from campusflow.session import new_work_dir

TOKENIZER = "byte_bpe_50k.json"
OTHER_TOKENIZER = "piece_bpe_32k.model"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str = TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken of each document when sources weigh 5, 2, 1 in turn and repeat three times at most."""
    mixed = mixing.mix(_table(spark, folder, "documents"), mixing.repeating_weights(5, 2, 1))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents cut into sequences of 1,024 tokens that keep the sources' proportions."""
    return packing.pack(_table(spark, folder, "documents"), tokenizer_path())


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to a compressed store and read their digests back."""
    path = new_work_dir(spark, "token-ids")
    token_store.write_token_store(_table(spark, folder, "documents"), path, tokenizer_path())
    return token_store.read_token_store(spark, path, with_ids=False).drop("ids")


def token_count_report(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and which exceed 1,024 tokens, from a new cache."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), tokenizer_path(), new_work_dir(spark, "token-counts"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of each document when texts with three quarters of their shingles in common are linked."""
    return shingle_join.similar_groups(_table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts of the known formats, their digest, and all spans."""
    found = secret_scan.find_secrets(_table(spark, folder, "documents"))
    kinds = F.transform("known", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind, *_ in secret_scan.KNOWN]
    return found.select("doc_id", *counts, F.sha2(secret_scan.written("known"), 256).alias("base_sha256"),
                        secret_scan.written("spans").alias("spans"))


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document; a third of the documents is held out from training."""
    docs = _table(spark, folder, "documents")
    model = language.train_language_model(docs.where(_fold(3) != 1))
    return language.predict_languages(docs, model).select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of each document; a quarter of the documents is held out from training."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = quality.train_quality_model(docs, labels.where(_fold(4) != 2))
    return quality.score_quality(docs, model).select("doc_id", (_fold(4) == 2).alias("held_out"), "score", "predicted")


def largest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the largest inner products for every fiftieth vector."""
    return top_products.top_products(_table(spark, folder, "embeddings"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The group of each vector when those of one label with a cosine of 0.93 or more are linked."""
    return vector_groups.vector_groups(_table(spark, folder, "embeddings"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 50 words or more that earlier documents have."""
    docs = _table(spark, folder, "documents")
    space = F.lit(r"[\x20\x09-\x0D]+")
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), space, F.lit(" ")), F.lit(" "))
    n_words = F.when(F.length(words) > 0, F.length(words) - F.length(F.replace(words, F.lit(" "), F.lit(""))) + 1).otherwise(0)
    whole = docs.select("doc_id", n_words.cast("long").alias("n_words"), F.sha2(words, 256).alias("whole"))
    changed = repeats.without_repeats(docs).select("doc_id", "n_removed", F.sha2("text", 256).alias("left"))
    return whole.join(changed, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0).cast("long")).alias("n_removed"), F.coalesce("left", "whole").alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how common their pairs are in the corpus."""
    docs = _table(spark, folder, "documents")
    return token_alignment.align_tokens(docs, tokenizer_path(), tokenizer_path(OTHER_TOKENIZER)).withColumnRenamed("groups", "groups_sha256")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All vectors on their four leading principal components, scaled to variance 1."""
    return whitening.whiten(_table(spark, folder, "embeddings"))
