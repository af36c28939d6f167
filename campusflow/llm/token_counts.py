"""Token counts with a cache keyed by content and tokenizer digests.

Every text is looked up by its SHA-256 digest; only distinct texts that the cache
lacks for this tokenizer version are encoded, and their counts are appended.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.encoding import encoder, texts_of, tokenizer_version
from campusflow.llm.tables import staged

CACHE_SCHEMA = "content binary, n_tokens long, tokenizer string"


def cached_counts(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """Stored counts of one tokenizer version: ``content``, ``n_tokens``.

    Two jobs that append at the same time may store a text twice; it counts once.
    """
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").partitionBy("tokenizer").parquet(cache)
    stored = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
    return stored.groupBy("content").agg(F.min("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, limit: int = 1024) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit``.

    ``cache`` is a folder on shared storage that later calls reuse.  A null text counts as
    empty (0 tokens).  Repeated rows each give a row.  An empty table gives an empty result.
    Texts are compared as they are: any normalisation that changed them could change a count.
    """
    spark = docs.sparkSession
    version = tokenizer_version(tokenizer)
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                        F.unhex(F.sha2(text, 256)).alias("content"), text.alias("text"))

    def encode(batches):
        own = encoder(tokenizer)
        for batch in batches:
            counts = [own.count(text) for text in texts_of(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["content"], pa.array(counts, pa.int64())], ["content", "n_tokens"])

    # Copies meet in the map tasks first, so a text that fills a third of the table moves once per task.
    distinct = keyed.groupBy("content").agg(F.first("text").alias("text"))
    missing = distinct.join(cached_counts(spark, cache, version), "content", "left_anti")
    (missing.mapInArrow(encode, "content binary, n_tokens long").withColumn("tokenizer", F.lit(version))
     .write.mode("append").partitionBy("tokenizer").parquet(cache))
    # Written first: beside an aggregate, Spark would not split the rows of a frequent text.
    counts = staged(cached_counts(spark, cache, version), "text-counts")
    counted = keyed.drop("text").join(counts, "content", "left")
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
