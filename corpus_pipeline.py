"""Corpus preparation: from raw documents to training sequences.

Each stage works on all documents that the stage before it kept, and its result is written
before the next one starts, so a stopped run can go on from the last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm import language, mixing, packing, secret_scan, shingle_join
from campusflow.llm.queries import tokenizer_path
from campusflow.llm.tables import staged


def _numbered(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with its columns under neutral names, and ``text`` besides; and the names they had.

    An operator's own columns can't clash with them then.
    """
    names = {f"own_{i}": name for i, name in enumerate(docs.columns)}
    return docs.select("text", *[F.col(name).alias(own) for own, name in names.items()]), names


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are in no language: null texts and texts without a letter.

    A text with letters stays, also where no document has a language to learn from.
    Repeated rows and rows without ``doc_id`` are treated like all others.
    """
    rows, names = _numbered(docs)
    found = language.predict_languages(rows, language.train_language_model(docs), keep=tuple(names))
    text = next(own for own, name in names.items() if name == "text")
    kept = found.where((F.col("lang_pred") != language.UNDETERMINED) | F.col(text).rlike(r"\p{L}"))
    return kept.select(*[F.col(own).alias(name) for own, name in names.items()])


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, the one with the smallest ``doc_id``, of each group of similar texts.

    A repeated row stays once.  Different texts under one ``doc_id`` stay or go together.  Rows without
    ``doc_id`` all stay, since none of them can be told to be the first.
    """
    groups = shingle_join.similar_groups(docs.select("doc_id", "text"))
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    named = docs.join(kept, "doc_id", "left_semi").withColumn("own_text", F.xxhash64("text")).dropDuplicates(["doc_id", "own_text"])
    return named.select(*docs.columns).union(docs.where("doc_id is null"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace every secret in the texts by a mask; all documents stay, repeated rows and null texts too."""
    rows, names = _numbered(docs)
    found = secret_scan.find_secrets(rows, keep=tuple(names))
    own = {name: F.col(number) for number, name in names.items()}
    own["text"] = secret_scan.masked(own["text"], F.col("spans"))
    masked = found.select(*[column.alias(name) for name, column in own.items()])
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source's documents as often as its weight asks for: 5, 2 and 1 in turn, three times at most."""
    return mixing.mixed_documents(docs, mixing.repeating_weights(5, 2, 1))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the mixed documents into training sequences of 1,024 tokens."""
    return packing.pack(docs, tokenizer_path())


STAGES = [
    ("language", identify_languages),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``; returns the pieces of the packed sequences."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), f"stage-{name.replace(' ', '-')}")
    return docs
