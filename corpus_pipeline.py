"""Preparing a text corpus: languages, similar documents, repeated passages, source mix, tokens.

Every stage takes a session, the documents that the stage before it kept, and the folder of the source
tables.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm import languages, mixing, passages, pieces, similarity
from martkit.llm.storage import new_folder, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in which no language can be recognised; the others get the language found."""
    # Columns that have the names of the findings are set aside meanwhile.
    aside = {c: f"own_{c}" for c in ("lang_pred", "score") if c in docs.columns}
    found = languages.identify(docs.withColumnsRenamed(aside), languages.fit_languages(docs))
    return found.where(f"lang_pred != '{languages.UNKNOWN}'").select(
        *[F.col("lang_pred" if c == "lang" else aside.get(c, c)).alias(c) for c in docs.columns])


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document stays of each class of similar texts."""
    return similarity.one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages stay where they occur first and go everywhere else."""
    return passages.remove_passages(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents appear as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds the SentencePiece numbers of every text."""
    return pieces.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("languages", keep_known_languages),
    ("similar documents", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("tokens", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the ``documents`` of ``sf_dir``, each written and read again; returns the last result."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
