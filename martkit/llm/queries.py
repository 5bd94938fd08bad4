"""The corpus operators applied to the tables of a folder.

Each query takes a session and the folder that holds ``documents``, ``labels``, ``embeddings`` and
``pages`` as Parquet, and covers the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm import (language_model, languages, manifest, mixing, passages, pieces, quality, similarity, suffixes,
                         tokens, urls, vectors, whitening)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out(groups: int) -> Column:
    return F.expr(f"coalesce(crc32(cast(doc_id as string)) % {groups} = 2, false)")


def score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text figures of every document, whether it fails the basic limits, and whether it is kept: it must
    read like the documents that ``labels`` calls good."""
    trusted = _table(spark, folder, "labels").where("quality = 1")
    judged = quality.judge_quality(_table(spark, folder, "documents"), trusted)
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    return judged.select("doc_id", *quality.FIGURES, failed.alias("base_failed"), (~failed & F.col("passed")).alias("kept"),
                         "score")


def identify_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang", _held_out(4).alias("held_out"))
    model = languages.fit_languages(docs.where("not held_out"))
    return languages.identify(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def group_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of similar texts that every document belongs to."""
    return similarity.similarity_classes(_table(spark, folder, "documents")).drop("copy")


def write_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the tokens of all documents to record files and reads them back."""
    return tokens.token_report(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))


def find_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that an earlier document, or an earlier part of the same one, already has."""
    return passages.repeated_passages(_table(spark, folder, "documents")).drop("copy")


def filter_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed.  Addresses that a rule covers teach the classifier."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    ruled = urls.match_rule(urls.split_url(pages), urls.RULES).select("url", F.col("ruling").alias("verdict"))
    return urls.judge_urls(pages, ruled).select("page_id", "host", "path", "rule", "verdict")


def mix_document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix of sources takes of every document."""
    return mixing.mix_report(_table(spark, folder, "documents"))


def score_document_fluency(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of every document by a model of those that are not held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", _held_out(7).alias("held_out"))
    return language_model.score(docs, language_model.train(docs.where("not held_out"))).drop("text")


def encode_document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The SentencePiece numbers of every document, and whether decoding them gives back its text."""
    model = _tokenizer("piece_bpe_32k.model")
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return pieces.decode_texts(pieces.encode_texts(docs, model), model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids",
        (F.coalesce("text", F.lit("")) == F.col("decoded")).alias("restored"))


def group_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and class of every embedding; the first vector of each class is kept."""
    found = vectors.near_vectors(_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def whiten_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings on their eight leading components, scaled to variance one."""
    return whitening.whiten(_table(spark, folder, "embeddings"))


def cut_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without the strings that an earlier one has."""
    return suffixes.cut_repeated_bytes(_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def prove_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's digest and proof in a manifest of all documents, and whether a copy is still the same.

    The copy has lost its line breaks wherever the checksum of ``doc_id`` is even, so that only documents
    without one still belong to the manifest there."""
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    changed = F.coalesce(F.expr("crc32(cast(doc_id as string)) % 2 = 0 and contains(text, '\n')"), F.lit(False))
    copied = F.when(changed, manifest.row_digest(*fields[:-1], F.replace("text", F.lit("\n"), F.lit(""))))
    proofs = manifest.check_proofs(manifest.prove(_table(spark, folder, "documents"), manifest.row_digest(*fields), copied))
    digests = {"leaf": "leaf", "subroot": "subroot", "root": "root", "proof_digest": "proof_sha256", "folded": "folded_root"}
    return proofs.select("doc_id", *[F.lower(F.hex(c)).alias(name) for c, name in digests.items()],
                         (F.col("folded") == F.col("root")).alias("verified"))
