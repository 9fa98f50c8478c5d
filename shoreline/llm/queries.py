"""The operators applied to their tables, one function of ``(spark, data_dir)`` each.

``data_dir`` holds one Parquet dataset per table: ``documents``, ``labels``,
``embeddings`` and ``pages``.  Tokenizer files are looked up in the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.llm import (divergence, fingerprints, jaccard_join, language, main_text, packing, quality, secrets,
                           vector_packing)
from shoreline.llm.labelled_pages import labelled_pages
from shoreline.sources.tables import read_table

#: Good documents that the quality target is counted from, at most.
TARGET_DOCUMENTS = 20_000


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def good_documents(docs: DataFrame, labels: DataFrame, most: int = TARGET_DOCUMENTS) -> DataFrame:
    """About ``most`` documents labelled as good and not toxic, picked by a hash of their id.

    The ids are few enough to broadcast, so no text is shuffled.
    """
    ids = labels.where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id").distinct()
    share = int((1 << 20) * min(1.0, most / max(1, ids.count())))
    picked = ids.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share)
    return docs.join(F.broadcast(picked), "doc_id", "left_semi")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, predicted from its text alone; a quarter of the documents is never learnt from."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    net = language.train(docs.where(~held_out))
    return language.identify(docs.select("doc_id", "text", held_out.alias("held_out")), net).drop("text")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles are at least three quarters the same."""
    return jaccard_join.near_duplicates(read_table(spark, data_dir, "documents"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, and its likeness after the second half was overwritten."""
    return fingerprints.robustness(read_table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place and hash of every secret in the documents."""
    forest = secrets.train_forest(secrets.labelled_findings(spark))
    return secrets.secrets(read_table(spark, data_dir, "documents"), forest)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of every document relative to known good ones, and whether it is selected."""
    docs = read_table(spark, data_dir, "documents")
    good = good_documents(docs, read_table(spark, data_dir, "labels"))
    return quality.resample(docs, good).select("doc_id", "importance", "sampling_key", "selected")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of 2048 tokens."""
    return packing.pack(read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    model = main_text.ContentModel().fit(labelled_pages())
    found = main_text.extract(read_table(spark, data_dir, "pages").select("page_id", "url", "html"), model)
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def filled_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of 4096 tokens that need no padding."""
    return vector_packing.pack(read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"))


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the word use of every source is from the other sources of its language, and the words that set it apart."""
    return divergence.audit(read_table(spark, data_dir, "documents"))
