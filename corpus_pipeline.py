"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame.  Its result is
written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.llm import jaccard_join, language, packing, quality, secrets
from shoreline.llm.common import stored
from shoreline.llm.queries import good_documents, tokenizer_path
from shoreline.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that read unlike known good ones."""
    good = good_documents(docs, read_table(spark, data_dir, "labels"))
    return quality.resample(docs, good).where("selected").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in none of the languages that documents are labelled with.

    Without any label no language is known to be wanted, so all documents with a letter stay.
    """
    net = language.train(docs, others=True)
    if net is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    named = language.identify(docs, net, lang_column="_lang", score_column="_score")
    return named.where(F.col("_lang") != language.UNKNOWN).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id.

    Of rows that repeat an id with the same text, one stays.  Rows without an id stay.
    """
    kept = stored(jaccard_join.near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct(), "kept")
    named = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return named.select(*docs.columns).union(docs.where("doc_id is null"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mask."""
    forest = secrets.train_forest(secrets.labelled_findings(spark))
    clean = secrets.scan(docs, forest)
    changed = ~F.col("redacted").eqNullSafe(F.col("text"))
    return clean.withColumn("n_chars", F.when(changed, F.length("redacted").cast("long")).otherwise(F.col("n_chars"))
                            ).withColumn("text", F.col("redacted")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    return packing.pack(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
