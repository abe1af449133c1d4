"""From raw documents to packed training sequences, in five stages.

Poor text goes, one document of each near-duplicate group stays, personal data is masked, sources
are mixed to their weights, and what is left is packed. Each stage reads what the one before it
wrote. Run it with `run(spark, tables_dir)`; the folder holds `documents` and `labels`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm import jaccard, mixing, packing, pii, quality_model
from voltaic.llm.tables import stored
from voltaic.session import table


#: Evens out training steps: no sequence costs over half the attention of a single full piece, or holds a crowd of tiny documents.
SEQUENCE = packing.Limits(tokens=4096, documents=32, attention=4096**2 // 2)


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted to `labels`, rejects."""
    return quality_model.good_documents(docs, table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group linked by a five-word n-gram similarity of 0.8 or more."""
    return jaccard.one_of_each(docs, n=5, percent=80)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind; `n_chars` follows the new text."""
    masked = docs.withColumn("text", pii.redacted("text"))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source to its weight; a document that is taken several times appears as often."""
    return mixing.mixed_documents(docs, mixing.cycling_weight())


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every piece of every document in a sequence within the limits of `SEQUENCE`."""
    return packing.packed_documents(docs, limits=SEQUENCE)


STAGES = [
    ("quality classifier", keep_good_text),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over `documents`; each result is written under the shared folder and read again."""
    docs = table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "corpus-pipeline")
    return docs
