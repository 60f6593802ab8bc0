"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before left, and
the folder of tables.  Its result is written as Parquet and read again, so a
stage never recomputes the ones before it and a lost executor costs one stage
at most.

Run it with ``spark-submit corpus_pipeline.py <folder> <output>``.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm import mixing, near_duplicates, packing, personal_data, quality_rules, spare_name
from dugout.session import fresh_location
from dugout.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    quality = spare_name(docs, "quality")
    return quality_rules.with_quality(docs, into=quality).where(F.col(f"{quality}.kept")).drop(quality)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs, size=5, percent=80)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    redacted = personal_data.redact(docs)
    return redacted.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else redacted


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that their sources meet their weights."""
    return mixing.mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of training sequences, with their token ids."""
    return packing.pack_documents(docs, packing.default_tokenizer(), with_ids=True)


STAGES = [
    ("quality_rules", keep_quality),
    ("near_duplicates", keep_one_of_each),
    ("personal_data", redact_personal_data),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``<folder>/documents.parquet``; the result is read from the shared work folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        location = fresh_location(spark, name)
        stage(spark, docs, folder).write.parquet(location)
        docs = spark.read.parquet(location)
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus").getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
