"""The corpus pipeline: from raw documents to packed training sequences.

Each stage is a function of (spark, docs, root) that takes the documents its predecessor kept;
``root`` holds the other tables. A stage's result is written before the next one reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hostelry.llm import bpe, jobs, language, packing, simhash, toxicity
from hostelry.session import new_output_dir


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents for which no language is likelier than all others together, and hand the
    language found on in ``lang``."""
    return language.keep_identified(docs, language.fit_languages(docs))


def remove_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the toxicity model, learned from the labelled ones, marks."""
    labels = jobs.table(spark, root, "labels")
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(jobs.labelled_documents(docs, labels)))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group whose fingerprints of 3-word shingles are linked by 3
    or fewer differing bits."""
    return simhash.keep_one_of_each_group(docs, shingle=3, max_distance=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut the documents' tokens into training sequences of power-of-two lengths."""
    return packing.pack(docs, bpe.vocabulary_file())


STAGES = [
    ("language", identify_language),
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table; every stage's rows stay in a new folder
    under the session's shared folder."""
    out = new_output_dir(spark, "corpus")
    docs = jobs.table(spark, root, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{out}/{number}-{name}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
