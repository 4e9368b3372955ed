"""The corpus pipeline: from raw documents to token sequences for training.

Each stage takes the documents that the one before it kept.  ``run`` applies them all;
what a stage returns is stored in the cluster's shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salonlens.llm.exact_dedup import drop_exact_duplicates
from salonlens.llm.near_dedup import drop_near_duplicates
from salonlens.llm.packing import pack, word_tokenizer
from salonlens.llm.store import stored, table
from salonlens.llm.surrogates import without_personal
from salonlens.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject; it learns from the labels beside them."""
    return drop_toxic(docs, table(spark, sf_dir, "labels"))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each distinct text."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its runs of five words."""
    return drop_near_duplicates(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by invented values."""
    return without_personal(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids in sequences of one length."""
    return pack(docs, word_tokenizer())


STAGES = [
    ("remove_toxic", remove_toxic),
    ("remove_copies", remove_copies),
    ("remove_near_copies", remove_near_copies),
    ("replace_personal_data", replace_personal_data),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder and return the packed pieces."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
