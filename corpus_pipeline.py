"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and is written to the shared
folder before the next one starts, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carespark.llm import adaptive_rules, compression_quality, near_duplicates, packing, pseudonyms
from carespark.llm.tables import stored, table


def drop_bad_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that look more like the texts labelled good than like those labelled bad."""
    return compression_quality.keep_good(docs, table(spark, data_dir, "labels"))


def drop_rule_breakers(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents within the limits of their language and source."""
    return adaptive_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_first(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with pseudonyms in place of personal numbers, dates and addresses."""
    return pseudonyms.pseudonymised(docs, pseudonyms.pseudonym_key(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token ids in pieces, with their places in training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality classifier", drop_bad_text),
    ("quality rules", drop_rule_breakers),
    ("near duplicates", drop_near_duplicates),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    result = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        result = stored(stage(spark, result, data_dir), f"stage-{name.replace(' ', '-')}")
    return result
