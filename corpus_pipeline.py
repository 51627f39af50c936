"""From raw documents to encoded training text, in five stages.

Each stage takes what the one before it kept. The first four drop documents
and return the others as they are, with all their columns; the last encodes
what is left. Stages are written as tables in the folder that
``spark.checkpoint.dir`` names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from latelake.llm import contamination, encoding, languages, near_duplicates, quality
from latelake.llm.queries import language_model, quality_model
from latelake.llm.vocabulary import tokenizer_path
from latelake.llm.work import stored
from latelake.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, which get no language; text in a language never learned stays."""
    return languages.in_known_language(docs, language_model(spark, sf_dir))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are likelier junk than not."""
    return quality.of_good_quality(docs, quality_model(spark, sf_dir), threshold=0.5)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return near_duplicates.one_of_each_group(docs, length=5, percent=80)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    return contamination.without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document."""
    return encoding.encode_texts(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("language", known_languages),
    ("quality", good_quality),
    ("near duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
