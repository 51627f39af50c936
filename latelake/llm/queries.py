"""The operators applied to whole tables of a folder, with production settings.

Where an operator learns from labels, texts whose ``crc32(doc_id) % 4`` is 2
are held out, so that its accuracy can be measured on them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latelake.llm import (archives, collocations, contamination, credentials, encoding, languages, lexical_search, licenses, near_duplicates, quality,
                          shards, token_counts, vectors)
from latelake.llm.vocabulary import tokenizer_path
from latelake.sources.tables import read_table


def held_out(key: str = "doc_id") -> Column:
    """Whether a text is kept from learning; false for a null key."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _with_fold(found: DataFrame) -> DataFrame:
    key, *rest = found.columns
    return found.select(key, held_out(key).alias("held_out"), *rest)


def quality_model(spark: SparkSession, tables_dir: str) -> quality.QualityModel:
    """A model of ``labels.quality``, learned from the texts that are not held out."""
    return quality.learn_quality(read_table(spark, tables_dir, "documents").where(~held_out()), read_table(spark, tables_dir, "labels"))


def language_model(spark: SparkSession, tables_dir: str) -> languages.LanguageModel:
    """A model of ``documents.lang``, learned from the texts that are not held out."""
    return languages.learn_languages(read_table(spark, tables_dir, "documents").where(~held_out()))


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, held_out, score and predicted of every document."""
    return _with_fold(quality.score_quality(read_table(spark, tables_dir, "documents"), quality_model(spark, tables_dir)))


def text_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, held_out, lang_pred and score of every document."""
    return _with_fold(languages.predict_languages(read_table(spark, tables_dir, "documents"), language_model(spark, tables_dir)))


def equal_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in eight shards of near equal bytes."""
    return shards.shards_of_equal_bytes(read_table(spark, tables_dir, "documents"), 8)


def text_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))


def similar_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 90% of their three-word shingles."""
    return near_duplicates.similar_groups(read_table(spark, tables_dir, "documents"), length=3, percent=90)


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License wording in every document."""
    return licenses.scan_licenses(read_table(spark, tables_dir, "documents"))


def nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    return vectors.nearest_vectors(embeddings, embeddings.where(F.col("vec_id") % 50 == 0))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page, written to WARC archives and read back."""
    return archives.archived_pages(read_table(spark, tables_dir, "pages"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark wording in every document, by windows of ten words."""
    return contamination.contamination_report(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def encoded_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return encoding.encoding_digests(read_table(spark, tables_dir, "documents"), tokenizer_path("word_bpe_49k.json"))


def secrets_in_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets and linked parts of credentials in every document."""
    return credentials.secret_report(read_table(spark, tables_dir, "documents"))


def best_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.best_texts(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of each language in the documents."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"))
