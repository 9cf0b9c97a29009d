"""Corpus jobs: each applies one operator to a whole table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from churnscope.llm import (
    alignment, bpe, byte_repeats, collocations, contamination, embeddings, language, mixing, perplexity, pii, quality_rules, simhash, substring,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: a quarter of all ids, by their checksum."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def language_identification(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labelled documents that are not held out."""
    docs = _table(spark, folder, "documents")
    model = language.fit(docs.where(~held_out()))
    found = language.identify(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "n_languages")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document."""
    return pii.personal_data(_table(spark, folder, "documents"), pii.train())


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents and epochs chosen to give domains, languages and sources equal weight in half the corpus's tokens."""
    return mixing.mix(_table(spark, folder, "documents"))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return bpe.round_trip_digests(_table(spark, folder, "documents"), bpe.read_ranks())


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and quality verdict of every document, with cutoffs learned from the labelled ones."""
    return quality_rules.judge(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 13-word passages that an earlier one holds."""
    return substring.remove_repeats(_table(spark, folder, "documents"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 100-byte strings that occur earlier in the corpus."""
    return byte_repeats.remove_repeats(_table(spark, folder, "documents"))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return embeddings.near_duplicates(_table(spark, folder, "embeddings"))


def perplexity_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a model of the trusted ones, and whether it is kept."""
    return perplexity.classify(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie inside passages of the benchmark, and the items they come from."""
    return contamination.contaminated_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers meet in every document."""
    return alignment.link_statistics(_table(spark, folder, "documents"), alignment.read_vocabularies())


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words keep company most."""
    return collocations.mine(_table(spark, folder, "documents"))
