"""From raw documents to an encoded training corpus, in five stages.

Each stage takes (spark, docs, folder), works on all documents that the stage before it kept, and
returns a table that is written before the next stage reads it.  All stages but the last return
the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from churnscope.llm import bpe, language, mixing, pii, queries, simhash
from churnscope.session import work_path


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a key of each row, `row_key`, from its place in the files: doc_id may be null or repeated."""
    return docs.withColumn("row_key", F.xxhash64("_metadata.file_path", "_metadata.row_index"))


def _by_row(docs: DataFrame) -> DataFrame:
    """The documents with the key of each row as their doc_id."""
    return _numbered(docs).withColumn("doc_id", F.col("row_key")).drop("row_key")


def _matching(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents whose row_key is in `kept`."""
    return _numbered(docs).join(kept.select("row_key").distinct(), "row_key", "left_semi").select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in which no language has the larger part, texts without letters included."""
    model = language.fit(docs.where(~queries.held_out()))
    found = language.identify(_by_row(docs), model).withColumnRenamed("doc_id", "row_key")
    return _matching(docs, found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") > 0.5)))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: that with the smallest id, or any if none has an id."""
    groups = simhash.near_duplicates(_by_row(docs)).select(F.col("doc_id").alias("row_key"), "component_id")
    ids = _numbered(docs).select("row_key", "doc_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"]
    return _matching(docs, groups.join(ids, "row_key").groupBy("component_id").agg(first.alias("row_key")))


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind; every document stays."""
    return pii.redact(docs, pii.train())


def balanced_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take nine tenths of the tokens so that domains, languages and sources come near equal weights; no document twice."""
    named = _numbered(docs).withColumn("doc_id", F.coalesce("doc_id", F.xxhash64("text")))  # the draw goes by doc_id
    return _matching(docs, mixing.mix(named, 0.9, 1, keep=["row_key"]))


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with its language and source."""
    ids = bpe.encode_documents(docs, bpe.read_ranks(), "lang", "source")
    return ids.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each_group),
    ("personal data", without_personal_data),
    ("source mixing", balanced_sources),
    ("byte-level encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(at := work_path(spark, f"corpus-stage-{number}"))
        docs = spark.read.parquet(at)
    return docs
