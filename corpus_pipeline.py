"""From raw documents to training data: five stages, each stored before the next one reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.llm import language_id, near_duplicates, piece_codec, source_mixing, surrogates
from weblens.llm.queries import surrogate_key
from weblens.llm.tables import store


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set every document's language; documents without any text in a language go."""
    found = language_id.predict_language(docs, language_id.train(docs))
    known = found.where(F.col("lang_pred") != language_id.UNKNOWN)
    return known.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put surrogates in the place of personal data."""
    replaced = surrogates.replace_personal_data(docs, surrogate_key(spark))
    return replaced.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources up to twice, and put all in the order of the mix."""
    mixed = source_mixing.mix_sources(docs, max_repeats=2.0)
    ordered = mixed.repartitionByRange("mix_order", "doc_id").sortWithinPartitions("mix_order", "doc_id")
    return ordered.select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add every text's token ids."""
    return piece_codec.encode_pieces(docs).drop("decoded")


STAGES = [
    ("language ID", identify_language),
    ("MinHash near-dedup", drop_copies),
    ("PII surrogates", hide_personal_data),
    ("source mixing", mix_sources),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of ``sf_dir`` after all stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.lower().replace(" ", "_"))
    return docs
