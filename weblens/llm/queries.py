"""Jobs over a folder of ``<table>.parquet`` files that apply the operators and return their results in brief."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.llm import (ball_tree, chat_format, hamming_index, html_extraction, language_id, near_duplicates,
                         piece_codec, source_divergence, source_mixing, spelling_variants, surrogates, toxicity, warc)
from weblens.session import new_work_dir


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every web page, with its length in code points."""
    texts = html_extraction.extract_main_text(_table(spark, sf_dir, "pages"))
    return texts.select("page_id", "url", F.col("main_text").alias("text"),
                        F.length("main_text").cast("long").alias("n_chars"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every web page after a round trip through web archives: size, digest and which page it revisits."""
    path = new_work_dir(spark, "archives")
    warc.write_captures(_table(spark, sf_dir, "pages"), path)
    captures = warc.assemble_transactions(warc.read_records(spark, path).drop("payload"))
    return captures.select(
        F.col("metadata.fields")["page-id"].try_cast("long").alias("page_id"), "response.payload_bytes",
        "response.payload_digest", "response.record_type",
        F.regexp_extract("response.refers_to", r"^urn:capture:(-?\d+):", 1).try_cast("long").alias("refers_to"))


def chat_digests(events: DataFrame) -> DataFrame:
    """Digest of every conversation's turns and loss text, read back from its formatted text."""
    chats = chat_format.format_chats(chat_format.fold_events(events))
    read = chats.select("conv_id", "formatted", chat_format.parse_turns(F.col("formatted")).alias("turns"),
                        chat_format.loss_text(F.col("segments")).alias("loss"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that are alike in at least 85 % of their three-word shingles."""
    return near_duplicates.near_duplicate_components(_table(spark, sf_dir, "documents"), words=3, threshold=0.85)


def top_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five highest integer inner products of every fiftieth vector with all others."""
    return ball_tree.top_inner_products(_table(spark, sf_dir, "embeddings"), F.col("id") % 50 == 0, k=5)


def near_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The twenty nearest neighbours found of every twentieth vector."""
    return hamming_index.nearest_vectors(_table(spark, sf_dir, "embeddings"), F.col("id") % 20 == 0, k=20)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, by a network that never saw a quarter of the labels."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    network = language_id.train(docs.where(~held_out))
    found = language_id.predict_language(docs.select("doc_id", "text"), network)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    found = piece_codec.encode_pieces(_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.size("piece_ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of each source as a mix takes them: every one at least once, none from small sources over twice."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "source", "text")
    return source_mixing.mix_sources(docs, max_repeats=2.0).drop("text")


def pseudonymous_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with surrogates for its personal data, and what was replaced."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, surrogate_key(spark))


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, by a classifier that never saw a fifth of the labels."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    classifier = toxicity.train(docs, _table(spark, sf_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, classifier).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def audited_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How each source's word use differs from its language's other sources and from the language as a whole."""
    return source_divergence.audit_sources(_table(spark, sf_dir, "documents"))


def spelling_forms(docs: DataFrame) -> DataFrame:
    """The common form behind every rare spelling in the texts of ``docs``."""
    return spelling_variants.group_variants(spelling_variants.count_words(docs))


def surrogate_key(spark: SparkSession) -> str:
    """The secret behind all surrogates: the setting spark.weblens.surrogateKey.

    Where it is not set, the session draws a key of its own, which ends with
    it: nobody can undo these surrogates or match them with another session's.
    """
    if not spark.conf.get("spark.weblens.surrogateKey", ""):
        spark.conf.set("spark.weblens.surrogateKey", secrets.token_hex(32))
    return spark.conf.get("spark.weblens.surrogateKey")
