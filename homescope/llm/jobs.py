"""The operators of this package over the stored tables: functions of ``(spark, data_dir)``."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homescope.llm import alignment, anomalies, html, minhash, packing, pieces, pii, quality, ranking, urls, vectors
from homescope.llm.storage import read_table, stored, tokenizer_file

#: Hosts and path beginnings that are allowed or blocked.
URL_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
             ("block", "net/es/"), ("block", "net/fr/"))
#: Spark setting that holds the secret key of pseudonyms.
KEY_CONF = "spark.homescope.pseudonymKey"


def pseudonym_key(spark: SparkSession) -> str:
    """The key in the session's settings, else a new one: pseudonyms then link within this run only."""
    return spark.conf.get(KEY_CONF, None) or secrets.token_hex(32)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def encoded_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and digest of each document's SentencePiece ids, and digest of the text they decode to."""
    encoded = pieces.encode_pieces(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near copies by three-word shingles, 85 % alike."""
    return minhash.near_duplicates(read_table(spark, data_dir, "documents"), width=3, percent=85)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, with the quarter whose labels did not train marked."""
    scored = quality.score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return scored.select("doc_id", "held_out", "score", "predicted")


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their personal data replaced by pseudonyms of the same format."""
    return pii.pseudonymise(read_table(spark, data_dir, "documents"), pseudonym_key(spark))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule and verdict for every page's url, with decisions carried over redirects and canonical links."""
    pages = read_table(spark, data_dir, "pages")
    judged = urls.judge_urls(pages, urls.alias_links(pages), urls.rule_table(spark, URL_RULES))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest others of every embedding whose id is divisible by 20."""
    return vectors.nearest(read_table(spark, data_dir, "embeddings"), F.col("id") % 20 == 0)


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of embeddings whose cosine is at least 0.95."""
    return vectors.linked(read_table(spark, data_dir, "embeddings"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, without its menus, adverts and other surroundings."""
    pages = read_table(spark, data_dir, "pages")
    return html.extract_main_text(pages, html.fit_extractor(pages))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match the text of each benchmark item best."""
    return ranking.rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it."""
    judged = anomalies.judge_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return judged.select("doc_id", *anomalies.COUNTS, "base_failed", "kept")


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer match in every document."""
    aligned = alignment.align_documents(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                        tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = stored(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned")
    return alignment.weigh_links(aligned).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                                                 "groups_sha256")
