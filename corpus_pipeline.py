"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, data_dir)`` and
returns a DataFrame, which ``run`` stores and reads back as the next one's
``docs``. All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homescope.llm import minhash, packing, pii, quality
from homescope.llm.jobs import pseudonym_key
from homescope.llm.storage import read_table, stored, tokenizer_file

#: Documents with a lower quality score go.
LEAST_QUALITY = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Null texts are judged as empty ones, and repeated rows alike. All columns
    stay as they are, also one named ``score``.
    """
    whole = docs.select("doc_id", "text", F.struct("*").alias("row"))
    scored = quality.score_quality(whole, read_table(spark, data_dir, "labels"))
    return scored.where(F.col("score") >= LEAST_QUALITY).select("row.*")


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies (five words, 80 % alike).

    Of repeated rows with that id one stays; documents without an id stay.
    """
    extra = minhash.near_duplicates(docs).where("NOT kept AND doc_id IS NOT NULL").select("doc_id").distinct()
    named = docs.where("doc_id IS NOT NULL").join(extra, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return named.union(docs.where("doc_id IS NULL").select(named.columns)).select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by keyed pseudonyms of the same format. Rows, null and empty texts stay."""
    return pii.pseudonymise(docs, pseudonym_key(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of 4096. Null and empty texts hold an end mark only."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_copies),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
