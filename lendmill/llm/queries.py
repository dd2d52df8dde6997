"""Queries that run the operators over an extract with production settings.

Each query takes a session and a directory containing the ``documents``, ``labels``, ``benchmark``,
``pages`` and ``embeddings`` tables, and processes all rows. Where an operator's output is large,
the query reports sizes and checksums instead.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    zeroifnull,
)

from lendmill.llm.decontamination import find_leaks, split_items
from lendmill.llm.embedding_dedup import find_near_duplicate_vectors
from lendmill.llm.language_model import score_documents
from lendmill.llm.packing import pack_documents
from lendmill.llm.quality import fit_quality_model, score_quality
from lendmill.llm.sentence_dedup import find_repeated_sentences
from lendmill.llm.simhash import find_near_duplicate_groups
from lendmill.llm.spans import kept_bytes, removed_bytes
from lendmill.llm.suffix_dedup import find_repeated_bytes
from lendmill.llm.tokenizing import Encoding, tokenizer_path
from lendmill.llm.toxicity import fit_toxicity_model, score_toxicity
from lendmill.llm.web_archive import list_packages, read_pages, write_packages
from lendmill.session import new_scratch_path
from lendmill.sources.extract import read_extract


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and its near-duplicate group."""
    groups = find_near_duplicate_groups(read_extract(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document results of removing duplicate substrings of at least 100 bytes."""
    return _build_removal_report(
        find_repeated_bytes(read_extract(spark, data_dir, "documents"))
    )


def repeated_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document results of removing duplicate runs of sentences."""
    return _build_removal_report(
        find_repeated_sentences(read_extract(spark, data_dir, "documents"))
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed 2048-token sequences and its checksum."""
    return build_training_sequences(read_extract(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on 6/7 of the corpus."""
    return score_documents(
        read_extract(spark, data_dir, "documents"), ~in_fold(2, of=7)
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to web archives in the shared directory, then read back and summarize them."""
    archive_dir = new_scratch_path(spark, "web-archives")
    write_packages(
        read_extract(spark, data_dir, "pages"), archive_dir, datetime.now(UTC)
    )
    return read_pages(list_packages(spark, archive_dir)).select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS html FROM pages),
firsts AS (
    SELECT *, CASE WHEN strlen(html) >= 100
                   THEN nullif(min(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, strlen(html) AS payload_bytes, sha256(html) AS payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM firsts
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels from training."""
    docs, labels = (
        read_extract(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = in_fold(0, of=5)
    scored = score_quality(docs, fit_quality_model(docs, labels.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels from training."""
    docs, labels = (
        read_extract(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = in_fold(2, of=4)
    scored = score_toxicity(docs, fit_toxicity_model(docs, labels.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and group near-duplicate vectors within each label, at a cosine threshold of 0.93."""
    return find_near_duplicate_vectors(read_extract(spark, data_dir, "embeddings"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, leaked benchmark items and maximum overlaps."""
    items = split_items(read_extract(spark, data_dir, "benchmark"))
    return find_leaks(read_extract(spark, data_dir, "documents"), items).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "CAST(size(leaks) AS BIGINT) AS n_items",
        "array_join(leaks.item_id, ',') AS items",
        "nvl(array_max(leaks.question_overlap), 0) AS question_overlap",
        "nvl(array_max(leaks.answer_overlap), 0) AS answer_overlap",
    )


def build_training_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents with the production tokenizer and add the CRC-32 of each chunk's token ids."""
    encoding = Encoding(
        tokenizer_path("word_bpe_49k.json", tokenizer_dir), 1, wordwise=True
    )
    return pack_documents(docs, encoding).select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` assigns a row to ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _build_removal_report(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("long").alias("n_bytes"),
        removed_bytes().alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2(coalesce(kept_bytes(), lit(b"")), 256).alias("kept_sha256"),
    )
