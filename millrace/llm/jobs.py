"""End-to-end jobs: each applies one operator to a whole table in a folder of `<name>.parquet` tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from millrace.llm import (
    decontamination,
    host_rules,
    line_runs,
    packing,
    paragraphs,
    pseudonyms,
    quality_model,
    simhash,
    sparse_suffixes,
    tokens,
    warc,
)
from millrace.session import configure, new_work_dir

# Spark redacts settings with "secret" in their name from its logs.
PSEUDONYM_SECRET_CONF = "spark.millrace.pseudonyms.secret"

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
SEQUENCE_LENGTH = 4096


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `pages` or `benchmark` table, including any extra columns."""
    return configure(spark).read.parquet(f"{data_dir}/{table_name}.parquet")


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the weakly supervised quality model on the documents, and score them all."""
    docs = _texts(spark, data_dir)
    return quality_model.score(docs, quality_model.train(docs)).drop("text")


def archive_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, and list the records that are read back from them."""
    pages = read_corpus_table(spark, data_dir, "pages")
    output_dir = archive_dir or new_work_dir(spark, "archives")
    warc.write_archives(pages, output_dir)
    return warc.read_archives(spark, output_dir).drop("payload", "refers_to_record")


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Tokenize and pack the documents, and report the placement of each chunk."""
    return build_packing_report(_texts(spark, data_dir), tokenizer_file)


def build_packing_report(
    docs: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Return the packed chunks of `docs`, with a checksum in place of their token ids.

    The default tokenizer is loaded from the directory in the TOKENIZER_DIR environment variable.
    """
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = tokens.tokenize_and_split(
        docs, tokenizer_file, EOS_TOKEN_ID, SEQUENCE_LENGTH
    )
    checksummed = chunks.selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
    )
    return packing.pack_sequences(checksummed, SEQUENCE_LENGTH)


def dedup_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and passages that duplicate earlier ones."""
    return paragraphs.remove_similar_paragraphs(_texts(spark, data_dir))


def judge_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the quality rules for every document and its source host."""
    evaluated = host_rules.evaluate_documents(
        read_corpus_table(spark, data_dir, "documents")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    reason_cols = ("rule_failed", "host", "host_failure_rate", "host_rejected")
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", *reason_cols)


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of three lines, shorter runs with fifty or more words, and whole texts."""
    return line_runs.remove_repeated_runs(_texts(spark, data_dir))


def pseudonymize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize personal data in the documents, using the key in the `PSEUDONYM_SECRET_CONF` setting.

    If it is unset, the key is a digest of all original texts. Pseudonyms are then stable across runs
    over the same corpus but not across corpora, and anyone with the originals can derive the key.
    """
    docs = _texts(spark, data_dir)
    digest_exprs = (
        f"sum(cast(xxhash64({salt}, text) AS decimal(38)))" for salt in (1, 2)
    )
    key = spark.conf.get(PSEUDONYM_SECRET_CONF, None) or " ".join(
        map(str, docs.selectExpr(*digest_exprs).first())
    )
    return pseudonyms.pseudonymize(docs, key)


def dedup_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of fifty or more words that duplicate earlier ones."""
    return sparse_suffixes.remove_repeats(_texts(spark, data_dir))


def check_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and summarize the matching items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(
        _texts(spark, data_dir), benchmark
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
        "longest_match",
    )


def group_by_simhash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group."""
    return simhash.group_near_duplicates(_texts(spark, data_dir)).drop("text")


ALL = (
    score_quality,
    judge_by_host,
    dedup_lines,
    dedup_passages,
    dedup_paragraphs,
    group_by_simhash,
    check_contamination,
    pseudonymize_documents,
    pack_documents,
    archive_pages,
)
