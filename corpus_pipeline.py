"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the input table directory. All
stages except the last preserve the input columns. See `millrace.llm.documents` for the handling
of null and empty text, duplicate rows, extra columns and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import decontamination, host_rules, jobs, line_runs, simhash
from millrace.session import configure, scratch_scope, new_work_dir


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null or empty text) or come from a rejected source."""
    configure(spark)
    return host_rules.drop_rejected(docs, address="source")


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate three-line runs, lines with fifty words and whole texts, keeping the first occurrence.

    `n_chars` is recomputed for modified texts. Documents left without words by deduplication are
    dropped; documents that had no words in the input are kept.
    """
    configure(spark)
    wrapped = docs.select("doc_id", "text", F.struct("*").alias("row"))
    cleaned = line_runs.remove_repeated_runs(wrapped).filter(
        r"n_lines_removed = 0 OR text RLIKE '\\S'"
    )
    n_chars = F.expr("if(n_lines_removed = 0, row.n_chars, length(text))")
    updated_row = (
        F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return cleaned.select(updated_row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates using SimHash, keeping the row with the smallest ID in each group."""
    configure(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words are quoted from the benchmark."""
    return decontamination.drop_contaminated(
        docs, jobs.read_corpus_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and assign each chunk a position in a 4096-token sequence."""
    configure(spark)
    return jobs.build_packing_report(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_dir = new_work_dir(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(output_dir)
        docs = spark.read.parquet(output_dir)
    return docs
