"""The corpus operators applied to the tables of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import (
    byte_cnn,
    decontamination,
    filter_cascade,
    line_cleaning,
    line_templates,
    passage_dedup,
    rule_ensemble,
    simhash,
    source_mixing,
    text_copies,
    token_files,
    vector_codes,
)
from tarmac.llm.frames import stored
from tarmac.session import new_run_dir

#: URL rules by host and path.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents repeated and shuffled so that large sources are held down, whichever they are."""
    return source_mixing.mix_tempered(table(spark, tables_dir, "documents"))


def held_out() -> Column:
    """True for the fifth of all documents that no model learns from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, learned from the labels of four fifths of them."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    scored = rule_ensemble.score_quality(docs, labels, learn_from=~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of four fifths of them."""
    found = byte_cnn.identify_languages(table(spark, tables_dir, "documents"), learn_from=~held_out())
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in every document, with its place and edits."""
    return decontamination.contaminated(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page's URL."""
    return filter_cascade.judge_urls(table(spark, tables_dir, "pages"), URL_RULES)


def line_cleaning_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of line-first cleaning for every document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    fields = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    verdict = line_cleaning.verdict_column(docs)
    return line_cleaning.judge_lines(docs).select("doc_id", *(F.col(verdict)[f].alias(f) for f in fields))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (in hexadecimal) and near-duplicate group of every document."""
    groups = simhash.near_duplicates(table(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def tokenized_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Documents written as token files and read back: place, length and checksum of each."""
    folder = new_run_dir(spark, "token_files")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(table(spark, tables_dir, "documents"), folder, tokenizer, end_id=1)
    return token_files.token_checksums(spark, folder).withColumnRenamed("value", "ids_crc32")


def documents_without_recurring_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines whose template recurs across them."""
    return line_templates.drop_recurring_lines(table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in passages that occur earlier, and a digest of the rest."""
    found = passage_dedup.remove_repeated_passages(table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", "kept_sha256")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the last one of equal text, which stays, and a digest of the text."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return text_copies.mark_copies(docs.withColumn("text_sha256", digest), keep="largest").select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def vector_code_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code and error of every embedding, the error of all embeddings of its label, and a digest of the codebooks."""
    compressed = vector_codes.compress_vectors(table(spark, tables_dir, "embeddings"))
    coded = stored(compressed.vectors, "vector_codes")
    # Written first, so that Spark knows how small the table of labels is.
    labels = stored(coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")), "label_errors")
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(vector_codes.codebooks_digest(compressed.codebooks)).alias("codebooks_sha256"),
    )
