"""From raw documents to token files for training, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame. ``run`` writes every
stage's result as Parquet to the shared folder and reads it again as the next one's input,
so a lost executor never sends the work back past the last finished stage.

Every stage takes nulls in any column, and an empty table gives an empty one. All but the last
return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tarmac.llm import decontamination, line_cleaning, simhash, source_mixing, token_files
from tarmac.llm.frames import stored
from tarmac.llm.queries import table
from tarmac.session import new_run_dir


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove failing lines, and documents that are too short, repeat themselves or lose too much.

    Documents without text go, as they are too short. Repeated rows are judged alike.
    """
    return line_cleaning.clean_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document of smallest id of every group of near-duplicates.

    Of repeated rows one stays; a null id only stays in a group without any other.
    """
    return simhash.keep_one_of_each(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove documents that contain a benchmark item; items without words match nothing."""
    return decontamination.drop_contaminated(docs, table(spark, tables_dir, "benchmark"))


def source_mixture(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and shuffle documents so that large sources are held down.

    Documents without a source form a source of their own. A document may be left out, or come several times.
    """
    return source_mixing.mix_tempered(docs).select(docs.columns)


def token_output(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the mixture as token files in its shuffled order; returns each document's place in them.

    A null text has the closing id alone.
    """
    folder = new_run_dir(spark, "training_tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(docs, folder, tokenizer, end_id=1, sort_by_id=False)
    return token_files.token_checksums(spark, folder).withColumnRenamed("value", "ids_crc32")


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("benchmark_decontamination", benchmark_decontamination),
    ("source_mixture", source_mixture),
    ("token_output", token_output),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
