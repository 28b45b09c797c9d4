"""From raw documents to packed training sequences: rules, near duplicates, repeated passages, packing.

STAGES lists the steps in order.  Each takes (spark, docs, tables_dir) and
returns a DataFrame; all but the last return documents with the columns they
came with.  `run` applies them to the documents table, each to the stored
result of the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.near_duplicates import keep_one_of_each
from tidemark.llm.packing import TOKENIZER_FILE, pack_documents
from tidemark.llm.quality_rules import keep_good
from tidemark.llm.repeated_passages import drop_repeated
from tidemark.llm.stored import stored
from tidemark.llm.word_ids import tokenizer_path
from tidemark.session import new_work_dir
from tidemark.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that break no quality rule."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest doc_id."""
    return keep_one_of_each(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of 100 bytes that occur earlier; ``n_chars`` follows the text."""
    rest = drop_repeated(docs)
    return rest.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in rest.columns else rest


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_path(TOKENIZER_FILE))


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    path = new_work_dir(spark, "corpus-pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        docs = stored(stage(spark, docs, tables_dir), f"{path}/{number}")
    return STAGES[-1][1](spark, docs, tables_dir)
