"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept and returns the same
columns, but for the last, which returns the packed pieces.  :func:`run`
writes every stage's result to the shared checkpoint folder, so a later
stage, or a lost executor, never repeats an earlier one.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.llm.common import read_table, stored
from dispatchlens.llm.contamination import find_contamination
from dispatchlens.llm.packing import pack_documents
from dispatchlens.llm.quality import apply_quality_rules
from dispatchlens.llm.repeats import remove_repeats
from dispatchlens.llm.similarity_join import join_similar


def _with_text(docs: DataFrame, like: DataFrame, text: Column) -> DataFrame:
    """The columns of ``like`` from the struct ``row``, with a new text and its length."""
    new = {"text": F.col("new_text"), "n_chars": F.length("new_text").cast("long")}
    return docs.withColumn("new_text", text).select(*[new.get(c, F.col("row")[c]).alias(c) for c in like.columns])


def _unchanged(docs: DataFrame) -> list[str]:
    return [c for c in docs.columns if c != "text"]


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules; take common lines out of the others."""
    judged = apply_quality_rules(docs, carry=_unchanged(docs)).filter("kept")
    return _with_text(judged, docs, F.col("clean_text"))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near-duplicates."""
    groups = join_similar(docs, percent=80).filter("doc_id is null or doc_id = component_id")
    chosen = stored(groups.groupBy("doc_id").count(), "kept-documents")
    kept = docs.join(chosen, docs["doc_id"].eqNullSafe(chosen["doc_id"]), "left_semi")
    return kept if chosen.filter("count > 1").isEmpty() else kept.dropDuplicates(["doc_id", "text"])


def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave passages of about 40 words or more in one place only; documents without a word left go."""
    cut = remove_repeats(docs, length=240, anchor=64, carry=_unchanged(docs), keep_first=True, whole_words=True)
    return _with_text(cut, docs, F.col("kept").cast("string")).filter(F.col("text").rlike(r"[^ \t-\r]"))


def benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(stored(found.select("doc_id").distinct(), "contaminated"), "doc_id", "left_anti").select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the tokens of what is left into training sequences."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark leaks", benchmark_leaks),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
