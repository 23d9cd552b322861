"""The corpus operators applied to the corpus tables with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.llm.common import read_table
from dispatchlens.llm.contamination import find_contamination
from dispatchlens.llm.conversations import repair_conversations
from dispatchlens.llm.html_text import extract_text
from dispatchlens.llm.language_model import score_likelihood
from dispatchlens.llm.licenses import Template, scan_licenses
from dispatchlens.llm.lines import drop_common_lines
from dispatchlens.llm.packing import pack_documents
from dispatchlens.llm.periods import collapse_runs
from dispatchlens.llm.quality import apply_quality_rules
from dispatchlens.llm.repeats import remove_repeats
from dispatchlens.llm.similarity_join import join_similar
from dispatchlens.llm.toxicity import fit_toxicity, score_toxicity
from dispatchlens.llm.urls import HostRule, filter_urls

LICENSE_PHRASES = (
    Template("mit", "under the mit license"),
    Template("apache-2", "apache license version 2"),
    Template("cc-by-nc", "cc by nc"),
)

HOST_RULES = (
    HostRule("allow", "com"),
    HostRule("block", "example.com", "/en/"),
    HostRule("allow", "www.example.com", "/en/"),
    HostRule("block", "net", "/es/"),
    HostRule("block", "net", "/fr/"),
)


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licences every document names, where, and how sure that is."""
    found = scan_licenses(read_table(spark, data_dir, "documents"), LICENSE_PHRASES)
    base = F.filter("places", lambda p: p["base"])
    starts = F.transform(base, lambda p: p["start"])

    def labels(places):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("places")).alias("labels"), "score",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which host rule."""
    return filter_urls(read_table(spark, data_dir, "pages"), HOST_RULES)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of the item they hold."""
    return find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether it passes the quality rules."""
    return apply_quality_rules(read_table(spark, data_dir, "documents")).drop("clean_text")


def _in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to one of several folds by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens placed in training sequences of 1024."""
    return pack_documents(read_table(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"])


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document sounds; a third of them is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(F.col("doc_id"), 3, 1)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable every document is under a language model that six sevenths of them train."""
    held_out = _in_fold(F.col("doc_id"), 7, 2)
    scored = score_likelihood(read_table(spark, data_dir, "documents"), ~held_out)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, without markup and everything around the article."""
    texts = extract_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is left without the 400-byte strings that occur twice or more."""
    cut = remove_repeats(read_table(spark, data_dir, "documents"), length=400)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which group of near-duplicates every document belongs to."""
    return join_similar(read_table(spark, data_dir, "documents"), percent=80)


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is left without the lines that ten documents or more share."""
    cut = drop_common_lines(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def conversation_repairs(turns: DataFrame) -> DataFrame:
    """The faults of every conversation and its cheapest repair; turns marked ``lost`` are missing."""
    return repair_conversations(turns, lost=F.col("lost"))


def word_runs(docs: DataFrame) -> DataFrame:
    """Every document's back-to-back repetitions: how many, the one repeated most often, and digests."""
    repeats = F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("rank"), r["start"], r["period"], r["length"]))
    top = F.array_min(repeats)
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapse_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), top["start"].alias("start"), top["length"].alias("length"),
        top["period"].alias("period"), F.floor(1000 * top["length"] / top["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("kept", 256).alias("collapsed_sha256"),
    )
