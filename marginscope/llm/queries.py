"""Queries that run each corpus operator with production settings on a folder of tables and return a flat report."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    expr,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    to_json,
    trim,
)

from marginscope.llm.chats import format_chats
from marginscope.llm.columns import utf8
from marginscope.llm.decontamination import mark_contamination
from marginscope.llm.licenses import scan_licenses
from marginscope.llm.minhash import SimilarityRule, find_near_duplicate_groups
from marginscope.llm.mixing import plan_mix, cyclic_weights
from marginscope.llm.periodic_runs import collapse_runs, mark_runs
from marginscope.llm.quality_model import fit_quality_model
from marginscope.llm.quality_rules import MAX_REPEATED_PERCENT, MIN_WORDS, apply_rules
from marginscope.llm.repeats import mark_repeats
from marginscope.llm.simhash import near_duplicate_groups
from marginscope.llm.spans import covered_bytes, with_kept_bytes
from marginscope.llm.token_counts import PieceModel, count_tokens
from marginscope.llm.warc_pages import build_page_index, write_warc
from marginscope.llm.warc_reader import read_warc
from marginscope.sources.scratch import scratch_folder

SOURCE_WEIGHTS = cyclic_weights((5, 2, 1))
PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _array_size(values: Column | str) -> Column:
    return size(values).cast("bigint")


def _join_distinct(values: Column) -> Column:
    return array_join(array_sort(array_distinct(values)), ",")


def repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document is covered by duplicate 200-byte substrings, and a digest of the remainder."""
    return with_kept_bytes(
        mark_repeats(_read_texts(spark, folder)), "repeated_spans"
    ).select(
        "doc_id",
        length(utf8()).cast("bigint").alias("n_bytes"),
        covered_bytes("repeated_spans").alias("n_removed"),
        _array_size("repeated_spans").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_counts(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Count unigram tokens per document. By default, the model is loaded from the ``TOKENIZER_DIR`` directory."""
    model = PieceModel(
        Path(model_path or Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL)).read_bytes()
    )
    return count_tokens(_read_texts(spark, folder), model).select("doc_id", "n_tokens")


def maximal_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Return conversations that are not a prefix of another as ChatML, with their training character spans as JSON."""
    chats = format_chats(read_table(spark, folder, "conversations"))
    return chats.withColumn("trained_spans", to_json("trained_spans"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a classifier trained on weak labels from the same corpus."""
    docs = _read_texts(spark, folder)
    scored = fit_quality_model(docs).score(docs)
    return scored.selectExpr(
        "doc_id", "quality_score AS score", "quality_score >= 0.5 AS kept"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's counts, whether it is too short or repetitive, and whether it passes all quality rules."""
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return apply_rules(_read_texts(spark, folder), counts=counts).selectExpr(
        "doc_id",
        *counts,
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words AS base_failed",
        "rejected_by IS NULL AS kept",
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's verbatim license match positions, all matched labels, and maximum containment score."""
    scanned = scan_licenses(_read_texts(spark, folder))
    return scanned.withColumn(
        "named", F.filter("licenses", lambda finding: finding["verbatim"])
    ).select(
        "doc_id",
        "n_words",
        _array_size("named").alias("n_base"),
        array_min("named.word").alias("first_word"),
        array_max("named.word").alias("last_word"),
        _join_distinct(col("named.label")).alias("base_labels"),
        _join_distinct(col("licenses.label")).alias("labels"),
        coalesce(array_max("licenses.containment"), lit(0.0)).alias("score"),
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives in scratch storage, read them back, and return the page index."""
    pages = read_table(spark, folder, "pages")
    archives = write_warc(pages, str(scratch_folder(spark, "warc")))
    return build_page_index(read_warc(archives), pages.schema["page_id"].dataType).drop(
        "url"
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words in each document overlap the benchmark, with a count and digest of the matched items."""
    return mark_contamination(
        _read_texts(spark, folder), read_table(spark, folder, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("hit_items").alias("n_items"),
        sha2(array_join("hit_items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words each document contributes to a source-weighted mix the same size as the corpus."""
    return plan_mix(read_table(spark, folder, "documents"), SOURCE_WEIGHTS).usage()


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the minimum id in its near-duplicate group."""
    return near_duplicate_groups(_read_texts(spark, folder)).select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def resembling_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's five-word shingle count and the minimum id in its MinHash group at 85% similarity."""
    return find_near_duplicate_groups(
        read_table(spark, folder, "documents"), SimilarityRule(min_percent=85)
    )


def run_report(docs: DataFrame) -> DataFrame:
    """Report each document's periodic run count, its longest run, and digests of all runs and of the collapsed text."""
    longest_run_sql = "array_min(transform(runs, run -> struct(-run.length, run))).run"
    serialized_runs_sql = "array_join(transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || chr(10)), '')"
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s(?:\s+|(?<! ))", " ")
    )
    return (
        collapse_runs(mark_runs(docs.select("doc_id", "text")))
        .withColumn("longest", expr(longest_run_sql))
        .select(
            "doc_id",
            _array_size("runs").alias("n_runs"),
            "longest.start",
            "longest.length",
            "longest.period",
            expr("1000 * longest.length div longest.period").alias("exponent_milli"),
            sha2(expr(serialized_runs_sql), 256).alias("runs_sha256"),
            sha2(normalized_text, 256).alias("collapsed_sha256"),
        )
    )
