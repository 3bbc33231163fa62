"""Build training blocks from raw documents: quality filtering, two deduplication passes, decontamination and mixing.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input tables. All but the last
preserve the input columns, regardless of their names. Nulls, duplicate rows and long texts are handled as documented by
each stage's operator, and empty input produces empty output. Texts that are too short after span removal are dropped,
so every document that reaches the mixing stage has no benchmark window and at least 50 words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from marginscope.llm.columns import pack_columns, unpack_columns
from marginscope.llm.decontamination import decontaminate
from marginscope.llm.mixing import plan_mix
from marginscope.llm.quality_rules import MIN_WORDS, apply_rules
from marginscope.llm.queries import SOURCE_WEIGHTS, read_table
from marginscope.llm.repeats import mark_repeats
from marginscope.llm.simhash import drop_near_duplicates
from marginscope.llm.spans import remove_spans
from marginscope.llm.staging import releasing_shuffles
from marginscope.sources.scratch import IterationState


def keep_well_formed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty ones."""
    return unpack_columns(apply_rules(pack_columns(docs)).filter("rejected_by IS NULL"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the row with the lowest id in each group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 200-byte span that occurs more than once."""
    deduplicated = remove_spans(mark_repeats(pack_columns(docs)), "repeated_spans")
    return _refilter_changed_texts(deduplicated, size("repeated_spans") > 0)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap the benchmark, and remove the overlap from the rest."""
    return _refilter_changed_texts(
        decontaminate(pack_columns(docs), read_table(spark, sf_dir, "benchmark")),
        col("n_cut") > 0,
    )


def _refilter_changed_texts(cut: DataFrame, is_changed: Column) -> DataFrame:
    """Reapply the minimum word count to modified texts and recompute their ``n_chars``."""
    row_schema = cut.schema["row"].dataType
    if "n_chars" in row_schema.names:
        new_length = when(
            is_changed, length("text").cast(row_schema["n_chars"].dataType)
        )
        cut = cut.withColumn(
            "row",
            col("row").withField("n_chars", new_length.otherwise(col("row.n_chars"))),
        )
    return unpack_columns(
        cut.filter(~is_changed | col("text").rlike(rf"\A(?:\s*+\S++){{{MIN_WORDS}}}"))
    )


def mix_into_blocks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training blocks, each with its shard, slot, text and document ids."""
    return plan_mix(docs, SOURCE_WEIGHTS).blocks()


STAGES = [
    ("quality_rules", keep_well_formed),
    ("simhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", remove_benchmark_text),
    ("source_mixing", mix_into_blocks),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each result to shared storage as Parquet for the next to read."""
    docs = read_table(spark, sf_dir, "documents")
    state = IterationState("corpus")
    with releasing_shuffles(spark):
        for _, apply_stage in STAGES:
            docs, _ = state.save(apply_stage(spark, docs, sf_dir))
    return docs
