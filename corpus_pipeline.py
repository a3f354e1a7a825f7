"""Convert raw documents to token ids: quality filtering, line and near deduplication, source mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)``. All but the last preserve the input columns. Handling of nulls, empty
texts and duplicate rows is documented by the operator that each stage calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from orderloom.llm.frames import intermediate_tables
from orderloom.llm.jobs import SOURCE_WEIGHTS, load_vocabulary, read_table
from orderloom.llm.line_dedup import deduplicate_lines
from orderloom.llm.minhash_dedup import remove_near_duplicates
from orderloom.llm.mixing import apply_mix, plan_mix
from orderloom.llm.piece_sampling import sample_segmentations
from orderloom.llm.quality_rules import filter_by_quality
from orderloom.workspace import materialize


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass every quality rule. Null and empty texts are dropped."""
    return filter_by_quality(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and update ``n_chars``. Drop documents left with no words."""
    deduplicated = deduplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return remove_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights. Each document appears up to three times, with its original id."""
    return apply_mix(docs, plan_mix(docs, SOURCE_WEIGHTS))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample two segmentations for each input row."""
    return sample_segmentations(docs, load_vocabulary())


STAGES = [
    ("quality_rules", drop_junk),
    ("line_dedup", drop_repeated_lines),
    ("minhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece_sampling", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, storing intermediate results as Parquet in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    with intermediate_tables(spark) as checkpoint:
        for _, stage in STAGES[:-1]:
            docs = checkpoint(stage(spark, docs, sf_dir))
        _, last_stage = STAGES[-1]
        return materialize(last_stage(spark, docs, sf_dir))
