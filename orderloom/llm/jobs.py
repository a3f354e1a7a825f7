"""Jobs that run the corpus operators on a folder of Parquet ``documents``, ``embeddings`` and ``conversations``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, broadcast, col, crc32, lit, sha2, size

from orderloom.files import literal_path
from orderloom.llm import quality_measures
from orderloom.llm.chat_format import rotate_perspectives
from orderloom.llm.embedding_dedup import find_near_duplicate_vectors
from orderloom.llm.language_id import identify_languages, train_language_model
from orderloom.llm.line_dedup import remove_repeated_lines
from orderloom.llm.minhash_dedup import near_duplicate_documents
from orderloom.llm.mixing import plan_mix, cyclic_weights
from orderloom.llm.piece_lattice import Vocabulary
from orderloom.llm.piece_sampling import sample_segmentations
from orderloom.llm.quality_rules import judge_quality
from orderloom.llm.substring_dedup import remove_repeated_passages
from orderloom.llm.suffix_dedup import remove_repeated_strings
from orderloom.llm.texts import collapse_whitespace

SOURCE_WEIGHTS = cyclic_weights(5, 2, 1)
PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(literal_path(f"{folder}/{name}.parquet"))


def load_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Load a SentencePiece model, defaulting to ``PIECE_MODEL`` under ``$TOKENIZER_DIR``."""
    return Vocabulary.load(
        model_file or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


def embedding_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's link count and connected component at a cosine similarity threshold of 0.9."""
    return find_near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove long lines, frequent lines and runs of lines that already appear earlier in the corpus."""
    deduped_df = remove_repeated_lines(read_table(spark, folder, "documents"))
    return deduped_df.select(
        "doc_id",
        _total_span_length("removed_runs").alias("n_removed_lines"),
        "removed_runs",
        "text",
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic metrics, a flag for short or repetitive text, and the rule cascade's result."""
    metrics = [
        quality_measures.n_words,
        quality_measures.word_chars,
        quality_measures.n_symbols,
        quality_measures.n_dup_lines,
        quality_measures.n_repeat_words,
    ]
    return judge_quality(
        read_table(spark, folder, "documents"), report=metrics
    ).selectExpr(
        "* EXCEPT (kept, rejected_by)",
        "n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed",
        "kept",
    )


def minhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a similarity threshold of 0.75."""
    return near_duplicate_documents(read_table(spark, folder, "documents"))


def sentencepiece_sampling(
    spark: SparkSession, folder: str, model_file: str | None = None
) -> DataFrame:
    """Sample two distinct segmentations of each document and validate them by decoding."""
    return sample_segmentations(
        read_table(spark, folder, "documents"), load_vocabulary(model_file)
    )


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and return per-document removal counts and a hash of the kept bytes."""
    return remove_repeated_strings(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        _total_span_length("removed_spans").alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word windows seen in earlier documents and return removal counts and a hash of the kept words."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        _total_span_length("removed_spans").alias("n_removed"),
        sha2(collapse_whitespace("text"), 256).alias("kept_sha256"),
    )


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Render each conversation from every participant's perspective, with loss masks."""
    return rotate_perspectives(read_table(spark, folder, "conversations"))


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding the 25% of documents marked ``held_out`` from training."""
    docs = read_table(spark, folder, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the word count sampled from each document, with source weights cycling through 5, 2, 1 in name order."""
    mix = plan_mix(read_table(spark, folder, "documents"), SOURCE_WEIGHTS)
    docs_with_quota = mix.documents.join(
        broadcast(mix.quotas), col("sources")[0].eqNullSafe(col("source"))
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return docs_with_quota.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


JOBS = {
    job.__name__: job
    for job in (
        embedding_near_dedup,
        line_dedup,
        quality_rules,
        minhash_near_dedup,
        sentencepiece_sampling,
        suffix_array_dedup,
        substring_dedup,
        chat_perspectives,
        language_id,
        source_mixing,
    )
}


def _total_span_length(spans_column: str) -> Column:
    return aggregate(
        spans_column,
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
