"""Language identification with error-correcting output codes (Dietterich and Bakiri, JAIR 1995).

Each language has a codeword, and each bit has a logistic classifier over hashed byte n-grams. The prediction is the
language whose codeword is nearest under loss-weighted decoding (Escalera, Pujol and Radeva, TPAMI 2010), which
weights each bit's loss by its training accuracy on that language.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    row_number,
    sequence,
    xxhash64,
)

from orderloom.llm.frames import (
    select_id_and_text,
    intermediate_tables,
    map_slices,
    iter_slices,
    create_local_df,
    text_bytes,
)
from orderloom.llm.texts import Texts

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
SAMPLE_PER_LANGUAGE = 2000
MAX_LANGUAGES = 1000
MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 18
CHUNK_BYTES = 1 << 17
SHARD_DOCS = 1000
EPOCHS = 5
LEARNING_RATE = 4.0
AMBIGUITY_MARGIN = 0.5


@dataclass(frozen=True)
class LanguageModel:
    """``codewords`` (+1 or -1) and ``bit_weights`` have a row per language; ``classifiers``, one per n-gram bucket."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    classifiers: np.ndarray
    bit_weights: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert each row of per-bit margins to language probabilities, which decrease with codeword distance."""
        distances = sum(
            np.logaddexp(0, -sign * margins)
            @ (self.bit_weights * (self.codewords == sign)).T
            for sign in (1, -1)
        )
        # Two codewords differ in about half their bits, each of which estimates the same log odds.
        likelihoods = np.exp(-2 * (distances - distances.min(axis=1, keepdims=True)))
        return likelihoods / likelihoods.sum(axis=1, keepdims=True)


def identify_languages(
    docs: DataFrame, model: LanguageModel, ambiguity_margin: float = AMBIGUITY_MARGIN
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, its ``score`` (0 to 1) and ``ambiguous`` (the top two scores are close).

    Predictions use the full text and nothing else. Text that is null or has no letters is labelled ``und`` with score
    0 and flagged as ambiguous, as is every text if the model has no languages. Ties go to the first language in code
    point order. Rows are scored independently, so null ids and duplicate rows are preserved. Other columns are
    ignored, and empty input returns an empty result.
    """

    def predict_batch(batch: pa.RecordBatch) -> list:
        # The extra last column represents UNDETERMINED, which is predicted when all other scores are 0.
        scores = np.zeros((len(batch), len(model.languages) + 1))
        is_scorable = (
            pc.match_substring_regex(batch["text"], LETTER_PATTERN)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        is_scorable &= bool(model.languages)
        if is_scorable.any():
            scores[is_scorable, :-1] = model.decode(
                _margins(batch["text"].filter(is_scorable), model.classifiers)
            )
        labels = np.where(is_scorable, scores.argmax(axis=1), len(model.languages))
        predictions = pa.array([*model.languages, UNDETERMINED]).take(labels)
        top_two = np.sort(scores, axis=1)[:, -2:]
        return [
            batch["doc_id"],
            predictions,
            top_two[:, -1],
            ~is_scorable | (top_two[:, -1] - top_two[:, 0] < ambiguity_margin),
        ]

    schema = "doc_id bigint, lang_pred string, score double, ambiguous boolean"
    return map_slices(select_id_and_text(docs), predict_batch, schema)


def train_language_model(
    labelled_df: DataFrame,
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns, using at most ``sample_per_language`` rows per language.

    Rows are sampled by a seeded hash of ``doc_id`` and text, so training is deterministic. Rows with no language or no
    letters are ignored, and duplicate rows count once. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` languages.
    """
    spark = labelled_df.sparkSession
    valid_df = labelled_df.selectExpr(
        "doc_id", "CAST(text AS string) AS text", "CAST(lang AS string) AS lang"
    )
    valid_df = valid_df.filter(isnotnull("lang") & col("text").rlike(LETTER_PATTERN))
    counts = sorted(
        valid_df.groupBy("lang")
        .agg(count_distinct(xxhash64("doc_id", "text")))
        .take(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = tuple(lang for lang, _ in counts)
    codewords = make_codewords(len(counts), seed)
    if len(languages) < 2:
        return LanguageModel(
            languages,
            codewords,
            np.zeros((1 << FEATURE_BITS, 0)),
            np.ones(codewords.shape),
        )

    # Downsample to about twice the sample size first, to keep window partitions small for very common languages.
    rates = [
        (lang, label, 2 * sample_per_language / count)
        for label, (lang, count) in enumerate(counts)
    ]
    rates = create_local_df(spark, rates, "lang string, label int, rate double")
    hashed_df = valid_df.join(broadcast(rates), "lang").withColumn(
        "draw", xxhash64(lit(seed), "doc_id", "text")
    )
    downsampled_df = (
        hashed_df.filter(col("draw") / 2.0**64 + 0.5 < col("rate"))
        .select("label", "draw", "text")
        .distinct()
    )
    ranked_df = downsampled_df.withColumn(
        "rank", row_number().over(Window.partitionBy("label").orderBy("draw", "text"))
    )
    sample_sizes = [min(count, sample_per_language) for _, count in counts]
    with intermediate_tables(spark) as store:
        sample = store(ranked_df.filter(col("rank") <= sample_per_language))
        classifiers = _fit_classifiers(sample, codewords, sample_sizes)
        accuracy = _bit_accuracy(sample, codewords, classifiers)
    return LanguageModel(
        languages,
        codewords,
        classifiers,
        accuracy / accuracy.sum(axis=1, keepdims=True),
    )


def make_codewords(n_languages: int, seed: int = 0) -> np.ndarray:
    """Return an exhaustive code for up to six languages, otherwise the best-separated of 100 random codes."""
    if n_languages <= 6:
        splits = np.arange(1, 2 ** max(n_languages - 1, 0))
        return 2 * (splits >> np.arange(n_languages)[:, None] & 1) - 1
    rng = np.random.default_rng(seed)
    n_bits = math.ceil(10 * math.log2(n_languages))
    balanced_code = np.tile(2.0 * (np.arange(n_languages) % 2)[:, None] - 1, n_bits)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(100))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    ).astype(np.int64)


def _fit_classifiers(
    sample: DataFrame, codewords: np.ndarray, sample_sizes: list[int]
) -> np.ndarray:
    """Run SGD on shards of the sample in parallel and average their weights (Zinkevich et al., 2010)."""
    n_shards = math.ceil(sum(sample_sizes) / SHARD_DOCS)
    n_bits = codewords.shape[1]

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("draw", "ascending"), ("label", "ascending")])
        examples = list(_extract_features(shard["text"].combine_chunks()))
        labels = shard["label"].to_numpy()
        # Sample languages round-robin so that rare and common languages get equal weight.
        row_iters = [
            itertools.cycle(np.flatnonzero(labels == label))
            for label in np.unique(labels)
        ]
        weights = np.zeros((1 << FEATURE_BITS, n_bits), np.float32)
        n_steps = EPOCHS * max(len(labels), 50 * len(row_iters))
        for step, row_iter in zip(range(n_steps), itertools.cycle(row_iters)):
            row = next(row_iter)
            (features, values), targets = examples[row], codewords[labels[row]] > 0
            active_weights = weights.take(features, axis=0)
            errors = targets - (1 + np.tanh(values @ active_weights / 2)) / 2
            weights[features] = active_weights + np.outer(
                values, LEARNING_RATE * (1 - step / n_steps) * errors
            )
        indices = np.flatnonzero(weights)
        # Use fixed-point integers so the sum does not depend on aggregation order.
        return pa.table(
            {
                "cell": indices,
                "weight": np.rint(weights.ravel()[indices] * 2.0**24).astype(np.int64),
            }
        )

    # Replicate the rows of languages with fewer rows than shards, so every shard trains on every language.
    sample_size = lit(sample_sizes)[col("label")]
    slots = sequence(
        col("rank") - 1, greatest(col("rank"), lit(n_shards)) - 1, sample_size
    )
    sharded_df = sample.withColumn("place", explode(slots)).withColumn(
        "shard", col("place") % n_shards
    )
    weights = (
        sharded_df.repartition(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(train_shard, "cell bigint, weight bigint")
    )
    sums = weights.groupBy("cell").agg(F.sum("weight").alias("weight")).toArrow()
    classifiers = np.zeros((1 << FEATURE_BITS, n_bits), np.float32)
    classifiers.flat[sums["cell"].to_numpy()] = (
        sums["weight"].to_numpy() / 2.0**24 / n_shards
    )
    return classifiers


def _bit_accuracy(
    sample: DataFrame, codewords: np.ndarray, classifiers: np.ndarray
) -> np.ndarray:
    def evaluate_batch(batch: pa.RecordBatch) -> list:
        is_correct = (
            _margins(batch["text"], classifiers) * codewords[batch["label"].to_numpy()]
            > 0
        )
        return [batch["label"], is_correct.tolist()]

    bit_results = map_slices(
        sample, evaluate_batch, "label int, hits array<boolean>"
    ).selectExpr("label", "posexplode(hits)")
    accuracy = np.full(codewords.shape, 0.5)
    for label, bit, hit_rate in (
        bit_results.groupBy("label", "pos")
        .agg(expr("(count_if(col) + 1) / (count(*) + 2)"))
        .collect()
    ):
        accuracy[label, bit] = hit_rate
    return accuracy


def _margins(column: pa.Array, classifiers: np.ndarray) -> np.ndarray:
    return np.array(
        [
            values @ classifiers.take(features, axis=0)
            for features, values in _extract_features(column)
        ],
        np.float64,
    )


def _extract_features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a sparse unit vector per text: its n-gram buckets and the square roots of their relative frequencies."""
    for row_slice in iter_slices(
        text_bytes(pa.record_batch({"text": column})), CHUNK_BYTES
    ):
        texts = Texts(column[row_slice])
        keys, counts = _count_ngrams(texts)
        features = keys & (1 << FEATURE_BITS) - 1
        counts = counts.astype(np.float32)
        boundary_keys = np.arange(len(texts) + 1, dtype=np.uint32) << FEATURE_BITS
        for start, end in itertools.pairwise(np.searchsorted(keys, boundary_keys)):
            yield features[start:end], np.sqrt(
                counts[start:end] / max(counts[start:end].sum(), 1)
            )


def _count_ngrams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct ``_ngram_keys`` and their counts. A long text must be batched alone and is chunked."""
    data = texts.lowered()
    if len(data) <= CHUNK_BYTES:
        row_prefixes = np.repeat(
            np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS,
            np.diff(texts.offsets),
        )
        return np.unique(_ngram_keys(data, row_prefixes), return_counts=True)
    counts = np.zeros(1 << FEATURE_BITS, np.int64)
    for start in range(0, len(data), CHUNK_BYTES):
        chunk = data[start : start + CHUNK_BYTES + MAX_NGRAM_LENGTH - 1]
        counts += np.bincount(
            _ngram_keys(chunk, np.zeros(len(chunk), np.uint32)), minlength=len(counts)
        )
    return np.flatnonzero(counts), counts[counts > 0]


def _ngram_keys(data: np.ndarray, row_prefixes: np.ndarray) -> np.ndarray:
    """Return a packed (row, bucket) key per n-gram that starts in the first ``CHUNK_BYTES`` and stays in one text."""
    keys = []
    ngrams = np.zeros(len(data) + 1, np.uint32)
    for offset in range(MAX_NGRAM_LENGTH):
        end_bytes, end_prefixes = (
            values[offset : offset + CHUNK_BYTES] for values in (data, row_prefixes)
        )
        ngrams = ngrams[: len(end_bytes)] << 8 | end_bytes
        start_prefixes = row_prefixes[: len(end_bytes)]
        keys.append(
            (start_prefixes | ngrams * 0x9E3779B1 >> 32 - FEATURE_BITS)[
                start_prefixes == end_prefixes
            ]
        )
    return np.concatenate(keys)
