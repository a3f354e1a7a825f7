import itertools
import math
import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import jobs
from orderloom.llm.frames import create_local_df
from orderloom.llm.piece_lattice import Lattice, Vocabulary
from orderloom.llm.piece_sampling import (
    decode_pieces,
    sample_segmentations,
    top_segmentations,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text

WEIGHTS = {
    " ": 0.3,
    "a": 0.4,
    "b": 0.2,
    "ab": 0.1,
    " a": 0.2,
    "ba": 0.05,
    " ab": 0.02,
    "b a": 0.01,
}
TOY_VOCABULARY = Vocabulary(
    {
        256 + n: (piece, math.log(weight))
        for n, (piece, weight) in enumerate(WEIGHTS.items())
    },
    range(256),
)


def exact_distribution(text: str) -> dict[tuple[str, ...], float]:
    def enumerate_segmentations(suffix: str) -> list[tuple[str, ...]]:
        prefixes = filter(suffix.startswith, WEIGHTS)
        return (
            [
                (piece, *tail)
                for piece in prefixes
                for tail in enumerate_segmentations(suffix[len(piece) :])
            ]
            if suffix
            else [()]
        )

    weights = {
        pieces: math.prod(WEIGHTS[piece] for piece in pieces)
        for pieces in enumerate_segmentations(f" {text}")
    }
    return {
        pieces: weight / sum(weights.values()) for pieces, weight in weights.items()
    }


def draw_samples(
    text: str, num_samples: int, trials: int
) -> list[list[tuple[tuple[str, ...], float, float]]]:
    """Return each trial's samples as (pieces, probability, inclusion probability) tuples."""
    lattice = Lattice(TOY_VOCABULARY, pa.array([text] * trials), alpha=1.0)
    id_to_piece = np.array([""] * 256 + list(WEIGHTS), object)
    return [
        [
            (
                tuple(id_to_piece[lattice.pieces[sample.arcs]]),
                math.exp(sample.log_prob),
                math.exp(search.log_inclusion(sample)),
            )
            for sample in search.found
        ]
        for search in top_segmentations(lattice, list(range(trials)), num_samples)
    ]


def test_sample_size_above_population_returns_each_segmentation_once():
    expected = exact_distribution("abab ab ba")
    for samples in draw_samples("abab ab ba", 1000, trials=3):
        assert len(samples) == len(expected)
        assert {
            pieces: probability for pieces, probability, _ in samples
        } == pytest.approx(expected)
        assert {inclusion_prob for _, _, inclusion_prob in samples} == {1.0}


def test_samples_are_drawn_without_replacement_with_unbiased_weights():
    exact = exact_distribution("aba ba")
    trials = 20_000
    results = draw_samples("aba ba", 3, trials)
    expected = [Counter(), Counter(), Counter()]
    for order in itertools.permutations(exact, 3):
        first, second, third = (exact[pieces] for pieces in order)
        for rank, pieces in enumerate(order):
            expected[rank][pieces] += (
                first * second / (1 - first) * third / (1 - first - second)
            )
    for rank in range(3):
        frequencies = {
            pieces: count / trials
            for pieces, count in Counter(trial[rank][0] for trial in results).items()
        }
        assert frequencies == pytest.approx(dict(expected[rank]), abs=0.01)
    estimates = defaultdict(float)
    for pieces, probability, inclusion_prob in itertools.chain(*results):
        estimates[pieces] += probability / inclusion_prob / trials
    assert estimates == pytest.approx(exact, abs=0.01)


@settings(deadline=None, max_examples=50)
@given(texts=st.lists(st.text() | st.text("▁ a\né漢😀<s>"), min_size=1, max_size=4))
def test_arbitrary_text_round_trips(vocabulary, texts):
    lattice = Lattice(vocabulary, pa.array(texts), alpha=0.2)
    for text, search in zip(
        texts, top_segmentations(lattice, list(range(len(texts))), 3)
    ):
        ids = [lattice.pieces[sample.arcs].tolist() for sample in search.found]
        decoded = vocabulary.decode(pa.array(ids, pa.list_(pa.int32())))
        assert decoded.to_pylist() == [text.encode()] * len(set(map(tuple, ids)))


def test_edge_case_and_long_texts_round_trip(spark, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        "▁ <s> </s> <0x41>",
        generate_text(1, 200_000),
        "ab" * 5000,
        "漢" * 50_000,
    ]
    result = sample_segmentations(documents(spark, texts), vocabulary)
    rows = (
        result.withColumn("text", decode_pieces("ids", vocabulary))
        .drop("ids")
        .collect()
    )
    assert all(row.text == texts[row.doc_id] and row.round_trip for row in rows)
    counts = Counter(row.doc_id for row in rows)
    assert [counts[doc_id] for doc_id in (0, 1, len(texts) - 3)] == [1, 1, 2] and len(
        counts
    ) == len(texts)


def test_decode_skips_special_and_invalid_token_ids(spark, vocabulary):
    letter_id, lead_byte_id = vocabulary.byte_ids[[ord("A"), 0xC3]].tolist()
    ids_df = create_local_df(
        spark,
        [(0, [1, letter_id, None, -5, 10**6, 2]), (1, [lead_byte_id])],
        "doc_id int, ids array<int>",
    )
    assert collect_by_id(
        ids_df.withColumn("text", decode_pieces("ids", vocabulary)), "text"
    ) == {0: "A", 1: "�"}


def test_samples_depend_only_on_row_key_and_seed(spark, vocabulary):
    def collect_samples(docs, **options):
        return collect_by_id(
            sample_segmentations(docs, vocabulary, **options).filter("sample_no = 2"),
            "ids",
            "log_inclusion",
        )

    docs = documents(
        spark,
        [generate_text(1, 60)] * 2 + [generate_text(seed, 60) for seed in range(20)],
    )
    baseline = collect_samples(docs)
    assert collect_samples(docs.filter("doc_id = 7")) == {7: baseline[7]}
    assert baseline[1] != baseline[0] != collect_samples(docs, seed=1)[0]


def test_job_samples_are_distinct_and_decode_with_sentencepiece(
    spark, sample_dir, sample_texts
):
    model = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL)
    )
    rows = jobs.sentencepiece_sampling(spark, sample_dir).toArrow().to_pylist()
    assert {row["doc_id"] for row in rows} == sample_texts.keys()
    assert all(model.decode(row["ids"]) == sample_texts[row["doc_id"]] for row in rows)
    assert (
        len({(row["doc_id"], *row["ids"]) for row in rows})
        == len(rows)
        == 2 * len(sample_texts)
    )
