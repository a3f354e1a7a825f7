import random

import numpy as np
import pytest

from orderloom.llm import jobs
from orderloom.llm.frames import create_local_df
from orderloom.llm.language_id import (
    LanguageModel,
    identify_languages,
    make_codewords,
    train_language_model,
)
from tests.llm.corpora import collect_by_id, documents

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


def generate_synthetic_text(language: int, seed: int, n_words: int = 40) -> str:
    """Generate text in a synthetic language. All languages share an alphabet but use different syllables."""
    language_rng = random.Random(language)
    rng = random.Random(seed)
    syllables = [
        "".join(language_rng.choices("aeioubdgklmnrst", k=2)) for _ in range(25)
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


@pytest.mark.parametrize(("languages", "distance"), [(2, 1), (4, 4), (6, 16), (40, 16)])
def test_decoding_corrects_bit_errors_below_half_hamming_distance(languages, distance):
    codewords = make_codewords(languages)
    assert (codewords[:, None] != codewords).sum(axis=2)[
        np.triu_indices(languages, 1)
    ].min() >= distance
    model = LanguageModel(
        (), codewords, np.zeros(0), np.full(codewords.shape, 1 / codewords.shape[1])
    )
    margins = 3.0 * codewords
    margins[:, : (distance - 1) // 2] *= -1
    assert model.decode(margins).argmax(axis=1).tolist() == list(range(languages))


def test_decoding_downweights_unreliable_bits():
    codewords = np.array([[1, 1], [-1, -1]])
    margins = np.array([[2.0, -3.0]])
    for weights, expected in (([0.5, 0.5], 1), ([0.7, 0.3], 0)):
        assert (
            LanguageModel((), codewords, np.zeros(0), np.array([weights] * 2))
            .decode(margins)
            .argmax()
            == expected
        )


def test_identifies_nine_languages_with_imbalanced_training_data(spark):
    languages = [0] * 2000 + [1] * 3 + list(range(2, 9)) * 150
    rows = [
        (seed, generate_synthetic_text(language, seed), f"l{language}")
        for seed, language in enumerate(languages)
    ]
    rows += [
        (None, None, "void"),
        (-1, "123", "digits"),
        (-2, generate_synthetic_text(0, 0), None),
        rows[0],
    ]
    model = train_language_model(
        create_local_df(spark, rows, LABELLED_SCHEMA), sample_per_language=200
    )
    assert model.languages == tuple(f"l{language}" for language in range(9))

    texts = {
        seed: generate_synthetic_text(seed % 9, -seed) for seed in range(9000, 9090)
    }
    texts |= {
        1: f"{generate_synthetic_text(3, 1)} {generate_synthetic_text(4, 1)}",
        2: f"{generate_synthetic_text(5, 1)} {generate_synthetic_text(2, 1, 300_000)}",
    }
    texts |= {3: None, 4: "", 5: "12 -- 😀"}
    predictions = collect_by_id(
        identify_languages(documents(spark, texts), model),
        "lang_pred",
        "score",
        "ambiguous",
    )
    assert all(predictions[seed][0] == f"l{seed % 9}" for seed in range(9000, 9090))
    assert np.mean([predictions[seed][2] for seed in range(9000, 9090)]) < 0.15
    assert predictions[1][2] and predictions[2][0] == "l2"
    assert predictions[3] == predictions[4] == predictions[5] == ("und", 0.0, True)


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0.0)), ([(1, "abc", "xx")], ("xx", 1.0))]
)
def test_handles_zero_or_one_training_language(spark, rows, expected):
    model = train_language_model(create_local_df(spark, rows, LABELLED_SCHEMA))
    assert collect_by_id(
        identify_languages(documents(spark, ["ж"]), model), "lang_pred", "score"
    ) == {0: expected}


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    df = jobs.read_table(spark, sample_dir, "documents")
    labels = collect_by_id(df, "lang")
    predictions = collect_by_id(
        jobs.language_id(spark, sample_dir), "held_out", "lang_pred", "score"
    )
    is_correct = [
        labels[doc_id] == language
        for doc_id, (held_out, language, _) in predictions.items()
        if held_out
    ]
    assert len(is_correct) > 200 and np.mean(is_correct) > 0.98
    assert all(0 <= score <= 1 for _, _, score in predictions.values())

    mislabelled_df = df.selectExpr(
        "doc_id", "text", "IF(crc32(string(doc_id)) % 4 = 2, 'xx', lang) AS lang"
    )
    mislabelled_df.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    rerun_predictions = collect_by_id(
        jobs.language_id(spark, str(tmp_path)), "held_out", "lang_pred", "score"
    )
    assert rerun_predictions == {
        doc_id: (*row[:2], pytest.approx(row[2])) for doc_id, row in predictions.items()
    }
