from collections import Counter

import corpus_pipeline
from orderloom.llm.frames import create_local_df
from orderloom.llm.piece_sampling import decode_pieces
from tests.llm.corpora import collect_by_id, replace_random_words, generate_text

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_output_tokens_reflect_every_stage(spark, vocabulary, tmp_path):
    footer = "\n".join(generate_text(seed, 5) for seed in range(3))
    original = generate_text(10, 100)
    texts = {
        1: (f"{generate_text(11, 85)}\n{footer}", "a"),
        2: (f"{generate_text(12, 100)}\n{footer}", "b"),
        3: (original, "b"),
        4: (replace_random_words(original, 1, 1), "b"),
        5: ("$$$ " * 50, "b"),
        6: (None, None),
    }
    rows = [
        (doc_id, text, "xx", source, None) for doc_id, (text, source) in texts.items()
    ]
    create_local_df(spark, rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    tokens_df = corpus_pipeline.run(spark, str(tmp_path)).filter("sample_no = 1")
    doc_counts = Counter(
        map(
            tuple,
            tokens_df.select("doc_id", decode_pieces("ids", vocabulary)).collect(),
        )
    )
    # The 300-word budget is split 5:2 between sources a and b: two copies of document 1 and one of document 2 or 3.
    assert doc_counts.pop((1, texts[1][0])) == 2
    assert doc_counts in ({(2, generate_text(12, 100)): 1}, {(3, original): 1})


def test_line_dedup_stage_removes_single_repeated_line(spark):
    passage = generate_text(1, 60)
    unique = generate_text(2, 30)
    texts = [passage, f"{unique}\n{passage}", passage]
    df = create_local_df(
        spark,
        [(doc_id, text, "xx", "a", len(text)) for doc_id, text in enumerate(texts)],
        SCHEMA,
    )
    cleaned_df = corpus_pipeline.drop_repeated_lines(spark, df, "")
    assert collect_by_id(cleaned_df, "text", "n_chars") == {
        0: (passage, len(passage)),
        1: (unique, len(unique)),
    }


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    create_local_df(spark, [], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
