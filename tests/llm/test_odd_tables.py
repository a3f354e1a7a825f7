"""Test every document operator and pipeline stage with empty tables, null and duplicate IDs, and conflicting column names."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from corpus_pipeline import STAGES
from orderloom.llm.frames import create_local_df
from orderloom.llm.jobs import SOURCE_WEIGHTS, load_vocabulary
from orderloom.llm.language_id import identify_languages, train_language_model
from orderloom.llm.line_dedup import remove_repeated_lines
from orderloom.llm.minhash_dedup import near_duplicate_documents
from orderloom.llm.mixing import plan_mix
from orderloom.llm.piece_sampling import sample_segmentations
from orderloom.llm.quality_rules import judge_quality
from orderloom.llm.substring_dedup import remove_repeated_passages
from orderloom.llm.suffix_dedup import remove_repeated_strings
from tests.llm.corpora import generate_text

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
TEXT = "\n".join(generate_text(seed, 30) for seed in range(4))
ROWS = [
    (1, TEXT, "xx", "a", len(TEXT)),
    (1, TEXT, "xx", "a", len(TEXT)),
    (2, f"a {generate_text(5, 30)}", None, "a", None),
    (2, f"z {generate_text(6, 30)}", "yy", "a", None),
    (3, None, None, None, None),
    (None, generate_text(7, 30), None, None, None),
]
CONFLICTING_COLUMN_NAMES = [
    "id",
    "row",
    "count",
    "spans",
    "outcome",
    "kept",
    "size",
    "copies",
    "sources",
    "key",
    "spread",
    "a.b c",
]
CROSS_ROW_TRANSFORMS = {
    "lines": remove_repeated_lines,
    "minhash": near_duplicate_documents,
    "suffixes": remove_repeated_strings,
    "passages": remove_repeated_passages,
    "mixing": lambda docs: plan_mix(docs, SOURCE_WEIGHTS).documents,
}
PER_ROW_TRANSFORMS = {
    "quality": judge_quality,
    "pieces": lambda docs: sample_segmentations(docs, load_vocabulary(), samples=1),
    "language": lambda docs: identify_languages(docs, train_language_model(docs)),
}


def table(spark, rows):
    return create_local_df(spark, rows, SCHEMA).select(
        "*", *[lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


@pytest.mark.parametrize("name", CROSS_ROW_TRANSFORMS | PER_ROW_TRANSFORMS)
def test_empty_input_returns_empty_result(spark, name):
    assert (CROSS_ROW_TRANSFORMS | PER_ROW_TRANSFORMS)[name](
        table(spark, [])
    ).collect() == []


@pytest.mark.parametrize("name", CROSS_ROW_TRANSFORMS)
def test_rows_with_same_id_collapse_to_one_document_without_self_matching(spark, name):
    rows = sorted(CROSS_ROW_TRANSFORMS[name](table(spark, ROWS)).collect())
    assert [row.doc_id for row in rows] == [1, 2, 3]
    assert all(row.asDict().get("kept", True) for row in rows)
    if "text" in rows[0]:
        assert [row.text for row in rows[:2]] == [TEXT, ROWS[3][1]]


@pytest.mark.parametrize("name", PER_ROW_TRANSFORMS)
def test_per_row_transform_returns_one_result_per_input_row(spark, name):
    rows = PER_ROW_TRANSFORMS[name](table(spark, ROWS)).collect()
    assert Counter(row.doc_id for row in rows) == Counter(row[0] for row in ROWS)


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("quality_rules", [1, 1, 2, 2, None]),
        ("line_dedup", [1, 2, 3]),
        ("minhash_near_dedup", [1, 2, 3]),
        ("source_mixing", [1, 2]),
    ],
)
def test_stage_preserves_schema_and_passthrough_columns(spark, name, ids):
    stage = dict(STAGES)[name]
    docs = table(spark, ROWS)
    result = stage(spark, docs, "")
    rows = result.collect()
    assert result.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in rows) == Counter(ids)
    assert all(list(row[5:]) == CONFLICTING_COLUMN_NAMES for row in rows)
