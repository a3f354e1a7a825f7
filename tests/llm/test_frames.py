import pytest

from orderloom.llm import frames
from orderloom.workspace import materialize
from tests.compare import collect_rows


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize("filter_words", [1, 8, 1 << 20])
def test_prefiltered_join_is_exact_at_any_bitmap_saturation(
    spark, nothing_is_small, monkeypatch, how, filter_words
):
    monkeypatch.setattr(frames, "FILTER_WORDS", filter_words)
    df = spark.range(-500, 500).selectExpr(
        "CAST(nullif(id, 3) AS int) AS doc_id", "string(id) AS text"
    )
    lookup_df = materialize(
        spark.range(-700, 700, 7).selectExpr("id AS doc_id", "id % 5 AS finding")
    )
    assert collect_rows(frames.join_with_prefilter(df, lookup_df, how)) == collect_rows(
        df.join(lookup_df, "doc_id", how)
    )


def test_slices_cover_all_rows_and_isolate_oversized_rows():
    assert list(frames.iter_slices([4, 4, 4, 50, 0, 1], 10)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 4),
        slice(4, 6),
    ]


def test_intermediate_tables_restores_session_config(spark):
    original_value = spark.conf.get(frames.SHUFFLE_CLEANUP_CONF)
    with frames.intermediate_tables(spark) as store:
        assert store(spark.range(5).repartition(2)).count() == 5
    assert spark.conf.get(frames.SHUFFLE_CLEANUP_CONF) == original_value
