"""Compare each job with its reference SQL on sample data extended with synthetic duplicates and edge cases."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from orderloom.llm import sql
from orderloom.llm.__main__ import main
from tests.compare import assert_matches_sql
from tests.llm.corpora import EDGE_CASE_TEXTS

STATEMENTS = {
    "embedding_near_dedup": sql.VECTOR_GROUPS,
    "quality_rules": sql.QUALITY_VERDICTS,
    "minhash_near_dedup": sql.SHINGLE_GROUPS,
    "substring_dedup": sql.WORDS_AFTER_SUBSTRING_DEDUP,
}


@pytest.fixture(scope="module")
def folder(data_root, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = pq.read_table(f"{data_root}/sf0.001/documents.parquet")["text"].to_pylist()
    texts += [
        *EDGE_CASE_TEXTS,
        texts[0].upper(),
        texts[1].replace(" ", "\t\r\n"),
        texts[2] + texts[3],
    ]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        corpus_dir / "documents.parquet",
    )
    vectors = pq.read_table(f"{data_root}/sf0.001/embeddings.parquet")[
        "embedding"
    ].to_pylist()
    interpolated = [
        [a + weight * (b - a) for a, b in zip(*vectors[:2])]
        for weight in (0, 0.2, 0.4, 0.6, 0.8)
    ]
    vectors += [
        *interpolated,
        None,
        [0.0] * 64,
        [math.nan] * 64,
        [None, *vectors[0][1:]],
    ]
    pq.write_table(
        pa.table({"vec_id": range(len(vectors)), "embedding": vectors}),
        corpus_dir / "embeddings.parquet",
    )
    return str(corpus_dir)


@pytest.mark.parametrize("job", STATEMENTS)
def test_cli_output_matches_reference_sql(spark, folder, tmp_path, job):
    main([job, folder, str(tmp_path / "result")])
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")), STATEMENTS[job], folder
    )
