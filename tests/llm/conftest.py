import pyarrow.parquet as pq
import pytest

from orderloom.llm.jobs import load_vocabulary
from orderloom.llm.piece_lattice import Vocabulary


@pytest.fixture(scope="session")
def sample_dir(data_root: str) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sample_texts(sample_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return load_vocabulary()
