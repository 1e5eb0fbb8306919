import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def data_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def recorded(data_dir):
    """Return the recorded documents as (doc_id, text) tuples."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
