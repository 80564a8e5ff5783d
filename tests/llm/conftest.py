import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_documents(sample_folder: str) -> list[dict]:
    return pq.read_table(f"{sample_folder}/documents.parquet").to_pylist()
