import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from starmart.llm.queries import VOCABULARY
from starmart.llm.tokens import tokenizer_file


@pytest.fixture(scope="session")
def sample_docs(sample_dir) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def vocabulary() -> str:
    return tokenizer_file(VOCABULARY)


@pytest.fixture(scope="session")
def encode(vocabulary):
    """Return a reference encoder that tokenises a whole text in one call."""
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
