"""Fixtures for the corpus operators. Tokenizer files are read from TOKENIZER_DIR."""

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from fleetgauge.llm.bpe import load_bpe
from fleetgauge.llm.queries import BPE_FILE, get_tokenizer_path


@pytest.fixture(scope="session")
def sample_texts(data_dir):
    """Return the sample document texts, keyed by doc_id."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def sample_labels(data_dir):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def word_bpe():
    return load_bpe(get_tokenizer_path(BPE_FILE))


@pytest.fixture(scope="session")
def library():
    """Load the same BPE file with the `tokenizers` library, as the reference implementation."""
    return Tokenizer.from_file(get_tokenizer_path(BPE_FILE))


@pytest.fixture(scope="session")
def library_ids(library):
    return lambda text: library.encode(text or "", add_special_tokens=False).ids
