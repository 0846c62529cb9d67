import pyarrow as pa
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, generate_text, read_sample_table, stored


@pytest.fixture(scope="session")
def corpus(sample_dir):
    """Return the sample documents plus edge-case texts and one very long document."""
    texts = read_sample_table(sample_dir, "documents")["text"].to_pylist()
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text("long", 5_000)]
    return pa.table({"doc_id": range(len(texts)), "text": texts})


@pytest.fixture(scope="session")
def corpus_dir(corpus, tmp_path_factory):
    return stored(tmp_path_factory.mktemp("corpus"), documents=corpus)
