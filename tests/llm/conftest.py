import pytest

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, read_rows, write_corpus


@pytest.fixture(scope="session")
def documents(samples):
    """Return the smallest document sample with handwritten edge-case rows appended."""
    return read_rows(samples / "sf0.001", "documents") + EDGE_CASE_DOCUMENTS


@pytest.fixture(scope="session")
def corpus_dir(samples, documents, tmp_path_factory):
    """Return a directory with ``documents`` and their labels, plus a null and an orphaned label."""
    labels = read_rows(samples / "sf0.001", "labels")
    labels += [
        {"doc_id": EDGE_CASE_DOCUMENTS[0]["doc_id"]},
        {"doc_id": -5, "quality": 1, "toxic": 1},
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), documents=documents, labels=labels
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty"))
