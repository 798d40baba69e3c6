import os

import pytest

from kibblefit.llm.tokenizing import read_tokenizer
from tests.llm.support import edge_case_documents, edge_case_embeddings, write_corpus


@pytest.fixture(scope="session")
def tokenizer_folder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder that holds the tokenizer definitions",
            pytrace=False,
        )
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def byte_tokenizer(tokenizer_folder):
    return read_tokenizer("byte_bpe_50k.json", tokenizer_folder)


@pytest.fixture(scope="session")
def word_tokenizer(tokenizer_folder):
    return read_tokenizer("word_bpe_49k.json", tokenizer_folder)


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory):
    labels = [
        {"doc_id": doc_id, "quality": 1}
        for doc_id in [*range(100, 140), 100, 9999, None]
    ] + [{"doc_id": 141}]
    return write_corpus(
        tmp_path_factory.mktemp("awkward"),
        edge_case_documents(),
        labels,
        edge_case_embeddings(),
    )


@pytest.fixture(scope="session")
def blank_corpus(tmp_path_factory):
    """Corpus whose rows are either entirely null or null except for the ID."""
    rows = [{}, {}, {"doc_id": 1, "vec_id": 1}]
    return write_corpus(tmp_path_factory.mktemp("blank"), rows, rows, rows)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty"))


@pytest.fixture(
    params=["small_tables", "awkward_corpus", "blank_corpus", "empty_corpus"]
)
def corpus(request, tokenizer_folder):
    return request.getfixturevalue(request.param)
