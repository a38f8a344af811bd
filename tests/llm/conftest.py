import pytest

from gridlens.llm.corpus import read_corpus_table


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus(spark, corpus_dir):
    return read_corpus_table(spark, corpus_dir)


@pytest.fixture(scope="session")
def corpus_rows(corpus) -> list[tuple[int, str]]:
    return sorted((row.doc_id, row.text) for row in corpus.collect())
