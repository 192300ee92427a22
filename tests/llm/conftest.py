import os
from pathlib import Path

import duckdb
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, write_edge_case_corpus


@pytest.fixture(scope="session")
def labelled_corpus():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def corpus(small_archive, tmp_path_factory):
    """Create a copy of the smallest corpus with edge-case rows added."""
    return write_edge_case_corpus(
        Path(small_archive), tmp_path_factory.mktemp("corpus")
    )


@pytest.fixture(scope="session")
def corpus_sql(corpus):
    """Provide a function that queries the corpus with DuckDB and returns the rows."""
    connection = duckdb.connect()
    for path in Path(corpus).iterdir():
        connection.read_parquet(str(path)).create_view(path.stem)
    return lambda sql: connection.sql(sql).fetchall()


@pytest.fixture(scope="session")
def odd_docs(spark):
    return documents(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])
