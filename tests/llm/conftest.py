"""Fixtures for the corpus operators."""

import pyarrow.parquet as pq
import pytest

from tests.support import data_dir


@pytest.fixture(scope="session")
def documents():
    """Load the sample documents as dictionaries."""
    return pq.read_table(f"{data_dir('sf0.01')}/documents.parquet").to_pylist()


@pytest.fixture
def on_texts(frame):
    """Return a helper that evaluates an expression on texts in a multi-partition `text` column."""

    def evaluate(column, texts):
        df = frame("id int, text string", enumerate(texts)).repartition(3)
        return [value for _, value in sorted(df.select("id", column).collect())]

    return evaluate
