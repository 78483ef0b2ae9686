"""Shared DataFrame and vocabulary fixtures for the corpus tests."""

import pytest

from tests.builders import create_df
from tests.llm.texts import EDGE_CASE_ROWS
from wagelens.llm.bpe import Vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture
def odd_docs(spark):
    """Return ``EDGE_CASE_ROWS`` with extra columns whose names collide with those used by the operators."""
    colliding_names = (
        "score",
        "toxic",
        "kept",
        "key",
        "result",
        "words",
        "size",
        "language",
        "token_ids",
        "a.b",
    )
    extra_ddl = ", ".join(f"`{name}` string" for name in colliding_names)
    return create_df(
        spark,
        [(*row, *["mine"] * len(colliding_names)) for row in EDGE_CASE_ROWS],
        f"doc_id long, text string, {extra_ddl}",
    )
