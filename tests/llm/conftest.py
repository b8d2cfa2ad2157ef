"""Fixture that loads the sample corpus as Python tuples."""

import pytest


@pytest.fixture(scope="session")
def sample_rows(sql_tables, sample_folder) -> list[tuple]:
    return sql_tables(sample_folder).rows(
        "SELECT doc_id, text, lang, source FROM documents ORDER BY doc_id"
    )
