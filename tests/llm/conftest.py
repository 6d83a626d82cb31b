"""Small made-up documents, odd ones among them, and the shared tables."""

from __future__ import annotations

import os

import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, keep_id string, size string"
FOX = "The quick brown fox jumps over the lazy dog near the old river bank."
HUND = "Der schnelle braune Fuchs springt über den faulen Hund am alten Fluss."


@pytest.fixture()
def docs(spark):
    """Made-up rows: copies, nulls in every column that may hold one, empty and blank texts, one
    long text, and extra columns named like results."""
    rows = [
        (1, FOX, "en", "a", 68, "x", "y"),
        (2, FOX, "en", "b", 68, None, None),
        (3, FOX.replace("quick", "quick,"), None, None, None, None, None),
        (4, HUND, "de", "a", 70, None, None),
        (5, None, "de", "a", None, None, None),
        (6, "", None, None, 0, None, None),
        (7, " \t\n", "en", "a", 3, None, None),
        (8, "12 34 !!", "en", "b", 8, None, None),
        (9, (FOX + " ") * 3000, "en", "c", None, None, None),
        (10, "word", "en", "c", 4, None, None),
    ]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)


@pytest.fixture()
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENTS)


@pytest.fixture(scope="session")
def documents(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
