"""Task processes import the library from where the tests found it."""

from __future__ import annotations

import os

import pytest

import ledgerstream


@pytest.fixture(scope="session", autouse=True)
def library_for_tasks(spark):
    folder = os.path.dirname(os.path.dirname(os.path.abspath(ledgerstream.__file__)))
    spark.sparkContext.environment["PYTHONPATH"] = folder


@pytest.fixture()
def documents(spark):
    """Makes a table of documents from texts, with columns that clash with
    names the operators use themselves."""
    def make(texts, ids=None):
        rows = [(k, t, "en", f"s{k % 3}" if k % 7 else None, "x", 1, "y") for k, t in zip(ids or range(len(texts)), texts)]
        return spark.createDataFrame(
            rows, "doc_id long, text string, lang string, source string, key string, start int, digest string")
    return make
