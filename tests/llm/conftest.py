import pytest


@pytest.fixture()
def documents(spark):
    """Build a table of documents from (doc_id, text) rows."""
    return lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
