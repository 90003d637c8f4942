import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ.get("TOKENIZER_DIR") or pytest.fail(
        "set TOKENIZER_DIR to the folder of the vocabulary files"
    )


@pytest.fixture
def small_batches(spark):
    """Return a session with a small Arrow batch size, so that groups of rows span multiple batches."""
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "23")
    return session
